"""Small literal DataFrames that are built in the JVM, without starting a Python worker."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def create_single_row_df(
    spark: SparkSession, columns: dict[str, str], **values: object
) -> DataFrame:
    """Create a single-row DataFrame with the given column types; columns without a value are null."""
    sql_args = {name: str(value) for name, value in values.items() if value is not None}
    fields = (
        f"CAST({f':{name}' if name in sql_args else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {', '.join(fields)}", args=sql_args)


def create_int_df(
    spark: SparkSession, name: str, values: Iterable[int | None]
) -> DataFrame:
    """Create a DataFrame with a single 32-bit integer column called ``name``."""
    values_sql = ", ".join("NULL" if value is None else str(value) for value in values)
    return spark.sql(
        f"SELECT explode(CAST(array({values_sql}) AS array<int>)) AS {name}"
    )


def create_empty_df(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_single_row_df(spark, columns).filter("false")
