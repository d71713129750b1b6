"""Regular tables in a session catalog database, updated through Spark's writer in retryable steps.

Existing tables keep their format and layout. Whether readers can see partial writes depends on the format:
Iceberg and Delta tables commit atomically, plain Parquet tables don't. Concurrent writers are not supported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.short_keys import shuffle_with_compressed_keys
from martwright.schema import Table
from martwright.session import TABLE_COMPRESSION, default_settings
from martwright.sinks.changes import conform_to_schema
from martwright.sinks.warehouse import WarehouseError
from martwright.sources.literals import create_empty_df, create_single_row_df

_COMPLETE_MARKER = "complete"


@dataclass(frozen=True)
class Database:
    """Read and write the tables ``<name>.<table>``. A missing table reads as empty and is created on first write."""

    spark: SparkSession
    name: str

    def exists(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def read(self, table: Table) -> DataFrame:
        return (
            self.spark.table(self._name(table))
            if self.exists(table)
            else create_empty_df(self.spark, table.columns)
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without modifying existing ones."""
        self._write(table, df, overwrite=False)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must be recomputable without the table's existing rows."""
        self._write(table, df, overwrite=True)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with rows derived from it, via a staging table. If interrupted, call ``recover``."""
        staging_table = self._name(table, "staged_")
        with default_settings(self.spark, TABLE_COMPRESSION):
            df.write.mode("overwrite").saveAsTable(staging_table)
        self.spark.sql(f"COMMENT ON TABLE {staging_table} IS '{_COMPLETE_MARKER}'")
        self.recover(table)

    def recover(self, table: Table) -> None:
        """Overwrite the table from its staging table, if the staging write completed."""
        staging_table = self._name(table, "staged_")
        catalog = self.spark.catalog
        if (
            catalog.tableExists(staging_table)
            and catalog.getTable(staging_table).description == _COMPLETE_MARKER
        ):
            self.overwrite(table, self.spark.table(staging_table))
            self.spark.sql(f"DROP TABLE {staging_table}")

    def append_once(self, table: Table, df: DataFrame, load_id: str) -> None:
        """Append rows idempotently: a retry with the same ``load_id`` writes only the missing rows.

        The expected final row count is logged first. Counting reads no columns, and existing rows are
        compared only after a partially committed write. ``df`` is evaluated several times.
        """
        log_table = Table(
            f"{table.name}_loads", {"load": "string", "rows_after": "bigint"}
        )
        existing_count = self.read(table).count()
        batch_count = df.count()
        log_entry = self.read(log_table).filter(F.col("load") == load_id).first()
        if log_entry is None:
            self.append(
                log_table,
                create_single_row_df(
                    self.spark,
                    log_table.columns,
                    load=load_id,
                    rows_after=existing_count + batch_count,
                ),
            )
        elif (missing_count := log_entry.rows_after - existing_count) <= 0:
            return
        elif missing_count != batch_count:
            df = df.exceptAll(conform_to_schema(self.read(table), dict(df.dtypes)))
            if df.count() != missing_count:
                raise WarehouseError(
                    f"can't tell which {missing_count} rows of load {load_id} are missing from {table.name}"
                )
        self.append(table, df)

    def _name(self, table: Table, prefix: str = "") -> str:
        return f"{self.name}.{prefix}{table.name}"

    def _write(self, table: Table, df: DataFrame, overwrite: bool) -> None:
        if table.partition_by:
            df = shuffle_with_compressed_keys(
                df,
                lambda compressed_df: compressed_df.hint(
                    "rebalance", table.partition_by
                ),
            )
        with default_settings(self.spark, TABLE_COMPRESSION):
            if self.exists(table):
                conform_to_schema(df, dict(self.read(table).dtypes)).write.insertInto(
                    self._name(table), overwrite
                )
                return
            writer = conform_to_schema(df, table.columns).write
            if table.bucket_by:
                writer = writer.bucketBy(table.buckets, table.bucket_by).sortBy(
                    table.bucket_by
                )
            writer.saveAsTable(self._name(table), partitionBy=table.partition_by)
