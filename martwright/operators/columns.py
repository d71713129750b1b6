"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``df.withColumn(name, value)``, but block predicate pushdown for filters on it.

    Spark pushes such a filter below the projection and re-evaluates the whole expression for every
    reference to the column. It can't push through a generator, so the value is computed once per row.
    """
    return df.withColumn(name, F.explode(F.array(value)))
