"""Row-level changes made to a table by a load or repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.schema import Table
from martwright.sinks.warehouse import Warehouse


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each 'added' or 'removed' row with its number of ``copies``. An update appears as one of each.

    Entire rows are compared, so no key is required. Matching rows cancel out in partial aggregation before the shuffle.
    """
    signed_rows = before.withColumn("copies", F.lit(-1)).unionByName(
        after.withColumn("copies", F.lit(1))
    )
    net_changes = (
        signed_rows.groupBy(*after.columns)
        .agg(F.expr("sum(copies) AS copies"))
        .filter("copies != 0")
    )
    return net_changes.selectExpr(
        "if(copies > 0, 'added', 'removed') AS change",
        "abs(copies) AS copies",
        *after.columns,
    )


def get_changelog(warehouse: Warehouse, table: Table, version: int) -> DataFrame:
    """Compare a table to an earlier version using ``diff_rows``, skipping partitions whose files are unchanged."""
    partitions = warehouse.changed_partitions(table, version)
    return diff_rows(
        warehouse.at(version).read(table, partitions), warehouse.read(table, partitions)
    )
