"""Compact the small files that accumulate in a table over many loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.short_keys import shuffle_with_compressed_keys
from martwright.schema import Table
from martwright.scratch import materialize
from martwright.session import get_shuffle_partitions
from martwright.sinks.changes import replace, replace_partitions
from martwright.sinks.folders import collect_partition_values
from martwright.sinks.warehouse import Warehouse

TARGET_FILE_BYTES = 256 * 1024 * 1024


def get_file_layout(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the number of contributing ``loads``, the number of ``files`` and the total ``bytes`` per partition."""
    return (
        warehouse.files(table)
        .groupBy(table.partition_by)
        .agg(
            F.expr("int(count(DISTINCT write)) AS loads"),
            F.expr("int(count(*)) AS files"),
            F.expr("sum(file_size) AS bytes"),
        )
    )


def compact_partitions(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite partitions that have more files than their size requires, and return the pre-compaction layout.

    The new files replace the old ones in one atomic commit, so an interrupted compaction
    changes nothing. A partition below the target size is written as one file; a larger one is
    split across one task per output file.
    """
    layout = materialize(get_file_layout(warehouse, table), "file-layout")
    partitions_to_compact = layout.selectExpr(
        "*", f"int(ceil(bytes / {target_bytes})) AS pieces"
    ).filter("files > pieces")
    if partition_values := collect_partition_values(table, partitions_to_compact):
        rows = warehouse.read_with_files(table.with_origin, partition_values)
        rows = _repartition_by_file_size(
            rows, table.partition_by, partitions_to_compact, target_bytes
        )
        warehouse.publish(
            replace_partitions(table, rows, partition_values, arranged=True)
        )
    return layout


def compact_unpartitioned(warehouse: Warehouse, table: Table) -> None:
    """Compact an unpartitioned table's appended folders into a single folder of evenly sized files."""
    if len(warehouse.writes(table)) > 1:
        warehouse.publish(
            replace(table, warehouse.read(table.with_origin).hint("rebalance"))
        )


def _repartition_by_file_size(
    rows: DataFrame, partition_column: str, layout: DataFrame, target_bytes: int
) -> DataFrame:
    """Repartition to about one file's worth of rows per task, spreading each table partition over consecutive tasks."""
    (min_file_count,) = layout.selectExpr(f"ceil(sum(bytes) / {target_bytes})").first()
    num_tasks = max(min_file_count, get_shuffle_partitions(rows.sparkSession))
    # One row per table partition, so it is small enough to broadcast.
    target_file_counts = F.broadcast(
        layout.selectExpr(f"{partition_column} AS planned", "pieces")
    )
    task_id_sql = f"int((pmod(hash({partition_column}), {num_tasks}) + pmod(xxhash64(file_path, row_index), pieces)) % {num_tasks})"
    with_task_id = rows.join(
        target_file_counts, F.expr(f"{partition_column} <=> planned")
    ).withColumn("_task", F.expr(task_id_sql))
    return shuffle_with_compressed_keys(
        with_task_id,
        lambda df: df.repartitionById(num_tasks, F.col("_task")).sortWithinPartitions(
            partition_column
        ),
    )
