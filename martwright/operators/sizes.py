"""Performance decisions based on Spark's size estimates. None of them affects query results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.scratch import materialize
from martwright.session import get_shuffle_partitions

# Typical size of a Parquet row group, which Spark can't split across tasks.
ROW_GROUP_BYTES = 128 * 1024 * 1024

# Below this size, a shuffle takes longer than the work it would parallelize.
MIN_REPARTITION_BYTES = 2 * 1024 * 1024

# A task's hash table can't spill, and takes several times the on-disk size of its rows.
HASHED_BYTES_PER_TASK = 4 * 1024 * 1024


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimate_size_bytes(rows) <= threshold


def can_shuffle_hash_join(dimension: DataFrame, rows: DataFrame) -> bool:
    """Return whether each partition of the dimension fits in memory in a shuffle hash join with ``rows``.

    Spark coalesces small partitions by the combined size of both sides, so the dimension must also be much smaller.
    """
    max_build_bytes = HASHED_BYTES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    return estimate_size_bytes(dimension) <= min(
        max_build_bytes, estimate_size_bytes(rows) // 3
    )


def materialize_for_size_estimate(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a small extract of a large table, unless Spark already estimates it small enough to broadcast.

    Spark estimates a filtered or grouped table to be as large as its source, and would needlessly shuffle the
    other side of a join. Materialized rows have an accurate size, and are broadcast only if they fit.
    """
    return rows if fits_broadcast(rows) else materialize(rows, label)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if its file layout would leave most cores idle.

    Tables with many files or row groups, which includes all large tables, are returned unchanged.
    """
    size_bytes = estimate_size_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        not MIN_REPARTITION_BYTES <= size_bytes < ROW_GROUP_BYTES * num_cores / 2
        or len(rows.inputFiles()) >= num_cores / 2
    ):
        return rows
    non_empty_partitions = rows.select(F.spark_partition_id()).distinct().count()
    return rows.repartition(num_cores) if non_empty_partitions < num_cores / 2 else rows
