"""Scratch space in the cluster's shared checkpoint directory."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from martwright.session import default_settings, is_local
from martwright.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Keeps this process's scratch directory from colliding with others in the shared directory.
_PROCESS_ID = uuid.uuid4().hex[:8]

_CACHE_SETTINGS = {
    # Dictionary-encoding hashes and timestamps takes longer than recomputing them.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Lets AQE coalesce small partitions and split skewed ones in a cached plan.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without one gets a temporary folder that lasts as long as the process.
    On a cluster a missing setting is an error, since no machine's own disk would do.
    """
    if checkpoint_dir := _get_checkpoint_dir(spark):
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="martwright-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/martwright-{spark.sparkContext.applicationId}-{_PROCESS_ID}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{_get_application_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cleanup_scratch_dirs(spark: SparkSession) -> None:
    """Delete everything this process wrote to ``new_scratch_path`` paths. Call only after all reads have finished."""
    if _get_checkpoint_dir(spark):
        application_dir = _get_application_dir(spark)
        FileSystem(spark, application_dir).remove(application_dir)


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, computes the rows only once,
    and gives the optimizer accurate size statistics for planning downstream joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, fill: bool = True) -> Iterator[DataFrame]:
    """Persist a DataFrame in executor memory or on disk until the context exits; lost blocks are recomputed.

    The cache is populated eagerly by default. Otherwise concurrent actions would each compute the rows and plan
    their joins without row count statistics. Pass ``fill=False`` if the first action reads all rows anyway.
    An already persisted DataFrame is yielded unchanged and is not unpersisted.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        with default_settings(rows.sparkSession, _CACHE_SETTINGS):
            rows.persist()
            if fill:
                rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
