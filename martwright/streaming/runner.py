"""Run streaming queries and publish their micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martwright.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    get_shuffle_partitions,
)
from martwright.sinks.warehouse import PublishConflict, Warehouse

MAX_PUBLISH_ATTEMPTS = 5

# These jobs accept arbitrarily late data, so their state is unbounded and belongs on disk, not on the heap.
# Tracking the number of state rows would cost an extra read for every write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_warehouse_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Warehouse, DataFrame], None],
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` for each micro-batch, in a transaction that records the batch id.

    Spark replays the last batch after a restart. If the warehouse has already committed that id, the batch
    isn't published again. The checkpoint is stored under the warehouse root, so it stays with the data.
    If a concurrent job publishes first, the batch is retried against the updated warehouse.
    """
    root = warehouse.root
    progress_key = f"stream:{name}"

    def publish_once(batch_df: DataFrame, batch_id: int) -> None:
        for attempts_left in reversed(range(MAX_PUBLISH_ATTEMPTS)):
            current_warehouse = Warehouse(batch_df.sparkSession, root)
            if current_warehouse.note(progress_key) == batch_id:
                # Stateful operators commit their state only when the whole batch is computed.
                batch_df.count()
                return
            try:
                with current_warehouse.transaction({progress_key: batch_id}):
                    process_batch(current_warehouse, batch_df)
                return
            except PublishConflict:
                if not attempts_left:
                    raise

    return stream_df.writeStream.option(
        "checkpointLocation", f"{root}/_streams/{name}"
    ).foreachBatch(publish_once)


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a job from its checkpoint, using the RocksDB state store unless the session overrides it."""
    with default_settings(
        spark,
        _STATE_SETTINGS | {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))},
    ):
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a job from its checkpoint until it has processed all available files, then stop it."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
