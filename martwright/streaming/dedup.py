"""Streaming deduplication of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.times import iso_instant
from martwright.schema import Table
from martwright.sinks.changes import append
from martwright.sinks.warehouse import Warehouse
from martwright.streaming.runner import create_warehouse_writer

_ORDER_COLUMNS = {
    "order_id": "bigint",
    "created_at": "timestamp",
    "user_id": "bigint",
    "product_id": "bigint",
    "discount": "double",
    "quantity": "int",
}
DISTINCT_ORDERS = Table("distinct_orders", _ORDER_COLUMNS | {"first_drop": "date"})


def distinct_orders(warehouse: Warehouse, orders: DataFrame) -> DataStreamWriter:
    """Append each distinct order once, no matter how late its duplicates arrive. Corrections are kept.

    This uses a streaming aggregation because ``dropDuplicates`` would shuffle every duplicate and keep
    an arbitrary drop date from the batch. A group is new if its first and last batch are the same.
    """
    typed_orders = orders.filter("id IS NOT NULL").withColumns(
        {
            "order_id": F.col("id"),
            "created_at": iso_instant("created_at"),
            "batch_time": F.current_timestamp(),
        }
    )
    deduplicated = typed_orders.groupBy(*_ORDER_COLUMNS).agg(
        F.expr("min(drop_date) AS first_drop"),
        F.expr("min(batch_time) = max(batch_time) AS is_new"),
    )

    def process_batch(current_warehouse: Warehouse, batch_df: DataFrame) -> None:
        current_warehouse.publish(append(DISTINCT_ORDERS, batch_df))

    return create_warehouse_writer(
        deduplicated.filter("is_new"), warehouse, "distinct-orders", process_batch
    ).outputMode("update")
