"""Stream-stream join of signups with the orders that follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.times import iso_instant
from martwright.operators.columns import with_column_no_pushdown
from martwright.schema import Table
from martwright.sinks.changes import append
from martwright.sinks.warehouse import Warehouse
from martwright.streaming.runner import create_warehouse_writer

SIGNUP_ORDERS = Table(
    "signup_orders",
    {
        "user_id": "bigint",
        "signed_up_at": "timestamp",
        "order_id": "bigint",
        "ordered_at": "timestamp",
        "seconds_after": "bigint",
    },
)

_SALT_BUCKETS = 64


def signup_orders(
    warehouse: Warehouse, users: DataFrame, orders: DataFrame, hours: int = 168
) -> DataStreamWriter:
    """Append each order placed less than ``hours`` after its user's signup once, regardless of which arrives first.

    The streams are joined without a watermark, since rows may be arbitrarily late. Join state is keyed by user
    and time bucket, which spreads a hot key over many partitions and keeps each state lookup small.
    """
    window_micros = hours * 3600 * 1_000_000
    signups = _deduplicate_with_salt(
        users.selectExpr("id AS user_id", "created_at"), "signed_up"
    ).dropDuplicates()
    order_events = _deduplicate_with_salt(
        orders.selectExpr("id AS order_id", "user_id", "created_at"), "ordered"
    )
    time_buckets_sql = f"explode(sequence(signed_up div {window_micros}, (signed_up + {window_micros}) div {window_micros})) AS stretch"
    matches = (
        signups.selectExpr("*", time_buckets_sql)
        .join(
            order_events.selectExpr("*", f"ordered div {window_micros} AS stretch"),
            ["user_id", "stretch"],
        )
        .filter(f"ordered >= signed_up AND ordered < signed_up + {window_micros}")
        .selectExpr(
            "user_id",
            "timestamp_micros(signed_up) AS signed_up_at",
            "order_id",
            "timestamp_micros(ordered) AS ordered_at",
            "(ordered - signed_up) div 1000000 AS seconds_after",
        )
        .dropDuplicates()
    )

    def process_batch(current_warehouse: Warehouse, batch_df: DataFrame) -> None:
        current_warehouse.publish(append(SIGNUP_ORDERS, batch_df))

    return create_warehouse_writer(matches, warehouse, "signup-orders", process_batch)


def _deduplicate_with_salt(df: DataFrame, micros_column: str) -> DataFrame:
    """Parse ``created_at`` into ``micros_column``, drop rows with nulls, and keep at most ``_SALT_BUCKETS`` copies.

    Without the salt, Spark would shuffle all duplicates of a row to one task.
    """
    valid_df = (
        with_column_no_pushdown(
            df, micros_column, F.unix_micros(iso_instant("created_at"))
        )
        .drop("created_at")
        .dropna()
    )
    return (
        valid_df.withColumn("salt", F.spark_partition_id() % _SALT_BUCKETS)
        .dropDuplicates()
        .drop("salt")
    )
