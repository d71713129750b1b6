"""Order sessionization, where late-arriving orders can extend or merge existing sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.numbers import total
from martwright.functions.times import months_since_epoch, to_utc_date
from martwright.operators.facts import with_order_time
from martwright.operators.joins import join_dimension
from martwright.schema import Table
from martwright.scratch import cached
from martwright.sinks.changes import replace_partitions
from martwright.sinks.folders import collect_partition_values
from martwright.sinks.warehouse import Warehouse
from martwright.streaming.runner import create_warehouse_writer

SESSION_COLUMNS = {
    "user_id": "bigint",
    "first_order_at": "timestamp",
    "last_order_at": "timestamp",
    "order_count": "bigint",
    "units": "bigint",
}
SESSIONS = Table(
    "order_sessions", SESSION_COLUMNS | {"month": "int"}, partition_by="month"
)

SESSION_GAP_MINUTES = 30


def merge_sessions(
    partial_sessions: DataFrame, quiet_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge partial sessions, from single orders to whole sessions, that are at most ``quiet_minutes`` apart.

    Rows that start in the same time bucket of that length always share a session, so they are pre-aggregated.
    The window then sees at most one row per user and bucket, even when orders are heavily skewed to one user.
    """
    gap_seconds = quiet_minutes * 60
    buckets = _aggregate_sessions(
        partial_sessions.withColumn(
            "part", F.expr(f"floor(unix_seconds(first_order_at) / {gap_seconds})")
        )
    )
    window_prefix = "PARTITION BY user_id ORDER BY first_order_at ROWS BETWEEN UNBOUNDED PRECEDING AND"
    inactivity_sql = f"unix_micros(first_order_at) - max(unix_micros(last_order_at)) OVER ({window_prefix} 1 PRECEDING)"
    flagged_buckets = buckets.selectExpr(
        "*", f"{inactivity_sql} > {gap_seconds * 1_000_000}L AS is_start"
    )
    return _aggregate_sessions(
        flagged_buckets.selectExpr(
            "*", f"count_if(is_start) OVER ({window_prefix} CURRENT ROW) AS part"
        )
    )


def _aggregate_sessions(partial_sessions: DataFrame) -> DataFrame:
    sessions = partial_sessions.groupBy("user_id", "part").agg(
        F.expr("min(first_order_at) AS first_order_at"),
        F.expr("max(last_order_at) AS last_order_at"),
        total("order_count").alias("order_count"),
        total("units").alias("units"),
    )
    return sessions.drop("part")


def order_sessions(
    warehouse: Warehouse, orders: DataFrame, quiet_minutes: int = SESSION_GAP_MINUTES
) -> DataStreamWriter:
    """Maintain every user's sessions from orders that may arrive out of order.

    Sessions are partitioned by month; the few that cross a month boundary go in the null partition.
    A batch reads and rewrites only that partition and the affected months, and merges only its own users' sessions.
    """

    def process_batch(current_warehouse: Warehouse, batch_df: DataFrame) -> None:
        with cached(batch_df):
            gap = f"INTERVAL {quiet_minutes} MINUTES"
            affected_times = batch_df.selectExpr(
                f"explode(sequence(first_order_at - {gap}, first_order_at + {gap}, {gap})) AS at"
            )
            if months := collect_partition_values(
                SESSIONS, _with_month(affected_times, "at")
            ):
                existing_sessions = current_warehouse.read(SESSIONS, [*months, None])
                batch_users = batch_df.select("user_id").distinct()
                flagged_sessions = join_dimension(
                    existing_sessions,
                    batch_users.withColumn("has_ordered", F.lit(True)),
                    "user_id",
                )
                partial_sessions = (
                    flagged_sessions.filter("has_ordered")
                    .select(*SESSION_COLUMNS)
                    .unionByName(batch_df)
                )
                unchanged_sessions = flagged_sessions.filter(
                    "has_ordered IS NULL"
                ).drop("has_ordered")
                sessions = _with_session_month(
                    merge_sessions(partial_sessions, quiet_minutes)
                ).unionByName(unchanged_sessions)
                current_warehouse.publish(
                    replace_partitions(SESSIONS, sessions, [*months, None])
                )

    timestamped_orders = with_order_time(orders.filter("user_id IS NOT NULL")).filter(
        "ordered_at IS NOT NULL"
    )
    partial_sessions = timestamped_orders.selectExpr(
        "user_id", "ordered_at", "ordered_at", "1L", "bigint(quantity)"
    ).toDF(*SESSION_COLUMNS)
    return create_warehouse_writer(
        partial_sessions, warehouse, "sessions", process_batch
    )


def _with_session_month(sessions: DataFrame) -> DataFrame:
    """Add the ``month`` partition column, which is null for sessions that cross a month boundary."""
    with_start_month = _with_month(sessions, "first_order_at").withColumnRenamed(
        "month", "begun"
    )
    return _with_month(with_start_month, "last_order_at").selectExpr(
        *SESSION_COLUMNS, "if(month = begun, month, NULL) AS month"
    )


def _with_month(df: DataFrame, timestamp_column: str) -> DataFrame:
    return df.withColumn("day", to_utc_date(timestamp_column)).withColumn(
        "month", months_since_epoch("day")
    )
