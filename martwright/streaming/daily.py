"""Daily aggregates of streamed orders: a summary that applies corrections, and totals with a late-data cutoff."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.numbers import total
from martwright.functions.times import months_since_epoch
from martwright.operators.facts import with_order_day
from martwright.operators.joins import prune_dimension
from martwright.schema import DELIVERY_COLUMNS, ORDERS, Table
from martwright.scratch import cached
from martwright.sinks.changes import TableChange, append, replace_partitions
from martwright.sinks.folders import collect_partition_values
from martwright.sinks.warehouse import Warehouse
from martwright.streaming.runner import create_warehouse_writer

_VERSION_COLUMNS = {
    "drop_date": "date",
    "order_day": "date",
    "product_id": "bigint",
    "quantity": "int",
}
_TOTAL_COLUMNS = {"order_count": "bigint", "units": "bigint"}

ORDER_VERSIONS = Table("order_versions", {"id": "bigint"} | _VERSION_COLUMNS)
DAILY_SUMMARY = Table(
    "daily_summary",
    {"order_day": "date", "product_id": "bigint"} | _TOTAL_COLUMNS | {"month": "int"},
    partition_by="month",
)
DAY_TOTALS = Table(
    "day_totals",
    {"drop_date": "date", "order_day": "date"}
    | _TOTAL_COLUMNS
    | {"late_count": "bigint"},
)
LATE_ORDERS = Table("late_orders", ORDERS.columns | DELIVERY_COLUMNS)

ALLOWED_LATENESS_DAYS = 7


def daily_summary(warehouse: Warehouse, orders: DataFrame) -> DataStreamWriter:
    """Maintain order and unit counts per day and product, counting each order once with its latest values.

    The streaming state holds each order's first and latest values. A correction retracts the order's previous
    contribution and adds the new one, so the summary is updated with deltas, and only in the affected month
    partitions. Only corrected orders are logged in ``ORDER_VERSIONS``, in case they are corrected again.
    """

    def process_batch(current_warehouse: Warehouse, batch_df: DataFrame) -> None:
        with cached(batch_df), cached(
            _get_order_corrections(current_warehouse, batch_df)
        ) as corrections:
            new_orders = batch_df.filter("is_new").select("id", "new")
            summary_change = _build_summary_change(
                current_warehouse,
                corrections.unionByName(new_orders, allowMissingColumns=True),
            )
            current_warehouse.publish(
                summary_change,
                append(ORDER_VERSIONS, corrections.select("id", "new.*")),
            )

    version_sql = f"struct({', '.join(_VERSION_COLUMNS)})"
    timestamped_orders = with_order_day(orders.filter("id IS NOT NULL")).withColumn(
        "batch", F.unix_micros(F.current_timestamp())
    )
    versions = timestamped_orders.groupBy("id").agg(
        F.expr(f"max(struct(-batch, {version_sql} AS version)).version AS first"),
        F.expr(f"max({version_sql}) AS new"),
        F.expr("min(batch) = max(batch) AS is_new"),
    )
    return create_warehouse_writer(
        versions, warehouse, "daily-summary", process_batch
    ).outputMode("update")


def _get_order_corrections(warehouse: Warehouse, versions: DataFrame) -> DataFrame:
    """Return corrected orders with their ``old`` and ``new`` values. Only their id range is read from the log."""
    revised = versions.filter("new != first")
    min_id, max_id = revised.agg(F.min("id"), F.max("id")).first()
    version_log = warehouse.read(ORDER_VERSIONS).filter(
        F.col("id").between(min_id, max_id)
    )
    latest_logged = (
        prune_dimension(version_log, revised, "id")
        .groupBy("id")
        .agg(F.max(F.struct(*_VERSION_COLUMNS)).alias("logged"))
    )
    version_pairs = revised.join(latest_logged, "id", "left").selectExpr(
        "id", "coalesce(logged, first) AS old", "new"
    )
    return version_pairs.filter("old != new")


def _build_summary_change(warehouse: Warehouse, changes: DataFrame) -> TableChange:
    signed_versions = changes.selectExpr(
        "stack(2, -1L, old, 1L, new) AS (sign, version)"
    ).select("sign", "version.*")
    deltas = signed_versions.dropna(subset=["order_day", "product_id"]).select(
        "order_day",
        "product_id",
        F.expr("sign AS order_count"),
        F.expr("sign * quantity AS units"),
        months_since_epoch("order_day").alias("month"),
    )
    months = collect_partition_values(DAILY_SUMMARY, deltas)
    grouped = (
        warehouse.read(DAILY_SUMMARY, months)
        .unionByName(deltas)
        .groupBy("month", "order_day", "product_id")
    )
    updated_summary = grouped.agg(*(total(name).alias(name) for name in _TOTAL_COLUMNS))
    return replace_partitions(
        DAILY_SUMMARY, updated_summary.filter("order_count > 0"), months
    )


def daily_close(
    warehouse: Warehouse, orders: DataFrame, lateness_days: int = ALLOWED_LATENESS_DAYS
) -> DataStreamWriter:
    """Aggregate orders by event date, closing a day once orders in earlier drops are ``lateness_days`` past its end.

    Orders for a closed day are counted as late and stored in ``LATE_ORDERS``. Spark's built-in watermark
    would silently discard them, and would advance per micro-batch instead of per drop.
    """

    def process_batch(current_warehouse: Warehouse, batch_df: DataFrame) -> None:
        with cached(batch_df):
            history = current_warehouse.read(DAY_TOTALS).unionByName(
                batch_df, allowMissingColumns=True
            )
            lag_days = _prior_high_watermark(history) - F.unix_date("order_day")
            flagged_orders = batch_df.withColumn(
                "is_late", F.coalesce(lag_days > lateness_days, F.lit(False))
            )
            totals = flagged_orders.groupBy("drop_date", "order_day").agg(
                F.expr("count_if(NOT is_late) AS order_count"),
                total("if(is_late, 0, quantity)").alias("units"),
                F.expr("count_if(is_late) AS late_count"),
            )
            current_warehouse.publish(
                append(DAY_TOTALS, totals),
                append(LATE_ORDERS, flagged_orders.filter("is_late")),
            )

    return create_warehouse_writer(
        with_order_day(orders).filter("order_day IS NOT NULL"),
        warehouse,
        "daily-close",
        process_batch,
    )


def _prior_high_watermark(history: DataFrame) -> Column:
    """Return the latest order day, in epoch days, across all drops before a row's own. Collects one row per drop."""
    max_day_per_drop = sorted(
        history.groupBy("drop_date").agg(F.max(F.unix_date("order_day"))).collect()
    )
    watermarks = accumulate((day for _, day in max_day_per_drop), max)
    cases = [
        f"WHEN DATE'{drop_date}' THEN {day}"
        for (drop_date, _), day in zip(max_day_per_drop[1:], watermarks)
    ]
    return F.expr(f"CASE drop_date {' '.join(cases)} END" if cases else "int(NULL)")


def get_day_totals(warehouse: Warehouse) -> DataFrame:
    """Return the current ``daily_close`` totals for each day, including days that are still open."""
    totals = (total(name).alias(name) for name in (*_TOTAL_COLUMNS, "late_count"))
    return warehouse.read(DAY_TOTALS).groupBy("order_day").agg(*totals)
