"""Reports on raw orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import total
from martwright.functions.times import to_date_key, to_local_date, to_utc_date
from martwright.operators.facts import with_order_time
from martwright.operators.joins import join_dimension
from martwright.operators.sizes import spread

REPORTING_ZONES = ("UTC", "America/Los_Angeles", "Asia/Tokyo")


def find_quantity_outliers(
    orders: DataFrame, min_orders: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return orders whose quantity is more than ``iqr_multiplier`` interquartile ranges above their product's upper quartile.

    Quartiles are exact. They are computed from a per-product quantity histogram,
    which stays small even under skew, such as one product with a third of all orders.
    """
    eligible_orders = orders.filter("product_id IS NOT NULL AND quantity > 0")
    histogram = (
        eligible_orders.groupBy("product_id", "quantity")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY product_id ORDER BY quantity) AS at_or_below",
            "sum(count) OVER (PARTITION BY product_id) AS size",
        )
    )
    quartiles = (
        histogram.filter(f"size >= {min_orders}")
        .groupBy("product_id")
        .agg(
            *(
                F.expr(
                    f"min(quantity) FILTER (WHERE 4 * at_or_below >= {q} * size) AS q{q}"
                )
                for q in (1, 3)
            )
        )
    )
    thresholds = quartiles.selectExpr(
        "*", f"q3 + {iqr_multiplier}L * greatest(q3 - q1, 1) AS upper_fence"
    )
    outliers = join_dimension(
        eligible_orders, thresholds, "product_id", "inner"
    ).filter("quantity > upper_fence")
    return outliers.selectExpr(
        "id AS order_id",
        "drop_date",
        "product_id",
        "quantity",
        "q1",
        "q3",
        "upper_fence",
    )


def count_orders_by_local_day(
    orders: DataFrame, time_zones: Sequence[str] = REPORTING_ZONES
) -> DataFrame:
    """Aggregate orders and units by time zone and local date, and count orders whose local and UTC dates differ."""
    timestamped = with_order_time(spread(orders)).filter("ordered_at IS NOT NULL")
    orders_by_zone = timestamped.withColumn(
        "order_day", to_utc_date("ordered_at")
    ).withColumn("time_zone", F.explode(F.lit(list(time_zones))))
    daily = (
        orders_by_zone.withColumn("day", to_local_date("ordered_at", "time_zone"))
        .groupBy("time_zone", "day")
        .agg(
            F.expr("count(*) AS order_count"),
            total("quantity").alias("units"),
            F.expr("count_if(day != order_day) AS shifted_count"),
        )
    )
    return daily.withColumn("day", to_date_key("day")).withColumnRenamed(
        "day", "date_sk"
    )
