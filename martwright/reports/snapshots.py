"""Fact tables derived from orders: an accumulating customer snapshot and a periodic product snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import sum_money, total
from martwright.functions.times import months_since_epoch, month_start, to_utc_date
from martwright.operators.calendar import get_date_range
from martwright.operators.star import Star


def milestones(star: Star) -> DataFrame:
    """Return each user's signup, first, second and last purchase and first return dates, with lags in days.

    Milestones that a user hasn't reached are null. Purchases on the same day count as one.
    """
    user_days = star.dated_facts().groupBy("user_sk", "order_date")
    user_days = user_days.agg(
        F.expr("bool_or(quantity > 0) AS bought"),
        F.expr("bool_or(quantity < 0) AS returned"),
    )
    milestones_df = (
        user_days.selectExpr(
            "*",
            "count_if(bought) OVER (PARTITION BY user_sk ORDER BY order_date) AS purchases",
        )
        .groupBy("user_sk")
        .agg(
            F.expr("min(order_date) FILTER (WHERE purchases = 1) AS first_purchase"),
            F.expr("min(order_date) FILTER (WHERE purchases = 2) AS second_purchase"),
            F.expr("max(order_date) FILTER (WHERE bought) AS last_purchase"),
            F.expr("min(order_date) FILTER (WHERE returned) AS first_return"),
        )
    )
    users_df = (
        star.users.filter("user_sk IS NOT NULL")
        .groupBy("user_sk")
        .agg(F.min(to_utc_date("created_at")).alias("signup"))
    )
    return users_df.join(milestones_df, "user_sk", "left").selectExpr(
        "*",
        "datediff(first_purchase, signup) AS days_to_first",
        "datediff(second_purchase, first_purchase) AS days_to_second",
    )


def product_months(star: Star) -> DataFrame:
    """Return monthly and cumulative units and revenue for each product, starting from its first sale.

    Months without sales are included, so filtering to a single month gives a complete snapshot of the catalogue.
    """
    sales_df = star.totals(
        months_since_epoch("order_date").alias("sold_in"), product=["product_id"]
    )
    monthly_groups = sales_df.filter("product_id IS NOT NULL").groupBy(
        "product_id", "sold_in"
    )
    product_window = "OVER (PARTITION BY product_id ORDER BY sold_in)"
    cumulative_df = monthly_groups.agg(
        total("units").alias("units"), sum_money("revenue").alias("revenue")
    ).selectExpr(
        "*",
        f"sum(units) {product_window} AS units_to_date",
        f"sum(revenue) {product_window} AS revenue_to_date",
        f"lead(sold_in) {product_window} - 1 AS quiet_until",
    )
    last_month = (
        get_date_range(star.facts).select(months_since_epoch("last_day")).scalar()
    )
    months = F.explode(F.sequence("sold_in", F.coalesce("quiet_until", "last_month")))
    return (
        cumulative_df.withColumn("last_month", last_month)
        .withColumn("month", months)
        .select(
            "product_id",
            month_start("month").alias("month_start"),
            *(
                F.expr(f"if(month = sold_in, {measure}, 0) AS {measure}")
                for measure in ("units", "revenue")
            ),
            "units_to_date",
            "revenue_to_date",
        )
    )
