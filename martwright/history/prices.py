"""Point-in-time order pricing and price change analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import total
from martwright.operators.dimensions import get_prices_per_drop
from martwright.operators.facts import with_order_day
from martwright.operators.joins import join_dimension
from martwright.operators.sizes import spread
from martwright.operators.timelines import build_timelines, value_as_of


def join_order_prices(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return each order with the product price as of its order date and as of its drop date.

    A mismatch means a late-arriving order was linked to a different product version than the one sold.
    """
    prices = build_timelines(
        get_prices_per_drop(products), "product_id", "price", "prices"
    )
    return with_order_day(join_dimension(spread(orders), prices, "product_id")).select(
        F.expr("id AS order_id"),
        "drop_date",
        "product_id",
        "order_day",
        value_as_of("prices", "order_day").alias("price_at_order"),
        value_as_of("prices", "drop_date").alias("price_at_load"),
    )


def detect_price_changes(products: DataFrame) -> DataFrame:
    """Return each price change with its ``old_price`` and ``new_price``, considering only positive, finite prices."""
    valid_prices = get_prices_per_drop(products).filter(
        "price > 0 AND price < double('Infinity')"
    )
    lagged_prices = valid_prices.selectExpr(
        "product_id",
        "drop_date",
        "lag(price) OVER (PARTITION BY product_id ORDER BY drop_date) AS old_price",
        "price AS new_price",
    )
    return lagged_prices.filter("old_price != new_price")


def sum_units_around_changes(
    orders: DataFrame, products: DataFrame, days: int = 28
) -> DataFrame:
    """Sum the units ordered in the ``days`` days before and after each price change. The change date counts as after.

    Orders are pre-aggregated by product and day. The range join is implemented as an equi-join on
    buckets of ``days`` days, so each change only needs its own bucket and the two adjacent ones.
    """
    daily_units = (
        with_order_day(spread(orders).filter("quantity > 0"))
        .groupBy("product_id", "order_day")
        .agg(F.expr("sum(quantity) AS units"))
        .selectExpr("*", f"floor(unix_date(order_day) / {days}) AS stretch")
    )
    changes = detect_price_changes(products)
    bucket_expr = f"floor(unix_date(drop_date) / {days})"
    bucketed_changes = changes.selectExpr(
        "*", f"explode(sequence({bucket_expr} - 1, {bucket_expr} + 1)) AS stretch"
    )
    joined = bucketed_changes.join(
        daily_units, ["product_id", "stretch"], "left"
    ).selectExpr("*", "datediff(order_day, drop_date) AS distance")
    return joined.groupBy(*changes.columns).agg(
        total(f"if(distance >= -{days} AND distance < 0, units, 0)").alias(
            "units_before"
        ),
        total(f"if(distance >= 0 AND distance < {days}, units, 0)").alias(
            "units_after"
        ),
    )
