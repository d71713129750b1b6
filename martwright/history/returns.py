"""Match returns to purchases. A return is an order with a negative quantity and no reference to its purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import to_utc_date
from martwright.operators.facts import with_order_time
from martwright.operators.joins import join_dimension
from martwright.operators.sizes import materialize_for_size_estimate
from martwright.operators.winners import max_row_per_key
from martwright.scratch import materialize

_USER_PRODUCT_KEY = ["user_id", "product_id"]


def match_returns_to_purchases(orders: DataFrame) -> DataFrame:
    """Match each return to the latest purchase at or before it for the same user and product, and add ``days_kept``.

    Orders are deduplicated by id, keeping the latest drop; orders with a null id are excluded. Ties between purchases
    resolve to the highest id. Each return appears once, with null purchase columns if unmatched. Windows cover either
    one day's orders or one row per day, so they stay small even for a skewed key such as the walk-in account.
    """
    columns = ["drop_date", "ordered_at", *_USER_PRODUCT_KEY, "quantity"]
    latest = max_row_per_key(
        with_order_time(orders.filter("id IS NOT NULL")).select("id", *columns),
        ["id"],
        columns,
    )
    return_keys = (
        orders.filter("quantity < 0")
        .selectExpr(*_USER_PRODUCT_KEY, "true AS is_returned")
        .distinct()
    )
    candidates = join_dimension(
        latest,
        materialize_for_size_estimate(return_keys, "returned-products"),
        _USER_PRODUCT_KEY,
        skewed_like=orders,
    )
    candidates = candidates.filter(
        "quantity < 0 OR quantity > 0 AND is_returned"
    ).withColumns(
        {
            "day": to_utc_date("ordered_at"),
            "purchase": F.expr("if(quantity > 0, struct(ordered_at, id), NULL)"),
        }
    )
    candidates = materialize(candidates, "returns-and-purchases")
    is_matchable = "user_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL"
    unmatchable = candidates.filter(f"quantity < 0 AND NOT ({is_matchable})")
    returns = _with_last_purchase(candidates.filter(is_matchable)).unionByName(
        unmatchable
    )
    return returns.withColumn(
        "purchase_day", to_utc_date("purchase.ordered_at")
    ).selectExpr(
        "id AS order_id",
        "drop_date",
        *_USER_PRODUCT_KEY,
        "quantity",
        "ordered_at AS returned_at",
        "purchase.id AS purchase_order_id",
        "purchase.ordered_at AS purchased_at",
        "datediff(day, purchase_day) AS days_kept",
    )


def _with_last_purchase(orders: DataFrame) -> DataFrame:
    """Attach the latest same-day ``purchase`` at or before each return, falling back to the latest from earlier days."""
    daily_latest = orders.groupBy(*_USER_PRODUCT_KEY, "day").agg(
        F.expr("max(purchase) AS purchase")
    )
    prior_days_window = "PARTITION BY user_id, product_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_purchases = daily_latest.selectExpr(
        *_USER_PRODUCT_KEY, "day", f"max(purchase) OVER ({prior_days_window}) AS before"
    )
    same_day_expr = "max(purchase) OVER (PARTITION BY user_id, product_id, day ORDER BY ordered_at) AS today"
    returns = (
        orders.selectExpr("*", same_day_expr)
        .filter("quantity < 0")
        .join(prior_purchases, [*_USER_PRODUCT_KEY, "day"])
    )
    return returns.withColumn("purchase", F.coalesce("today", "before")).drop(
        "today", "before"
    )
