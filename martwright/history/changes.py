"""Change detection between successive drops.

Each window covers the deduplicated rows of one user or product, so it has at most one row per drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import null_if_empty
from martwright.functions.times import iso_instant
from martwright.operators.dimensions import (
    PRODUCT_ATTRIBUTES,
    USER_ATTRIBUTES,
    deduplicate_products_per_drop,
)
from martwright.operators.winners import max_row_per_key
from martwright.schema import Table

PRODUCT_HISTORY = Table(
    "product_history",
    {
        "product_id": "bigint",
        "version": "int",
        "price": "double",
        "title": "string",
        "category": "string",
        "vendor": "string",
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "int",
    },
)

_USER_WINDOW = "OVER (PARTITION BY user_id ORDER BY drop_date)"
_PRODUCT_WINDOW = "OVER (PARTITION BY product_id ORDER BY drop_date)"


def number_drops(source: DataFrame) -> DataFrame:
    """Assign a sequential ``drop_number`` to each ``drop_date``. Broadcast, as there is at most one row per day."""
    drop_dates = (
        source.select("drop_date")
        .distinct()
        .selectExpr("sort_array(collect_list(drop_date)) AS days")
    )
    return F.broadcast(
        drop_dates.selectExpr("posexplode(days) AS (drop_number, drop_date)")
    )


def detect_user_changes(raw_users: DataFrame) -> DataFrame:
    """Detect added, changed, missing and returned users in each drop, with the ``changed_columns``."""
    drops = number_drops(raw_users)
    users = raw_users.filter("id IS NOT NULL").select(
        F.expr("id AS user_id"),
        "drop_date",
        iso_instant("created_at").alias("created_at"),
        F.struct(*(null_if_empty(name).alias(name) for name in USER_ATTRIBUTES)).alias(
            "now"
        ),
    )
    deduplicated = max_row_per_key(
        users, ["user_id", "drop_date"], ["created_at", "now"]
    ).join(drops, "drop_date")
    user_history = deduplicated.selectExpr(
        "*",
        f"lag(now) {_USER_WINDOW} AS before",
        f"lag(drop_number) {_USER_WINDOW} AS previous_number",
        f"lead(drop_number) {_USER_WINDOW} AS next_number",
    )
    changed_columns_sql = ", ".join(
        f"if(now.{name} <=> before.{name}, NULL, '{name}')" for name in USER_ATTRIBUTES
    )
    change_type_sql = """
        CASE WHEN previous_number IS NULL THEN 'added'
             WHEN previous_number < drop_number - 1 THEN 'returned'
             WHEN now != before THEN 'changed' END"""
    events = user_history.selectExpr(
        "user_id",
        f"""stack(2, drop_number, {change_type_sql}, concat_ws(',', {changed_columns_sql}),
                     drop_number + 1, if(next_number <=> drop_number + 1, NULL, 'missing'), '')
            AS (drop_number, change_type, differing)""",
    )
    return (
        events.filter("change_type IS NOT NULL")
        .join(drops, "drop_number")
        .selectExpr(
            "user_id",
            "drop_date",
            "change_type",
            "if(change_type = 'changed', differing, NULL) AS changed_columns",
        )
    )


def _flag_unchanged_products(raw_products: DataFrame) -> DataFrame:
    products = deduplicate_products_per_drop(raw_products).selectExpr(
        "*", f"struct({', '.join(PRODUCT_ATTRIBUTES)}) AS content"
    )
    return products.selectExpr(
        "*", f"content <=> lag(content) {_PRODUCT_WINDOW} AS is_unchanged"
    )


def detect_product_changes(raw_products: DataFrame) -> DataFrame:
    """Classify each product as new, changed, reverted, unchanged or absent in every drop since it first appeared."""
    drops = number_drops(raw_products)
    drop_count = drops.selectExpr("int(count(*))").scalar()
    classified = (
        _flag_unchanged_products(raw_products)
        .join(drops, "drop_date")
        .withColumn("drop_count", drop_count)
        .selectExpr(
            "product_id",
            "price",
            f"lag(price) {_PRODUCT_WINDOW} AS previous_price",
            "drop_number AS delivered_in",
            f"coalesce(lead(drop_number) {_PRODUCT_WINDOW}, drop_count) AS next_delivery",
            f"""CASE WHEN lag(drop_number) {_PRODUCT_WINDOW} IS NULL THEN 'new'
                     WHEN is_unchanged THEN 'unchanged'
                     WHEN drop_number > min(drop_number) OVER (PARTITION BY product_id, content) THEN 'reverted'
                     ELSE 'changed' END AS change_type""",
        )
    )
    forward_filled = classified.selectExpr(
        "*", "explode(sequence(delivered_in, next_delivery - 1)) AS drop_number"
    )
    is_absent = "drop_number > delivered_in"
    return forward_filled.join(drops, "drop_number").selectExpr(
        "product_id",
        "drop_date",
        f"if({is_absent}, 'absent', change_type) AS change_type",
        f"if({is_absent}, price, previous_price) AS old_price",
        f"if({is_absent}, NULL, price) AS new_price",
    )


def build_product_periods(raw_products: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one row per product version; ``valid_to`` is exclusive."""
    return (
        _flag_unchanged_products(raw_products)
        .filter("NOT is_unchanged")
        .selectExpr(
            "product_id",
            f"row_number() {_PRODUCT_WINDOW} AS version",
            *PRODUCT_ATTRIBUTES,
            "drop_date AS valid_from",
            f"lead(drop_date) {_PRODUCT_WINDOW} AS valid_to",
        )
        .selectExpr("*", "int(valid_to IS NULL) AS is_current")
    )
