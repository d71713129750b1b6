"""Data quality checks on feed drops: profiling, duplicate ids, cast losses, late-arriving orders and control totals."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import round_to_decimal, total
from martwright.functions.times import iso_date, iso_instant
from martwright.operators.facts import (
    get_current_product_keys,
    get_user_keys,
    with_order_day,
    with_reject_reason,
)
from martwright.operators.joins import join_dimension, join_dimensions
from martwright.operators.sizes import materialize_for_size_estimate
from martwright.operators.timelines import BEGINNING_OF_TIME
from martwright.schema import DISCOUNT_TYPE, ORDERS, PRICE_TYPE, PRODUCTS, USERS, Feed

_TIME_PARSERS = {"created_at": iso_instant, "birth_date": iso_date}
_DECIMAL_TYPES = {"price": PRICE_TYPE, "discount": DISCOUNT_TYPE}


def for_each_feed(
    check: Callable[[Feed, DataFrame], DataFrame], drops: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Run a check on each feed and union the results, with ``feed`` as the first column."""
    results = (
        check(feed, rows).selectExpr(f"'{feed.name}' AS feed", "*")
        for feed, rows in drops.items()
    )
    return reduce(DataFrame.unionByName, results)


def column_profile(feed: Feed, rows: DataFrame) -> DataFrame:
    """Profile each column per drop: row, null and exact distinct counts, plus empty count and max length for strings."""
    # Adding zero normalizes -0.0 to 0.0; otherwise the two would be distinct once cast to string.
    stack_args = ", ".join(
        f"'{name}', {dtype == 'string'}, string({name}{' + 0D' if dtype == 'double' else ''})"
        for name, dtype in feed.columns.items()
    )
    unpivoted = rows.selectExpr(
        "drop_date",
        f"stack({len(feed.columns)}, {stack_args}) AS (column_name, is_text, value)",
    )
    value_counts = unpivoted.groupBy(
        "drop_date", "column_name", "is_text", "value"
    ).count()
    return value_counts.groupBy("drop_date", "column_name").agg(
        total("count").alias("row_count"),
        total("if(value IS NULL, count, 0)").alias("null_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("sum(if(value = '', count, 0)) FILTER (WHERE is_text) AS empty_count"),
        F.expr("max(length(value)) FILTER (WHERE is_text) AS max_length"),
    )


def repeated_ids(feed: Feed, rows: DataFrame) -> DataFrame:
    """Return ids duplicated within a drop, with their distinct row count (``variants``) and the columns that differ.

    Ids are counted first so that full rows are shuffled only for the few duplicates.
    """
    non_key_columns = sorted(name for name in feed.columns if name != "id")
    rows_with_id = rows.filter("id IS NOT NULL")
    duplicate_ids = (
        rows_with_id.groupBy("drop_date", "id")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    duplicate_rows = join_dimension(
        rows_with_id,
        materialize_for_size_estimate(duplicate_ids, "repeated-ids"),
        ["drop_date", "id"],
        "left_semi",
    )
    variants = duplicate_rows.groupBy("drop_date", "id", *non_key_columns).count()
    differing_columns_sql = ", ".join(
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in non_key_columns
    )
    return variants.groupBy("drop_date", "id").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("count(*) AS variants"),
        F.expr(
            f"nullif(concat_ws(',', {differing_columns_sql}), '') AS differing_columns"
        ),
    )


def cast_losses(feed: Feed, rows: DataFrame) -> DataFrame:
    """Count the values ``delivered`` and those ``nulled`` or ``rounded`` by casting, per drop and cast column."""
    audited_columns = [
        name for name in feed.columns if name in _TIME_PARSERS or name in _DECIMAL_TYPES
    ]
    per_drop = rows.groupBy("drop_date").agg(
        F.array(*map(_count_cast_losses, audited_columns)).alias("losses")
    )
    return per_drop.selectExpr("drop_date", "inline(losses)")


def _count_cast_losses(name: str) -> Column:
    if name in _TIME_PARSERS:
        cast_value = _TIME_PARSERS[name](name)
        delivered_count = F.expr(f"count_if({name} != '')")
        rounded_count = F.expr("0L")
    else:
        cast_value = round_to_decimal(name, _DECIMAL_TYPES[name])
        delivered_count = F.count(name)
        rounded_count = F.count_if(cast_value.cast("double") != F.col(name))
    nulled_count = delivered_count - F.count(cast_value)
    return F.struct(
        F.lit(name).alias("column_name"),
        delivered_count.alias("delivered"),
        nulled_count.alias("nulled"),
        rounded_count.alias("rounded"),
    )


def compute_lateness(orders: DataFrame) -> DataFrame:
    """Return the row count, distinct order days, late row count and maximum delay per drop and order month."""
    daily_counts = with_order_day(orders).groupBy("drop_date", "order_day").count()
    return daily_counts.groupBy(
        "drop_date", F.expr("trunc(order_day, 'month') AS order_month")
    ).agg(
        total("count").alias("order_rows"),
        F.expr("count(order_day) AS days_touched"),
        total("if(order_day < drop_date, count, 0)").alias("late_rows"),
        F.expr(
            "max(datediff(drop_date, order_day)) FILTER (WHERE order_day < drop_date) AS max_days_late"
        ),
    )


def validate_orders(
    drops: Mapping[Feed, DataFrame], users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return every source order with the reject ``reason``, if any, that loading its drop would produce.

    No dimension merge is needed: the first drop date of each user and product is sufficient.
    """
    first_seen_lookups = {
        "user_id": _get_first_seen_dates(get_user_keys(users), drops[USERS], "user"),
        "product_id": _get_first_seen_dates(
            get_current_product_keys(products), drops[PRODUCTS], "product"
        ),
    }
    match_exprs = (
        f"if({dimension_name}_since <= drop_date, true, NULL)"
        for dimension_name in ("user", "product")
    )
    return with_reject_reason(
        join_dimensions(drops[ORDERS], first_seen_lookups), *match_exprs
    ).drop("user_since", "product_since")


def _get_first_seen_dates(
    existing_keys: DataFrame, source_rows: DataFrame, dimension_name: str
) -> DataFrame:
    key = f"{dimension_name}_id"
    source_keys = source_rows.filter("id IS NOT NULL").selectExpr(
        f"id AS {key}", "drop_date"
    )
    all_keys = existing_keys.selectExpr(
        key, f"{BEGINNING_OF_TIME} AS drop_date"
    ).unionByName(source_keys)
    return all_keys.groupBy(key).agg(
        F.expr(f"min(drop_date) AS {dimension_name}_since")
    )


def control_totals(feed: Feed, rows: DataFrame) -> DataFrame:
    """Reconcile each drop's row count into null-id, superseded, unmatched and loaded rows.

    Orders must come from ``validate_orders``.
    """
    if feed is ORDERS:
        superseded_sql = "0L"
        unmatched_sql = "count_if(reason != 'null_id')"
    else:
        superseded_sql = "count(id) - count(DISTINCT id)"
        unmatched_sql = "0L"
    counts = rows.groupBy("drop_date").agg(
        F.expr("count(*) AS rows_read"),
        F.expr("count_if(id IS NULL) AS null_ids"),
        F.expr(f"{superseded_sql} AS superseded"),
        F.expr(f"{unmatched_sql} AS unmatched"),
    )
    return counts.selectExpr(
        "*", "rows_read - null_ids - superseded - unmatched AS loaded"
    )
