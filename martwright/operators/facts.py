"""Transform source orders into fact rows, or into rejects with a reason."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.keys import hash_id
from martwright.functions.numbers import round_to_decimal
from martwright.functions.times import to_date_key, parse_utc_date, iso_instant
from martwright.operators.columns import with_column_no_pushdown
from martwright.operators.joins import join_dimensions, prune_dimension
from martwright.operators.short_keys import (
    full_key,
    find_compressible_keys,
    decompress_keys,
    short_key,
    compress_keys,
)
from martwright.operators.sizes import fits_broadcast
from martwright.operators.timelines import (
    BEGINNING_OF_TIME,
    first_effective_date,
    build_timelines,
    value_as_of,
)
from martwright.schema import DISCOUNT_TYPE, FACT_ORDERS
from martwright.scratch import materialize

_REJECT_REASON_SQL = """
    CASE WHEN id IS NULL THEN 'null_id'
         WHEN user_id IS NULL THEN 'null_user'
         WHEN {user} IS NULL THEN 'unknown_user'
         WHEN product_id IS NULL THEN 'null_product'
         WHEN {product} IS NULL THEN 'unknown_product' END AS reason"""


def with_order_day(orders: DataFrame) -> DataFrame:
    """Add the UTC ``order_day`` to source orders; it is null if ``created_at`` can't be parsed."""
    return with_column_no_pushdown(orders, "order_day", parse_utc_date("created_at"))


def with_order_time(orders: DataFrame) -> DataFrame:
    """Add the ``ordered_at`` timestamp to source orders; it is null if ``created_at`` can't be parsed."""
    return with_column_no_pushdown(orders, "ordered_at", iso_instant("created_at"))


def split_latest_drop(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split source orders into those from earlier drops and those from the latest drop."""
    latest_drop_date = F.lit(
        orders.selectExpr("string(max(drop_date))").first()[0]
    ).cast("date")
    return orders.filter(F.col("drop_date") < latest_drop_date), orders.filter(
        F.col("drop_date") == latest_drop_date
    )


def get_user_keys(users: DataFrame) -> DataFrame:
    """Return one surrogate key per user id, so that duplicate dimension rows can't fan out the facts."""
    valid_users = users.filter("user_id IS NOT NULL AND user_sk IS NOT NULL")
    return valid_users.groupBy("user_id").agg(F.expr("min(user_sk) AS user_sk"))


def get_current_product_keys(products: DataFrame) -> DataFrame:
    """Return the surrogate key of each product's current version, or the smallest if several are current."""
    current_products = products.filter(
        "is_current = 1 AND product_id IS NOT NULL AND product_sk IS NOT NULL"
    )
    return current_products.groupBy("product_id").agg(
        F.expr("min(product_sk) AS product_sk")
    )


def with_reject_reason(
    orders: DataFrame, user_col: str = "user_sk", product_col: str = "product_sk"
) -> DataFrame:
    """Add the reject ``reason``, null for valid orders. A null ``user_col`` or ``product_col`` marks a failed lookup."""
    return orders.selectExpr(
        "*", _REJECT_REASON_SQL.format(user=user_col, product=product_col)
    )


def resolve_orders(
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Look up ``user_sk`` and ``product_sk`` for every source order and add the reject ``reason``.

    A lookup that can't simply broadcast its keys scans the orders more than once. If that is expensive,
    pass ``keep`` to materialize them; it is called only when multiple scans are needed.
    """
    is_small_batch = fits_broadcast(orders)
    if keep and is_small_batch and not all(map(fits_broadcast, (users, products))):
        orders = keep(orders)
    lookups = {
        "user_id": get_user_keys(prune_dimension(users, orders, "user_id")),
        "product_id": get_current_product_keys(
            prune_dimension(products, orders, "product_id")
        ),
    }
    # Spark estimates a lookup's size from its dimension's files, including text columns and old versions, and might
    # shuffle every order needlessly. Written uncompressed, it has an accurate size and is broadcast only if it fits.
    large_lookup_keys = [
        key
        for key in lookups
        if not is_small_batch and not fits_broadcast(lookups[key])
    ]
    compressible_keys = find_compressible_keys(
        orders.select(*lookups),
        *(lookups[key] for key in large_lookup_keys),
        joined_on=lookups,
    )
    lookups |= {
        key: materialize(
            compress_keys(lookups[key], compressible_keys),
            "dimension-keys",
            compression="none",
        )
        for key in large_lookup_keys
    }
    if keep and not all(fits_broadcast(lookups[key]) for key in large_lookup_keys):
        orders = keep(orders)
    return with_reject_reason(
        decompress_keys(
            join_dimensions(orders, lookups, by_hash=True), compressible_keys
        )
    )


def build_user_key_timelines(dimension: DataFrame, source: DataFrame) -> DataFrame:
    """Build a timeline of each user's surrogate key by drop, from the existing dimension and the drops' raw rows."""
    first_seen = source.filter("id IS NOT NULL").groupBy(F.expr("id AS user_id"))
    first_seen = first_seen.agg(F.expr("min(drop_date) AS drop_date")).withColumn(
        "user_sk", hash_id("user_id")
    )
    existing_keys = get_user_keys(dimension).selectExpr(
        "*", f"{BEGINNING_OF_TIME} AS drop_date"
    )
    return build_timelines(
        existing_keys.unionByName(first_seen), "user_id", "user_sk", "user_timeline"
    )


def build_product_key_timelines(dimension: DataFrame, versions: DataFrame) -> DataFrame:
    """Build a timeline of each product's current version by drop, starting from the existing dimension."""
    existing_keys = get_current_product_keys(dimension).selectExpr(
        "*", f"{BEGINNING_OF_TIME} AS drop_date"
    )
    entries = existing_keys.unionByName(versions.select(*existing_keys.columns))
    return build_timelines(entries, "product_id", "product_sk", "product_timeline")


def resolve_orders_by_drop(
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    wait_from: date | None = None,
) -> DataFrame:
    """Resolve orders from multiple drops in one pass, looking up the key timelines as of ``loaded_on``.

    ``loaded_on`` defaults to the order's drop date. If ``wait_from``, the first drop being loaded, is given,
    an order is deferred to the first drop on or after it in which both its user and product exist.
    """
    load_date = F.col("drop_date")
    if wait_from:
        load_date = F.greatest(
            load_date,
            F.expr(f"DATE'{wait_from}'"),
            first_effective_date("user_timeline"),
            first_effective_date("product_timeline"),
        )
    dated = _join_timelines(orders, users, products).withColumn("loaded_on", load_date)
    keys = {
        "user_sk": value_as_of("user_timeline", "loaded_on"),
        "product_sk": value_as_of("product_timeline", "loaded_on"),
    }
    return with_reject_reason(
        dated.withColumns(keys).drop("user_timeline", "product_timeline")
    )


def _join_timelines(
    orders: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Join both timelines to the orders, compressing the user keys if the product join needs a shuffle."""
    if fits_broadcast(products):
        return join_dimensions(orders, {"user_id": users, "product_id": products})
    compressed = _convert_user_timeline_keys(users, short_key)
    dimensions = {
        "user_id": F.broadcast(compressed) if fits_broadcast(users) else compressed,
        "product_id": products,
    }
    return _convert_user_timeline_keys(join_dimensions(orders, dimensions), full_key)


def _convert_user_timeline_keys(
    df: DataFrame, convert: Callable[[Column, str], Column]
) -> DataFrame:
    entries = F.transform(
        "user_timeline",
        lambda entry: entry.withField("value", convert(entry["value"], "user_id")),
    )
    return df.withColumn("user_timeline", entries)


def select_facts(resolved: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the accepted orders in the fact table's schema, followed by ``extra_columns``.

    An existing ``order_day`` column is reused; otherwise it is parsed from ``created_at``.
    """
    accepted = resolved.filter("reason IS NULL")
    dated = accepted if "order_day" in accepted.columns else with_order_day(accepted)
    fact_columns = {
        "order_sk": hash_id("id"),
        "date_sk": to_date_key("order_day"),
        "order_id": F.col("id"),
        "discount": round_to_decimal("discount", DISCOUNT_TYPE),
    }
    return dated.withColumns(fact_columns).select(*FACT_ORDERS.columns, *extra_columns)


def select_rejects(resolved: DataFrame) -> DataFrame:
    """Return the rejected orders with their source values and ``reason``."""
    return resolved.filter("reason IS NOT NULL")
