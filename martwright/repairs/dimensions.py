"""Dimension repairs: current flags, late-arriving members, missing versions, price precision and anonymization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.keys import hash_content, hash_id, product_key
from martwright.functions.numbers import round_to_decimal
from martwright.operators.dimensions import (
    PRODUCT_ATTRIBUTES,
    PRODUCT_TEXT,
    cast_products,
)
from martwright.operators.joins import join_dimension
from martwright.operators.winners import max_row_per_key
from martwright.schema import DIM_PRODUCTS, DIM_USERS, FACT_ORDERS, Table
from martwright.scratch import cached, materialize
from martwright.sinks.changes import append, replace
from martwright.sinks.warehouse import Warehouse
from martwright.sources.literals import create_empty_df

PERSONAL_COLUMNS = ("name", "email", "address", "city", "zip", "birth_date")

# An active account can skip a drop, so it counts as closed only when missing from this many of the latest drops.
RECENT_DROPS = 2

EXACT_PRICE_TYPE = "decimal(13,3)"

UNKEYED_PRODUCTS = Table("unkeyed_products", DIM_PRODUCTS.columns)
FLAG_REPAIRS = Table(
    "flag_repairs",
    {
        "product_id": "bigint",
        "product_sk": "string",
        "was_current": "int",
        "last_sold": "int",
        "is_current": "int",
    },
)


def resolve_current_versions(products: DataFrame, facts: DataFrame) -> DataFrame:
    """Deduplicate versions with non-null keys, add ``was_current`` and ``last_sold``, and mark one current per product.

    A version that was already current is preferred, then the most recently sold, then the smallest surrogate key.
    """
    valid_products = products.filter(
        "product_id IS NOT NULL AND product_sk IS NOT NULL"
    )
    with_previous_flag = valid_products.withColumn(
        "was_current", F.expr("int(is_current = 1)")
    ).drop("is_current")
    versions = max_row_per_key(
        with_previous_flag, ["product_id", "product_sk"], ["was_current"]
    )
    last_sales = facts.groupBy("product_sk").agg(F.expr("max(date_sk) AS last_sold"))
    with_last_sale = join_dimension(
        versions, last_sales, "product_sk", skewed_like=valid_products
    )
    sort_key = "struct(-was_current, last_sold IS NULL, -bigint(last_sold), product_sk)"
    current_keys = with_last_sale.groupBy("product_id").agg(
        F.expr(f"min({sort_key}).product_sk AS chosen")
    )
    with_current_key = join_dimension(
        with_last_sale, current_keys, "product_id", skewed_like=valid_products
    )
    return with_current_key.withColumn(
        "is_current", F.expr("int(product_sk = chosen)")
    ).drop("chosen")


def repair_flags(warehouse: Warehouse) -> None:
    """Give each product exactly one current version, so that lookups neither drop nor duplicate orders.

    Rows with a null id or surrogate key go to ``UNKEYED_PRODUCTS``, and ``FLAG_REPAIRS`` records each decision.
    """
    products = warehouse.read(DIM_PRODUCTS)
    with cached(
        resolve_current_versions(products, warehouse.read(FACT_ORDERS))
    ) as repaired:
        warehouse.publish(
            replace(DIM_PRODUCTS, repaired),
            replace(FLAG_REPAIRS, repaired),
            append(
                UNKEYED_PRODUCTS,
                products.filter("product_id IS NULL OR product_sk IS NULL"),
            ),
        )


def find_missing_members(
    orders: DataFrame, key: str, dimension: DataFrame, source_rows: DataFrame
) -> DataFrame:
    """Return ids in the orders' ``key`` column that are in neither the dimension nor any drop up to the order's own.

    Each id includes ``first_needed``, ``resolved_on`` (its first drop, if any) and its ``waiting_orders`` count.
    """
    order_counts = orders.filter(f"{key} IS NOT NULL").groupBy(key, "drop_date").count()
    first_seen_dates = source_rows.groupBy(F.expr(f"id AS {key}")).agg(
        F.expr("min(drop_date) AS resolved_on")
    )
    unmatched = order_counts.join(
        dimension.select(key).distinct(), key, "left_anti"
    ).join(first_seen_dates, key, "left")
    missing_or_late = unmatched.filter("resolved_on IS NULL OR resolved_on > drop_date")
    return missing_or_late.groupBy(F.expr(f"{key} AS member_id")).agg(
        F.expr("min(drop_date) AS first_needed"),
        F.expr("min(resolved_on) AS resolved_on"),
        F.expr("sum(count) AS waiting_orders"),
    )


def add_placeholders(
    warehouse: Warehouse, orders: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a dimension row with null attributes for every missing member, and return those members.

    A placeholder gets the same surrogate key as a source row without attributes, so the regular merges
    later overwrite it with the real user (SCD Type 1) or supersede it with the real product (SCD Type 2).
    """
    missing_users = find_missing_members(
        orders, "user_id", warehouse.read(DIM_USERS), users
    )
    missing_products = find_missing_members(
        orders, "product_id", warehouse.read(DIM_PRODUCTS), products
    )
    placeholder_product_sk = hash_content(
        "member_id", *(F.lit("") for _ in PRODUCT_ATTRIBUTES)
    )
    members = missing_users.withColumns(
        {"dimension": F.lit("user"), "member_sk": hash_id("member_id")}
    ).unionByName(
        missing_products.withColumns(
            {"dimension": F.lit("product"), "member_sk": placeholder_product_sk}
        )
    )
    members = materialize(members, "missing-members")

    def build_placeholders(table: Table, dimension_name: str) -> DataFrame:
        keys = members.filter(f"dimension = '{dimension_name}'").selectExpr(
            f"member_sk AS {dimension_name}_sk",
            f"member_id AS {dimension_name}_id",
            "1 AS is_current",
        )
        return keys.unionByName(
            create_empty_df(warehouse.spark, table.columns), allowMissingColumns=True
        )

    warehouse.publish(
        append(DIM_USERS, build_placeholders(DIM_USERS, "user")),
        append(DIM_PRODUCTS, build_placeholders(DIM_PRODUCTS, "product")),
    )
    return members.select(
        "dimension",
        "member_id",
        "member_sk",
        "first_needed",
        "resolved_on",
        "waiting_orders",
    )


def _get_all_product_versions(source_products: DataFrame) -> DataFrame:
    """Return all source products that have an id, with surrogate keys and unrounded prices, without deduplicating."""
    return cast_products(source_products).withColumn("product_sk", product_key())


def widen_prices(warehouse: Warehouse, source_products: DataFrame) -> DataFrame:
    """Widen the price column to three decimal places, backfilling exact prices from retained exports by surrogate key.

    All rows and keys are preserved. Return the new dimension with each ``old_price`` and a ``recovered`` flag.
    """
    versions = _get_all_product_versions(source_products).groupBy("product_sk")
    exact_prices = versions.agg(
        F.max(round_to_decimal("price", EXACT_PRICE_TYPE)).alias("exact")
    )
    widened = join_dimension(
        warehouse.read(DIM_PRODUCTS), exact_prices, "product_sk"
    ).withColumns(
        {
            "price": F.coalesce("exact", round_to_decimal("price", EXACT_PRICE_TYPE)),
            "old_price": F.col("price"),
            "recovered": F.isnotnull("exact"),
        }
    )
    widened = materialize(
        widened.select(*DIM_PRODUCTS.columns, "old_price", "recovered"),
        "widened-prices",
    )
    warehouse.publish(
        replace(DIM_PRODUCTS, widened, retyped={"price": EXACT_PRICE_TYPE})
    )
    return widened


def restore_versions(warehouse: Warehouse, source_products: DataFrame) -> DataFrame:
    """Restore the product versions that orphan facts reference, from their earliest export or else as placeholders.

    None is marked current. Return the restored rows with their source drop (``found_in``) and ``orphan_facts`` count.
    """
    facts_by_version = (
        warehouse.read(FACT_ORDERS)
        .filter("product_sk IS NOT NULL")
        .groupBy("product_sk")
    )
    existing_keys = warehouse.read(DIM_PRODUCTS).select("product_sk").distinct()
    missing_versions = facts_by_version.agg(F.expr("count(*) AS orphan_facts")).join(
        existing_keys, "product_sk", "left_anti"
    )
    missing_versions = materialize(missing_versions, "lost-versions")
    source_versions = join_dimension(
        _get_all_product_versions(source_products),
        missing_versions,
        "product_sk",
        "left_semi",
    )
    source_versions = source_versions.withColumn(
        "earliness", -F.unix_date("drop_date")
    ).withColumnRenamed("drop_date", "found_in")
    earliest_records = max_row_per_key(
        source_versions, ["product_sk"], ["earliness", "created_at", *PRODUCT_TEXT]
    )
    column_overrides = {
        "price": round_to_decimal("price", warehouse.columns(DIM_PRODUCTS)["price"]),
        "is_current": F.lit(0),
    }
    restored = missing_versions.join(
        earliest_records, "product_sk", "left"
    ).withColumns(column_overrides)
    restored = materialize(
        restored.select(*DIM_PRODUCTS.columns, "found_in", "orphan_facts"),
        "restored-versions",
    )
    warehouse.publish(append(DIM_PRODUCTS, restored))
    return restored


def with_departed_flag(
    users: DataFrame, source_users: DataFrame, recent_drops: int = RECENT_DROPS
) -> DataFrame:
    """Add a ``departed`` flag for users absent from all of the latest drops. It is false if there are no drops."""
    recent_dates = (
        source_users.select("drop_date")
        .distinct()
        .orderBy(F.desc("drop_date"))
        .take(recent_drops)
    )
    if not recent_dates:
        return users.withColumn("departed", F.lit(False))
    recent_users = source_users.filter(
        f"drop_date >= DATE'{recent_dates[-1].drop_date}'"
    )
    active_ids = recent_users.selectExpr("id AS user_id", "true AS exported").distinct()
    joined = join_dimension(users, active_ids, "user_id")
    return joined.selectExpr(
        *users.columns, "user_id IS NOT NULL AND exported IS NULL AS departed"
    )


def anonymize_departed(
    warehouse: Warehouse, source_users: DataFrame, recent_drops: int = RECENT_DROPS
) -> None:
    """Null out the PII of departed users, keeping their keys to preserve referential integrity.

    Anonymized rows take the latest drop date, so an older export that is streamed in later cannot repopulate them.
    Earlier versions of the dimension retain the PII until their folders are removed.
    """
    flagged_users = with_departed_flag(
        warehouse.read(DIM_USERS.with_origin), source_users, recent_drops
    )
    as_of = F.when(F.col("departed"), source_users.agg(F.max("drop_date")).scalar())
    anonymized = flagged_users.withColumns(
        {name: F.expr(f"if(departed, NULL, {name})") for name in PERSONAL_COLUMNS}
    )
    warehouse.publish(
        replace(
            DIM_USERS,
            anonymized.withColumn("drop_date", F.greatest("drop_date", as_of)),
        )
    )
