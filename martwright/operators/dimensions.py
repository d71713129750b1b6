"""Transform source users and products into dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.keys import hash_id, product_key
from martwright.functions.numbers import round_to_decimal
from martwright.functions.text import null_if_empty
from martwright.functions.times import iso_date, iso_instant
from martwright.operators.scd import merge_scd1, merge_scd2
from martwright.operators.winners import max_row_per_key
from martwright.schema import DIM_USERS, PRICE_TYPE

# Attribute columns, in tie-breaking order for rows with the same id, timestamp and drop.
USER_TEXT = ("name", "email", "address", "city", "state", "zip")
USER_ATTRIBUTES = (*USER_TEXT, "birth_date")
PRODUCT_TEXT = ("title", "category", "vendor")
PRODUCT_ATTRIBUTES = ("price", *PRODUCT_TEXT)


def filter_missing_ids(source: DataFrame) -> DataFrame:
    """Return the source rows that can't be loaded because their id is null."""
    return source.filter("id IS NULL")


def cast_users(source: DataFrame) -> DataFrame:
    """Cast source users with a non-null id to the dimension schema, plus ``drop_date``."""
    return source.filter("id IS NOT NULL").select(
        hash_id("id").alias("user_sk"),
        F.expr("id AS user_id"),
        *(null_if_empty(name).alias(name) for name in USER_TEXT),
        iso_date("birth_date").alias("birth_date"),
        iso_instant("created_at").alias("created_at"),
        "drop_date",
    )


def get_latest_users(users: DataFrame) -> DataFrame:
    """Deduplicate typed users to one row each, preferring the latest drop, then the latest signup time."""
    latest = max_row_per_key(
        users.drop("user_sk"),
        ["user_id"],
        ["drop_date", "created_at", *USER_ATTRIBUTES],
    )
    return latest.withColumn("user_sk", hash_id("user_id")).select(
        *DIM_USERS.columns, "drop_date"
    )


def merge_users(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the output of ``get_latest_users`` into the user dimension (SCD type 1)."""
    return merge_scd1(target, latest, "user_id")


def cast_products(source: DataFrame) -> DataFrame:
    """Cast source products with a non-null id to their column types, leaving the price unrounded."""
    return source.filter("id IS NOT NULL").select(
        F.expr("id AS product_id"),
        "price",
        *(null_if_empty(name).alias(name) for name in PRODUCT_TEXT),
        iso_instant("created_at").alias("created_at"),
        "drop_date",
    )


def deduplicate_products_per_drop(source: DataFrame) -> DataFrame:
    """Return one typed row per product and drop, preferring the latest launch time, then the greatest attributes."""
    return max_row_per_key(
        cast_products(source),
        ["product_id", "drop_date"],
        ["created_at", *PRODUCT_ATTRIBUTES],
    )


def get_prices_per_drop(source: DataFrame) -> DataFrame:
    """Return the same ``price`` as ``deduplicate_products_per_drop``, without reading or shuffling text columns."""
    prices = cast_products(source).select(
        "product_id", "drop_date", "created_at", "price"
    )
    return max_row_per_key(
        prices, ["product_id", "drop_date"], ["created_at", "price"]
    ).drop("created_at")


def build_product_versions(
    source: DataFrame, price_type: str = PRICE_TYPE
) -> DataFrame:
    """Build one version per product and drop, with its surrogate key.

    The key hashes the unrounded price, so a change of a few cents creates a new version
    even if ``price_type`` keeps only whole units.
    """
    columns = {
        "product_sk": product_key(),
        "price": round_to_decimal("price", price_type),
    }
    return deduplicate_products_per_drop(source).withColumns(columns)


def merge_products(target: DataFrame, versions: DataFrame) -> DataFrame:
    """Merge the output of ``build_product_versions`` into the product dimension in date order (SCD type 2)."""
    return merge_scd2(target, versions, "product_id", "product_sk")
