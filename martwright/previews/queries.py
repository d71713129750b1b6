"""Previews of each load stage's output for an archive's drops, used to inspect a load in advance or to debug one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import scd
from martwright.operators.calendar import build_calendar, get_date_range
from martwright.operators.dimensions import (
    get_latest_users,
    merge_products,
    merge_users,
    build_product_versions,
    cast_users,
)
from martwright.operators.facts import (
    select_facts,
    get_current_product_keys,
    resolve_orders,
    get_user_keys,
)
from martwright.operators.joins import join_dimension
from martwright.schema import (
    DIM_PRODUCTS,
    DIM_USERS,
    FACT_ORDERS,
    ORDERS,
    PRODUCTS,
    USERS,
)
from martwright.sources.archive import Archive


def _read_user_merge_inputs(archive: Archive) -> tuple[DataFrame, DataFrame]:
    return archive.stored(DIM_USERS), get_latest_users(cast_users(archive.drops(USERS)))


def _read_product_merge_inputs(archive: Archive) -> tuple[DataFrame, DataFrame]:
    return archive.stored(DIM_PRODUCTS), build_product_versions(archive.drops(PRODUCTS))


def users_as_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read all users files with the declared schema, adding the folder's date to each row."""
    return (
        Archive(spark, folder)
        .land([USERS])
        .delivery(USERS)
        .read()
        .drop("unparsed_line")
    )


def read_products_with_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Read all products files using Spark's schema inference."""
    return Archive(spark, folder).land([PRODUCTS]).delivery(PRODUCTS).read_inferred()


def users_as_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incoming users that have an id, cast to the dimension's types and with surrogate keys added."""
    return cast_users(Archive(spark, folder).drops(USERS))


def products_as_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per product and drop, with its content hash and rounded price."""
    versions = build_product_versions(Archive(spark, folder).drops(PRODUCTS))
    return versions.select(
        *(name for name in DIM_PRODUCTS.columns if name != "is_current"), "drop_date"
    )


def retained_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored users that are absent from all drops, which the merge leaves unchanged."""
    return scd.get_unmatched_rows(
        *_read_user_merge_inputs(Archive(spark, folder)), "user_id"
    )


def merged_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user dimension that the SCD type 1 merge would produce."""
    return merge_users(*_read_user_merge_inputs(Archive(spark, folder)))


def added_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product versions that the merge would insert, each with its earliest drop date."""
    new_versions = scd.get_new_versions(
        *_read_product_merge_inputs(Archive(spark, folder)), "product_id", "product_sk"
    )
    return new_versions.select("product_sk", "product_id", "price", "drop_date")


def expired_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored product versions that the merge would expire by clearing ``is_current``."""
    return scd.get_expiring_versions(
        *_read_product_merge_inputs(Archive(spark, folder)), "product_id", "product_sk"
    )


def untouched_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored rows for products that are absent from all drops."""
    return scd.get_unmatched_rows(
        *_read_product_merge_inputs(Archive(spark, folder)), "product_id"
    )


def merged_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension that the SCD type 2 merge would produce."""
    return merge_products(*_read_product_merge_inputs(Archive(spark, folder)))


def orders_with_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incoming orders that match a user in the stored dimension, with that user's surrogate key."""
    archive = Archive(spark, folder)
    matched_orders = join_dimension(
        archive.drops(ORDERS),
        get_user_keys(archive.stored(DIM_USERS)),
        "user_id",
        "inner",
    )
    return matched_orders.selectExpr(
        "id AS order_id", "drop_date", "user_id", "user_sk"
    )


def orders_with_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incoming orders that match a current product version, with that version's surrogate key."""
    archive = Archive(spark, folder)
    matched_orders = join_dimension(
        archive.drops(ORDERS),
        get_current_product_keys(archive.stored(DIM_PRODUCTS)),
        "product_id",
        "inner",
    )
    return matched_orders.selectExpr(
        "id AS order_id", "drop_date", "product_id", "product_sk"
    )


def new_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts that the orders job would append."""
    archive = Archive(spark, folder)
    return select_facts(
        resolve_orders(
            archive.drops(ORDERS),
            archive.stored(DIM_USERS),
            archive.stored(DIM_PRODUCTS),
        )
    )


def fact_day_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest dates in the stored facts."""
    return get_date_range(Archive(spark, folder).stored(FACT_ORDERS))


def calendar_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that the calendar job would write."""
    return build_calendar(Archive(spark, folder).stored(FACT_ORDERS))
