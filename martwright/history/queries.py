"""Entry points for querying user, product and price history from an archive's drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.history import changes, prices
from martwright.history.changelog import get_changelog
from martwright.history.returns import match_returns_to_purchases
from martwright.plans.loads import publish_products
from martwright.schema import DIM_PRODUCTS, ORDERS, PRODUCTS, USERS
from martwright.sources.archive import Archive


def user_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Convert full snapshots into a change feed of added, changed, missing and returned users."""
    return changes.detect_user_changes(Archive(spark, folder).drops(USERS))


def product_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change a versioned merge would apply to each product in each drop."""
    return changes.detect_product_changes(Archive(spark, folder).drops(PRODUCTS))


def product_validity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the history table of product versions and their validity dates."""
    archive = Archive(spark, folder)
    return archive.keep(
        changes.PRODUCT_HISTORY, changes.build_product_periods(archive.drops(PRODUCTS))
    )


def price_orders_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's price as of its order date and as of its load date."""
    archive = Archive(spark, folder)
    return prices.join_order_prices(archive.drops(ORDERS), archive.drops(PRODUCTS))


def price_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the units ordered in the four weeks before and after each price change."""
    archive = Archive(spark, folder)
    return prices.sum_units_around_changes(
        archive.drops(ORDERS), archive.drops(PRODUCTS)
    )


def product_load_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows added and removed by merging all drops into a copy of the published product dimension."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(DIM_PRODUCTS)
    previous_version = warehouse.version
    publish_products(warehouse, archive.drops(PRODUCTS))
    return get_changelog(warehouse, DIM_PRODUCTS, previous_version)


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Match each return to its most likely original purchase."""
    return match_returns_to_purchases(Archive(spark, folder).drops(ORDERS))
