"""Repair job entry points. Each runs on a working copy of an archive and returns the post-repair result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import sum_money, total
from martwright.operators.joins import join_dimension
from martwright.plans.loads import publish_orders, publish_products
from martwright.repairs.compaction import compact_partitions, get_file_layout
from martwright.repairs.dimensions import (
    FLAG_REPAIRS,
    add_placeholders,
    anonymize_departed,
    repair_flags,
    restore_versions,
    widen_prices,
    with_departed_flag,
)
from martwright.repairs.facts import (
    backfill,
    remove_duplicate_facts,
    upsert_corrections,
)
from martwright.schema import (
    DIM_PRODUCTS,
    DIM_USERS,
    FACT_ORDERS,
    LOAD_WATERMARKS,
    ORDERS,
    PRODUCTS,
    USERS,
)
from martwright.sinks.changes import append
from martwright.sources.archive import Archive


def upsert_order_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert resent and corrected orders and return the updated fact table."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(DIM_USERS, DIM_PRODUCTS, FACT_ORDERS)
    upsert_corrections(warehouse, archive.drops(ORDERS))
    return warehouse.read(FACT_ORDERS)


def backfill_missed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill late-arriving orders from already committed drops and return the appended fact rows."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(
        DIM_USERS, DIM_PRODUCTS, FACT_ORDERS, LOAD_WATERMARKS
    )
    base_version = warehouse.version
    backfill(warehouse, archive.drops(ORDERS))
    return warehouse.read_since(FACT_ORDERS, base_version)


def dedupe_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicates caused by a repeated append and return the date-partitioned fact table."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy()
    warehouse.publish(append(FACT_ORDERS, archive.stored(FACT_ORDERS)))
    remove_duplicate_facts(warehouse)
    return warehouse.read(FACT_ORDERS)


def compact_fact_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact table one drop at a time, compact it, and return totals and file counts per partition."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(DIM_USERS, DIM_PRODUCTS)
    warehouse.publish(append(FACT_ORDERS, archive.stored(FACT_ORDERS)))
    for orders in archive.drop_by_drop(ORDERS).values():
        publish_orders(warehouse, orders)
    layout_before = compact_partitions(warehouse, FACT_ORDERS).selectExpr(
        "date_sk AS day_before", "loads", "files AS files_before"
    )
    layout_after = get_file_layout(warehouse, FACT_ORDERS).selectExpr(
        "date_sk AS day_after", "files AS files_after"
    )
    daily = warehouse.read(FACT_ORDERS).groupBy("date_sk")
    daily = daily.agg(
        F.expr("count(*) AS fact_rows"),
        total("quantity").alias("units"),
        sum_money("discount").alias("discounts"),
    )
    comparison = daily.join(layout_before, F.expr("date_sk <=> day_before")).join(
        layout_after, F.expr("date_sk <=> day_after")
    )
    return comparison.drop("day_before", "day_after")


def rollback_dim_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back the last product dimension load and return the restored ('live') and pre-rollback ('undone') snapshots."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(DIM_PRODUCTS)
    previous_version = warehouse.version
    for products in archive.drop_by_drop(PRODUCTS).values():
        previous_version = warehouse.version
        publish_products(warehouse, products)
    last_load_version = warehouse.version
    warehouse.restore(DIM_PRODUCTS, previous_version)
    live = warehouse.reopen().read(DIM_PRODUCTS).selectExpr("'live' AS snapshot", "*")
    return live.unionByName(
        warehouse.at(last_load_version)
        .read(DIM_PRODUCTS)
        .selectExpr("'undone' AS snapshot", "*")
    )


def repair_current_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Enforce one current version per product and return each version's flag before and after the repair."""
    warehouse = Archive(spark, folder).working_copy(DIM_PRODUCTS, FACT_ORDERS)
    repair_flags(warehouse)
    return warehouse.read(FLAG_REPAIRS)


def infer_missing_members(spark: SparkSession, folder: str) -> DataFrame:
    """Create and return inferred members for users and products that orders reference before they are exported."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(DIM_USERS, DIM_PRODUCTS)
    return add_placeholders(
        warehouse, archive.drops(ORDERS), archive.drops(USERS), archive.drops(PRODUCTS)
    )


def anonymize_departed_users(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the personal data of users who are no longer exported and return the user dimension."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(DIM_USERS)
    user_drops = archive.drops(USERS)
    anonymize_departed(warehouse, user_drops)
    return with_departed_flag(warehouse.read(DIM_USERS), user_drops)


def migrate_price_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merged product dimension with prices restored to three decimal places from the source exports."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(DIM_PRODUCTS)
    publish_products(warehouse, archive.drops(PRODUCTS))
    return widen_prices(warehouse, archive.drops(PRODUCTS))


def restore_lost_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Restore product versions referenced by orphaned facts and return the dimension with the drop each was found in."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(DIM_PRODUCTS, FACT_ORDERS)
    restored = restore_versions(warehouse, archive.drops(PRODUCTS)).select(
        "product_sk", "found_in", "orphan_facts"
    )
    return join_dimension(warehouse.read(DIM_PRODUCTS), restored, "product_sk").fillna(
        {"orphan_facts": 0}
    )
