"""The four jobs that load a drop: users, products, orders and calendar. Each is idempotent.

The ``load_`` functions take files, parse them once and add no duplicates on a rerun. The ``publish_`` functions
take rows from any other source, such as a stream, and the caller must ensure exactly-once delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.calendar import build_calendar
from martwright.operators.dimensions import (
    get_latest_users,
    merge_products,
    merge_users,
    build_product_versions,
    cast_users,
    filter_missing_ids,
)
from martwright.operators.facts import select_facts, select_rejects, resolve_orders
from martwright.operators.sizes import fits_broadcast
from martwright.plans.control import DEFAULT_LOAD_NAME
from martwright.plans.receipts import plan_ingestion, is_in_drops
from martwright.schema import (
    CALENDAR,
    DIM_PRODUCTS,
    DIM_USERS,
    FACT_ORDERS,
    QUARANTINED_PRODUCTS,
    QUARANTINED_USERS,
    REJECTED_ORDERS,
    Table,
)
from martwright.scratch import cached, materialize
from martwright.session import TABLE_COMPRESSION, default_settings
from martwright.sinks.changes import TableChange, append, replace
from martwright.sinks.warehouse import Warehouse
from martwright.sources.landing import Delivery


def build_user_changes(
    warehouse: Warehouse, delivered: DataFrame, days: Sequence[date | None] = ()
) -> list[TableChange]:
    """Build changes that merge incoming users and quarantine those without an id; ``days`` may already be loaded."""
    merged = merge_users(
        warehouse.read(DIM_USERS.with_origin), get_latest_users(cast_users(delivered))
    )
    return [
        replace(DIM_USERS, merged),
        _build_quarantine_change(warehouse, QUARANTINED_USERS, delivered, days),
    ]


def build_product_changes(
    warehouse: Warehouse, delivered: DataFrame, days: Sequence[date | None] = ()
) -> list[TableChange]:
    """Build changes that merge incoming products and quarantine those without an id; ``days`` may already be loaded."""
    versions = build_product_versions(
        delivered, warehouse.columns(DIM_PRODUCTS)["price"]
    )
    merged = merge_products(warehouse.read(DIM_PRODUCTS), versions)
    return [
        replace(DIM_PRODUCTS, merged),
        _build_quarantine_change(warehouse, QUARANTINED_PRODUCTS, delivered, days),
    ]


def _build_quarantine_change(
    warehouse: Warehouse,
    table: Table,
    delivered: DataFrame,
    days: Sequence[date | None],
) -> TableChange:
    """Build an append of rows without an id.

    Unlike a merge, an append isn't idempotent, so rows already quarantined for these drops are excluded.
    """
    invalid_rows = filter_missing_ids(delivered).select(*table.columns)
    if days and warehouse.exists(table):
        invalid_rows = invalid_rows.exceptAll(
            warehouse.read(table).filter(is_in_drops(days))
        )
    return append(table, invalid_rows)


def build_order_changes(resolved: DataFrame) -> list[TableChange]:
    """Build changes that append each resolved order as either a fact or a reject, preserving any lineage columns."""
    lineage_cols = (name for name in FACT_ORDERS.origin if name in resolved.columns)
    return [
        append(FACT_ORDERS, select_facts(resolved, *lineage_cols)),
        append(REJECTED_ORDERS, select_rejects(resolved)),
    ]


def read_orders_for_lookup(
    delivery: Delivery, name: str, *dimensions: DataFrame
) -> DataFrame:
    """Read a delivery's orders for lookup in the given dimensions, if any, with ``source`` set to the load name.

    A lookup in a dimension that is too large to broadcast first scans the orders' join keys. CSV must be
    parsed in full, so in that case the orders are staged as Parquet, where the scan reads only two columns.
    """
    orders = delivery.read().withColumn("source", F.lit(name))
    return orders if all(map(fits_broadcast, dimensions)) else as_parquet(orders)


def as_parquet(orders: DataFrame) -> DataFrame:
    """Materialize parsed orders as compressed Parquet in the shared scratch directory."""
    with default_settings(orders.sparkSession, TABLE_COMPRESSION):
        return materialize(orders, "parsed-orders")


def resolve_order_keys(
    warehouse: Warehouse,
    orders: DataFrame,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Look up the orders' surrogate keys in the warehouse's current dimensions. For ``keep``, see ``resolve_orders``."""
    return resolve_orders(
        orders, warehouse.read(DIM_USERS), warehouse.read(DIM_PRODUCTS), keep
    )


def publish_users(warehouse: Warehouse, delivered: DataFrame) -> None:
    """Merge incoming rows into the user dimension, creating it if it is missing."""
    with cached(delivered):
        warehouse.publish(*build_user_changes(warehouse, delivered))


def publish_products(warehouse: Warehouse, delivered: DataFrame) -> None:
    """Merge incoming rows into the product dimension, creating it if it is missing."""
    with cached(delivered):
        warehouse.publish(*build_product_changes(warehouse, delivered))


def publish_orders(warehouse: Warehouse, delivered: DataFrame) -> None:
    """Append incoming rows to the fact table, creating it if it is missing, and store the rejects."""
    with cached(resolve_order_keys(warehouse, delivered)) as resolved:
        warehouse.publish(*build_order_changes(resolved))


def load_users(warehouse: Warehouse, delivery: Delivery) -> None:
    """Upsert users (SCD Type 1): incoming rows overwrite existing ones, and no users are deleted."""
    with warehouse.transaction():
        for files in delivery.in_order():
            with cached(files.read()) as delivered:
                warehouse.publish(*build_user_changes(warehouse, delivered, files.days))


def load_products(warehouse: Warehouse, delivery: Delivery) -> None:
    """Merge products (SCD Type 2): every version is kept, and the most recently delivered one is current."""
    with warehouse.transaction():
        for files in delivery.in_order():
            with cached(files.read()) as delivered:
                warehouse.publish(
                    *build_product_changes(warehouse, delivered, files.days)
                )


def load_orders(
    warehouse: Warehouse, delivery: Delivery, name: str = DEFAULT_LOAD_NAME
) -> list[str]:
    """The orders job: append a fact per order, and return the paths that were skipped as loaded before.

    A drop that was loaded with other rows is refused with ``ChangedDelivery``, and nothing is appended.
    """
    skipped_paths = []
    with warehouse.transaction():
        for files in delivery.in_order():
            orders = read_orders_for_lookup(files, name)
            with cached(
                resolve_order_keys(warehouse, orders, keep=as_parquet), fill=False
            ) as resolved:
                ingestion_plan = plan_ingestion(warehouse, name, files, resolved)
                with warehouse.transaction(ingestion_plan.receipts):
                    warehouse.publish(
                        *build_order_changes(
                            resolved.filter(is_in_drops(ingestion_plan.days))
                        )
                    )
                skipped_paths += ingestion_plan.skipped
    return skipped_paths


def load_calendar(warehouse: Warehouse) -> None:
    """Rebuild the calendar over the date range of the fact table, which may be missing or empty."""
    warehouse.publish(
        replace(CALENDAR, build_calendar(warehouse.read_partition_column(FACT_ORDERS)))
    )
