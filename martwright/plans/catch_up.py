"""Load a backlog of drops in batches.

The resulting tables are identical to those from one scheduled run per drop, but each batch rewrites
each dimension once and resolves all orders together, regardless of how many drops it covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.dimensions import build_product_versions
from martwright.operators.facts import (
    select_facts,
    build_product_key_timelines,
    resolve_orders_by_drop,
    build_user_key_timelines,
)
from martwright.plans.control import DEFAULT_LOAD_NAME, commit_watermark, read_watermark
from martwright.plans.loads import (
    build_order_changes,
    build_product_changes,
    build_user_changes,
    load_calendar,
    read_orders_for_lookup,
)
from martwright.plans.receipts import plan_ingestion, is_in_drops
from martwright.schema import (
    DELIVERY_COLUMNS,
    DIM_PRODUCTS,
    DIM_USERS,
    FACT_ORDERS,
    ORDERS,
    PRODUCTS,
    USERS,
    Table,
)
from martwright.scratch import cached
from martwright.sinks import catalog
from martwright.sinks.changes import TableChange, append, replace
from martwright.sinks.warehouse import Warehouse
from martwright.sources.landing import Landing

# Limits the work lost on failure; a longer backlog is split into several batches.
DROPS_PER_BATCH = 12

PARKED_ORDERS = Table("parked_orders", ORDERS.columns | DELIVERY_COLUMNS)
RELEASED_ORDERS = Table(
    "released_orders", FACT_ORDERS.columns | {"drop_date": "date", "loaded_on": "date"}
)


def catch_up(
    warehouse: Warehouse,
    landing: Landing,
    name: str = DEFAULT_LOAD_NAME,
    drops_per_pass: int = DROPS_PER_BATCH,
    park_orders: bool = False,
) -> list[date]:
    """Load all drops after the watermark and return their dates. Tables and watermark are created on first use.

    Each batch publishes its tables, the calendar and the watermark atomically, so the watermark never advances
    past a partially loaded drop. An incomplete drop raises an error after all earlier drops are loaded.

    With ``park_orders``, an order with a late-arriving user or product is held in ``PARKED_ORDERS`` instead of
    being rejected. It is loaded, and logged in ``RELEASED_ORDERS``, with the drop that resolves its keys.
    """
    if drops_per_pass < 1:
        raise ValueError("a pass must load at least one drop")
    backlog = pending = landing.drops(after=read_watermark(warehouse, name))
    while pending:
        landing.require(pending[0])
        days = list(
            takewhile(
                lambda day: not landing.missing_files(day), pending[:drops_per_pass]
            )
        )
        with warehouse.transaction():
            _load_drops(warehouse, landing, name, days, park_orders)
            load_calendar(warehouse)
            commit_watermark(warehouse, days[-1], name)
        catalog.refresh_views(warehouse)
        pending = pending[len(days) :]
    return backlog


def build_key_timelines(
    warehouse: Warehouse, users: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build timelines of the user and product surrogate keys in effect after each drop in the incoming rows."""
    return (
        build_user_key_timelines(warehouse.read(DIM_USERS), users),
        build_product_key_timelines(
            warehouse.read(DIM_PRODUCTS), build_product_versions(products)
        ),
    )


def _load_drops(
    warehouse: Warehouse,
    landing: Landing,
    name: str,
    days: Sequence[date],
    park_orders: bool,
) -> None:
    user_files, product_files, order_files = (
        landing.delivery(feed, days) for feed in (USERS, PRODUCTS, ORDERS)
    )
    with cached(user_files.read()) as users, cached(product_files.read()) as products:
        timelines = build_key_timelines(warehouse, users, products)
        orders = read_orders_for_lookup(order_files, name, *timelines).withColumn(
            "was_parked", F.lit(False)
        )
        if park_orders:
            parked = warehouse.read(PARKED_ORDERS).withColumns(
                {"source": F.lit(name), "was_parked": F.lit(True)}
            )
            orders = orders.unionByName(parked)
        resolved = resolve_orders_by_drop(
            orders, *timelines, wait_from=days[0] if park_orders else None
        )
        with cached(resolved, fill=False):
            ingestion_plan = plan_ingestion(
                warehouse,
                name,
                order_files,
                resolved.filter("NOT was_parked"),
                merged_from=days[0],
            )
            orders_to_load = resolved.filter(
                F.col("was_parked") | is_in_drops(ingestion_plan.days)
            )
            with warehouse.transaction(ingestion_plan.receipts):
                warehouse.publish(
                    *(
                        _build_parking_changes(orders_to_load)
                        if park_orders
                        else build_order_changes(orders_to_load)
                    ),
                    *build_user_changes(warehouse, users, days),
                    *build_product_changes(warehouse, products, days),
                )


def _build_parking_changes(resolved: DataFrame) -> list[TableChange]:
    is_retryable = "coalesce(reason IN ('unknown_user', 'unknown_product'), false) AND product_id IS NOT NULL"
    released = resolved.filter("loaded_on > drop_date")
    return [
        *build_order_changes(resolved.filter(f"NOT ({is_retryable})")),
        replace(PARKED_ORDERS, resolved.filter(is_retryable)),
        append(RELEASED_ORDERS, select_facts(released, "drop_date", "loaded_on")),
    ]
