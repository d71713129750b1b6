"""Scheduled loads for a star schema stored in catalog tables, which SQL clients can query by name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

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
from martwright.plans.control import DEFAULT_LOAD_NAME, read_watermark, upsert_watermark
from martwright.plans.loads import as_parquet, read_orders_for_lookup
from martwright.plans.receipts import is_in_drops
from martwright.schema import (
    CALENDAR,
    DIM_PRODUCTS,
    DIM_USERS,
    FACT_ORDERS,
    LOAD_WATERMARKS,
    ORDERS,
    PRODUCTS,
    QUARANTINED_PRODUCTS,
    QUARANTINED_USERS,
    REJECTED_ORDERS,
    USERS,
    Table,
)
from martwright.scratch import cached
from martwright.session import run_concurrently
from martwright.sinks.database import Database
from martwright.sources.landing import Landing


def catch_up_in_catalog(
    database: Database,
    landing: Landing,
    name: str = DEFAULT_LOAD_NAME,
    after_commit: Callable[[], None] | None = None,
) -> list[date]:
    """Load and commit each drop after the watermark, calling ``after_commit`` after each, and return their dates.

    The watermark is updated last. Rerunning after a failure at any point neither loses nor duplicates rows.
    """
    for table in (DIM_USERS, DIM_PRODUCTS, LOAD_WATERMARKS):
        database.recover(table)
    days = landing.drops(after=read_watermark(database, name))
    for day in days:
        landing.require(day)
        run_concurrently(
            database.spark,
            lambda job: job(database, landing, day),
            (_merge_users, _merge_products),
        )
        _append_orders(database, landing, day, name)
        database.overwrite(CALENDAR, build_calendar(database.read(FACT_ORDERS)))
        database.replace(
            LOAD_WATERMARKS, upsert_watermark(database.read(LOAD_WATERMARKS), day, name)
        )
        if after_commit:
            after_commit()
    return days


def _merge_users(database: Database, landing: Landing, day: date) -> None:
    with cached(landing.delivery(USERS, [day]).read()) as delivered:
        database.replace(
            DIM_USERS,
            merge_users(
                database.read(DIM_USERS), get_latest_users(cast_users(delivered))
            ),
        )
        _append_new_rejects(
            database, QUARANTINED_USERS, filter_missing_ids(delivered), day
        )


def _merge_products(database: Database, landing: Landing, day: date) -> None:
    with cached(landing.delivery(PRODUCTS, [day]).read()) as delivered:
        existing = database.read(DIM_PRODUCTS)
        versions = build_product_versions(delivered, dict(existing.dtypes)["price"])
        database.replace(DIM_PRODUCTS, merge_products(existing, versions))
        _append_new_rejects(
            database, QUARANTINED_PRODUCTS, filter_missing_ids(delivered), day
        )


def _append_orders(database: Database, landing: Landing, day: date, name: str) -> None:
    dimensions = database.read(DIM_USERS), database.read(DIM_PRODUCTS)
    orders = read_orders_for_lookup(landing.delivery(ORDERS, [day]), name)
    with cached(resolve_orders(orders, *dimensions, keep=as_parquet)) as resolved:
        database.append_once(FACT_ORDERS, select_facts(resolved), f"{name} {day}")
        _append_new_rejects(database, REJECTED_ORDERS, select_rejects(resolved), day)


def _append_new_rejects(
    database: Database, table: Table, rejects: DataFrame, day: date
) -> None:
    existing = database.read(table).filter(is_in_drops([day]))
    database.append(
        table, rejects.select(*table.columns).exceptAll(existing.select(*table.columns))
    )
