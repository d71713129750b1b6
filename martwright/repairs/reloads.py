"""Reload committed drops whose order files were redelivered with different rows."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.facts import (
    select_facts,
    select_rejects,
    resolve_orders_by_drop,
)
from martwright.plans.catch_up import PARKED_ORDERS, build_key_timelines
from martwright.plans.control import DEFAULT_LOAD_NAME
from martwright.plans.loads import load_calendar, read_orders_for_lookup
from martwright.plans.receipts import (
    LoadReceipt,
    fingerprint_drops,
    is_in_drops,
    read_receipts,
)
from martwright.schema import FACT_ORDERS, ORDERS, PRODUCTS, REJECTED_ORDERS, USERS
from martwright.scratch import cached
from martwright.sinks import catalog
from martwright.sinks.changes import replace, replace_partitions
from martwright.sinks.folders import collect_partition_values
from martwright.sinks.warehouse import Warehouse, WarehouseError
from martwright.sources.landing import Landing

log = logging.getLogger(__name__)


def reload_changed_drops(
    warehouse: Warehouse, landing: Landing, load_name: str = DEFAULT_LOAD_NAME
) -> dict[date, bool]:
    """Reload drops whose order fingerprint differs from their load receipt, and return whether each was reloaded.

    Order keys are resolved against the dimensions as of each drop. Facts, rejects, receipts and the calendar are
    updated atomically. Only partitions with superseded facts are rewritten; dimensions and watermarks are unchanged.
    """
    receipts = read_receipts(warehouse, load_name)
    drop_dates = [day for day in landing.drops() if day in receipts]
    fingerprints = fingerprint_drops(
        landing.delivery(ORDERS, drop_dates).read(), drop_dates
    )
    new_receipts = {
        day: receipts[day]._replace(content=fingerprints[day]) for day in drop_dates
    }
    changed = {
        day: receipt
        for day, receipt in new_receipts.items()
        if receipt != receipts[day]
    }
    if changed:
        if warehouse.exists(PARKED_ORDERS):
            raise WarehouseError(
                "drops can't be reloaded where orders are parked; merge them as corrections"
            )
        commit_metadata = {
            key: value
            for day, receipt in changed.items()
            for key, value in receipt.noted(load_name, day).items()
        }
        with cached(
            _resolve_as_of_receipts(warehouse, landing, load_name, changed)
        ) as resolved, warehouse.transaction(commit_metadata):
            _replace_drops(warehouse, resolved, load_name, list(changed))
            load_calendar(warehouse)
        catalog.refresh_views(warehouse)
    for day in drop_dates:
        log.info("drop %s: %s", day, "reloaded" if day in changed else "skipped")
    return {day: day in changed for day in drop_dates}


def _resolve_as_of_receipts(
    warehouse: Warehouse,
    landing: Landing,
    load_name: str,
    receipts: Mapping[date, LoadReceipt],
) -> DataFrame:
    """Resolve each drop's order keys against the warehouse version in its receipt plus the drops merged on top of it."""
    batches, resolved_batches = defaultdict(list), []
    for day, receipt in receipts.items():
        batches[receipt.version, receipt.merged_from].append(day)
    for (version, merged_from), drop_dates in batches.items():
        merged_dates = [
            day
            for day in landing.drops()
            if merged_from and merged_from <= day <= max(drop_dates)
        ]
        users, products = (
            landing.delivery(feed, merged_dates).read() for feed in (USERS, PRODUCTS)
        )
        timelines = build_key_timelines(warehouse.at(version), users, products)
        resolved_batches.append(
            resolve_orders_by_drop(
                read_orders_for_lookup(
                    landing.delivery(ORDERS, drop_dates), load_name, *timelines
                ),
                *timelines,
            )
        )
    return reduce(DataFrame.unionByName, resolved_batches)


def _replace_drops(
    warehouse: Warehouse, resolved: DataFrame, load_name: str, drop_dates: list[date]
) -> None:
    is_superseded = F.col("source").eqNullSafe(load_name) & is_in_drops(drop_dates)
    partitions = collect_partition_values(
        FACT_ORDERS, warehouse.read(FACT_ORDERS.with_origin).filter(is_superseded)
    )
    facts = warehouse.read(FACT_ORDERS.with_origin, partitions).filter(~is_superseded)
    rejects = warehouse.read(REJECTED_ORDERS.with_origin).filter(~is_superseded)
    warehouse.publish(
        replace_partitions(
            FACT_ORDERS,
            facts.unionByName(select_facts(resolved, *FACT_ORDERS.origin)),
            partitions,
        ),
        replace(
            REJECTED_ORDERS,
            rejects.unionByName(select_rejects(resolved).select(*rejects.columns)),
        ),
    )
