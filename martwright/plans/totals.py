"""A small aggregate table of daily totals for dashboards, refreshed incrementally from the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import sum_money, total
from martwright.operators.star import Star
from martwright.schema import FACT_ORDERS, MONEY_TYPE, Table
from martwright.sinks.changes import replace
from martwright.sinks.folders import build_partition_exclusion_filter
from martwright.sinks.warehouse import Warehouse

CATEGORY_TOTALS = Table(
    "category_totals",
    {
        "date_sk": "int",
        "category": "string",
        "order_count": "bigint",
        "units": "bigint",
        "discounts": MONEY_TYPE,
        "revenue": MONEY_TYPE,
    },
)

_REFRESH_VERSION_KEY = f"{CATEGORY_TOTALS.name}:version"


def compute_category_totals(star: Star) -> DataFrame:
    """Aggregate orders, units, discounts and revenue by date key and category. Includes all facts, even undated ones."""
    return (
        star.sales(["category"], facts=star.facts)
        .groupBy("date_sk", "category")
        .agg(
            F.expr("count(*) AS order_count"),
            total("quantity").alias("units"),
            sum_money("discount").alias("discounts"),
            sum_money("revenue").alias("revenue"),
        )
    )


def refresh_totals(warehouse: Warehouse, full: bool = False) -> None:
    """Recompute totals for the fact partitions that were loaded, repaired or rolled back since the last refresh.

    Other partitions aren't read. Loads never change a product version's attributes, but if a version is edited
    or a missing one is restored, a ``full`` refresh is needed to correct historical totals.
    """
    last_refresh_version = None if full else warehouse.note(_REFRESH_VERSION_KEY)
    partitions = (
        None
        if last_refresh_version is None
        else warehouse.changed_partitions(FACT_ORDERS, last_refresh_version)
    )
    if partitions is not None and not partitions:
        return
    totals = compute_category_totals(
        Star(
            lambda table: warehouse.read(
                table, partitions if table is FACT_ORDERS else None
            )
        )
    )
    if partitions:
        totals = totals.unionByName(
            warehouse.read(CATEGORY_TOTALS).filter(
                build_partition_exclusion_filter(FACT_ORDERS, partitions)
            )
        )
    with warehouse.transaction({_REFRESH_VERSION_KEY: warehouse.version}):
        warehouse.publish(replace(CATEGORY_TOTALS, totals))
