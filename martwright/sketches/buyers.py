"""Approximate distinct buyer counts over any date range, using daily HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import from_date_key
from martwright.operators.calendar import expand_trailing_window, explode_date_range
from martwright.schema import FACT_ORDERS, Table
from martwright.sinks.changes import replace
from martwright.sinks.warehouse import Warehouse

BUYER_SKETCHES = Table("buyer_sketches", {"date_": "date", "sketch": "binary"})

# 2^14 registers: at most 16 KB per day, with a standard error of 0.8%.
REGISTER_BITS = 14

_SKETCH_VERSION_KEY = f"{BUYER_SKETCHES.name}:version"


def update_buyer_sketches(warehouse: Warehouse) -> None:
    """Merge the fact rows written since the last update into the daily sketches.

    Rows rewritten by a repair or compaction are not double-counted, but deleted rows remain in the sketches.
    """
    new_facts_df = warehouse.read_since(
        FACT_ORDERS, warehouse.note(_SKETCH_VERSION_KEY) or 0
    )
    new_sketches_df = new_facts_df.groupBy("date_sk").agg(
        F.expr(f"hll_sketch_agg(xxhash64(user_sk), {REGISTER_BITS}) AS sketch")
    )
    daily_sketches_df = new_sketches_df.select(
        from_date_key("date_sk").alias("date_"), "sketch"
    ).filter("date_ IS NOT NULL")
    sketches_by_date = daily_sketches_df.unionByName(
        warehouse.read(BUYER_SKETCHES)
    ).groupBy("date_")
    with warehouse.transaction({_SKETCH_VERSION_KEY: warehouse.version}):
        warehouse.publish(
            replace(
                BUYER_SKETCHES,
                sketches_by_date.agg(F.expr("hll_union_agg(sketch) AS sketch")),
            )
        )


def estimate_trailing_buyers(
    sketches_df: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct buyers for each calendar date over trailing windows of ``spans`` days ending on that date."""
    calendar_df = explode_date_range(
        sketches_df.selectExpr("min(date_) AS first_day", "max(date_) AS last_day")
    )
    estimate_exprs = (
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {span})) AS buyers_{span}d"
        )
        for span in spans
    )
    trailing_df = (
        expand_trailing_window(sketches_df, max(spans))
        .groupBy("date_")
        .agg(*estimate_exprs)
    )
    return calendar_df.join(trailing_df, "date_", "left").fillna(0)
