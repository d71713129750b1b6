"""Detect broken exports by comparing each drop's volume and completeness with the previous drop.

This matters most for users: a column that arrives blank would overwrite every stored value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.quality.drops import for_each_feed
from martwright.schema import Feed

MIN_RETAINED_PERCENT = 70


def health_of(drops: Mapping[Feed, DataFrame]) -> DataFrame:
    """Run ``drop_health`` on each ``feed``, covering every drop date that appears in any feed."""
    drop_dates = reduce(
        DataFrame.unionByName, (rows.select("drop_date") for rows in drops.values())
    )
    return for_each_feed(
        partial(drop_health, days=[day for (day,) in drop_dates.distinct().collect()]),
        drops,
    )


def drop_health(
    feed: Feed,
    rows: DataFrame,
    days: Sequence[date],
    least_percent: int = MIN_RETAINED_PERCENT,
) -> DataFrame:
    """Return the ``value``, ``previous_value`` and ``passed`` flag of each ``measure`` for the drops on ``days``.

    The 'rows' measure is the row count, and each column's measure is its fill rate. All are 0 when a drop has no
    rows for the feed. A measure passes unless it falls below ``least_percent`` percent of its previous value.
    """
    value_exprs = {
        name: f"nullif({name}, '')" if dtype == "string" else name
        for name, dtype in feed.columns.items()
    }
    fill_rates = {
        name: f"count({value}) / greatest(count(delivered), 1)"
        for name, value in value_exprs.items()
    }
    measures = {"rows": "double(count(delivered))"} | fill_rates
    expected_dates = rows.sparkSession.range(1).select(
        F.explode(F.lit(list(days)).cast("array<date>")).alias("drop_date")
    )
    drops = rows.withColumn("delivered", F.lit(True)).unionByName(
        expected_dates, allowMissingColumns=True
    )
    per_drop = drops.groupBy("drop_date").agg(
        *(F.expr(measure).alias(name) for name, measure in measures.items())
    )
    with_previous = per_drop.unpivot(
        "drop_date", list(measures), "measure", "value"
    ).selectExpr(
        "*",
        "lag(value) OVER (PARTITION BY measure ORDER BY drop_date) AS previous_value",
    )
    return with_previous.selectExpr(
        "*",
        f"coalesce(value * 100 >= previous_value * {least_percent}, true) AS passed",
    )
