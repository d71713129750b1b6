"""Global running totals and quantile scores, computed without a single-partition window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.schema import MONEY_TYPE
from martwright.scratch import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Sequence[str]
) -> DataFrame:
    """Add an inclusive ``running_<amount>`` and a ``total_<amount>`` for each non-null integer or decimal amount.

    The rows are range-partitioned. Each partition computes its own running sum, offset by the total
    of the preceding partitions, so only one value per partition and amount is collected.
    ``order_by`` must have no ties.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id()),
        "slices",
    )
    partition_totals = partitioned.groupBy("slice").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    sums = {row["slice"]: row for row in partition_totals.collect()}
    window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    new_columns = {}
    for name, dtype in partition_totals.drop("slice").dtypes:
        ordered_sums = (
            sums[index][name] if index in sums else 0
            for index in range(max(sums, default=0) + 1)
        )
        offsets = _typed_array_literal(list(accumulate(ordered_sums, initial=0)), dtype)
        new_columns[f"running_{name}"] = F.get(offsets, "slice") + F.sum(name).over(
            window
        )
        new_columns[f"total_{name}"] = F.element_at(offsets, -1)
    return partitioned.withColumns(new_columns).drop("slice")


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, str], levels: int
) -> DataFrame:
    """Add a score from 1 to ``levels`` per named SQL measure, based on the exact fraction of rows with a smaller value.

    Ties get equal scores. Only distinct values are ranked, and only each score's lower threshold
    is applied back to the rows. ``df`` is read twice, so it should be materialized.
    """
    thresholds_by_measure = _compute_score_thresholds(
        df, list(measures.values()), levels
    )
    scores = []
    for (name, measure), thresholds in zip(measures.items(), thresholds_by_measure):
        branches = [
            f"WHEN {measure} >= {thresholds[score]}BD THEN {score}"
            for score in sorted(thresholds, reverse=True)
        ]
        scores.append(
            f"CASE {' '.join(branches)} END AS {name}"
            if branches
            else f"int(NULL) AS {name}"
        )
    return df.selectExpr("*", *scores)


def _compute_score_thresholds(
    df: DataFrame, measures: Sequence[str], levels: int
) -> list[dict[int, Decimal]]:
    """Return the minimum value for each score, per measure. All measures are stacked and ranked in one pass."""
    stack_args = ", ".join(
        f"{index}, CAST({measure} AS {MONEY_TYPE})"
        for index, measure in enumerate(measures)
    )
    histogram = df.selectExpr(
        f"stack({len(measures)}, {stack_args}) AS (measure, value)"
    ).groupBy("measure", "value")
    ranked = with_running_totals(histogram.count(), ["measure", "value"], ["count"])
    row_count = f"(total_count div {len(measures)})"
    smaller_count = f"(running_count - count - measure * {row_count})"
    scored = ranked.groupBy(
        "measure", F.expr(f"1 + {levels} * {smaller_count} div {row_count}")
    ).min("value")
    thresholds = [{} for _ in measures]
    for measure, score, value in scored.collect():
        thresholds[measure][score] = value
    return thresholds


def _typed_array_literal(values: Sequence[int | Decimal], dtype: str) -> Column:
    return F.expr(
        f"array({', '.join(f'CAST({value} AS {dtype})' for value in values)})"
    )
