"""Approximate order value quantiles and hot key detection per drop."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension
from martwright.operators.star import Star
from martwright.schema import MONEY_TYPE
from martwright.scratch import materialize

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# The sketch stores doubles, which preserve cent precision for amounts below this limit.
_MAX_EXACT_DOUBLE = "1e13"


def revenue_quantiles(star: Star, percents: Sequence[int] = (50, 90, 99)) -> DataFrame:
    """Estimate order revenue percentiles per category and month. Each estimate is an observed revenue value."""
    percentile_cols = [f"p{percent}" for percent in percents]
    sales_df = (
        star.sales(["category"])
        .filter("revenue IS NOT NULL")
        .selectExpr(
            "struct(category, trunc(order_date, 'month') AS month_start) AS cell",
            "revenue",
        )
    )
    probabilities_sql = ", ".join(f"{percent / 100}D" for percent in percents)
    quantiles_df = sales_df.groupBy("cell").agg(
        F.expr("count(*) AS order_count"),
        F.expr(
            f"percentile_approx(double(revenue), array({probabilities_sql}), {QUANTILE_ACCURACY}) AS found"
        ),
    )
    quantiles_df = materialize(quantiles_df, "revenue-quantiles")
    amount_exprs = [f"found[{i}]" for i in range(len(percentile_cols))]
    if not quantiles_df.filter(
        f"exists(found, amount -> abs(amount) >= {_MAX_EXACT_DOUBLE})"
    ).isEmpty():
        exact_exprs = (
            F.expr(f"min(revenue) FILTER (WHERE double(revenue) = {amount}) AS {name}")
            for amount, name in zip(amount_exprs, percentile_cols)
        )
        quantiles_df, amount_exprs = (
            join_dimension(sales_df, quantiles_df, "cell", "inner")
            .groupBy("cell", "order_count")
            .agg(*exact_exprs),
            percentile_cols,
        )
    cast_exprs = (
        f"CAST({amount} AS {MONEY_TYPE}) AS {name}"
        for amount, name in zip(amount_exprs, percentile_cols)
    )
    return quantiles_df.selectExpr("cell.*", "order_count", *cast_exprs)


def find_hot_keys(
    orders_df: DataFrame,
    key_cols: Sequence[str] = ("user_id", "product_id"),
    min_share: float = 0.01,
) -> DataFrame:
    """Per drop and key column, return all values in at least ``min_share`` of the rows, and none below half that.

    Runs in a single pass without shuffling keys: each task emits a fixed-size frequent-items sketch.
    Its error is under 10% of ``min_share``, so a threshold at 75% of ``min_share`` satisfies both guarantees.
    """
    threshold = 0.75 * min_share
    max_items_tracked = math.ceil(30 / min_share)
    key_values_df = orders_df.unpivot(
        "drop_date", list(key_cols), "key_name", "value"
    ).filter("value IS NOT NULL")
    top_k_df = key_values_df.groupBy("drop_date", "key_name").agg(
        F.expr(
            f"approx_top_k(value, {math.ceil(2 / min_share)}, {max_items_tracked}) AS top"
        ),
        F.expr("count(*) AS total_rows"),
    )
    candidates_df = top_k_df.selectExpr(
        "drop_date",
        "key_name",
        "inline(top) AS (key_value, estimated_rows)",
        "total_rows",
    )
    return candidates_df.filter(f"estimated_rows >= total_rows * {threshold}D")
