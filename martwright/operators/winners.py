"""Choosing one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Per key, the row that is greatest in the columns ``by``, nulls lowest.

    The other columns break remaining ties, so the choice doesn't depend on the order of the rows.
    Being an aggregate rather than a window, it reduces a hot key in every task before the shuffle.
    """
    return _select_row_per_key(rows, keys, by, "max")


def min_row_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Per key, the row that is least in the columns ``by``; see ``greatest_per``."""
    return _select_row_per_key(rows, keys, by, "min")


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str], extreme: str
) -> DataFrame:
    columns = rows.columns
    ranked = [*by, *(name for name in columns if name not in keys and name not in by)]
    winners = rows.groupBy(*keys).agg(
        F.expr(f"{extreme}(struct({', '.join(ranked)})) AS winner")
    )
    return winners.selectExpr(
        *(name if name in keys else f"winner.{name}" for name in columns)
    )
