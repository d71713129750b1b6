"""As-of lookups: find a key's value on a given date.

A timeline is one row per key with an array of effective-dated values. It has at most one entry per drop,
so its length is bounded by the number of drop dates, regardless of row count. A single join
supports any number of as-of lookups per row, without fanning out or sorting the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGINNING_OF_TIME = "DATE'0001-01-01' - 1"


def build_timelines(
    df: DataFrame, key: str, value_expr: str, output_col: str
) -> DataFrame:
    """Collect rows that are unique by ``key`` and ``drop_date`` into one timeline per key, in ``output_col``.

    Entries that repeat the previous value are redundant and are removed.
    """
    entry_expr = f"struct(drop_date AS since, {value_expr} AS value)"
    entries_by_key = df.groupBy(key).agg(
        F.expr(f"sort_array(collect_list({entry_expr})) AS entries")
    )
    is_change = "(entry, place) -> place = 0 OR NOT entry.value <=> get(entries, place - 1).value"
    return entries_by_key.selectExpr(
        key, f"filter(entries, {is_change}) AS {output_col}"
    )


def value_as_of(timeline_col: str, date_expr: str) -> Column:
    """Return the value of the latest entry on or before ``date_expr``; null if there is none or its value is null."""
    return F.expr(
        f"try_element_at(filter({timeline_col}, entry -> entry.since <= {date_expr}), -1).value"
    )


def first_effective_date(timeline_col: str) -> Column:
    """Return the effective date of a timeline's first entry."""
    return F.expr(f"get({timeline_col}, 0).since")
