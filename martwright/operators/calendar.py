"""The calendar dimension and gap-free date series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import to_date_key, from_date_key

# Hard-coded English names keep the calendar independent of the system locale.
MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

# The calendar's only date when there are no facts. It ensures the table exists and matches no order.
PLACEHOLDER_DAY = "9999-01-01"


def get_date_range(facts: DataFrame) -> DataFrame:
    """Return one row with the ``first_day`` and ``last_day`` of the valid date keys, or nulls if there are none."""
    days = facts.select(from_date_key("date_sk").alias("day"))
    return days.selectExpr("min(day) AS first_day", "max(day) AS last_day")


def explode_date_range(date_range: DataFrame) -> DataFrame:
    """Return one row per ``date_`` in an inclusive range. Four-digit years keep this under 3.3 million rows."""
    return date_range.selectExpr(
        "explode(sequence(unix_date(first_day), unix_date(last_day))) AS number"
    ).selectExpr("date_from_unix_date(number) AS date_")


def build_calendar(facts: DataFrame) -> DataFrame:
    """Build the calendar dimension for a fact table's date range."""
    bounds = (
        f"coalesce({bound}, DATE'{PLACEHOLDER_DAY}') AS {bound}"
        for bound in ("first_day", "last_day")
    )
    days = explode_date_range(get_date_range(facts).selectExpr(*bounds)).withColumn(
        "date_sk", to_date_key("date_")
    )
    return days.selectExpr(
        "date_sk",
        "date_",
        "year(date_) AS year",
        "quarter(date_) AS quarter",
        "month(date_) AS month",
        f"elt(month(date_), {', '.join(map(repr, MONTH_NAMES))}) AS month_name",
        "weekday(date_) + 1 AS day_of_week",
        f"elt(weekday(date_) + 1, {', '.join(map(repr, DAY_NAMES))}) AS day_name_of_week",
        "day(date_) AS day",
    )


def expand_trailing_window(daily: DataFrame, days: int) -> DataFrame:
    """Repeat each row for ``days`` dates starting at its ``date_``, with the offset in days as ``age``.

    Grouping the result by ``date_`` gives trailing totals without an unpartitioned window.
    """
    exploded = daily.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
    return exploded.withColumn("date_", F.expr("date_add(date_, age)"))
