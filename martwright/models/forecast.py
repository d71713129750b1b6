"""Multiplicative forecast of daily orders per category: level * weekday factor * seasonal factor.

The level is estimated per category. The weekday and seasonal factors are fitted on the full history,
pooled across categories, so only one total per day is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame

from martwright.functions.numbers import total
from martwright.operators.star import Star
from martwright.scratch import materialize

SEASONAL_PERIOD_DAYS = 364
LEVEL_DAYS = 56
BASELINE_DAYS = 28

# Pseudo-count that shrinks a factor towards 1 when there are few orders.
PRIOR_ORDERS = 50


@dataclass(frozen=True)
class SeasonalPattern:
    """Seasonality shared by all categories. Day 0 is the first forecast day, so historical days are negative."""

    weekdays: tuple[float, ...]
    season: float
    exposure: float

    @classmethod
    def learn(
        cls, orders: Mapping[int, int], first_day: int, horizon: int
    ) -> SeasonalPattern:
        """Fit the pattern to daily order counts, treating missing days from ``first_day`` onward as zero."""
        weekday_factors = _estimate_weekday_factors(orders, first_day)
        level_days = range(max(first_day, -LEVEL_DAYS), 0)
        exposure = sum(
            (LEVEL_DAYS + 1 + day) * weekday_factors[day % 7] for day in level_days
        )
        return cls(
            weekday_factors,
            _estimate_seasonal_factor(orders, first_day, horizon),
            exposure or 1.0,
        )


def _estimate_weekday_factors(
    orders: Mapping[int, int], first_day: int
) -> tuple[float, ...]:
    """Estimate weekday factors from trimmed means over all weeks with sales.

    The top and bottom 10% are trimmed to exclude outages and duplicate loads.
    """
    weeks = {day // 7 for day in orders}
    by_weekday = [
        [orders.get(day, 0) for week in weeks if (day := 7 * week + n) >= first_day]
        for n in range(7)
    ]
    if not all(by_weekday):
        return (1.0,) * 7
    means = []
    for counts in map(sorted, by_weekday):
        trim_count = len(counts) // 10
        means.append(
            fmean(counts[trim_count : len(counts) - trim_count])
            + PRIOR_ORDERS / (7 * len(weeks))
        )
    return tuple(mean / fmean(means) for mean in means)


def _estimate_seasonal_factor(
    orders: Mapping[int, int], first_day: int, horizon: int
) -> float:
    """Estimate the ratio of demand after the forecast start date to demand before it, over all prior years.

    The ratio is damped by an exponent of 1/2 for one year of data, 2/3 for two, and so on.
    """
    years = [
        (
            sum(orders.get(day - 1 - n, 0) for n in range(horizon)),
            sum(orders.get(day + n, 0) for n in range(horizon)),
        )
        for day in range(
            -SEASONAL_PERIOD_DAYS, first_day + horizon - 1, -SEASONAL_PERIOD_DAYS
        )
    ]
    before = sum(year[0] for year in years)
    after = sum(year[1] for year in years)
    num_years = sum(map(any, years))
    return ((after + PRIOR_ORDERS) / (before + PRIOR_ORDERS)) ** (
        num_years / (num_years + 1)
    )


def category_forecast(
    star: Star, horizon: int = 28, held_out_days: int = 28
) -> DataFrame:
    """Forecast ``horizon`` days per category from the sales before the last ``held_out_days``.

    Each day includes ``actual_orders`` and a constant ``baseline_orders`` for evaluating the forecast.
    With no holdout period, the forecast starts the day after the last sale.
    """
    daily = materialize(
        star.sales(["category"]).groupBy("category", "order_date").count(),
        "daily-orders",
    )
    first_day, last_day = daily.selectExpr(
        "unix_date(min(order_date))", "unix_date(max(order_date))"
    ).first()
    forecast_start = (last_day or 0) + 1 - held_out_days
    actuals = daily.selectExpr(
        "category", f"unix_date(order_date) - {forecast_start} AS day", "count"
    )
    history = actuals.filter("day < 0")
    daily_totals = history.groupBy("day").sum("count")
    pattern = SeasonalPattern.learn(
        dict(daily_totals.collect()), (first_day or 0) - forecast_start, horizon
    )
    levels = (
        history.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(
            (
                total(f"count * greatest({LEVEL_DAYS} + 1 + day, 0)") / pattern.exposure
            ).alias("level"),
            (total(f"if(day >= -{BASELINE_DAYS}, count, 0)") / BASELINE_DAYS).alias(
                "baseline_orders"
            ),
        )
    )
    factors = ", ".join(f"{factor * pattern.season!r}D" for factor in pattern.weekdays)
    forecast_days = levels.selectExpr(
        "*", f"explode(sequence(0, {horizon - 1})) AS day"
    )
    return forecast_days.join(actuals, ["category", "day"], "left").selectExpr(
        "category",
        f"date_from_unix_date(day + {forecast_start}) AS date_",
        "coalesce(count, 0) AS actual_orders",
        "baseline_orders",
        f"level * array({factors})[day % 7] AS forecast_orders",
    )
