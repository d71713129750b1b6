"""Revenue reports and the denormalized sales mart used by reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import sum_money, total
from martwright.functions.times import months_since_epoch, month_start
from martwright.operators.calendar import (
    DAY_NAMES,
    expand_trailing_window,
    get_date_range,
    explode_date_range,
)
from martwright.operators.sizes import spread
from martwright.operators.star import Star
from martwright.schema import DISCOUNT_TYPE, MONEY_TYPE, PRICE_TYPE, Table
from martwright.scratch import materialize

SALES_MART = Table(
    "sales_mart",
    {
        "order_id": "bigint",
        "order_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "day_of_week": "int",
        "user_id": "bigint",
        "city": "string",
        "state": "string",
        "product_id": "bigint",
        "title": "string",
        "category": "string",
        "vendor": "string",
        "price": PRICE_TYPE,
        "quantity": "int",
        "discount": DISCOUNT_TYPE,
        "revenue": MONEY_TYPE,
    },
    partition_by="year",
    few_partitions=True,
)

_PERIODS = (
    "year(order_date) AS year",
    "quarter(order_date) AS quarter",
    "month(order_date) AS month",
)


def build_sales_mart(star: Star) -> DataFrame:
    """Return one row per fact, enriched with date parts, buyer attributes and the product version that was sold."""
    facts = spread(star.dated_facts(keep_undated=True))
    sales = star.sales(
        ["product_id", "title", "category", "vendor"],
        ["user_id", "city", "state"],
        facts,
    )
    return sales.selectExpr(
        "*", *_PERIODS, "weekday(order_date) + 1 AS day_of_week"
    ).select(*SALES_MART.columns)


def calendar_rollup(star: Star) -> DataFrame:
    """Roll up orders, units, discounts and revenue by month, quarter and year, with a grand total.

    Sales are pre-aggregated by month so that the rollup doesn't duplicate every fact row for each grouping level.
    """
    measures = (
        F.sum(name).alias(name)
        for name in ("order_count", "units", "discounts", "revenue")
    )
    monthly = star.totals(F.trunc("order_date", "month").alias("order_date")).groupBy(
        *map(F.expr, _PERIODS)
    )
    monthly = monthly.agg(*measures)
    rolled_up = monthly.rollup("year", "quarter", "month").agg(
        F.expr(
            "elt(bit_count(grouping_id()) + 1, 'month', 'quarter', 'year', 'total') AS level"
        ),
        *(total(name).alias(name) for name in ("order_count", "units")),
        *(sum_money(name).alias(name) for name in ("discounts", "revenue")),
    )
    return rolled_up.select("level", *monthly.columns)


def daily_trend(star: Star) -> DataFrame:
    """Return a gap-filled daily series of orders and revenue, with rolling seven-day and year-to-date revenue."""
    daily = star.sales().groupBy("date_sk", F.expr("order_date AS date_"))
    daily = materialize(
        daily.agg(F.expr("count(*) AS orders"), F.expr("sum(revenue) AS amount")),
        "daily-sales",
    )
    trailing_windows = explode_date_range(get_date_range(daily)).join(
        expand_trailing_window(daily, 7), "date_", "left"
    )
    series = trailing_windows.groupBy("date_").agg(
        total("if(age = 0, orders, 0)").alias("order_count"),
        sum_money("if(age = 0, amount, 0)").alias("revenue"),
        sum_money("amount").alias("revenue_7d"),
    )
    return series.selectExpr(
        "*",
        "sum(revenue) OVER (PARTITION BY year(date_) ORDER BY date_) AS revenue_ytd",
    )


def monthly_growth(star: Star) -> DataFrame:
    """Compare each category's monthly revenue with the previous calendar month and the same month a year earlier."""
    monthly = star.totals(
        months_since_epoch("order_date").alias("month"), product=["category"]
    ).groupBy("category", "month")
    lag_template = "max(revenue) OVER (PARTITION BY category ORDER BY month RANGE BETWEEN {0} PRECEDING AND {0} PRECEDING)"
    comparison = monthly.agg(sum_money("revenue").alias("revenue")).select(
        "category",
        month_start("month").alias("month_start"),
        "revenue",
        F.expr(f"{lag_template.format(1)} AS previous_month_revenue"),
        F.expr(f"{lag_template.format(12)} AS previous_year_revenue"),
    )
    growth_expr = (
        "double(revenue - previous_year_revenue) / double(previous_year_revenue)"
    )
    return comparison.selectExpr(
        "*", f"if(previous_year_revenue > 0, {growth_expr}, NULL) AS yearly_growth"
    )


def weekday_units(star: Star) -> DataFrame:
    """Return each category's average units, pivoted by weekday. Days without sales count as zero."""
    weekday_counts = (
        explode_date_range(get_date_range(star.facts))
        .groupBy(F.expr("weekday(date_) AS weekday"))
        .count()
    )
    occurrences = weekday_counts.selectExpr(
        "map_from_entries(collect_list(struct(weekday, count)))"
    ).scalar()
    day_names = [name.lower() for name in DAY_NAMES]
    sales = star.totals(F.expr("weekday(order_date) AS weekday"), product=["category"])
    units = sales.groupBy("category").agg(
        *(
            total(f"if(weekday = {weekday}, units, 0)").alias(name)
            for weekday, name in enumerate(day_names)
        )
    )
    return units.withColumn("occurrences", occurrences).selectExpr(
        "category",
        *(
            f"{name} / try_element_at(occurrences, {weekday}) AS {name}"
            for weekday, name in enumerate(day_names)
        ),
    )


def state_category_totals(star: Star) -> DataFrame:
    """Aggregate orders, exact distinct buyer counts and revenue by state and category, with all subtotals.

    Each buyer has one state, so sales are pre-aggregated by buyer and by (buyer, category). This avoids a
    distinct count and reduces high-volume buyers to a few rows, preventing skew in the user dimension join.
    """
    per_buyer = (
        star.sales(["category"], facts=star.facts)
        .groupingSets([("user_sk", "category"), ("user_sk",)], "user_sk", "category")
        .agg(
            F.expr("int(grouping(category)) AS all_categories"),
            F.expr("count(*) AS orders"),
            F.expr("sum(revenue) AS amount"),
        )
    )
    category_keys = ("category", "all_categories")
    level_expr = "elt(1 + all_categories + 2 * grouping(state), 'state_category', 'state', 'category', 'total')"
    return (
        per_buyer.join(star.profiles("state"), "user_sk", "left")
        .groupingSets(
            [("state", *category_keys), category_keys], "state", *category_keys
        )
        .agg(
            F.expr(f"{level_expr} AS level"),
            total("orders").alias("order_count"),
            F.expr("count(user_sk) AS buyers"),
            sum_money("amount").alias("revenue"),
        )
        .select("level", "state", "category", "order_count", "buyers", "revenue")
    )
