"""Customer reports: age bands, cohort retention, growth accounting and RFM scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import sum_money, total
from martwright.functions.times import (
    to_date_key,
    months_since_epoch,
    month_start,
    to_utc_date,
)
from martwright.operators.calendar import get_date_range
from martwright.operators.ranking import with_quantile_scores
from martwright.operators.star import Star
from martwright.scratch import materialize

# Ages above this come from placeholder birth dates such as 1900-01-01.
MAX_AGE = 109


def sales_by_age(star: Star) -> DataFrame:
    """Aggregate orders, buyers and revenue by year and ten-year age band, using the buyer's age on the order date."""
    # Floor-dividing the difference of two yyyyMMdd date keys by 10,000 gives the age in completed years.
    age = F.floor((F.col("date_sk") - to_date_key("birth_date")) / 10_000)
    sales = star.sales(user=["birth_date"]).withColumn("age", age)
    age_band_expr = (
        f"if(age >= 0 AND age <= {MAX_AGE}, int(age - age % 10), NULL) AS age_band"
    )
    return sales.groupBy(F.expr("year(order_date) AS year"), F.expr(age_band_expr)).agg(
        F.expr("count(*) AS order_count"),
        F.expr("count(DISTINCT user_sk) AS buyers"),
        sum_money("revenue").alias("revenue"),
    )


def _get_active_months(star: Star) -> DataFrame:
    """Return distinct (buyer, month) pairs, which bounds the rows per buyer regardless of order volume."""
    return (
        star.dated_facts()
        .select("user_sk", months_since_epoch("order_date").alias("month"))
        .distinct()
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute the share of each monthly signup cohort that orders in the signup month and in each later month."""
    signups = star.users.filter("user_sk IS NOT NULL AND created_at IS NOT NULL")
    signups = signups.groupBy("user_sk").agg(
        F.min(to_utc_date("created_at")).alias("signed_up")
    )
    cohorts = signups.select("user_sk", months_since_epoch("signed_up").alias("cohort"))
    cohort_sizes = cohorts.groupBy("cohort").agg(F.expr("count(*) AS cohort_size"))
    buyer_counts = (
        _get_active_months(star)
        .join(cohorts, "user_sk")
        .filter("month >= cohort")
        .groupBy("cohort", "month")
        .agg(F.expr("count(*) AS buyers"))
    )
    return buyer_counts.join(cohort_sizes, "cohort").select(
        month_start("cohort").alias("cohort_month"),
        F.expr("month - cohort AS months_since"),
        "cohort_size",
        "buyers",
        F.expr("buyers / cohort_size AS retention"),
    )


def growth_accounting(star: Star) -> DataFrame:
    """Count new, retained and returned buyers per month, plus the previous month's buyers who lapsed."""
    buyer_window = "OVER (PARTITION BY user_sk ORDER BY month)"
    activity_gaps = _get_active_months(star).selectExpr(
        "month",
        f"month - lag(month) {buyer_window} AS since_last",
        f"lead(month) {buyer_window} - month AS until_next",
    )
    events = activity_gaps.selectExpr(
        """stack(2, month, CASE WHEN since_last IS NULL THEN 'new' WHEN since_last = 1 THEN 'retained'
                                ELSE 'returned' END,
                    month + 1, if(until_next <=> 1, NULL, 'lapsed')) AS (month, kind)"""
    )
    month_range = F.sequence(
        months_since_epoch("first_day"), months_since_epoch("last_day")
    )
    months = get_date_range(star.facts).select(F.explode(month_range).alias("month"))
    statuses = ("new", "retained", "returned", "lapsed")
    return (
        months.join(events.groupBy("month", "kind").count(), "month", "left")
        .groupBy(month_start("month").alias("month_start"))
        .agg(
            total("if(kind != 'lapsed', count, 0)").alias("active_buyers"),
            *(
                total(f"if(kind = '{status}', count, 0)").alias(f"{status}_buyers")
                for status in statuses
            ),
        )
    )


def with_recency(buyers: DataFrame) -> DataFrame:
    """Replace ``last_day`` with ``recency_days``, measured relative to the latest ``last_day`` across all buyers."""
    as_of_date = buyers.selectExpr("max(last_day)").scalar()
    return buyers.withColumn(
        "last_day", F.datediff(as_of_date, "last_day")
    ).withColumnRenamed("last_day", "recency_days")


def rfm_scores(star: Star, levels: int = 5) -> DataFrame:
    """Compute each buyer's recency, frequency and revenue, with quantile scores based on the share of buyers ranked lower."""
    buyers = (
        star.sales()
        .groupBy("user_sk")
        .agg(
            F.expr("max(order_date) AS last_day"),
            F.expr("count(DISTINCT order_date) AS active_days"),
            sum_money("revenue").alias("revenue"),
        )
    )
    measures = {
        "r_score": "-recency_days",
        "f_score": "active_days",
        "m_score": "revenue",
    }
    return with_quantile_scores(
        with_recency(materialize(buyers, "buyers")), measures, levels
    )
