"""Repeat purchase prediction."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.calendar import get_date_range
from martwright.operators.star import Star
from martwright.scratch import materialize

# The last feature is the expected number of orders since the latest one, at the customer's usual order rate.
FEATURES = (
    "log1p(recency)",
    "log1p(tenure)",
    "log1p(active_days)",
    "log1p(recent_days)",
    "log1p(yearly_days)",
    "log1p(recency * active_days / (tenure + 30))",
)

# Floating-point sums depend on task completion order. Rounding the coefficients keeps reruns reproducible.
COEFFICIENT_DECIMALS = 4


def predict_repeat_purchases(
    star: Star, horizon: int = 90, held_out_days: int = 90
) -> DataFrame:
    """Predict, for every customer at the cut-off, the ``probability`` of an order in the next ``horizon`` days.

    The cut-off is ``held_out_days`` before the last order. A logistic regression is trained on
    customer features as of one horizon earlier, so neither features nor labels leak data past the cut-off.
    """
    last_day = get_date_range(star.facts).select("last_day").scalar()
    daily_orders = star.dated_facts().groupBy("user_sk", "order_date").count()
    snapshots = daily_orders.withColumn(
        "days_ago", F.datediff(last_day, "order_date") - held_out_days
    ).selectExpr(
        "user_sk",
        "count",
        f"stack(2, false, days_ago, true, days_ago - {horizon}) AS (is_training, age)",
    )
    customers = snapshots.groupBy("user_sk", "is_training").agg(
        F.expr("sum(count) FILTER (WHERE age >= 0) AS past_orders"),
        F.expr("min(age) FILTER (WHERE age >= 0) AS recency"),
        F.expr("max(age) AS tenure"),
        F.expr("count_if(age >= 0) AS active_days"),
        F.expr(f"count_if(age >= 0 AND age < {horizon}) AS recent_days"),
        F.expr("count_if(age >= 0 AND age < 365) AS yearly_days"),
        F.expr(f"bool_or(age < 0 AND age >= -{horizon}) AS bought_again"),
    )
    customers = materialize(customers.filter("active_days > 0"), "customer-features")
    probability_sql = _fit_probability_sql(customers.filter("is_training"), horizon)
    return customers.filter("NOT is_training").selectExpr(
        "user_sk", "past_orders", "bought_again", f"{probability_sql} AS probability"
    )


def _fit_probability_sql(training: DataFrame, horizon: int) -> str:
    """Fit the model and return its probability as SQL. Fall back to each customer's order rate if a class is missing."""
    if training.select("bought_again").distinct().count() < 2:
        return f"1 - exp(-{horizon} * active_days / (tenure + recency + {horizon}))"
    features = array_to_vector(F.expr(f"array({', '.join(FEATURES)})"))
    examples = training.select(
        features.alias("features"), F.expr("double(bought_again) AS label")
    )
    # With so few features, Newton's method needs far fewer passes over the data than gradient descent.
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3).fit(
        examples
    )
    terms = zip([model.intercept, *model.coefficients], ["1", *FEATURES])
    margin = " + ".join(
        f"{weight:.{COEFFICIENT_DECIMALS}f}D * {feature}" for weight, feature in terms
    )
    return f"1 / (1 + exp(-({margin})))"
