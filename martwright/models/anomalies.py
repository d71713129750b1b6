"""Anomaly scores for new orders, based on how far they exceed their customer and product baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from martwright.functions.times import parse_utc_date
from martwright.operators.dimensions import get_prices_per_drop
from martwright.operators.facts import with_order_day
from martwright.operators.joins import join_dimensions
from martwright.operators.sizes import spread
from martwright.operators.timelines import build_timelines, value_as_of
from martwright.scratch import cached, materialize

# Signal name -> (baseline grouping key, measure SQL). Higher values are more suspicious; null means unknown.
SIGNALS = {
    "quantity": ("product_id", "log1p(abs(double(quantity)))"),
    "discount": ("product_id", "if(discount != 0, log1p(abs(discount)), NULL)"),
    "new_account": ("product_id", "-log1p(abs(datediff(order_day, signup_day)))"),
    "spend": ("user_id", "log1p(abs(price * quantity))"),
    "pace": ("user_id", "ln(orders_that_day)"),
}

# Prior weight, in orders, that shrinks each baseline towards the global one so short histories aren't overweighted.
PRIOR_ORDERS = 10

# Standard deviation floor on the measures' log scale, so differences of about 10% are never flagged.
MIN_STDDEV = 0.1

REVIEW_THRESHOLD = 5.0


def score_orders(
    past: DataFrame,
    new: DataFrame,
    users: DataFrame,
    products: DataFrame,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Fit baselines on the ``past`` orders and score each ``new`` order. All four inputs are raw rows as delivered.

    Each ``<signal>_excess`` is the order's z-score against its baseline, floored at 0. ``score`` is their
    Euclidean norm, ``main_signal`` names the largest, and ``needs_review`` flags scores of at least
    ``threshold``. Unlike a fixed limit, this allows a quantity of 40 to be normal for one product
    and anomalous for another.
    """
    orders = past.selectExpr("*", "false AS is_new").unionByName(
        new.selectExpr("*", "true AS is_new")
    )
    with cached(
        with_order_day(spread(orders)).drop("created_at", "unparsed_line")
    ) as dated_orders:
        measures = materialize(
            _compute_measures(dated_orders, users, products), "order-measures"
        )
    history = measures.filter("NOT is_new")
    global_stats = history.selectExpr(
        *(
            f"struct(avg({name}_measure) AS mean, var_pop({name}_measure) AS variance) AS {name}"
            for name in SIGNALS
        )
    ).first()
    baselines = {
        key: _compute_baselines(history, key) for key in ("user_id", "product_id")
    }
    zscores = join_dimensions(measures.filter("is_new"), baselines).selectExpr(
        "order_id",
        "drop_date",
        "user_id",
        "product_id",
        "quantity",
        "discount",
        *(
            f"{_excess_zscore_sql(name, global_stats[name])} AS {name}_excess"
            for name in SIGNALS
        ),
    )
    sum_of_squares = " + ".join(f"pow({name}_excess, 2)" for name in SIGNALS)
    signal_structs = ", ".join(
        f"struct({name}_excess AS excess, '{name}' AS signal)" for name in SIGNALS
    )
    return zscores.selectExpr(
        "*", f"round(sqrt({sum_of_squares}), 3) AS score"
    ).selectExpr(
        "*",
        f"if(score > 0, greatest({signal_structs}).signal, NULL) AS main_signal",
        f"score >= {threshold} AS needs_review",
    )


def _compute_measures(
    orders: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    dimensions = {
        "user_id": users.groupBy(F.expr("id AS user_id")).agg(
            F.min(parse_utc_date("created_at")).alias("signup_day")
        ),
        "product_id": build_timelines(
            get_prices_per_drop(products).filter("price > 0"),
            "product_id",
            "price",
            "prices",
        ),
        ("user_id", "order_day"): orders.groupBy("user_id", "order_day").agg(
            F.expr("count(*) AS orders_that_day")
        ),
    }
    finite_or_null = "if({0} < double('Infinity'), {0}, NULL)"
    priced_orders = join_dimensions(orders, dimensions).withColumn(
        "price", value_as_of("prices", "drop_date")
    )
    return priced_orders.selectExpr(
        "id AS order_id",
        "drop_date",
        "user_id",
        "product_id",
        "quantity",
        "discount",
        "is_new",
        *(
            f"{finite_or_null.format(measure)} AS {name}_measure"
            for name, (_, measure) in SIGNALS.items()
        ),
    )


def _compute_baselines(history: DataFrame, key: str) -> DataFrame:
    stats_sql = "struct(count({0}_measure) AS seen, avg({0}_measure) AS mean, var_pop({0}_measure) AS variance)"
    signal_names = (
        name for name, (group_key, _) in SIGNALS.items() if group_key == key
    )
    return history.groupBy(key).agg(
        *(
            F.expr(stats_sql.format(name)).alias(f"{name}_habit")
            for name in signal_names
        )
    )


def _excess_zscore_sql(name: str, global_stats: Row) -> str:
    """Build SQL for a signal's z-score, floored at 0, against its group baseline shrunk towards the global one."""
    if global_stats.mean is None:
        return "0D"
    weight = f"coalesce({name}_habit.seen / ({name}_habit.seen + {PRIOR_ORDERS}), 0)"
    mean, variance = (
        f"({weight} * coalesce({name}_habit.{stat}, 0) + (1 - {weight}) * {global_stats[stat]!r}D)"
        for stat in ("mean", "variance")
    )
    return f"round(greatest(({name}_measure - {mean}) / greatest(sqrt({variance}), {MIN_STDDEV}D), 0D), 3)"
