"""Tests that the models beat simple baselines on held-out data, avoid data leakage and are deterministic."""

import random
from collections import Counter, defaultdict
from itertools import islice, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.models import queries
from martwright.models.anomalies import score_orders
from martwright.models.forecast import category_forecast
from martwright.models.recommendations import recommend
from martwright.models.repeat_purchase import predict_repeat_purchases
from martwright.models.segments import segment_buyers
from martwright.operators.facts import split_latest_drop
from martwright.operators.star import Star
from martwright.schema import DIM_PRODUCTS, FACT_ORDERS, ORDERS, PRODUCTS, USERS
from martwright.sources.archive import Archive
from tests.comparing import collect_multiset, collect_sorted_column, fetch_rows
from tests.shop import FEB, JAN, make_fact, make_order

MODELS = [
    queries.forecast_category_demand,
    queries.predict_repeat_purchase,
    queries.customer_segments,
    queries.recommend_products,
    queries.score_unusual_orders,
]
PURCHASES = """
    SELECT DISTINCT user_id, product_id, drop_date = (SELECT max(drop_date) FROM order_drops) FROM order_drops
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0"""

parametrize_models = pytest.mark.parametrize(
    "model", MODELS, ids=lambda model: model.__name__
)


def with_extra_recent_orders(archive):
    """Return the archive's star schema with extra orders from other users in the fact table's final days."""
    facts_df = archive.stored(FACT_ORDERS)
    extra_df = facts_df.where("date_sk BETWEEN 20231225 AND 20231231").withColumn(
        "user_sk", F.reverse("user_sk")
    )
    return Star(
        lambda table: (
            facts_df.unionByName(extra_df)
            if table is FACT_ORDERS
            else archive.stored(table)
        )
    )


def split_train_test(archive):
    history, test = defaultdict(set), defaultdict(set)
    for user, product, is_test in fetch_rows(archive, PURCHASES):
        (test if is_test else history)[user].add(product)
    return history, test


def validate_recommendations(recommendations_df, history):
    """Assert each user gets as many unpurchased products as possible, up to 10, ranked from 1. Return them by user."""
    catalogue = set().union(*history.values())
    recs_by_user = defaultdict(list)
    for user, rank, product in sorted(recommendations_df.collect()):
        recs_by_user[user].append(product)
        assert rank == len(recs_by_user[user])
    assert recs_by_user.keys() <= history.keys()
    for user, purchased in history.items():
        new_products = catalogue.intersection(recs_by_user[user]) - purchased
        assert (
            len(recs_by_user[user])
            == len(new_products)
            == min(10, len(catalogue) - len(purchased))
        )
    return recs_by_user


@parametrize_models
def test_empty_input_returns_no_rows(spark, empty_archive, model):
    assert model(spark, empty_archive).collect() == []


@parametrize_models
def test_edge_case_results_are_independent_of_session_config(
    spark, unfriendly_spark, awkward_archive, model
):
    rows = Counter(map(repr, model(spark, awkward_archive).collect()))
    assert rows and rows == Counter(
        map(repr, model(unfriendly_spark, awkward_archive).collect())
    )


@pytest.mark.parametrize(
    "visits",
    [
        [("a", 20230101)],
        [("a", 20230101), ("b", 20230101), ("a", 20230801), ("a", 20231231)],
        [("a", 20230601), ("b", 20230101), ("a", 20230801), ("a", 20231231)],
    ],
    ids=["one order", "twins with different outcomes", "perfectly separable"],
)
def test_models_handle_minimal_history(rows_of, visits):
    tables = {
        FACT_ORDERS: rows_of(
            FACT_ORDERS,
            *(make_fact(1, date_key, user_sk=user) for user, date_key in visits),
        ),
        DIM_PRODUCTS: rows_of(DIM_PRODUCTS, {"product_sk": "p", "category": "Lamps"}),
    }
    star = Star(tables.get)
    assert all(
        0 <= probability <= 1
        for probability in collect_sorted_column(
            predict_repeat_purchases(star), "probability"
        )
    )
    assert all(
        0 <= orders < 2
        for orders in collect_sorted_column(category_forecast(star), "forecast_orders")
    )
    assert len(set(collect_sorted_column(segment_buyers(star), "segment"))) == len(
        dict(visits)
    )


def test_forecast_beats_flat_baseline_without_leakage(spark, large_archive):
    forecast_df = queries.forecast_category_demand(spark, large_archive)
    forecast_pdf = forecast_df.toPandas()
    assert (forecast_pdf.groupby("category").size() == 28).all() and (
        forecast_pdf.forecast_orders >= 0
    ).all()
    errors = (
        forecast_pdf[["forecast_orders", "baseline_orders"]]
        .sub(forecast_pdf.actual_orders, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_orders <= 0.9 * errors.baseline_orders
    perturbed_df = category_forecast(
        with_extra_recent_orders(Archive(spark, large_archive))
    )
    assert collect_multiset(perturbed_df.drop("actual_orders")) == collect_multiset(
        forecast_df.drop("actual_orders")
    )


def test_forecast_uses_oldest_sales(spark, small_archive):
    archive = Archive(spark, small_archive)
    facts_df = archive.stored(FACT_ORDERS).where(
        "date_sk > 20220601 OR date_sk % 7 != 0"
    )
    downsampled_star = Star(
        lambda table: facts_df if table is FACT_ORDERS else archive.stored(table)
    )
    assert collect_multiset(category_forecast(downsampled_star)) != collect_multiset(
        category_forecast(archive.star())
    )


def test_repeat_purchase_meets_auc_and_calibration_targets_without_leakage(
    spark, large_archive
):
    predictions_df = queries.predict_repeat_purchase(spark, large_archive)
    users_pdf = predictions_df.toPandas()
    num_positives = users_pdf.bought_again.sum()
    num_negatives = (~users_pdf.bought_again).sum()
    auc = (
        users_pdf.probability.rank()[users_pdf.bought_again].mean()
        - (num_positives + 1) / 2
    ) / num_negatives
    assert auc >= 0.8
    assert abs(users_pdf.probability.mean() - users_pdf.bought_again.mean()) <= 0.1
    assert collect_multiset(
        predict_repeat_purchases(
            with_extra_recent_orders(Archive(spark, large_archive))
        )
    ) == collect_multiset(predictions_df)


def test_segments_are_compact_and_non_empty(spark, large_archive):
    users_pdf = queries.customer_segments(spark, large_archive).toPandas()
    features = np.log1p(
        users_pdf[["recency_days", "active_days", "units"]].to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[users_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(users_pdf)), users_pdf.segment].sum()
        <= 0.3 * (features**2).sum()
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_archive):
    history, test = split_train_test(large_archive)
    recs_by_user = validate_recommendations(
        queries.recommend_products(spark, large_archive), history
    )
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for user, purchased in history.items():
        hits += not test[user].isdisjoint(recs_by_user[user])
        baseline_hits += not test[user].isdisjoint(
            islice(
                (product for product in best_sellers if product not in purchased), 10
            )
        )
    assert hits > 1.25 * baseline_hits


def test_recommendations_match_brute_force_when_best_seller_has_many_neighbors(rows_of):
    rng = random.Random(3)
    checkouts = [
        (rng.randrange(250), {0, *rng.choices(range(1, 150), k=rng.randint(1, 2))})
        for _ in range(700)
    ]
    timestamps = (
        f"2024-01-01T{minute // 60:02}:{minute % 60:02}:00"
        for minute in range(len(checkouts))
    )
    orders = [
        make_order(None, user, product, ts)
        for (user, basket), ts in zip(checkouts, timestamps)
        for product in basket
    ]
    pair_counts = Counter(
        pair for _, basket in checkouts for pair in permutations(basket, 2)
    )
    cooccurrences = defaultdict(Counter)
    purchases_by_user = defaultdict(Counter)
    for (product, neighbor), count in pair_counts.items():
        cooccurrences[product][neighbor] = count * (count >= 2)
    for row in orders:
        purchases_by_user[row["user_id"]][row["product_id"]] += 1
    buyer_counts = Counter(
        product for purchases in purchases_by_user.values() for product in purchases
    )

    def score(purchases, candidate):
        affinities = (
            (
                cooccurrences[product][candidate]
                / (cooccurrences[product].total() + 5),
                n,
            )
            for product, n in purchases.items()
        )
        affinity_score = sum(
            int(4e14 * affinity * count / (purchases.total() + 2))
            for affinity, count in affinities
        )
        return (
            int(buyer_counts[candidate] / buyer_counts.total() * 10**15)
            + affinity_score
        )

    expected = Counter(
        (user, rank, product)
        for user, purchases in purchases_by_user.items()
        for rank, product in enumerate(
            sorted(
                buyer_counts.keys() - purchases,
                key=lambda candidate: (-score(purchases, candidate), candidate),
            )[:10],
            1,
        )
    )
    assert (
        len(+cooccurrences[0]) > 100
        and collect_multiset(recommend(rows_of(ORDERS, *orders))) == expected
    )


def test_recommends_remaining_products_when_user_bought_most_of_catalogue(rows_of):
    history = {1: set(range(37)), 2: set(range(40)), 3: {0, 1}, 4: set(range(25))}
    purchases_df = rows_of(
        ORDERS,
        *(
            make_order(None, user, product)
            for user, purchased in history.items()
            for product in purchased
        ),
    )
    assert validate_recommendations(
        recommend(purchases_df, offers_per_piece=7), history
    )[1] == [37, 38, 39]


def test_injected_entry_errors_are_flagged_with_few_false_positives(
    spark, large_archive
):
    archive = Archive(spark, large_archive)
    history_df, latest_df = split_latest_drop(archive.drops(ORDERS))
    # Inject a synthetic data entry error: two extra zeros in the quantity of every hundredth order.
    corrupted_df = latest_df.withColumn(
        "quantity", F.expr("if(id % 100 = 0, quantity * 100, quantity)")
    )
    scored_pdf = score_orders(
        history_df, corrupted_df, archive.drops(USERS), archive.drops(PRODUCTS)
    ).toPandas()
    is_injected = (scored_pdf.order_id % 100 == 0) & (scored_pdf.quantity.abs() > 0)
    assert len(scored_pdf) == latest_df.count() and np.isfinite(scored_pdf.score).all()
    assert scored_pdf.needs_review[is_injected].mean() >= 0.9
    assert scored_pdf.needs_review[~is_injected].mean() <= 0.02


def test_quantity_is_scored_against_per_product_baseline(rows_of):
    baseline = [(1, 40)] * 200 + [(2, 1)] * 2000
    history = [
        make_order(user, user, product, quantity=units, drop_date=JAN)
        for user, (product, units) in enumerate(baseline)
    ]
    new_orders = [
        make_order(product, product, product, "2024-02-05", quantity=40, drop_date=FEB)
        for product in (1, 2)
    ]
    scored_df = score_orders(
        rows_of(ORDERS, *history),
        rows_of(ORDERS, *new_orders),
        rows_of(USERS),
        rows_of(PRODUCTS),
    )
    assert collect_multiset(
        scored_df.where("needs_review").select("product_id", "main_signal")
    ) == {(2, "quantity"): 1}
