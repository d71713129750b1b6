"""Product recommendations from basket co-occurrence, on top of a popularity baseline.

A product's score for a customer is its popularity plus its affinity to their purchase history. The exact top k
over the whole catalogue is found with the threshold algorithm (Fagin, Lotem and Naor, PODS 2001): only popular
and high-affinity products become candidates, the top candidates are rescored in full, and the affinity threshold
is lowered for a customer only if weaker affinities could still move another product into their top k.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.graphs.baskets import build_baskets
from martwright.operators.joins import join_dimension
from martwright.operators.ranking import with_running_totals
from martwright.scratch import materialize
from martwright.session import get_shuffle_partitions

# Minimum support and smoothing: a single co-occurrence is mostly noise, as is a large share of very few.
MIN_SHARED_CHECKOUTS = 2
PRIOR_COOCCURRENCES = 5

# The candidate affinity threshold starts here and is lowered on each iteration. Neither value affects the result.
INITIAL_AFFINITY_THRESHOLD = 0.02
SEARCH_EXPANSION_FACTOR = 16

# Weight of a customer's preference relative to popularity, once they have bought a few products.
PREFERENCE_WEIGHT = 0.4
PRIOR_PURCHASES = 2

# Candidates are generated in chunks for customers who bought much of the catalogue, such as a walk-in account.
CANDIDATES_PER_CHUNK = 2_000

# Scores are scaled to integers so that their sums don't depend on task order.
_SCORE_SCALE = 10**15
_PREFERENCE_SCORE_SQL = f"bigint({_SCORE_SCALE * PREFERENCE_WEIGHT}D * affinity * count / (purchases + {PRIOR_PURCHASES}))"


def extract_purchases(orders: DataFrame) -> DataFrame:
    """Return the source orders that have a user id, a product id and a positive quantity."""
    return orders.filter(
        "user_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0"
    )


def recommend(
    purchases: DataFrame,
    top_k: int = 10,
    min_shared_checkouts: int = MIN_SHARED_CHECKOUTS,
    initial_threshold: float = INITIAL_AFFINITY_THRESHOLD,
    offers_per_piece: int = CANDIDATES_PER_CHUNK,
) -> DataFrame:
    """Return up to ``top_k`` highest-scoring products per buyer that others have bought and they haven't.

    Two products have an affinity if they share at least ``min_shared_checkouts``; every affinity counts in the score.
    """
    purchased = materialize(
        purchases.groupBy("user_id", "product_id").count(), "owned-products"
    )
    buyers = purchased.groupBy("user_id").agg(
        F.expr("count(*) AS products"), F.expr("sum(count) AS purchases")
    )
    buyers = materialize(buyers, "buyers")
    popularity = materialize(_compute_popularity(purchased), "popularity")
    affinities = _compute_item_affinities(purchases, min_shared_checkouts)
    results = []
    min_affinity = initial_threshold
    shortlist_size = 2 * top_k
    while not results or not buyers.isEmpty():
        history = materialize(
            join_dimension(purchased, buyers, "user_id", "inner"), "history"
        )
        popular = join_dimension(
            _generate_candidate_ranks(buyers, shortlist_size + 1, offers_per_piece),
            popularity,
            "rank",
            "inner",
        )
        is_strong = F.col("affinity") >= min_affinity
        candidates = _generate_candidates(
            history,
            affinities.filter(is_strong),
            popular,
            popularity,
            shortlist_size + 1,
        )
        ranked = materialize(
            _rescore_candidates(
                candidates, history, affinities.filter(~is_strong), shortlist_size
            ),
            "ranked",
        )
        is_final = F.expr(f"bound IS NULL OR -get(best, {top_k - 1}).deficit > bound")
        results.append(
            ranked.filter(is_final).select(
                "user_id", F.posexplode(F.slice("best.product_id", 1, top_k))
            )
        )
        buyers = materialize(
            buyers.join(ranked.filter(~is_final), "user_id", "left_semi"), "buyers"
        )
        min_affinity /= SEARCH_EXPANSION_FACTOR
    return reduce(DataFrame.unionByName, results).selectExpr(
        "user_id", "pos + 1 AS place", "col AS product_id"
    )


def _generate_candidates(
    history: DataFrame,
    strong_affinities: DataFrame,
    popular: DataFrame,
    popularity: DataFrame,
    limit: int,
) -> DataFrame:
    """Return each customer's top ``limit`` unpurchased products, scored by popularity and strong affinities."""
    preferences = join_dimension(history, strong_affinities, "product_id", "inner")
    preferences = preferences.selectExpr(
        "user_id", "companion AS product_id", f"{_PREFERENCE_SCORE_SQL} AS taste"
    )
    candidates = preferences.unionByName(
        popular.selectExpr("user_id", "product_id", "0L AS taste")
    )
    scored = join_dimension(
        _exclude_purchased(candidates, history),
        popularity,
        "product_id",
        "inner",
        skewed_like=popular,
    )
    scored = scored.selectExpr("user_id", "product_id", "popularity + taste AS score")
    rank_sql = "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS place"
    return materialize(
        scored.selectExpr("*", rank_sql).filter(f"place <= {limit}"), "proposals"
    )


def _rescore_candidates(
    candidates: DataFrame,
    history: DataFrame,
    weak_affinities: DataFrame,
    shortlist_size: int,
) -> DataFrame:
    """Return each customer's ranked shortlist as ``best``, and an upper ``bound`` on any other product's full score.

    Weak affinities are looked up per shortlisted product, never enumerated. The bound is null if they can't matter.
    """
    max_affinities = weak_affinities.groupBy("product_id").agg(
        F.expr("max(affinity) AS affinity")
    )
    weak_history = materialize(
        join_dimension(history, max_affinities, "product_id", "inner"),
        "open-ended-history",
    )
    shortlist = candidates.filter(f"place <= {shortlist_size}")
    probes = join_dimension(
        weak_history,
        shortlist.selectExpr("user_id", "product_id AS companion"),
        "user_id",
        "inner",
    )
    matches = join_dimension(
        probes.drop("affinity"), weak_affinities, ["product_id", "companion"], "inner"
    )
    partial_scores = shortlist.drop("place").union(
        matches.selectExpr("user_id", "companion", _PREFERENCE_SCORE_SQL)
    )
    scores = partial_scores.groupBy("user_id", "product_id").agg(
        F.expr("-sum(score) AS deficit")
    )
    ranked = scores.groupBy("user_id").agg(
        F.expr("sort_array(collect_list(struct(deficit, product_id))) AS best")
    )
    slack = weak_history.groupBy("user_id").agg(
        F.expr(f"sum({_PREFERENCE_SCORE_SQL}) AS slack")
    )
    next_best = candidates.filter(f"place > {shortlist_size}").join(slack, "user_id")
    return ranked.join(
        next_best.selectExpr("user_id", "score + slack AS bound"), "user_id", "left"
    )


def _compute_popularity(purchased: DataFrame) -> DataFrame:
    """Compute each product's ``rank`` by distinct buyers, and its share of the total as ``popularity``."""
    buyer_counts = (
        purchased.groupBy("product_id")
        .agg(F.expr("count(*) AS buyers"))
        .selectExpr("*", "1L AS count")
    )
    ranked = with_running_totals(
        buyer_counts, [F.desc("buyers"), "product_id"], ["count", "buyers"]
    )
    popularity_sql = f"bigint(buyers / total_buyers * {_SCORE_SCALE}) AS popularity"
    return ranked.selectExpr("product_id", "running_count AS rank", popularity_sql)


def _compute_item_affinities(
    purchases: DataFrame, min_shared_checkouts: int
) -> DataFrame:
    """Compute the ``affinity`` of each product's ``companion``: its smoothed share of the product's co-occurrences."""
    pairs = build_baskets(purchases).frequent_pairs(min_shared_checkouts)
    both_directions_sql = "stack(2, product_a, product_b, product_b, product_a) AS (product_id, companion)"
    cooccurrences = pairs.selectExpr(both_directions_sql, "together")
    totals = cooccurrences.groupBy("product_id").agg(
        F.expr("sum(together) AS meetings")
    )
    affinities = join_dimension(
        cooccurrences, totals, "product_id", "inner"
    ).selectExpr(
        "product_id",
        "companion",
        f"together / (meetings + {PRIOR_COOCCURRENCES}) AS affinity",
    )
    return materialize(affinities, "companions")


def _generate_candidate_ranks(
    buyers: DataFrame, num_candidates: int, chunk_size: int
) -> DataFrame:
    """Generate enough popularity ranks per buyer to leave ``num_candidates`` after excluding their purchases."""
    rank_limits = buyers.selectExpr("user_id", f"products + {num_candidates} AS last")
    chunks = rank_limits.selectExpr(
        "*", f"explode(sequence(1, last, {chunk_size})) AS start"
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(buyers.sparkSession), "user_id", "start"
    )
    return repartitioned.selectExpr(
        "user_id",
        f"explode(sequence(start, least(start + {chunk_size - 1}, last))) AS rank",
    )


def _exclude_purchased(candidates: DataFrame, purchased: DataFrame) -> DataFrame:
    """Return one row per customer and unpurchased candidate. Purchases share the shuffle as null-``taste`` rows."""
    key = ["user_id", "product_id"]
    grouped = candidates.unionByName(
        purchased.select(*key), allowMissingColumns=True
    ).groupBy(*key)
    aggregated = grouped.agg(
        F.expr("sum(taste) AS taste"), F.expr("bool_or(taste IS NULL) AS is_owned")
    )
    return aggregated.filter("NOT is_owned")
