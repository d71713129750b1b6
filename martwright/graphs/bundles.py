"""Market basket analysis: product pairs with their lift, and frequent itemsets of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.graphs.baskets import Baskets
from martwright.operators.joins import join_dimension, join_dimensions
from martwright.operators.sizes import materialize_for_size_estimate
from martwright.scratch import materialize


def find_affinity_pairs(baskets: Baskets, min_support: int = 3) -> DataFrame:
    """Return pairs in at least ``min_support`` checkouts, with their ``lift`` (observed / expected co-occurrence)."""
    counts = baskets.items().groupBy("product_id").count()
    lookups = {
        f"product_{s}": counts.selectExpr(
            f"product_id AS product_{s}", f"count AS checkouts_{s}"
        )
        for s in "ab"
    }
    total_checkouts = baskets.checkouts().selectExpr("count(*)").scalar()
    pairs = join_dimensions(baskets.frequent_pairs(min_support), lookups)
    lift = (
        F.expr("double(together)")
        * total_checkouts
        / F.expr("double(checkouts_a) * checkouts_b")
    )
    return pairs.select(
        "product_a",
        "product_b",
        "together",
        "checkouts_a",
        "checkouts_b",
        lift.alias("lift"),
    )


def find_frequent_itemsets(baskets: Baskets, min_support: int = 5) -> DataFrame:
    """Return all itemsets of two or more products in at least ``min_support`` checkouts, flagging maximal ones.

    Itemsets are built level by level. A checkout generates a candidate only if it contains two frequent
    itemsets that differ in their last product. Nothing is collected to the driver, unlike FP-growth, which
    needs all frequent products in one place and each entire checkout in a single task.
    """
    pairs = baskets.frequent_pairs(min_support)
    levels = [
        pairs.selectExpr(
            "array(product_a, product_b) AS products", "together AS checkouts"
        )
    ]
    occurrences = _get_pair_occurrences(baskets, pairs)
    while True:
        suffixes = occurrences.groupBy("checkout", "stem").agg(
            F.expr("sort_array(collect_list(last)) AS tail")
        )
        suffixes = materialize(suffixes.filter("size(tail) > 1"), "set-tails")
        candidates = suffixes.selectExpr(
            "*", "posexplode(tail) AS (place, next)"
        ).selectExpr(
            "checkout",
            "array_append(stem, next.id) AS stem",
            "explode(slice(tail, place + 2, size(tail))) AS last",
        )
        frequent = materialize(
            candidates.groupBy("stem", "last")
            .count()
            .filter(f"count >= {min_support}"),
            "frequent-sets",
        )
        if frequent.isEmpty():
            break
        levels.append(
            frequent.selectExpr(
                "sort_array(array_append(stem, last.id)) AS products",
                "count AS checkouts",
            )
        )
        occurrences = join_dimension(
            candidates, frequent.drop("count"), ["stem", "last"], "left_semi"
        )
    itemsets = reduce(DataFrame.unionByName, levels)
    subsets = itemsets.filter("size(products) > 2").selectExpr(
        "explode(transform(products, id -> array_remove(products, id))) AS products",
        "true AS is_contained",
    )
    return itemsets.join(subsets.distinct(), "products", "left").selectExpr(
        "array_join(CAST(products AS array<string>), ',') AS product_ids",
        "size(products) AS set_size",
        "checkouts",
        "is_contained IS NULL AS is_maximal",
    )


def _get_pair_occurrences(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Return each checkout's frequent pairs as a one-product prefix (``stem``) and a ``last`` product.

    Products are ordered by ascending degree in the frequent-pair graph. With m frequent pairs, at most
    sqrt(2m) then share a prefix, which bounds the size of every suffix list, even for best-sellers.
    """
    degrees = (
        pairs.selectExpr("explode(array(product_a, product_b)) AS id")
        .groupBy("id")
        .count()
    )
    ranks = {
        f"product_{s}": degrees.selectExpr(
            f"id AS product_{s}", f"struct(count, id) AS rank_{s}"
        )
        for s in "ab"
    }
    ordered_pairs = join_dimensions(pairs, ranks).selectExpr(
        "product_a",
        "product_b",
        "array(least(rank_a, rank_b).id) AS stem",
        "greatest(rank_a, rank_b) AS last",
    )
    ordered_pairs = materialize_for_size_estimate(ordered_pairs, "ordered-pairs")
    occurrences = join_dimension(
        baskets.ordinary_pairs(), ordered_pairs, ["product_a", "product_b"], "inner"
    )
    occurrences = occurrences.select("checkout", "stem", "last")
    if baskets.bulk is None:
        return occurrences
    items = baskets.bulk.items
    prefix_matches = join_dimension(
        items,
        ordered_pairs.selectExpr("stem[0] AS product_id", "stem", "last"),
        "product_id",
        "inner",
    )
    pair_matches = prefix_matches.withColumn("product_id", F.col("last.id")).join(
        items, ["checkout", "product_id"], "left_semi"
    )
    return occurrences.unionByName(pair_matches.drop("product_id"))
