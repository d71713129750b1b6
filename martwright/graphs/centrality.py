"""Weighted PageRank over the product co-purchase graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.graphs.baskets import Baskets
from martwright.graphs.bulk import BulkCheckouts
from martwright.operators.joins import join_dimension
from martwright.scratch import cached, materialize
from martwright.session import get_shuffle_partitions

EDGES_PER_SHARD = 100_000
CHECKPOINT_INTERVAL = 5


def compute_product_pagerank(
    baskets: Baskets,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return each connected product's number of ``neighbours`` and PageRank ``score``. Scores sum to 1.

    Edges are partitioned, sorted and cached once, so each iteration needs one shuffle. The edges of
    high-degree products are sharded to limit skew, which adds a second shuffle to replicate the score
    to each shard. Bulk checkouts are not expanded into edges: contributions are summed per checkout,
    and each product receives the total minus its own contribution.
    """
    links, nodes = _build_graph(baskets, edges_per_shard)
    node_count, has_hubs = nodes.selectExpr(
        "greatest(count(*), 1)", "bool_or(shards > 1)"
    ).first()
    join_keys = ["product_id", "shard"] if has_hubs else ["product_id"]
    sharded = join_dimension(
        links, nodes.select("product_id", "shards"), "product_id", "inner"
    )
    sharded = sharded.withColumn(
        "shard", F.expr("pmod(xxhash64(target), shards)")
    ).select(*join_keys, "target", "weight")
    scores = nodes.selectExpr("*", f"1D / {node_count} AS score")
    with cached(
        sharded.repartition(
            get_shuffle_partitions(nodes.sparkSession), *join_keys
        ).sortWithinPartitions(*join_keys)
    ) as edges:
        for iteration in range(1, iterations + 1):
            rates = scores.selectExpr(
                "product_id", "shards", "score / strength AS rate"
            )
            replicated_rates = rates.selectExpr(
                "*", "explode(sequence(0, shards - 1)) AS shard"
            ).hint("merge")
            contributions = edges.join(replicated_rates, join_keys).selectExpr(
                "target AS product_id", "weight * rate AS flow"
            )
            if baskets.bulk:
                contributions = contributions.unionByName(
                    _compute_bulk_contributions(baskets.bulk, rates)
                )
            scores = _update_scores(
                nodes, contributions, (1 - damping) / node_count, damping
            )
            if (
                baskets.bulk
                or iteration % CHECKPOINT_INTERVAL == 0
                or iteration == iterations
            ):
                scores = materialize(scores, "scores")
    return scores.select("product_id", "neighbours", "score")


def _update_scores(
    nodes: DataFrame, contributions: DataFrame, base_score: float, damping: float
) -> DataFrame:
    """Compute each node's next ``score``. Nodes and contributions are aggregated in one shuffle to avoid a join."""
    node_aggs = (
        F.expr(f"max({name}) AS {name}")
        for name in ("neighbours", "strength", "shards")
    )
    grouped = nodes.unionByName(contributions, allowMissingColumns=True).groupBy(
        "product_id"
    )
    return grouped.agg(
        *node_aggs, F.expr(f"{base_score!r}D + {damping!r}D * sum(flow) AS score")
    )


def _build_graph(baskets: Baskets, edges_per_shard: int) -> tuple[DataFrame, DataFrame]:
    """Return the bidirectional edges from regular checkouts, and the product nodes.

    Each node has a count of distinct ``neighbours``, a weighted degree (``strength``) and a number of edge ``shards``.
    """
    bulk = baskets.bulk
    counts = baskets.ordinary_counts()
    counts = materialize(
        bulk.with_shared(counts) if bulk else counts.selectExpr("*", "0L AS shared"),
        "product-links",
    )
    both_directions = (
        "stack(2, product_a, product_b, product_b, product_a) AS (product_id, target)"
    )
    links = counts.selectExpr(both_directions, "count AS weight", "shared")
    node_stats = links.selectExpr(
        "product_id", "bigint(shared = 0) AS reach", "weight", "1 AS edges"
    )
    if bulk:
        weights = join_dimension(bulk.items, bulk.sizes(), "checkout").selectExpr(
            "product_id", "size - 1 AS weight"
        )
        for bulk_stats in (bulk.reach(), weights):
            node_stats = node_stats.unionByName(bulk_stats, allowMissingColumns=True)
    nodes = node_stats.groupBy("product_id").agg(
        F.expr("sum(reach) AS neighbours"),
        F.expr("sum(weight) AS strength"),
        F.expr(f"count(edges) div {edges_per_shard} + 1 AS shards"),
    )
    return links, materialize(nodes.filter("neighbours > 0"), "products")


def _compute_bulk_contributions(bulk: BulkCheckouts, rates: DataFrame) -> DataFrame:
    item_rates = join_dimension(bulk.items, rates, "product_id", "inner")
    checkout_totals = item_rates.groupBy("checkout").agg(F.expr("sum(rate) AS pot"))
    return join_dimension(item_rates, checkout_totals, "checkout", "inner").selectExpr(
        "product_id", "pot - rate AS flow"
    )
