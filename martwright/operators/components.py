"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension, join_dimensions
from martwright.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``, given edges ``a``-``b`` without self-loops.

    Each iteration merges every node into whichever of itself and its neighbours has the smallest hash. That removes
    a constant fraction of the nodes regardless of topology, so chains of any length take a logarithmic
    number of iterations over a shrinking edge set. No component is ever collected in one place.
    The first iteration uses node order instead of hashes, which resolves every star centred on its smallest node.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, option)"
        )
        representative_sql = (
            f"min_by(option, xxhash64({len(mappings)}, option))"
            if mappings
            else "min(option)"
        )
        mapping = materialize(
            candidates.groupBy("node").agg(
                F.expr(f"{representative_sql} AS component")
            ),
            "merged-nodes",
        )
        lookups = {
            endpoint: mapping.selectExpr(
                f"node AS {endpoint}", f"component AS new_{endpoint}"
            )
            for endpoint in ("a", "b")
        }
        remaining = join_dimensions(edges, lookups).filter("new_a != new_b")
        canonical_edges = remaining.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = materialize(canonical_edges.distinct(), "edges")
        mappings.append(mapping)
    labels = (
        mappings.pop() if mappings else edges.selectExpr("a AS node", "b AS component")
    )
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = join_dimension(mapping, final_labels, "component").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels
