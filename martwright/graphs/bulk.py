"""Exact co-occurrence counts for bulk checkouts, without enumerating every product pair.

Products that occur in exactly the same bulk checkouts are processed as one product group (the ``circle`` column).
Two groups become a candidate pair only if they share two checkouts, which prunes one-off co-occurrences. Each
group's largest checkouts are excluded from candidate generation, following the prefix filter of Chaudhuri, Ganti
and Kaushik (ICDE 2006). Distinct neighbours are counted using bitmaps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension, join_dimensions
from martwright.operators.ranking import with_running_totals
from martwright.scratch import materialize

# Groups above this degree have too many checkout pairs, so their candidates come from single checkouts instead.
LOW_DEGREE_THRESHOLD = 64

_GROUP_PAIR_COLUMNS = ["circle_a", "circle_b"]


@dataclass(frozen=True)
class BulkCheckouts:
    """Bulk checkout ``items`` (checkout, product_id) and product groups, ``circles`` (product_id, circle, degree).

    A group's ``degree`` is its checkout count. ``attendance`` holds group membership: one row per checkout and
    group, with that degree and the number of groups in the checkout (``crowd``).
    """

    items: DataFrame
    circles: DataFrame
    attendance: DataFrame
    few_checkouts: int = LOW_DEGREE_THRESHOLD

    @classmethod
    def of(cls, items: DataFrame) -> BulkCheckouts:
        """Group products by checkout set, keyed by two independent 64-bit hashes to avoid collecting the set."""
        items = materialize(items.distinct(), "bulk-items")
        group_key = "array(bit_xor(xxhash64(1, checkout)), bit_xor(xxhash64(2, checkout))) AS circle"
        groups = materialize(
            items.groupBy("product_id").agg(
                F.expr(group_key), F.expr("count(*) AS degree")
            ),
            "circles",
        )
        memberships = materialize(
            join_dimension(items, groups, "product_id").drop("product_id").distinct(),
            "presence",
        )
        group_counts = memberships.groupBy("checkout").agg(F.expr("count(*) AS crowd"))
        return cls(
            items,
            groups,
            materialize(
                join_dimension(memberships, group_counts, "checkout"), "attendance"
            ),
        )

    def sizes(self) -> DataFrame:
        """Return the number of distinct products per checkout as ``size``."""
        return self.items.groupBy("checkout").agg(F.expr("count(*) AS size"))

    def with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add ``shared``, the number of bulk checkouts containing both ``product_a`` and ``product_b``.

        Each checkout of the lower-degree product is probed for the other product.
        """
        lookups = {f"product_{side}": self._members(side) for side in "ab"}
        pairs_with_groups = join_dimensions(
            materialize(pairs, "product-pairs"), lookups
        ).selectExpr(
            *pairs.columns,
            "if(degree_a <= degree_b, circle_a, circle_b) AS circle_a",
            "if(degree_a <= degree_b, circle_b, circle_a) AS circle_b",
        )
        pairs_with_groups = materialize(pairs_with_groups, "circled-pairs")
        candidates = pairs_with_groups.select(*_GROUP_PAIR_COLUMNS).dropna().distinct()
        counts = (
            self._confirmed(candidates, self._attending("a"))
            .groupBy(*_GROUP_PAIR_COLUMNS)
            .agg(F.expr("count(*) AS shared"))
        )
        return (
            join_dimension(pairs_with_groups, counts, _GROUP_PAIR_COLUMNS)
            .drop(*_GROUP_PAIR_COLUMNS)
            .fillna({"shared": 0})
        )

    def pairs_sharing(self, min_support: int) -> DataFrame:
        """Return pairs (``product_a < product_b``) with at least ``min_support`` ``shared`` bulk checkouts."""
        is_high_degree = f"degree > {self.few_checkouts if min_support > 1 else 0}"
        eligible = self.attendance.filter(f"degree >= {min_support}")
        overlaps = self._through_single_checkouts(
            eligible.filter(is_high_degree), min_support
        )
        if min_support > 1:
            overlaps = overlaps.unionByName(
                _find_low_degree_pairs(
                    eligible.filter(f"NOT {is_high_degree}"), min_support
                )
            )
        both_directions = (
            "stack(2, circle_a, circle_b, circle_b, circle_a) AS (circle_a, circle_b)"
        )
        overlaps = materialize(
            overlaps.selectExpr(both_directions, "shared").distinct(), "circle-overlaps"
        )
        product_overlaps = join_dimension(
            self._members("a"), overlaps, "circle_a", "inner"
        )
        pairs = join_dimension(
            product_overlaps, self._members("b"), "circle_b", "inner"
        ).filter("product_a < product_b")
        return pairs.select("product_a", "product_b", "shared")

    def reach(self) -> DataFrame:
        """Count each product's distinct neighbours (``reach``) from the union of its bulk checkouts' bitmaps."""
        product_index = with_running_totals(
            self.circles.selectExpr("product_id", "1L AS count"),
            ["product_id"],
            ["count"],
        )
        indexed_items = join_dimension(
            self.items,
            product_index.select("product_id", "running_count"),
            "product_id",
        )
        bitmaps = indexed_items.groupBy(
            "checkout", F.expr("bitmap_bucket_number(running_count) AS bucket")
        ).agg(
            F.expr(
                "bitmap_construct_agg(bitmap_bit_position(running_count)) AS products"
            )
        )
        grouped_bitmaps = join_dimension(
            self.attendance, bitmaps, "checkout", "inner"
        ).groupBy("circle", "bucket")
        bucket_counts = grouped_bitmaps.agg(
            F.expr("bitmap_count(bitmap_or_agg(products)) AS count")
        )
        neighbour_counts = bucket_counts.groupBy("circle").agg(
            F.expr("sum(count) - 1 AS reach")
        )
        return join_dimension(self.circles, neighbour_counts, "circle").select(
            "product_id", "reach"
        )

    def _members(self, side: str) -> DataFrame:
        return self.circles.toDF(f"product_{side}", f"circle_{side}", f"degree_{side}")

    def _attending(self, side: str) -> DataFrame:
        return self.attendance.selectExpr("checkout", f"circle AS circle_{side}")

    def _confirmed(
        self, candidates: DataFrame, probe_checkouts: DataFrame
    ) -> DataFrame:
        """Return each candidate pair once per checkout of ``circle_a`` in ``probe_checkouts`` that contains ``circle_b``."""
        probes = join_dimension(candidates, probe_checkouts, "circle_a", "inner")
        return join_dimension(
            probes, self._attending("b"), ["checkout", "circle_b"], "left_semi"
        ).select(*_GROUP_PAIR_COLUMNS)

    def _through_single_checkouts(
        self, memberships: DataFrame, min_support: int
    ) -> DataFrame:
        """Find frequent pairs for the given groups, generating candidates from single checkouts.

        Candidate generation skips each group's ``min_support - 1`` largest checkouts, since a frequent pair
        must share at least one of the rest.
        """
        rank_expr = "row_number() OVER (PARTITION BY circle ORDER BY crowd DESC, checkout) AS place"
        ranked = materialize(
            memberships.selectExpr("checkout", "circle AS circle_a", rank_expr),
            "ranked-checkouts",
        )
        candidates = join_dimension(
            ranked.filter(f"place >= {min_support}"),
            self._attending("b"),
            "checkout",
            "inner",
        ).select(*_GROUP_PAIR_COLUMNS)
        occurrences = candidates.union(
            self._confirmed(
                candidates.distinct(), ranked.filter(f"place < {min_support}")
            )
        )
        return (
            occurrences.groupBy(*_GROUP_PAIR_COLUMNS)
            .agg(F.expr("count(*) AS shared"))
            .filter(f"shared >= {min_support}")
        )


def _find_low_degree_pairs(memberships: DataFrame, min_support: int) -> DataFrame:
    """Find frequent pairs of low-degree groups. Each pair is emitted once, for its two smallest shared checkouts."""
    groups = memberships.groupBy("circle").agg(
        F.expr("sort_array(collect_list(struct(crowd, checkout))) AS checkouts")
    )
    prefixes = groups.selectExpr(
        "*", f"slice(checkouts, 1, size(checkouts) - {min_support - 2}) AS prefix"
    )
    signatures = prefixes.selectExpr(
        "*", "posexplode(prefix) AS (place, first)"
    ).selectExpr(
        "first",
        "explode(slice(prefix, place + 2, size(prefix))) AS second",
        "circle",
        "checkouts",
    )
    left, right = (
        signatures.toDF("first", "second", f"circle_{side}", f"checkouts_{side}")
        for side in "ab"
    )
    candidates = join_dimension(left, right, ["first", "second"], "inner").filter(
        "circle_a <= circle_b"
    )
    overlaps = candidates.selectExpr(
        "*", "explode(array(array_intersect(checkouts_a, checkouts_b))) AS common"
    )
    frequent_pairs = overlaps.filter(
        f"size(common) >= {min_support} AND slice(common, 1, 2) = array(first, second)"
    )
    return frequent_pairs.selectExpr(
        *_GROUP_PAIR_COLUMNS, "bigint(size(common)) AS shared"
    )
