"""Basket construction and exact product co-occurrence counts for checkouts of any size.

Regular checkouts are stored as small arrays, which bounds the number of pairs per product.
Larger checkouts are handled by ``martwright.graphs.bulk``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.graphs.bulk import BulkCheckouts
from martwright.operators.facts import with_order_time
from martwright.operators.joins import join_dimension
from martwright.operators.sizes import spread
from martwright.scratch import cached, materialize

MAX_REGULAR_CHECKOUT_SIZE = 128

_CHECKOUT_KEY = ("user_id", "ordered_at")
_CHECKOUT = "struct(user_id, ordered_at) AS checkout"


@dataclass(frozen=True)
class Baskets:
    """Checkouts split by size: regular ones in ``ordinary`` (checkout, sorted products), any larger ones in ``bulk``."""

    ordinary: DataFrame
    bulk: BulkCheckouts | None

    def items(self) -> DataFrame:
        """Return one row per checkout and product."""
        items = self.ordinary.selectExpr("checkout", "explode(products) AS product_id")
        return items.unionByName(self.bulk.items) if self.bulk else items

    def checkouts(self) -> DataFrame:
        """Return one row per checkout."""
        checkouts = self.ordinary.select("checkout")
        return (
            checkouts.unionByName(self.bulk.items.select("checkout").distinct())
            if self.bulk
            else checkouts
        )

    def ordinary_pairs(self) -> DataFrame:
        """Return one row per regular checkout and product pair, with ``product_a < product_b``."""
        exploded = self.ordinary.filter("size(products) > 1").selectExpr(
            "*", "posexplode(products) AS (place, product_a)"
        )
        remaining_products = "slice(products, place + 2, size(products))"
        return exploded.selectExpr(
            "checkout", "product_a", f"explode({remaining_products}) AS product_b"
        )

    def ordinary_counts(self) -> DataFrame:
        """Return the ``count`` of regular checkouts containing each product pair."""
        return self.ordinary_pairs().groupBy("product_a", "product_b").count()

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return product pairs whose co-occurrence count (``together``) is at least ``min_support``."""
        pairs = self.ordinary_counts().withColumnRenamed("count", "together")
        if self.bulk:
            combined = self.bulk.with_shared(pairs).unionByName(
                self.bulk.pairs_sharing(min_support), allowMissingColumns=True
            )
            support = F.expr("coalesce(max(together), 0) + max(shared) AS together")
            pairs = combined.groupBy("product_a", "product_b").agg(support)
        return materialize(pairs.filter(f"together >= {min_support}"), "frequent-pairs")


def build_baskets(
    orders: DataFrame, largest_ordinary: int = MAX_REGULAR_CHECKOUT_SIZE
) -> Baskets:
    """Group source orders into checkouts: the distinct products per user and order timestamp."""
    timed_orders = with_order_time(
        spread(orders).filter("user_id IS NOT NULL AND product_id IS NOT NULL")
    )
    with cached(
        timed_orders.filter("ordered_at IS NOT NULL").select(
            *_CHECKOUT_KEY, "product_id"
        )
    ) as items:
        sizes = items.groupBy(*_CHECKOUT_KEY).count()
        bulk_keys = materialize(
            sizes.filter(f"count > {largest_ordinary}").drop("count"), "bulk-checkouts"
        )
        regular_items, bulk = items, None
        if not bulk_keys.isEmpty():
            regular_items = join_dimension(items, bulk_keys, _CHECKOUT_KEY, "left_anti")
            bulk = BulkCheckouts.of(
                join_dimension(items, bulk_keys, _CHECKOUT_KEY, "left_semi").selectExpr(
                    _CHECKOUT, "product_id"
                )
            )
        regular = regular_items.groupBy(*_CHECKOUT_KEY).agg(
            F.expr("sort_array(collect_set(product_id)) AS products")
        )
        return Baskets(
            materialize(regular.selectExpr(_CHECKOUT, "products"), "baskets"), bulk
        )
