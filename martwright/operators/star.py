"""Query sales from the star schema without assuming that dimension keys are unique."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import from_date_key
from martwright.operators.joins import join_dimensions
from martwright.schema import DIM_PRODUCTS, DIM_USERS, FACT_ORDERS, Table

# Null if price or quantity is null; negative for returns.
REVENUE = "price * quantity - coalesce(discount, 0)"


def _deduplicate_by_key(
    dimension: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    grouped = dimension.filter(f"{key} IS NOT NULL").groupBy(key)
    return grouped.agg(*(F.expr(f"max({name}) AS {name}") for name in columns))


class Star:
    """The fact table and its dimensions, loaded lazily by a ``read`` function such as ``Warehouse.read``.

    Dimensions are deduplicated by key, taking the maximum of each column,
    so that joins never drop or duplicate fact rows.
    """

    def __init__(self, read: Callable[[Table], DataFrame]) -> None:
        self._read = read

    @cached_property
    def facts(self) -> DataFrame:
        return self._read(FACT_ORDERS)

    @cached_property
    def users(self) -> DataFrame:
        return self._read(DIM_USERS)

    @cached_property
    def products(self) -> DataFrame:
        return self._read(DIM_PRODUCTS)

    def dated_facts(self, keep_undated: bool = False) -> DataFrame:
        """Return the facts with ``order_date`` added, by default only those whose date key is a valid date."""
        facts = self.facts.withColumn("order_date", from_date_key("date_sk"))
        return facts if keep_undated else facts.filter("order_date IS NOT NULL")

    def profiles(self, *columns: str) -> DataFrame:
        """Return one row per ``user_sk`` with the given columns."""
        return _deduplicate_by_key(self.users, "user_sk", columns)

    def versions(self, *columns: str) -> DataFrame:
        """Return one row per ``product_sk`` with the given columns."""
        return _deduplicate_by_key(self.products, "product_sk", columns)

    def sales(
        self,
        product: Sequence[str] = (),
        user: Sequence[str] = (),
        facts: DataFrame | None = None,
    ) -> DataFrame:
        """Enrich facts (default: ``dated_facts``) with ``price``, ``revenue`` and the given product and user columns."""
        # Join products last to keep their long string columns out of the shuffle for the user join.
        dimensions = {"user_sk": self.profiles(*user)} if user else {}
        dimensions["product_sk"] = self.versions("price", *product)
        facts = self.dated_facts() if facts is None else facts
        return join_dimensions(facts, dimensions, by_hash=True).selectExpr(
            "*", f"{REVENUE} AS revenue"
        )

    def totals(
        self,
        *period_cols: Column,
        product: Sequence[str] = (),
        where: str = "order_date IS NOT NULL",
    ) -> DataFrame:
        """Aggregate ``order_count``, ``units``, ``discounts`` and ``revenue`` by product version and ``period_cols``.

        Aggregating before the join shrinks the facts and reduces even a hot key to one row per period.
        A version seldom sells twice in one day, so prefer ``sales`` for daily metrics.
        ``price`` and the ``product`` columns are null for versions missing from the dimension.
        """
        facts = self.dated_facts(keep_undated=True).filter(where)
        totals = facts.groupBy("product_sk", *period_cols).agg(
            F.expr("count(*) AS order_count"),
            F.expr("sum(quantity) AS units"),
            F.expr("sum(discount) AS discounts"),
            F.expr("sum(if(quantity IS NULL, NULL, discount)) AS deducted"),
        )
        with_price = totals.join(self.versions("price", *product), "product_sk", "left")
        return with_price.withColumn(
            "revenue", F.expr("price * units - coalesce(deducted, 0)")
        ).drop("deducted")
