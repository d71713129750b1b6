"""Primary key and referential integrity checks for the star schema, since Parquet enforces no constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.star import Star


def count_integrity_violations(star: Star) -> DataFrame:
    """Return one row per check with its number of ``violations`` and whether it ``passed``.

    The fact table is scanned four times, but each scan reads a different column, so no data is read twice.
    """
    versions_by_product = star.products.filter("product_id IS NOT NULL").groupBy(
        "product_id"
    )
    checks = [
        _check_keys(star.users, "user", "user_sk"),
        _check_keys(star.products, "product", "product_sk"),
        _check_keys(star.facts, "fact", "order_sk"),
        _aggregate_checks(
            versions_by_product.agg(F.expr("count_if(is_current = 1) AS current_rows")),
            product_no_current="count_if(current_rows = 0)",
            product_many_current="count_if(current_rows > 1)",
        ),
        _aggregate_checks(
            _count_orphans(star.facts, star.users, "user_sk"),
            fact_orphan_user="sum(count)",
        ),
        _aggregate_checks(
            _count_orphans(star.facts, star.products, "product_sk"),
            fact_orphan_product="sum(count)",
        ),
        _aggregate_checks(
            star.dated_facts(keep_undated=True),
            fact_bad_date="count_if(order_date IS NULL)",
        ),
    ]
    return reduce(DataFrame.unionByName, checks).selectExpr(
        "*", "violations = 0 AS passed"
    )


def _aggregate_checks(rows: DataFrame, **aggregates: str) -> DataFrame:
    totals = rows.selectExpr(
        *(
            f"coalesce({aggregate}, 0L) AS {name}"
            for name, aggregate in aggregates.items()
        )
    )
    return totals.unpivot([], list(aggregates), "check_name", "violations")


def _check_keys(rows: DataFrame, check_prefix: str, key: str) -> DataFrame:
    aggregates = {
        f"{check_prefix}_null_key": f"sum(count) FILTER (WHERE {key} IS NULL)",
        f"{check_prefix}_repeated_key": f"count_if({key} IS NOT NULL AND count > 1)",
    }
    return _aggregate_checks(rows.groupBy(key).count(), **aggregates)


def _count_orphans(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Count orphan facts per key, aggregating before the join to avoid skew from hot or null keys."""
    return (
        facts.groupBy(key)
        .count()
        .join(dimension.select(key).distinct(), key, "left_anti")
    )
