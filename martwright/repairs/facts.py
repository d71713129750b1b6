"""Fact table repairs. Only the affected date partitions are rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.keys import hash_id
from martwright.operators.facts import select_facts, select_rejects
from martwright.operators.joins import join_dimension
from martwright.operators.scd import merge_scd1
from martwright.operators.sizes import materialize_for_size_estimate, spread
from martwright.operators.winners import max_row_per_key, min_row_per_key
from martwright.plans.control import DEFAULT_LOAD_NAME, read_watermark
from martwright.plans.loads import resolve_order_keys
from martwright.schema import FACT_ORDERS, REJECTED_ORDERS
from martwright.scratch import cached, materialize
from martwright.sinks.changes import TableChange, append, replace_partitions
from martwright.sinks.folders import PartitionValue, collect_partition_values
from martwright.sinks.warehouse import Warehouse

# The ``source`` value for fact rows written by corrections.
CORRECTIONS_SOURCE = "corrections"

_CORRECTION_ORDER = (
    "drop_date",
    "date_sk",
    "quantity",
    "discount",
    "user_sk",
    "product_sk",
)


def upsert_corrections(warehouse: Warehouse, orders: DataFrame) -> None:
    """Upsert orders into the fact table by order id, keeping the latest record for each order.

    Only partitions that contain a superseded row are rewritten. New orders are appended,
    and orders that were resent unchanged are skipped.
    """
    with cached(resolve_order_keys(warehouse, spread(orders))) as resolved:
        latest = max_row_per_key(
            select_facts(resolved, "drop_date").drop("order_sk"),
            ["order_id"],
            _CORRECTION_ORDER,
        )
        latest = materialize(latest, "latest-orders").withColumn(
            "order_sk", hash_id("order_id")
        )
        # Join on the ids alone first to avoid shuffling full fact rows when few of the orders already exist.
        stored = warehouse.read(FACT_ORDERS)
        matched_ids = join_dimension(
            stored.select("order_id"),
            latest.select("order_id"),
            "order_id",
            "left_semi",
        )
        matched_ids = materialize(matched_ids.distinct(), "known-orders")
        matched_facts = materialize(
            join_dimension(stored, matched_ids, "order_id", "left_semi"),
            "earlier-facts",
        )
        unchanged_ids = materialize(
            _find_unchanged_order_ids(matched_facts, latest), "resent-orders"
        )
        partitions = collect_partition_values(
            FACT_ORDERS,
            join_dimension(matched_facts, unchanged_ids, "order_id", "left_anti"),
        )
        changed_ids = matched_ids.join(unchanged_ids, "order_id", "left_anti")
        upserts = latest.join(unchanged_ids, "order_id", "left_anti").withColumn(
            "source", F.lit(CORRECTIONS_SOURCE)
        )
        merged = merge_scd1(
            warehouse.read(FACT_ORDERS.with_origin, partitions),
            upserts,
            "order_id",
            overlap=changed_ids,
        )
        warehouse.publish(
            replace_partitions(FACT_ORDERS, merged, partitions),
            _append_new_rejects(warehouse, resolved),
        )


def _find_unchanged_order_ids(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the order ids that have exactly one stored fact row, identical to their latest incoming record."""
    fact_struct = f"struct({', '.join(FACT_ORDERS.columns)})"
    stored_by_order = stored.groupBy("order_id").agg(
        F.expr(f"if(count(*) = 1, max({fact_struct}), NULL) AS stored")
    )
    return (
        latest.join(stored_by_order, "order_id")
        .filter(f"stored = {fact_struct}")
        .select("order_id")
    )


def backfill(
    warehouse: Warehouse, orders: DataFrame, name: str = DEFAULT_LOAD_NAME
) -> None:
    """Append late-arriving orders from already committed drops. The watermark and existing facts are unchanged."""
    watermark = read_watermark(warehouse, name)
    if watermark is None:
        return
    candidates = orders.filter(f"drop_date <= DATE'{watermark}' AND id IS NOT NULL")
    # Filter the fact table to the candidate ids to avoid shuffling it when there are few of them.
    candidate_ids = materialize_for_size_estimate(
        candidates.select("id").distinct(), "backfill-ids"
    )
    loaded_ids = join_dimension(
        warehouse.read(FACT_ORDERS).selectExpr("order_id AS id"),
        candidate_ids,
        "id",
        "left_semi",
    ).distinct()
    late_orders = join_dimension(
        candidates,
        materialize_for_size_estimate(loaded_ids, "loaded-ids"),
        "id",
        "left_anti",
    ).withColumn("source", F.lit(name))
    with cached(resolve_order_keys(warehouse, late_orders)) as resolved:
        facts = _deduplicate_facts(select_facts(resolved, *FACT_ORDERS.origin))
        warehouse.publish(
            append(FACT_ORDERS, facts), _append_new_rejects(warehouse, resolved)
        )


def _deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate identical fact rows, keeping the lineage columns of the earliest."""
    return min_row_per_key(facts, list(FACT_ORDERS.columns), list(FACT_ORDERS.origin))


def remove_duplicate_facts(warehouse: Warehouse) -> list[PartitionValue]:
    """Remove exact duplicates from the fact table and return the partitions that were rewritten.

    Rows with a null order id are all kept, since they can't be identified as the same order.
    Affected partitions are found by shuffling one hash per row; only their rows are then compared in full.
    """
    stored = warehouse.read(FACT_ORDERS)
    grouped_by_hash = stored.filter("order_id IS NOT NULL").groupBy(
        "date_sk", "order_id", F.xxhash64(*stored.columns)
    )
    duplicates = grouped_by_hash.count().filter("count > 1")
    partitions = collect_partition_values(FACT_ORDERS, duplicates)
    if partitions:
        affected = warehouse.read(FACT_ORDERS.with_origin, partitions)
        deduplicated = _deduplicate_facts(
            affected.filter("order_id IS NOT NULL")
        ).unionByName(affected.filter("order_id IS NULL"))
        warehouse.publish(replace_partitions(FACT_ORDERS, deduplicated, partitions))
    return partitions


def _append_new_rejects(warehouse: Warehouse, resolved: DataFrame) -> TableChange:
    """Build an append of only the rejects not yet recorded, since repairs reprocess previously loaded drops."""
    rejects = select_rejects(resolved).select(*REJECTED_ORDERS.columns)
    if warehouse.exists(REJECTED_ORDERS):
        rejects = rejects.exceptAll(warehouse.read(REJECTED_ORDERS))
    return append(REJECTED_ORDERS, rejects)
