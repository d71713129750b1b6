"""Streaming updates to the dimensions and the fact table, using the same operators as the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from martwright.operators.dimensions import (
    get_latest_users,
    cast_users,
    filter_missing_ids,
)
from martwright.operators.scd import get_unmatched_rows
from martwright.plans.loads import publish_orders, publish_products
from martwright.schema import DIM_USERS, QUARANTINED_USERS
from martwright.scratch import cached
from martwright.sinks.changes import append, replace
from martwright.sinks.warehouse import Warehouse
from martwright.streaming.runner import create_warehouse_writer

# Rows imported from existing tables or undated files have no drop date, so any streamed row supersedes them.
DATED_USERS = DIM_USERS.with_origin


def user_dimension(warehouse: Warehouse, users: DataFrame) -> DataStreamWriter:
    """Upsert user exports in any order. Each row stores its drop date, so older data never overwrites newer data."""

    def process_batch(current_warehouse: Warehouse, batch_df: DataFrame) -> None:
        with cached(batch_df):
            existing_users = current_warehouse.read(DATED_USERS)
            incoming_users = cast_users(batch_df)
            latest_users = get_latest_users(
                incoming_users.unionByName(
                    existing_users.filter("drop_date IS NOT NULL")
                )
            )
            unmatched_users = get_unmatched_rows(
                existing_users.filter("drop_date IS NULL"),
                incoming_users.select("user_id").distinct(),
                "user_id",
            )
            merged_users = latest_users.unionByName(unmatched_users)
            current_warehouse.publish(
                replace(DATED_USERS, merged_users),
                append(QUARANTINED_USERS, filter_missing_ids(batch_df)),
            )

    return create_warehouse_writer(users, warehouse, "users", process_batch)


def product_dimension(warehouse: Warehouse, products: DataFrame) -> DataStreamWriter:
    """Merge catalogue exports, which must arrive as complete drops in date order, one or more per batch."""
    return create_warehouse_writer(products, warehouse, "products", publish_products)


def order_facts(warehouse: Warehouse, orders: DataFrame) -> DataStreamWriter:
    """Append orders to the fact table in any arrival order, looking up dimension keys as of each micro-batch."""

    def process_batch(current_warehouse: Warehouse, batch_df: DataFrame) -> None:
        # The lookups may scan a batch several times, and only get an accurate size estimate if it is cached.
        with cached(batch_df):
            publish_orders(current_warehouse, batch_df)

    return create_warehouse_writer(orders, warehouse, "orders", process_batch)
