"""Load raw files from multiple shops: orders with a watermark per shop, or all feeds with shared dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import to_utc_date
from martwright.operators.facts import (
    select_facts,
    select_rejects,
    resolve_orders_by_drop,
)
from martwright.operators.joins import join_dimension
from martwright.operators.scd import merge_scd1
from martwright.plans.catch_up import build_key_timelines
from martwright.plans.control import DEFAULT_LOAD_NAME, commit_watermark, read_watermark
from martwright.plans.loads import (
    build_order_changes,
    build_product_changes,
    build_user_changes,
    load_calendar,
    resolve_order_keys,
)
from martwright.quality.raw_files import folder_inventory, with_path_components
from martwright.schema import DISCOUNT_TYPE, FACT_ORDERS, FEEDS, ORDERS, Table
from martwright.scratch import cached, materialize
from martwright.sinks import catalog
from martwright.sinks.changes import append, replace
from martwright.sinks.warehouse import Warehouse
from martwright.sources.lines import (
    QUARANTINED_LINES,
    parse_data_lines,
    apply_feed_schema,
    filter_feed_lines,
    get_malformed_lines,
    scan_orders,
    materialize_lines,
)

_FOLDER_COLUMNS = {"base": "string", "drop_date": "date"}

SHOP_FACTS = Table(
    "fact_shop_orders", _FOLDER_COLUMNS | FACT_ORDERS.columns, partition_by="date_sk"
)
SHOP_WATERMARKS = Table("shop_marks", {"base": "string", "loaded_until": "date"})
REJECTED_SHOP_ORDERS = Table(
    "rejected_shop_orders",
    _FOLDER_COLUMNS
    | ORDERS.columns
    | {"created_at": "timestamp", "discount": DISCOUNT_TYPE, "reason": "string"},
)


def find_pending_folders(lines: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the folders after each shop's watermark that aren't blocked by an incomplete folder of that shop."""
    loadable = (
        folder_inventory(lines).filter("loadable").join(watermarks, "base", "left")
    )
    return loadable.filter("loaded_until IS NULL OR drop_date > loaded_until").select(
        *_FOLDER_COLUMNS
    )


def load_shops(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append the orders from all pending folders in one job, then advance each shop's watermark.

    Shops, folders and watermarks are processed as DataFrame rows, so the job scales to any number of them. Facts
    and watermarks are committed atomically, so a second run or a retry after a failure adds no duplicates.
    """
    watermarks = warehouse.read(SHOP_WATERMARKS)
    pending_folders = materialize(
        find_pending_folders(lines, watermarks), "pending-folders"
    )
    if pending_folders.isEmpty():
        return
    files = pending_folders.selectExpr(
        f"concat_ws('/', base, string(drop_date), '{ORDERS.file_name}') AS path"
    )
    parsed_lines = materialize_lines(
        parse_data_lines(
            join_dimension(filter_feed_lines(lines, ORDERS), files, "path", "left_semi")
        )
    )
    orders = with_path_components(scan_orders(parsed_lines)).withColumnRenamed(
        "order_id", "id"
    )
    resolved = resolve_order_keys(
        warehouse, orders.withColumn("order_day", to_utc_date("created_at"))
    )
    new_watermarks = pending_folders.groupBy("base").agg(
        F.expr("max(drop_date) AS loaded_until")
    )
    with cached(resolved), warehouse.transaction():
        warehouse.publish(
            append(SHOP_FACTS, select_facts(resolved, *_FOLDER_COLUMNS)),
            append(REJECTED_SHOP_ORDERS, select_rejects(resolved)),
            append(QUARANTINED_LINES, get_malformed_lines(parsed_lines)),
        )
        warehouse.publish(
            replace(SHOP_WATERMARKS, merge_scd1(watermarks, new_watermarks, "base"))
        )


def consolidate_shops(
    warehouse: Warehouse, lines: DataFrame, load_name: str = DEFAULT_LOAD_NAME
) -> None:
    """Load all shops' users, products and orders files after the watermark into a single star schema.

    Files with the same date form one drop, even if their folders are incomplete, and ids are shared across shops.
    Each fact's ``source`` is its shop's folder. Tables and watermark commit atomically, so reruns are idempotent.
    """
    watermark = F.lit(read_watermark(warehouse, load_name)).cast("date")
    files = with_path_components(lines.select("path").distinct())
    files = materialize(
        files.filter(
            F.coalesce(F.col("drop_date") > watermark, F.isnotnull("drop_date"))
        ),
        "pending-files",
    )
    (latest_drop_date,) = files.agg(F.max("drop_date")).first()
    if latest_drop_date is None:
        return
    parsed_lines = materialize(
        parse_data_lines(join_dimension(lines, files, "path", "inner")), "parsed-lines"
    )
    valid_lines = parsed_lines.filter("reason IS NULL").withColumnRenamed(
        "base", "source"
    )
    users, products, orders = (
        apply_feed_schema(
            filter_feed_lines(valid_lines, feed), feed, "drop_date", "source"
        )
        for feed in FEEDS
    )
    with cached(users), cached(products), warehouse.transaction():
        with cached(
            resolve_orders_by_drop(
                orders, *build_key_timelines(warehouse, users, products)
            )
        ) as resolved:
            warehouse.publish(
                *build_order_changes(resolved),
                *build_user_changes(warehouse, users),
                *build_product_changes(warehouse, products),
                append(QUARANTINED_LINES, get_malformed_lines(parsed_lines)),
            )
        load_calendar(warehouse)
        commit_watermark(warehouse, latest_drop_date, load_name)
    catalog.refresh_views(warehouse)
