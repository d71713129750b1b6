"""Load jobs replayed from an archive.

Each query stages the archived drops as dated CSV folders, runs the production job on a working copy of the
warehouse in the shared folder, and returns the resulting data.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import total
from martwright.operators.joins import join_dimensions
from martwright.operators.sizes import materialize_for_size_estimate
from martwright.operators.star import Star
from martwright.plans.catch_up import RELEASED_ORDERS, catch_up
from martwright.plans.control import (
    DEFAULT_LOAD_NAME,
    commit_watermark,
    find_next_drops,
)
from martwright.plans.drills import run_concurrency_drill, run_restart_drill
from martwright.plans.in_catalog import catch_up_in_catalog
from martwright.plans.loads import (
    load_calendar,
    load_orders,
    load_products,
    load_users,
    publish_orders,
)
from martwright.plans.runs import run_drop, run_next
from martwright.plans.shops import SHOP_FACTS, consolidate_shops, load_shops
from martwright.plans.totals import CATEGORY_TOTALS, refresh_totals
from martwright.quality.raw_files import with_path_components
from martwright.schema import (
    CALENDAR,
    DIM_PRODUCTS,
    DIM_USERS,
    FACT_ORDERS,
    LOAD_WATERMARKS,
    ORDERS,
    PRODUCTS,
    USERS,
)
from martwright.scratch import materialize, new_scratch_path
from martwright.session import TABLE_COMPRESSION, default_settings, run_concurrently
from martwright.sinks import catalog
from martwright.sinks.changes import append
from martwright.sinks.database import Database
from martwright.sources.archive import STORED_TABLES, Archive
from martwright.sources.landing import Landing
from martwright.sources.lines import read_lines
from martwright.sources.replay import write_landing_files, extract_base_path

OUTLET_LOAD_NAME = "sales_outlets"


def _watermark_subquery(watermarks: DataFrame) -> Column:
    return (
        watermarks.filter(F.col("etl_name") == DEFAULT_LOAD_NAME)
        .select("loaded_until")
        .scalar()
    )


def _is_pending(archive: Archive) -> Column:
    """Return a predicate for rows whose drop date is after the archived watermark."""
    return F.coalesce(
        F.col("drop_date") > _watermark_subquery(archive.stored(LOAD_WATERMARKS)),
        F.lit(True),
    )


def _stage_next_drop(archive: Archive) -> Landing:
    """Return a landing area with only the earliest pending drop, or an empty one if none is pending."""
    (drop_date,) = (
        archive.drop_dates()
        .filter(_is_pending(archive))
        .agg(F.min("drop_date"))
        .first()
    )
    if drop_date is None:
        return Landing(archive.spark, new_scratch_path(archive.spark, "landing"))
    return archive.land(drops=F.col("drop_date") == drop_date)


def load_dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all users files into the user dimension and return it."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(DIM_USERS)
    load_users(warehouse, archive.land([USERS]).delivery(USERS))
    return warehouse.read(DIM_USERS)


def load_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all products files into the SCD type 2 product dimension and return it."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(DIM_PRODUCTS)
    load_products(warehouse, archive.land([PRODUCTS]).delivery(PRODUCTS))
    return warehouse.read(DIM_PRODUCTS)


def load_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Append all orders files to the date-partitioned fact table and return it."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(DIM_USERS, DIM_PRODUCTS)
    warehouse.publish(append(FACT_ORDERS, archive.stored(FACT_ORDERS)))
    load_orders(warehouse, archive.land([ORDERS]).delivery(ORDERS))
    return warehouse.read(FACT_ORDERS)


def build_calendar_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build the calendar dimension for the date range of the stored facts."""
    warehouse = Archive(spark, folder).working_copy(FACT_ORDERS)
    load_calendar(warehouse)
    return warehouse.read(CALENDAR)


def select_next_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next drop to load and its three file paths for each control record."""
    archive = Archive(spark, folder)
    return find_next_drops(archive.stored(LOAD_WATERMARKS), archive.drop_dates())


def commit_load_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Set the default and outlet load watermarks to the latest orders drop date and return the control table."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(LOAD_WATERMARKS)
    (latest_drop_date,) = archive.drops(ORDERS).selectExpr("max(drop_date)").first()
    if latest_drop_date:
        for load_name in (DEFAULT_LOAD_NAME, OUTLET_LOAD_NAME):
            commit_watermark(warehouse, latest_drop_date, load_name)
    return warehouse.reopen().read(LOAD_WATERMARKS)


def run_next_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Run one scheduled load and return the appended facts with the resulting watermark."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(*STORED_TABLES)
    start_version = warehouse.version
    run_next(warehouse, _stage_next_drop(archive))
    return warehouse.read_since(FACT_ORDERS, start_version).withColumn(
        "loaded_until", _watermark_subquery(warehouse.read(LOAD_WATERMARKS))
    )


def run_named_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Load only the latest drop and return the facts from the catalog, with the watermark and skipped drop count."""
    archive = Archive(spark, folder)
    database = Database(spark, f"sales_{uuid.uuid4().hex[:12]}")
    warehouse = archive.working_copy(*STORED_TABLES)
    catalog.enable_catalog_sync(warehouse, database.name)
    drops = sorted(
        archive.drop_dates()
        .distinct()
        .withColumn("is_pending", _is_pending(archive))
        .collect()
    )
    if drops:
        latest_drop_date = drops.pop().drop_date
        run_drop(
            warehouse,
            archive.land(drops=F.col("drop_date") == latest_drop_date),
            latest_drop_date,
        )
    skipped_count = F.lit(sum(drop.is_pending for drop in drops))
    watermark = _watermark_subquery(database.read(LOAD_WATERMARKS))
    return database.read(FACT_ORDERS).withColumns(
        {"loaded_until": watermark, "skipped_drops": skipped_count}
    )


def run_in_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending drops into managed catalog tables and return sales by year, state and category after each one."""
    archive = Archive(spark, folder)
    database = Database(spark, f"sales_{uuid.uuid4().hex[:12]}")
    spark.sql(
        f"CREATE DATABASE {database.name} LOCATION {catalog.quote_literal(new_scratch_path(spark, 'database'))}"
    )
    seed_tables = {
        f"{database.name}.{table.name}": archive.stored(table)
        for table in STORED_TABLES
    }
    with default_settings(spark, TABLE_COMPRESSION):
        run_concurrently(
            spark, lambda name: seed_tables[name].write.saveAsTable(name), seed_tables
        )
    snapshots = []

    def snapshot_sales() -> None:
        snapshots.append(materialize(_query_catalog_sales(database), "sales-by-name"))

    catch_up_in_catalog(database, archive.land(), after_commit=snapshot_sales)
    return reduce(
        DataFrame.unionByName,
        snapshots or [_query_catalog_sales(database).filter("false")],
    )


def _query_catalog_sales(database: Database) -> DataFrame:
    star = Star(database.read)
    dimensions = {
        # Spark assumes a partitioned table without statistics is very large, and would shuffle all facts by date.
        "date_sk": materialize_for_size_estimate(
            database.read(CALENDAR).select("date_sk", "year"), "calendar-years"
        ),
        "user_sk": star.profiles("state"),
        "product_sk": star.versions("category", "is_current"),
    }
    totals = (
        join_dimensions(star.facts, dimensions)
        .groupBy("year", "state", "category")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("count_if(is_current = 1) AS current_count"),
            total("quantity").alias("units"),
        )
    )
    return totals.select(
        _watermark_subquery(database.read(LOAD_WATERMARKS)).alias("loaded_until"), "*"
    )


def run_all_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Load all pending drops on top of the stored tables and return the fact table."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(*STORED_TABLES)
    catch_up(warehouse, archive.land())
    return warehouse.read(FACT_ORDERS)


def bootstrap_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load all drops into an empty warehouse and return the facts joined to all three dimensions."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy()
    catch_up(warehouse, archive.land())
    dimensions = {
        "user_sk": warehouse.read(DIM_USERS).select("user_sk", "email", "zip"),
        "product_sk": warehouse.read(DIM_PRODUCTS).select(
            "product_sk", "price", "category", "is_current"
        ),
        "date_sk": warehouse.read(CALENDAR).select("date_sk", "day_name_of_week"),
    }
    joined = join_dimensions(warehouse.read(FACT_ORDERS), dimensions)
    return joined.select(
        *FACT_ORDERS.columns,
        "email",
        "zip",
        "price",
        "category",
        "is_current",
        "day_name_of_week",
    )


def retry_parked_orders(
    spark: SparkSession, folder: str, drops_per_run: int = 3
) -> DataFrame:
    """Return the orders that were deferred for a late-arriving user or product and loaded with a later drop."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(DIM_USERS, DIM_PRODUCTS)
    catch_up(warehouse, archive.land(), drops_per_pass=drops_per_run, park_orders=True)
    return warehouse.read(RELEASED_ORDERS)


def resume_failed_run(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt and restart the load of each pending drop, and report the watermarks and row counts."""
    archive = Archive(spark, folder)
    return run_restart_drill(archive.working_copy(*STORED_TABLES), archive.land())


def guard_overlapping_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Report the outcome of two concurrent runs for the same drop, with the final watermark and row counts."""
    archive = Archive(spark, folder)
    return run_concurrency_drill(
        archive.working_copy(*STORED_TABLES), _stage_next_drop(archive)
    )


def load_shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load each outlet shop's orders, stopping before its first incomplete folder, and return the facts."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(DIM_USERS, DIM_PRODUCTS)
    load_shops(warehouse, archive.lines())
    return warehouse.read(SHOP_FACTS)


def consolidate_shop_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all shops' raw files and return the facts with their shop and drop date, joined to the shared dimensions."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(DIM_USERS, DIM_PRODUCTS)
    landing_root = write_landing_files(
        with_path_components(archive.lines()).filter("drop_date IS NOT NULL")
    )
    consolidate_shops(warehouse, read_lines(spark, landing_root))
    star = Star(warehouse.read)
    user_columns = ("email", "zip")
    product_columns = ("price", "vendor", "is_current")
    dimensions = {
        "user_sk": star.profiles(*user_columns),
        "product_sk": star.versions(*product_columns),
    }
    facts = join_dimensions(warehouse.read(FACT_ORDERS.with_origin), dimensions)
    return facts.select(
        extract_base_path("source", landing_root).alias("base"),
        "drop_date",
        *FACT_ORDERS.columns,
        *user_columns,
        *product_columns,
    )


def refresh_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Build daily category totals from the stored facts, then load all orders drops and refresh the affected dates."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy(DIM_USERS, DIM_PRODUCTS, FACT_ORDERS)
    refresh_totals(warehouse)
    publish_orders(warehouse, archive.drops(ORDERS))
    refresh_totals(warehouse)
    return warehouse.read(CATEGORY_TOTALS)
