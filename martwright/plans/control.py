"""Control records that track each named load's watermark: the date up to which drops are committed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.schema import FEEDS, LOAD_WATERMARKS
from martwright.sinks.changes import replace
from martwright.sinks.database import Database
from martwright.sinks.warehouse import Warehouse
from martwright.sources.literals import create_single_row_df

DEFAULT_LOAD_NAME = "sales"
DEFAULT_LANDING_PATH = "data/raw/sales"


def read_watermark(
    warehouse: Warehouse | Database, name: str = DEFAULT_LOAD_NAME
) -> date | None:
    """Return the date of a load's last committed drop, or None if it has no record or no watermark."""
    record = warehouse.read(LOAD_WATERMARKS).filter(F.col("etl_name") == name).first()
    return record.loaded_until if record else None


def upsert_watermark(
    watermarks: DataFrame, loaded_until: date, name: str = DEFAULT_LOAD_NAME
) -> DataFrame:
    """Return the control records with a load's watermark overwritten unconditionally, or inserted if missing."""
    record = create_single_row_df(
        watermarks.sparkSession,
        LOAD_WATERMARKS.columns,
        etl_name=name,
        loaded_until=loaded_until,
    )
    return (
        watermarks.filter(F.col("etl_name") != name)
        .unionByName(record)
        .hint("rebalance")
    )


def commit_watermark(
    warehouse: Warehouse, loaded_until: date, name: str = DEFAULT_LOAD_NAME
) -> None:
    """Publish a load's new watermark."""
    warehouse.publish(
        replace(
            LOAD_WATERMARKS,
            upsert_watermark(warehouse.read(LOAD_WATERMARKS), loaded_until, name),
        )
    )


def find_next_drops(
    watermarks: DataFrame,
    drops: DataFrame,
    base_path: str = DEFAULT_LANDING_PATH,
    name: str = DEFAULT_LOAD_NAME,
) -> DataFrame:
    """Return the next drop and its three file paths for each load, including ``name`` even if it has no record.

    The next drop is the earliest ``drop_date`` after the watermark, so a watermark that matches no drop date
    still advances. ``nodata`` is true if there is no next drop.
    """
    default_record = create_single_row_df(
        watermarks.sparkSession, LOAD_WATERMARKS.columns, etl_name=name
    )
    records = (
        watermarks.unionByName(default_record)
        .groupBy("etl_name")
        .agg(F.expr("max(loaded_until) AS loaded_until"))
    )
    drop_dates = (
        drops.select("drop_date").distinct().agg(F.collect_list("drop_date")).scalar()
    )
    next_drops = records.withColumn("days", drop_dates).selectExpr(
        "etl_name",
        "loaded_until",
        "array_min(filter(days, day -> loaded_until IS NULL OR day > loaded_until)) AS next_date",
    )
    drop_dir = F.concat(F.lit(f"{base_path}/"), F.expr("string(next_date)"))
    paths = (
        F.concat(drop_dir, F.lit(f"/{feed.file_name}")).alias(f"{feed.name}_csv")
        for feed in FEEDS
    )
    return next_drops.select(
        "etl_name",
        "loaded_until",
        F.expr("next_date IS NULL AS nodata"),
        "next_date",
        *paths,
    )
