"""CSV scans and data quality checks on an archive. Side outputs go to a new warehouse in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.facts import select_rejects
from martwright.quality import drops, raw_files
from martwright.quality.health import health_of
from martwright.quality.integrity import count_integrity_violations
from martwright.schema import (
    DIM_PRODUCTS,
    DIM_USERS,
    FEEDS,
    ORDERS,
    PRODUCTS,
    REJECTED_ORDERS,
    USERS,
    Feed,
)
from martwright.sources import lines
from martwright.sources.archive import Archive


def _read_validated_lines(archive: Archive, feed: Feed) -> DataFrame:
    parsed_lines = lines.materialize_lines(
        lines.parse_data_lines(lines.filter_feed_lines(archive.lines(), feed))
    )
    archive.keep(lines.QUARANTINED_LINES, lines.get_malformed_lines(parsed_lines))
    return parsed_lines


def _read_all_drops(archive: Archive) -> dict[Feed, DataFrame]:
    return {feed: archive.drops(feed) for feed in FEEDS}


def _read_validated_drops(archive: Archive) -> dict[Feed, DataFrame]:
    drops_by_feed = _read_all_drops(archive)
    return drops_by_feed | {
        ORDERS: drops.validate_orders(
            drops_by_feed, archive.stored(DIM_USERS), archive.stored(DIM_PRODUCTS)
        )
    }


def scan_orders_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read all raw orders files into one schema, quarantining malformed lines."""
    return lines.scan_orders(_read_validated_lines(Archive(spark, folder), ORDERS))


def scan_users_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read all raw users files into one schema, quarantining malformed lines."""
    return lines.scan_users(_read_validated_lines(Archive(spark, folder), USERS))


def scan_products_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read all raw products files and add each row's change hash, quarantining malformed lines."""
    return lines.scan_products(_read_validated_lines(Archive(spark, folder), PRODUCTS))


def quarantine_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine all invalid raw lines and return them with their path, line number and reason."""
    archive = Archive(spark, folder)
    return archive.keep(
        lines.QUARANTINED_LINES, raw_files.unusable_lines(archive.lines())
    )


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the data type of each column in each raw file."""
    return raw_files.column_types(Archive(spark, folder).lines())


def csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw files whose header differs from their feed's schema."""
    return raw_files.header_drift(Archive(spark, folder).lines())


def drop_folder_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List each shop's drop folders and whether they can be loaded."""
    return raw_files.folder_inventory(Archive(spark, folder).lines())


def order_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the orders that fail validation as of their own drop, each with its reject reason."""
    archive = Archive(spark, folder)
    rejects = archive.keep(
        REJECTED_ORDERS, select_rejects(_read_validated_drops(archive)[ORDERS])
    )
    return rejects.selectExpr(
        "id AS order_id", "drop_date", "user_id", "product_id", "reason"
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals per feed and drop."""
    return drops.for_each_feed(
        drops.control_totals, _read_validated_drops(Archive(spark, folder))
    )


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of every drop to help detect broken exports."""
    return drops.for_each_feed(
        drops.column_profile, _read_all_drops(Archive(spark, folder))
    )


def drop_health_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each drop for a sharp decline in row count or column fill rate since the previous drop."""
    return health_of(_read_all_drops(Archive(spark, folder)))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report ids duplicated within a drop, distinguishing exact duplicates from conflicting rows."""
    return drops.for_each_feed(
        drops.repeated_ids, _read_all_drops(Archive(spark, folder))
    )


def cast_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values that are nulled or rounded when cast to the warehouse types."""
    return drops.for_each_feed(
        drops.cast_losses, _read_all_drops(Archive(spark, folder))
    )


def late_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report late-arriving orders per drop and order month."""
    return drops.compute_lateness(Archive(spark, folder).drops(ORDERS))


def star_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the stored tables for null or duplicate keys, invalid current flags, orphan facts and bad date keys."""
    return count_integrity_violations(Archive(spark, folder).star())
