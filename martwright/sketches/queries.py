"""Approximate queries over an archive. Sketches are stored in a working copy of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.schema import FACT_ORDERS, ORDERS
from martwright.sketches.buyers import (
    BUYER_SKETCHES,
    update_buyer_sketches,
    estimate_trailing_buyers,
)
from martwright.sketches.distributions import find_hot_keys, revenue_quantiles
from martwright.sketches.membership import probe_bloom_filter, refresh_bloom_filter
from martwright.sources.archive import Archive


def approx_buyer_counts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate distinct buyers over trailing 1-, 7- and 28-day windows from stored daily sketches."""
    warehouse = Archive(spark, archive_dir).working_copy(FACT_ORDERS)
    update_buyer_sketches(warehouse)
    return estimate_trailing_buyers(warehouse.read(BUYER_SKETCHES))


def approx_revenue_quantiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per category and month."""
    return revenue_quantiles(Archive(spark, archive_dir).star())


def approx_hot_keys(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the users and products that account for about 1% or more of the rows in an orders drop."""
    return find_hot_keys(Archive(spark, archive_dir).drops(ORDERS))


def approx_loaded_screen(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Flag delivered order ids that may already be in the fact table, using a stored Bloom filter."""
    archive = Archive(spark, archive_dir)
    warehouse = archive.working_copy(FACT_ORDERS)
    refresh_bloom_filter(warehouse)
    return probe_bloom_filter(warehouse, archive.drops(ORDERS))
