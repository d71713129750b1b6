"""Entry points for running the account and basket analyses on an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.graphs.accounts import link_accounts, fuzzy_match_accounts
from martwright.graphs.baskets import build_baskets
from martwright.graphs.bundles import find_affinity_pairs, find_frequent_itemsets
from martwright.graphs.centrality import compute_product_pagerank
from martwright.graphs.customers import build_golden_records
from martwright.schema import DIM_USERS, ORDERS, USERS
from martwright.sources.archive import Archive


def link_duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that are transitively linked by a shared email, or a shared name and postal address."""
    return link_accounts(Archive(spark, folder).drops(USERS))


def golden_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one record per group of linked accounts, with the latest known value of each attribute."""
    return build_golden_records(Archive(spark, folder).drops(USERS))


def similar_account_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of stored accounts that are likely duplicates, based on fuzzy name matching."""
    return fuzzy_match_accounts(Archive(spark, folder).stored(DIM_USERS))


def product_affinity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least three checkouts, with their lift."""
    return find_affinity_pairs(build_baskets(Archive(spark, folder).drops(ORDERS)))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return bundle candidates: all itemsets that occur in at least five checkouts."""
    return find_frequent_itemsets(build_baskets(Archive(spark, folder).drops(ORDERS)))


def copurchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return compute_product_pagerank(build_baskets(Archive(spark, folder).drops(ORDERS)))
