"""Document fingerprinting and near-duplicate search using permuted block tables (Manku et al., WWW 2007).

If the bits are split into ``radius + 1`` blocks, two fingerprints within the Hamming radius match on at least one.
Each table's prefix consists of one such block plus one block of the remaining bits, split the same way. Only
fingerprints with the same prefix are compared. Oversized buckets are split by adding another block to the prefix,
which bounds the number of fingerprints a task compares without missing any matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.corpus import join_summary, stored
from martwright.llm.simhash import BITS, term_simhash

RADIUS = 3
BUCKET_ROWS = 512


class _PermutedTable(NamedTuple):
    """Bitmasks of a table's prefix and skipped blocks. A pair matching on a skipped block belongs to another table."""

    front: int = 0
    passed_over: tuple[int, ...] = ()

    def refined(self, radius: int) -> list[_PermutedTable]:
        bits = 1 << np.arange(BITS, dtype=np.int64)
        blocks = [
            int(block.sum())
            for block in np.array_split(bits[bits & self.front == 0], radius + 1)
        ]
        return [
            _PermutedTable(self.front | block, (*self.passed_over, *blocks[:i]))
            for i, block in enumerate(blocks)
        ]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the weighted-term SimHash of its full text as ``fingerprint``.

    Identical texts get the same fingerprint; texts that are null, empty or have no terms get zero. Null ids and
    duplicate rows pass through, other columns are ignored, and empty input gives empty output.
    """
    return docs.select("doc_id", term_simhash(F.col("text")).alias("fingerprint"))


def find_close_pairs(
    df: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``radius`` bits once, with ``fingerprint`` < ``other``.

    Fingerprints are deduplicated and nulls dropped. Other columns are ignored, and empty input gives empty output.
    """
    matches = _find_bucket_matches(_deduplicate_fingerprints(df), radius, bucket_rows)
    return matches.select(
        "fingerprint", F.explode("close.fingerprint").alias("other")
    ).filter("fingerprint < other")


def count_neighbours(
    df: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Add ``n_close``, the number of other rows with a ``fingerprint`` within ``radius`` bits, including duplicates.

    The count is null for a null fingerprint and replaces any existing ``n_close`` column. ``df`` is read twice.
    """
    distinct = _deduplicate_fingerprints(df)
    match_count = F.aggregate(
        "close.copies", F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    bucket_counts = _find_bucket_matches(distinct, radius, bucket_rows).select(
        "fingerprint", match_count.alias("copies")
    )
    all_counts = bucket_counts.unionByName(
        distinct.withColumn("copies", F.col("copies") - 1)
    )
    totals = all_counts.groupBy("fingerprint").agg(F.sum("copies").alias("n_close"))
    return join_summary(df.drop("n_close"), totals, "fingerprint", "left")


def _deduplicate_fingerprints(df: DataFrame) -> DataFrame:
    counts = (
        df.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.count("*").alias("copies"))
    )
    return stored(counts, "distinct-fingerprints")


def _find_bucket_matches(
    distinct: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return one row per fingerprint and shared bucket, with the matches belonging to that table in ``close``."""
    if not 0 <= radius < 16:
        raise ValueError("block tables serve radii from 0 to 15")

    def is_match(member: Column, candidate: Column) -> Column:
        differing_bits = member["fingerprint"].bitwiseXOR(candidate["fingerprint"])
        belongs_to_table = F.forall(
            "passed_over", lambda block: differing_bits.bitwiseAND(block) != 0
        )
        return F.bit_count(differing_bits).between(1, radius) & belongs_to_table

    def attach_matches(member: Column) -> Column:
        matches = F.filter("members", lambda candidate: is_match(member, candidate))
        return F.struct(
            member["fingerprint"].alias("fingerprint"), matches.alias("close")
        )

    # A bucket with more than 2**radius distinct values has enough bits left for another set of blocks.
    buckets = reduce(
        DataFrame.unionByName,
        _iter_buckets(distinct, radius, max(bucket_rows, 2**radius)),
    )
    return buckets.select(F.inline(F.transform("members", attach_matches)))


def _iter_buckets(
    distinct: DataFrame, radius: int, bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield the buckets with 2 to ``bucket_rows`` ``members`` at each depth. Larger ones are split at the next."""
    parents = dict(enumerate(_PermutedTable().refined(radius)))
    pending = distinct.withColumn("parent", F.explode(F.lit(list(parents))))
    while parents:
        tables = [
            (parent_id, table)
            for parent_id, parent in parents.items()
            for table in parent.refined(radius)
        ]
        table_rows = [
            {"table": i, "parent": parent_id, **table._asdict()}
            for i, (parent_id, table) in enumerate(tables)
        ]
        table_masks = distinct.sparkSession.createDataFrame(
            pa.Table.from_pylist(table_rows),
            "table int, parent int, front bigint, passed_over array<bigint>",
        )
        bucket_key = F.expr("struct(table, fingerprint & front AS front) AS bucket")
        entries = pending.join(table_masks, "parent").select(
            "fingerprint", "copies", bucket_key
        )
        bucket_sizes = (
            entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
        )
        candidates = stored(
            join_summary(entries, bucket_sizes, "bucket"), "shared-buckets"
        )
        small_buckets = candidates.filter(F.col("size") <= bucket_rows).groupBy(
            "bucket.table", "bucket.front"
        )
        members = small_buckets.agg(
            F.collect_list(F.struct("fingerprint", "copies")).alias("members")
        )
        yield members.join(table_masks, "table").select("members", "passed_over")
        pending = candidates.filter(F.col("size") > bucket_rows).withColumn(
            "parent", F.col("bucket.table")
        )
        parents = {
            table_id: tables[table_id][1]
            for (table_id,) in sorted(pending.select("parent").distinct().collect())
        }
