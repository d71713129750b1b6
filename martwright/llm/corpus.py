"""Spark helpers shared by the corpus operators: row keys, joins and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.columns import with_column_no_pushdown
from martwright.operators.sizes import fits_broadcast
from martwright.scratch import materialize
from martwright.session import default_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maximum number of rows in the bitmap that ``join_few`` broadcasts; each row holds one 64-bit word.
_BITMAP_WORDS = 1 << 20

ROW_KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"


def row_key() -> Column:
    """Build a key that identifies documents even with null or duplicate ids, and sorts by id with nulls last.

    Rows with the same id and text share a key, so they count as one document and get the same result.
    """
    doc_id = F.col("doc_id").cast("bigint")
    fields = (
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("row_key")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Return each row as a ``row_key`` and a ``document`` struct, avoiding name collisions with temporary columns."""
    return docs.select(row_key(), F.struct("*").alias("document"))


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory and delete the shuffle files that are no longer needed."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, label)


def _adaptive_join(
    rows: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames, broadcasting a side only after adaptive query execution (AQE) has measured its size.

    Spark's estimate is based on compressed file sizes and ignores that ``explode`` multiplies rows, so
    broadcasting a side that is estimated to be small can run out of memory.
    """
    may_broadcast = fits_broadcast(rows) or fits_broadcast(right)
    return rows.join(right.hint("merge") if may_broadcast else right, key, how)


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate while allowing AQE to split skewed partitions.

    Spark skips skew handling when a join reuses an aggregate's partitioning, so the join key is re-projected.
    """
    return _adaptive_join(
        rows, with_column_no_pushdown(summary, key, F.col(key)), key, how
    )


def join_few(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Run a highly selective inner join without shuffling all of ``rows``.

    A bitmap of the key hashes in ``wanted`` filters out most non-matching rows before the shuffle. Its size is fixed,
    so beyond about ten million keys the false positive rate grows until this degrades to a plain join.
    """
    wanted = stored(wanted, "wanted-keys")
    key_hash = F.xxhash64(key)
    word = F.pmod(F.shiftright(key_hash, 6), _BITMAP_WORDS)
    mask = F.call_function("shiftleft", F.expr("1L"), key_hash % 64)
    bitmap = wanted.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    in_bitmap = (word == F.col("word")) & (mask.bitwiseAND(F.col("bits")) != 0)
    return _adaptive_join(
        rows.join(F.broadcast(bitmap), in_bitmap, "left_semi"), wanted, key
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
