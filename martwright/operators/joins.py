"""Dimension joins that handle skew, where one key, or null, accounts for a large share of the rows.

Spark's adaptive skew join doesn't apply when a side was just aggregated on the join key,
and a dimension nearly always is, to deduplicate its keys. Hence the explicit salting.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.short_keys import (
    find_compressible_keys,
    decompress_keys,
    compress_keys,
)
from martwright.operators.sizes import fits_broadcast, can_shuffle_hash_join
from martwright.session import get_shuffle_partitions

# Sampling only determines which keys to salt. Every row is joined either way.
SAMPLE_FRACTION = 0.01

JoinKey = tuple[str, ...]


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Run ``df.join(dimension, on, how)`` as a left, inner, semi or anti join whose left side may be skewed.

    If either side is small, Spark chooses the join strategy. Otherwise hot keys are detected in a sample
    and salted. If ``df`` is expensive to compute, pass a cheaper DataFrame to sample as ``skewed_like``.
    """
    key = (on,) if isinstance(on, str) else tuple(on)
    return _join_all(
        df, {key: dimension}, how, df if skewed_like is None else skewed_like
    )


def join_dimensions(
    df: DataFrame, dimensions: Mapping[str | JoinKey, DataFrame], by_hash: bool = False
) -> DataFrame:
    """Left-join one dimension per join key, sampling ``df`` once for all of them.

    Surrogate keys are compressed if ``df`` has to be shuffled. ``by_hash``, meant for dimensions with one row per key,
    uses a shuffle hash join where the dimension fits in task memory, which avoids the sort and its spills.
    """
    dimensions_by_key = {
        (on,) if isinstance(on, str) else on: dimension
        for on, dimension in dimensions.items()
    }
    return _join_all(df, dimensions_by_key, "left", df, shorten=True, by_hash=by_hash)


def prune_dimension(dimension: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large dimension to the keys used by a small batch; in any other case, return it unchanged.

    The batch's keys are broadcast to the scan, so frequent small loads never shuffle the whole dimension.
    """
    if fits_broadcast(batch) and not fits_broadcast(dimension):
        return dimension.join(F.broadcast(batch.select(key)), key, "left_semi")
    return dimension


def _join_all(
    df: DataFrame,
    dimensions: Mapping[JoinKey, DataFrame],
    how: str,
    sample_source: DataFrame,
    shorten: bool = False,
    by_hash: bool = False,
) -> DataFrame:
    shuffle_keys = [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    per_partition_keys = [(*key, "spark_partition_id()") for key in shuffle_keys]
    needs_shuffle, compressible_keys = (
        bool(shuffle_keys) and not fits_broadcast(sample_source),
        {},
    )
    hash_join_keys = [
        key
        for key in shuffle_keys
        if by_hash
        and needs_shuffle
        and can_shuffle_hash_join(dimensions[key], sample_source)
    ]
    if needs_shuffle and shorten:
        compressible_keys = find_compressible_keys(
            df,
            *dimensions.values(),
            joined_on={name for key in dimensions for name in key},
        )
        df, sample_source = compress_keys(df, compressible_keys), compress_keys(
            sample_source, compressible_keys
        )
        # Spark estimates binary columns as wider than strings, so it might stop broadcasting a compressed dimension.
        dimensions = {
            key: compress_keys(
                dimension if key in shuffle_keys else F.broadcast(dimension),
                compressible_keys,
            )
            for key, dimension in dimensions.items()
        }
    hot_hashes = (
        _find_hot_key_hashes(sample_source, shuffle_keys + per_partition_keys)
        if needs_shuffle
        else {}
    )
    if any(key in hot_hashes for key in per_partition_keys):
        # A hot key concentrated in a few splits, e.g. from a compressed file, gets few salts unless repartitioned.
        df = df.repartition(get_shuffle_partitions(df.sparkSession))
    for key, dimension in dimensions.items():
        if key in hash_join_keys:
            dimension = dimension.hint("shuffle_hash")
        if key in hot_hashes:
            df = _salted_join(df, dimension, key, how, hot_hashes[key])
        else:
            df = df.join(dimension, list(key), how)
    return decompress_keys(df, compressible_keys) if compressible_keys else df


def _key_hash_sql(key: JoinKey) -> str:
    return f"xxhash64({', '.join(key)})"


def _find_hot_key_hashes(
    df: DataFrame, keys: Sequence[JoinKey]
) -> dict[JoinKey, list[int]]:
    """Return, per join key, the hashes of values that each fill at least half of an average shuffle partition."""
    # Prepend a constant to the key hashes. It occurs in every row, so it sorts first and its count is the sample size.
    hashes = df.selectExpr(
        f"array(0L, {', '.join(map(_key_hash_sql, keys))}) AS hashes"
    ).sample(SAMPLE_FRACTION, seed=0)
    counts = (
        hashes.selectExpr("posexplode(hashes) AS (place, hash)")
        .groupBy("place", "hash")
        .count()
    )
    # At most this many values per key can reach the threshold.
    max_hot_values = 2 * get_shuffle_partitions(df.sparkSession)
    top_counts = counts.orderBy(F.desc("count"), "place").take(
        1 + max_hot_values * len(keys)
    )
    hot_hashes = defaultdict(list)
    for position, key_hash, count in top_counts[1:]:
        if count * max_hot_values >= top_counts[0]["count"]:
            hot_hashes[keys[position - 1]].append(key_hash)
    return hot_hashes


def _salted_join(
    df: DataFrame,
    dimension: DataFrame,
    key: JoinKey,
    how: str,
    hot_hashes: Sequence[int],
) -> DataFrame:
    """Join with hot keys salted by input partition id, which spreads even identical rows and is stable on task retry."""
    is_hot = (
        f"{_key_hash_sql(key)} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    )
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.selectExpr(
        "*", f"if({is_hot}, spark_partition_id() % {num_salts}, 0) AS _salt"
    )
    replicated = dimension.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")
