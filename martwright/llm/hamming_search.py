"""Exact nearest-neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Each code is split into m segments, with one hash table per segment. The tables are probed round-robin at radii
0, 0, ... 1, 1, ... After s probes in total, any code not yet found differs from the query in at least s bits, so the
search stops as soon as its k-th smallest verified distance is less than s.

A single shard holds few of a query's neighbours, so searching it independently would require a much larger radius,
at exponentially growing cost. All shards therefore run a shallow first pass and merge their verified candidates.
This resolves queries with close neighbours and gives each remaining query a distance upper bound for every shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.batches import (
    flatten_bytes,
    expand_group_indices,
    sizes_to_offsets,
    configure_workers,
    chunk_by_size,
)
from martwright.llm.corpus import join_summary, stored

SHARD_ROWS = 1 << 20
BLOCK_QUERIES = 1 << 15

# Limit the size of the intermediate arrays allocated during a search.
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 1 << 15


def binary_quantize(vector: Column) -> Column:
    """Quantize a vector to a binary code with one bit per component, set if the component is positive.

    Null and NaN components become zero bits, and the code is zero-padded to whole bytes.
    Returns null for a null or empty vector.
    """

    def encode_hex_byte(offset: Column) -> Column:
        bits = (
            F.when(
                F.nanvl(F.get(vector, offset + n), F.lit(0.0)) > 0, 128 >> n
            ).otherwise(0)
            for n in range(8)
        )
        return F.lpad(F.hex(sum(bits)), 2, "0")

    offsets = F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(offsets, encode_hex_byte), "")),
    )


def find_nearest_codes(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the ``k`` nearest corpus rows for each query by Hamming distance.

    The output columns are ``query_id``, ``rank`` (1-based), ``neighbour_id`` and ``distance`` (in bits).

    Both inputs have an integer ``id`` and a binary ``code``; other columns are ignored. Ties go to the smaller id,
    and a query present in the corpus matches itself. Only codes of equal length are compared, so a query may get
    fewer than ``k`` rows, and none from an empty table. Rows and queries with a null id or a null or empty code
    are dropped. Both inputs are deduplicated on ``(id, code)``, so an id with several codes counts once per code.

    The corpus is hash-partitioned into shards and the queries into blocks. Each task indexes one shard and searches
    it for one block of queries.
    """
    if k < 1:
        raise ValueError("k must be positive")
    configure_workers(corpus_df.sparkSession)
    # Among rows with the same code, only the k smallest ids can appear in any result.
    ranked_df = _get_valid_codes(corpus_df).withColumn(
        "copy", F.row_number().over(Window.partitionBy("code").orderBy("id"))
    )
    corpus_df = stored(ranked_df.filter(F.col("copy") <= k).drop("copy"), "codes")
    queries_df = stored(_get_valid_codes(queries_df), "query-codes")
    num_shards = _count_partitions(corpus_df, shard_rows)

    def search(
        query_codes_df: DataFrame, num_blocks: int, first_look: bool
    ) -> DataFrame:
        def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, k, first_look)

        shard_groups = _replicate_to_grid(
            corpus_df, "shard", num_shards, "block", num_blocks
        ).groupBy("shard", "block", "width")
        query_groups = _replicate_to_grid(
            query_codes_df, "block", num_blocks, "shard", num_shards
        ).groupBy("shard", "block", "width")
        candidates_df = shard_groups.cogroup(query_groups).applyInArrow(
            search_cogroup, "code binary, neighbour_id bigint, distance int"
        )
        rank = F.row_number().over(
            Window.partitionBy("code").orderBy("distance", "neighbour_id")
        )
        return candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k)

    query_codes_df = queries_df.selectExpr(
        "code", "bit_length(code) AS bound"
    ).distinct()
    first_pass_df = stored(
        search(
            query_codes_df,
            _count_partitions(queries_df, block_queries),
            first_look=True,
        ),
        "close-neighbours",
    )
    kth_distance_df = first_pass_df.filter(F.col("rank") == k).select(
        "code", "distance"
    )
    bounds_df = (
        query_codes_df.union(kth_distance_df)
        .groupBy("code")
        .agg(F.min("bound").alias("bound"))
    )
    unresolved_df = stored(
        bounds_df.filter("bound >= length(code)"), "unsettled-queries"
    )
    top_k_df = first_pass_df.join(unresolved_df, "code", "left_anti")
    if not unresolved_df.isEmpty():
        top_k_df = top_k_df.unionByName(
            search(
                unresolved_df,
                _count_partitions(unresolved_df, block_queries),
                first_look=False,
            )
        )
    return join_summary(queries_df, top_k_df, "code").selectExpr(
        "id AS query_id", "rank", "neighbour_id", "distance"
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, first_look: bool
) -> pa.Table:
    """Return a shard's top-k rows for each query in a block. ``first_look`` limits probing to one step per code byte."""
    query_codes = block["code"].combine_chunks()
    matches = np.empty((3, 0), np.int64)
    if len(shard) and len(block):
        index = MultiIndex(
            shard["id"].to_numpy(), _to_byte_matrix(shard["code"].combine_chunks())
        )
        query_matrix = _to_byte_matrix(query_codes)
        matches = index.nearest(
            query_matrix,
            k,
            block["bound"].to_numpy(),
            steps=query_matrix.shape[1] if first_look else None,
        )
    query_idx, neighbour_ids, distances = matches
    return pa.table(
        {
            "code": query_codes.take(query_idx),
            "neighbour_id": neighbour_ids,
            "distance": distances.astype(np.int32),
        }
    )


def _count_partitions(df: DataFrame, rows_per_partition: int) -> int:
    """Return the partition count for one grid axis, enough to meet the size limit and give every core a grid cell."""
    return max(
        math.isqrt(df.sparkSession.sparkContext.defaultParallelism) + 1,
        -(-df.count() // rows_per_partition),
    )


def _get_valid_codes(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr("bigint(id) AS id", "code")
        .filter("id IS NOT NULL AND length(code) > 0")
        .distinct()
    )


def _replicate_to_grid(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    return df.selectExpr(
        "*",
        f"int(pmod(xxhash64(code), {num_partitions})) AS {partition_col}",
        f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        "length(code) AS width",
    )


def _to_byte_matrix(codes: pa.Array) -> np.ndarray:
    return flatten_bytes(codes)[0].reshape(len(codes), -1)


@cache
def _bit_flip_masks(bits: int, radius: int) -> np.ndarray:
    """Return all masks of width ``bits`` with exactly ``radius`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)) == radius)


class MultiIndex:
    """Per-segment hash tables for one shard. Segments have about log2(rows) bits, so a bucket holds about one row."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray) -> None:
        id_order = np.argsort(ids, kind="stable")
        self._ids, codes = ids[id_order], codes[id_order]
        self._bits, self._words = 8 * codes.shape[1], self._words_of(codes)
        self._segments = np.array_split(
            np.arange(self._bits), -(-self._bits // (len(codes).bit_length() + 1))
        )
        self._tables = [
            (
                np.argsort(keys, kind="stable"),
                sizes_to_offsets(np.bincount(keys, minlength=1 << len(segment))),
            )
            for keys, segment in zip(self._keys_of(codes), self._segments)
        ]

    def nearest(
        self,
        queries: np.ndarray,
        k: int,
        bounds: np.ndarray | None = None,
        steps: int | None = None,
    ) -> np.ndarray:
        """Return the nearest neighbours as a 3 x n array of query indices, neighbour ids and Hamming distances.

        ``bounds`` gives the maximum distance to search for each query. ``steps`` limits the number of table probes,
        so neighbours at a distance of ``steps`` or more may be missed.
        """
        bounds = np.full(len(queries), self._bits) if bounds is None else bounds
        results = []
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            query_idx, distances, row_idx = self._search(
                queries[batch], k, bounds[batch].copy(), steps or self._bits + 1
            )
            results.append(np.stack((start + query_idx, self._ids[row_idx], distances)))
        return np.hstack(results)

    def _search(
        self, queries: np.ndarray, k: int, bounds: np.ndarray, steps: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, distances and row indices of the top-k matches for a batch of queries.

        Each (query, distance, row) is packed into one integer, so a single sort both ranks the candidates and makes
        duplicates adjacent.
        """
        keys = self._keys_of(queries)
        words = self._words_of(queries)
        top_k = np.empty(0, np.int64)
        shape = (len(queries), self._bits + 1, len(self._ids))
        for step in range(steps):
            active_queries = np.flatnonzero(bounds >= step)
            if not len(active_queries):
                break
            radius, segment = divmod(step, len(self._segments))
            for key_idx, row_idx in self._probe(
                segment, keys[segment][active_queries], radius
            ):
                query_idx = active_queries[key_idx]
                distances = np.bitwise_count(
                    self._words[row_idx] ^ words[query_idx]
                ).sum(axis=1, dtype=np.int64)
                within_bound = distances <= bounds[query_idx]
                if within_bound.any():
                    candidates = np.ravel_multi_index(
                        (
                            query_idx[within_bound],
                            distances[within_bound],
                            row_idx[within_bound],
                        ),
                        shape,
                    )
                    top_k = np.sort(np.append(top_k, candidates))
                    top_k = top_k[np.diff(top_k, prepend=-1) > 0]
                    query_idx, distances, _ = np.unravel_index(top_k, shape)
                    rank = expand_group_indices(np.bincount(query_idx))[1] + 1
                    top_k, bounds[query_idx[rank == k]] = (
                        top_k[rank <= k],
                        distances[rank == k],
                    )
        return np.unravel_index(top_k, shape)

    def _probe(
        self, segment: int, keys: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of key and row indices for all pairs whose segments differ in exactly ``radius`` bits."""
        sorted_rows, offsets = self._tables[segment]
        flip_masks = _bit_flip_masks(len(self._segments[segment]), radius)
        for key_batch in chunk_by_size(
            np.full(len(keys), len(flip_masks)), _CANDIDATE_BATCH_SIZE
        ):
            buckets = (keys[key_batch, None] ^ flip_masks).ravel()
            bucket_starts = offsets[buckets]
            bucket_sizes = offsets[buckets + 1] - bucket_starts
            for bucket_batch in chunk_by_size(bucket_sizes, _CANDIDATE_BATCH_SIZE):
                bucket_idx, offset_in_bucket = expand_group_indices(
                    bucket_sizes[bucket_batch]
                )
                yield key_batch.start + (bucket_batch.start + bucket_idx) // len(
                    flip_masks
                ), sorted_rows[
                    bucket_starts[bucket_batch][bucket_idx] + offset_in_bucket
                ]

    def _keys_of(self, codes: np.ndarray) -> list[np.ndarray]:
        return [
            sum(
                (codes[:, bit // 8].astype(np.int64) >> bit % 8 & 1) << shift
                for shift, bit in enumerate(segment)
            )
            for segment in self._segments
        ]

    @staticmethod
    def _words_of(codes: np.ndarray) -> np.ndarray:
        return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)
