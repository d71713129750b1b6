"""Test multi-index hashing against brute-force nearest-neighbour search."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.llm import queries
from martwright.llm.hamming_search import (
    MultiIndex,
    find_nearest_codes,
    binary_quantize,
)
from tests.comparing import collect_multiset, get_query_plan
from tests.llm.corpora import with_conflicting_columns


def create_binary_codes_df(spark, rows):
    ids, codes = list(zip(*rows)) or ((), ())
    return spark.createDataFrame(
        pa.table(
            {"id": pa.array(ids, pa.int64()), "code": pa.array(codes, pa.binary())}
        )
    )


def reference_nearest_neighbors(rows, query_rows, k):
    rows, query_rows = (
        {(row_id, code) for row_id, code in side if row_id is not None and code}
        for side in (rows, query_rows)
    )
    neighbours = Counter()
    for query_id, query_code in query_rows:
        candidates = (
            (row_id, int.from_bytes(code))
            for row_id, code in rows
            if len(code) == len(query_code)
        )
        ranked = sorted(
            ((int.from_bytes(query_code) ^ code).bit_count(), row_id)
            for row_id, code in candidates
        )
        neighbours.update(
            (query_id, rank, row_id, distance)
            for rank, (distance, row_id) in enumerate(ranked[:k], 1)
        )
    return neighbours


def test_nearest_embeddings_query_matches_reference(spark, large_archive):
    embeddings = pq.read_table(f"{large_archive}/embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], np.packbits(np.array(row["embedding"]) > 0).tobytes())
        for row in embeddings
    ]
    expected = reference_nearest_neighbors(
        rows, [row for row in rows if row[0] % 100 == 0], 10
    )
    assert (
        collect_multiset(queries.nearest_embeddings(spark, large_archive)) == expected
    )


@pytest.mark.parametrize("k", [1, 7])
def test_handles_ties_duplicates_nulls_and_mixed_code_lengths(unfriendly_spark, k):
    rng = random.Random(k)
    rows = [
        (row_id, rng.randbytes(rng.choice([1, 8, 8, 21]))) for row_id in range(1200)
    ]
    rows += [(row_id, bytes(8)) for row_id in range(-600, 0)]
    rows += [
        rows[0],
        (0, bytes(8)),
        (None, bytes(8)),
        (5000, None),
        (5001, b""),
        (5002, bytes(3)),
        (5003, bytes(512)),
    ]
    query_rows = [*rows[::40], *rows[-7:], (9000, bytes(5))]
    input_dfs = (
        with_conflicting_columns(create_binary_codes_df(unfriendly_spark, side))
        for side in (rows, query_rows)
    )
    assert collect_multiset(
        find_nearest_codes(*input_dfs, k, shard_rows=250, block_queries=12)
    ) == reference_nearest_neighbors(rows, query_rows, k)


def test_search_stops_early_once_top_k_is_final(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 256, (5000, 8), np.uint8)
    index = MultiIndex(np.arange(5000), codes)
    probe_calls = []
    original_probe = index._probe
    monkeypatch.setattr(
        index, "_probe", lambda *args: probe_calls.append(args) or original_probe(*args)
    )
    assert index.nearest(codes[[17]] ^ np.eye(1, 8, dtype=np.uint8), 1).tolist() == [
        [0],
        [17],
        [1],
    ]
    assert len(probe_calls) == 2


def test_distance_bound_from_other_shards_prunes_search(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 256, (5000, 8), np.uint8)
    index = MultiIndex(np.arange(5000), codes)
    probe_calls = []
    original_probe = index._probe
    monkeypatch.setattr(
        index, "_probe", lambda *args: probe_calls.append(args) or original_probe(*args)
    )
    assert index.nearest(codes[[17]], 10, bounds=np.array([3])).tolist() == [
        [0],
        [17],
        [0],
    ]
    assert len(probe_calls) == 4


def test_close_neighbours_across_shards_skip_second_search_pass(spark):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(60)]
    clustered_codes = [
        centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        for centre in centres
        for _ in range(12)
    ]
    rows = [(row_id, code.to_bytes(8)) for row_id, code in enumerate(clustered_codes)]
    result_df = find_nearest_codes(
        create_binary_codes_df(spark, rows),
        create_binary_codes_df(spark, rows[::9]),
        10,
        shard_rows=60,
    )
    assert "InArrow" not in get_query_plan(result_df)
    assert collect_multiset(result_df) == reference_nearest_neighbors(
        rows, rows[::9], 10
    )


def test_large_query_batch_handles_skewed_bucket():
    rng = np.random.default_rng(1)
    ids = rng.permutation(9000)
    codes = rng.integers(0, 256, (9000, 8), np.uint8)
    codes[::3, :4] = 0
    distances = np.bitwise_count(codes[:600].view(np.uint64) ^ codes.view(np.uint64).T)
    top_indices = np.lexsort((np.broadcast_to(ids, distances.shape), distances))[:, :5]
    expected = (
        np.arange(600).repeat(5),
        ids[top_indices].ravel(),
        np.take_along_axis(distances, top_indices, 1).ravel(),
    )
    assert np.array_equal(MultiIndex(ids, codes).nearest(codes[:600], 5), expected)


def test_binary_quantize_sets_bits_for_positive_values(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, -3.0, 4.0, 5.0], [], None]
    vectors_df = spark.createDataFrame(
        pa.table({"vector": pa.array(vectors, pa.list_(pa.float32()))})
    )
    codes = [
        code
        for (code,) in vectors_df.select(binary_quantize(F.col("vector"))).collect()
    ]
    assert codes == [bytes([0b10000101, 128]), None, None]


def test_empty_codes_or_queries_return_no_rows(spark):
    codes_df = create_binary_codes_df(spark, [(1, b"a")])
    empty_df = create_binary_codes_df(spark, [])
    assert (
        find_nearest_codes(empty_df, codes_df, 3).count()
        == find_nearest_codes(codes_df, empty_df, 3).count()
        == 0
    )
