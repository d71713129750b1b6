"""Sequence packing tests: check chunks against the tokenizer library and bin counts against an exact solver."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PythonException

from martwright.llm import queries
from martwright.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from martwright.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from martwright.llm.vocabularies import vocabulary_path
from tests.comparing import collect_multiset
from tests.llm.corpora import (
    create_corpus_df,
    generate_edge_case_documents,
    with_conflicting_columns,
)
from tests.llm.test_tokens import reference_token_ids, packed


def reference_chunks(documents, capacity):
    for (doc_id, _), ids in zip(
        documents,
        reference_token_ids(queries.PACKING_TOKENIZER, [text for _, text in documents]),
    ):
        ids.append(1)
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(
                ids[start : start + capacity]
            ), packed(ids[start : start + capacity])


def validate_and_count_sequences(rows, capacity):
    """Assert that every sequence is contiguous and within capacity, then return the sequence count."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def compute_min_bins(sizes, capacity):
    """Compute the minimum bin count using dynamic programming over subsets."""
    dp = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        previous_states = (
            (*dp[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        )
        dp.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for n, used, size in previous_states
            )
        )
    return dp[-1][0]


def test_packing_query_matches_reference_tokens_and_minimizes_sequences(
    spark, small_archive, given_documents
):
    rows = queries.packed_sequences(spark, small_archive).collect()
    expected = Counter(
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(given_documents, 4096)
    )
    assert Counter(row[:5] for row in rows) == expected
    assert validate_and_count_sequences(rows, 4096) == -(
        -sum(row.length for row in rows) // 4096
    )


def test_bin_completion_is_optimal_and_can_beat_best_fit():
    rng, num_improved = random.Random(0), 0
    for _ in range(400):
        capacity = rng.choice([12, 30, 100])
        low, high = rng.choice(
            [
                (1, capacity),
                (capacity // 5, capacity // 2),
                (capacity // 6, capacity * 2 // 3),
            ]
        )
        sizes = [rng.randint(low, high) for _ in range(rng.randint(1, 11))]
        bins = complete_bins(sizes, capacity, steps=10**6)
        assert Counter(size for bin_items in bins for size in bin_items) == Counter(
            sizes
        )
        assert max(map(sum, bins)) <= capacity
        assert (
            bin_count_lower_bound(sizes, capacity)
            <= len(bins)
            == compute_min_bins(sizes, capacity)
        )
        num_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert num_improved >= 3


def test_zero_step_budget_falls_back_to_best_fit():
    sizes = [5, 5, 4, 4, 3, 3, 3, 3]
    assert len(complete_bins(sizes, 10, steps=1000)) == 3
    assert (
        complete_bins(sizes, 10, steps=0)
        == best_fit_decreasing(sizes, 10)
        == [(5, 5), (4, 4), (3, 3, 3), (3,)]
    )


def test_edge_case_rows_are_packed_and_assembled(spark):
    documents = generate_edge_case_documents()
    chunks_df = tokenize_and_split(
        with_conflicting_columns(create_corpus_df(spark, documents)),
        vocabulary_path(queries.PACKING_TOKENIZER),
        1,
        512,
    )
    packed_df = pack_pieces(with_conflicting_columns(chunks_df), 512, lot_pieces=300)
    rows = packed_df.collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in rows) == Counter(
        reference_chunks(documents, 512)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(rows, 512)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_packing_is_independent_of_partitioning_with_many_duplicates(spark):
    length_expr = "if(id < 600, 1 + id * id % 61, 7) AS length"
    chunks_df = spark.range(900).selectExpr(
        "if(id < 600, id, NULL) AS doc_id", "0 AS piece", length_expr
    )
    single_partition_df, multi_partition_df = (
        pack_pieces(chunks_df.repartition(num_partitions), 64, lot_pieces=50)
        for num_partitions in (1, 7)
    )
    assert (
        collect_multiset(single_partition_df) == collect_multiset(multi_partition_df)
        and single_partition_df.count() == 900
    )
    assert validate_and_count_sequences(single_partition_df.collect(), 64)


def test_skewed_duplicate_chunks_fill_gaps_across_batches(unfriendly_spark):
    columns = (
        "if(id < 2000, id, NULL) AS doc_id",
        "0 AS piece",
        "if(id < 2000, 28L, 8L) AS length",
    )
    rows = pack_pieces(
        unfriendly_spark.range(3000).selectExpr(*columns), 64, lot_pieces=160
    ).collect()
    batch_sizes = Counter(row.sequence_id >> 32 for row in rows)
    assert sum(row.doc_id is None for row in rows) == 1000 and len(rows) == 3000
    assert max(batch_sizes.values()) <= 2 * 160
    # Packed separately, the duplicates would need 125 sequences on top of the 1,000 for the other chunks.
    assert validate_and_count_sequences(rows, 64) < 1025


def test_partial_sequences_are_repacked_across_batches(spark):
    chunks_df = spark.range(6400).selectExpr(
        "id AS doc_id", "0 AS piece", "8L AS length"
    )
    assert (
        validate_and_count_sequences(
            pack_pieces(chunks_df, 64, lot_pieces=300).collect(), 64
        )
        == 800
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(PythonException, match="1 to 8 tokens"):
        pack_pieces(
            spark.sql("SELECT 1L AS doc_id, 0 AS piece, 9L AS length"), 8
        ).collect()


def test_empty_input_returns_no_rows(spark):
    assert queries.build_packing_plan(create_corpus_df(spark, [])).count() == 0
