"""Test weighted SimHash fingerprints, and check block-table search against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from martwright.llm.fingerprints import (
    find_close_pairs,
    count_neighbours,
    fingerprint_documents,
)
from tests.comparing import collect_multiset
from tests.llm.corpora import (
    create_corpus_df,
    generate_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_near_duplicates import (
    find_pairs_within_radius,
    generate_clustered_fingerprints,
)


def create_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        pa.table({"fingerprint": pa.array(fingerprints, pa.int64())})
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_terms_are_weighted_by_frequency_and_length(spark):
    weights = {"a": 2 * 1, "café": 2 * 5, "extraordinarily": 1 * 12, "good": 1 * 4}
    hashes = {term: xxhash.xxh64_intdigest(term.encode(), 42) for term in weights}
    bit_sums = [
        sum(weights[term] * (2 * (hashes[term] >> bit & 1) - 1) for term in weights)
        for bit in range(64)
    ]
    (row,) = fingerprint_documents(
        create_corpus_df(spark, [(1, "A café, a CAFÉ: a extraordinarily-good!")])
    ).collect()
    assert row.fingerprint % 2**64 == sum(
        1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0
    )


def test_hamming_distance_grows_with_text_changes(spark):
    text = generate_text(1, 400)
    texts = [
        text,
        text,
        f"{text} end",
        f"{text[: len(text) * 3 // 4]} {generate_text(2, 100)}",
        generate_text(3, 400),
    ]
    fingerprints = dict(
        fingerprint_documents(create_corpus_df(spark, enumerate(texts))).collect()
    )
    identical, word_added, quarter_replaced, unrelated = (
        distance(fingerprints[0], fingerprints[i]) for i in range(1, 5)
    )
    assert identical == 0 and word_added <= 3 < quarter_replaced < unrelated


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    documents = generate_edge_case_documents()
    rows = fingerprint_documents(
        with_conflicting_columns(create_corpus_df(spark, documents))
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in documents
    )
    assert Counter(row.doc_id for row in rows if row.fingerprint == 0) == Counter(
        [1, 2, 3, None]
    )


@pytest.mark.parametrize("radius", [0, 1, 3])
def test_every_close_pair_is_found_once(spark, radius):
    fingerprints = generate_clustered_fingerprints(3, 900)
    pairs_df = find_close_pairs(
        create_fingerprints_df(spark, [*fingerprints, *fingerprints[:50], None]), radius
    )
    assert collect_multiset(pairs_df) == Counter(
        find_pairs_within_radius(fingerprints, radius)
    )


def test_skewed_buckets_are_split_without_losing_pairs(unfriendly_spark):
    fingerprints = [
        0,
        *(1 << a | 1 << b for a, b in combinations(range(0, 63, 3), 2)),
        *range(1, 64),
    ]
    pairs_df = find_close_pairs(
        create_fingerprints_df(unfriendly_spark, fingerprints), radius=2, bucket_rows=12
    )
    assert collect_multiset(pairs_df) == Counter(
        find_pairs_within_radius(set(fingerprints), 2)
    )


def test_neighbour_counts_include_duplicates(spark):
    df = with_conflicting_columns(
        create_fingerprints_df(spark, [0, 0, 0, 7, 15, 15, -1, None])
    ).withColumnRenamed("count", "n_close")
    counts_df = count_neighbours(df).select("fingerprint", "n_close")
    assert collect_multiset(counts_df) == Counter(
        {(0, 3): 3, (7, 5): 1, (15, 2): 2, (-1, 0): 1, (None, None): 1}
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = fingerprint_documents(create_corpus_df(spark, []))
    assert find_close_pairs(empty_df).count() == count_neighbours(empty_df).count() == 0
