"""Test substring deduplication, the FM-index and the wavelet tree against brute-force reference implementations."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import queries
from martwright.llm.batches import sizes_to_offsets
from martwright.llm.fm_index import FmIndex
from martwright.llm.substrings import remove_repeated_substrings
from martwright.llm.wavelet import WaveletTree
from tests.comparing import collect_multiset
from tests.llm.corpora import (
    create_corpus_df,
    generate_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def reference_dedup(documents, window):
    """Yield (doc_id, word count, removed word count, retained text as bytes) for each document."""
    tokenized_docs = [
        (doc_id, (text or "").encode().split()) for doc_id, text in documents
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for pos in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(b" ".join(words[pos : pos + window]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = [
            pos
            for pos in starts
            if first_doc_by_ngram[b" ".join(words[pos : pos + window])] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


def assert_deduplicates(docs, documents, window, **dedup_options):
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            sum(end - start for start, end in row.removed),
            b" ".join(row.text.encode().split()),
        )
        for row in remove_repeated_substrings(docs, window, **dedup_options).collect()
    )
    assert actual == Counter(reference_dedup(documents, window))


def test_query_matches_python_reference(spark, small_archive, given_documents):
    expected = Counter(
        (*row, hashlib.sha256(retained_text).hexdigest())
        for *row, retained_text in reference_dedup(given_documents, 50)
    )
    assert collect_multiset(queries.substring_dedup(spark, small_archive)) == expected


def test_checksum_normalizes_whitespace(spark, tmp_path):
    create_corpus_df(spark, [(1, "\n a\tb  c\x0b\x0cd e \r\n")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = hashlib.sha256("a b c d e".encode()).hexdigest()
    assert collect_multiset(queries.substring_dedup(spark, str(tmp_path))) == Counter(
        [(1, 4, 0, expected)]
    )


def test_removes_only_full_windows_seen_in_earlier_documents_and_preserves_whitespace(
    spark,
):
    documents = [
        (1, "a b c d a b c"),
        (2, "x\ta b\nc d  y\nb c"),
        (3, "c d y z"),
        (0, "b c"),
    ]
    actual = {
        row.doc_id: (row.removed, row.text)
        for row in remove_repeated_substrings(
            create_corpus_df(spark, documents), 3
        ).collect()
    }
    assert actual == {
        0: ([], "b c"),
        1: ([], "a b c d a b c"),
        2: ([(1, 5)], "x\ty\nb c"),
        3: ([(0, 3)], "z"),
    }


def test_handles_edge_cases_and_conflicting_columns(unfriendly_spark):
    documents = [
        *generate_edge_case_documents(),
        (7, "echo " * 5000),
        (8, "echo " * 50),
        (9, "echo " * 49),
    ]
    assert_deduplicates(
        with_conflicting_columns(create_corpus_df(unfriendly_spark, documents)),
        documents,
        50,
    )


@pytest.mark.parametrize("window", [1, 6, 11])
def test_handles_small_vocabulary_with_many_shards_and_skewed_anchors(spark, window):
    rng = random.Random(window)
    documents = [
        (rng.randrange(150), " ".join(rng.choices("aab", k=rng.randrange(40))))
        for _ in range(200)
    ]
    assert_deduplicates(
        create_corpus_df(spark, documents),
        documents,
        window,
        shard_words=400,
        anchor_passages=20,
    )


def test_deduplicates_passage_shared_by_one_third_of_documents(spark):
    shared_passage = generate_text(0, 64)
    documents = [
        (
            n,
            f"{generate_text(n, 60)} {shared_passage * (n % 3 == 0)} {generate_text(-n, 60)[::-1]}",
        )
        for n in range(1, 300)
    ]
    assert_deduplicates(
        create_corpus_df(spark, documents), documents, 50, anchor_passages=10
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(create_corpus_df(spark, [])).count() == 0


def test_wavelet_tree_rank_matches_prefix_counts_within_space_bound():
    sequence = np.unique(
        np.random.default_rng(0).zipf(1.5, 20_000), return_inverse=True
    )[1]
    tree = WaveletTree(sequence)
    symbols = np.arange(sequence.max() + 1)
    for end in (0, 1, 31, 32, 33, 7777, 20_000):
        counts = tree.rank(symbols, np.full((1, len(symbols)), end))[0]
        assert (
            counts.tolist()
            == np.bincount(sequence[:end], minlength=len(symbols)).tolist()
        )
    assert tree.stored_bits < len(sequence) * len(symbols).bit_length() * 1.1


passage_lists = st.lists(
    st.tuples(st.integers(0, 3), st.text("abc", min_size=1, max_size=20)),
    min_size=1,
    max_size=6,
)


@given(passage_lists, passage_lists)
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    indexed_passages, query_passages
):
    doc_ids, texts = zip(*indexed_passages, *query_passages)
    symbol_ids = {
        letter: symbol_id
        for symbol_id, letter in enumerate(dict.fromkeys("".join(texts)), 1)
    }
    symbols = np.array([symbol_ids[letter] for letter in "".join(texts)])
    sizes = np.array(list(map(len, texts)))
    offsets = sizes_to_offsets(sizes)
    doc_ids = np.array(doc_ids)
    n_indexed = len(indexed_passages)
    index = FmIndex(
        symbols[: offsets[n_indexed]], sizes[:n_indexed], doc_ids[:n_indexed]
    )
    match_lengths = index.matching_statistics(
        symbols, offsets[n_indexed:-1], offsets[n_indexed + 1 :], doc_ids[n_indexed:]
    )
    expected = []
    for doc_id, text in query_passages:
        earlier_text = " ".join(
            indexed_text
            for indexed_doc_id, indexed_text in indexed_passages
            if indexed_doc_id < doc_id
        )
        expected += [
            sum(
                text[start : end + 1] in earlier_text for end in range(start, len(text))
            )
            for start in range(len(text))
        ]
    assert match_lengths[offsets[n_indexed] :].tolist() == expected
