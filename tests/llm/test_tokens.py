"""Test token counts, cached encoding and byte-level BPE against the reference tokenizer libraries."""

import hashlib
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martwright.llm import byte_pairs, queries
from martwright.llm.batches import flatten_bytes
from martwright.llm.pre_tokens import find_pre_token_offsets
from martwright.llm.token_counts import count_tokens
from martwright.llm.vocabularies import (
    TokenIdCache,
    SentencePieceEncoder,
    text_encoder,
    vocabulary_path,
)
from tests.comparing import collect_multiset
from tests.llm.corpora import (
    create_corpus_df,
    generate_edge_case_documents,
    with_conflicting_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECE_MODEL = "piece_bpe_32k.model"
TOKENIZERS = [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER, PIECE_MODEL]

# Fragments whose tokenization depends on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85  　​'stdmlrev1²٣é漢İΣß🙂̣́.,!-",
    *(
        "  ",
        " ",
        " ",
        "'ll",
        "'re",
        "word",
        "Word",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
        "가",
    ),
]


def generate_edge_case_texts(seed, count, fragment_limit):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


def reference_token_ids(name, texts):
    if name == PIECE_MODEL:
        return SentencePieceProcessor(model_file=vocabulary_path(name)).encode(
            [text or "" for text in texts]
        )
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_token_counts(name, documents):
    ids_per_doc = reference_token_ids(name, [text for _, text in documents])
    return [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(documents, ids_per_doc)
    ]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def ranks_path():
    return vocabulary_path(queries.BYTE_PAIR_RANKS)


@pytest.fixture(scope="module")
def library_codec(ranks_path):
    ranks = byte_pairs.read_ranks(ranks_path)
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_per_word_encoding_matches_reference(name):
    texts = generate_edge_case_texts(1, 6000, 30)
    encoder = text_encoder(vocabulary_path(name))
    assert encoder.ids_of(pa.array(texts)).to_pylist() == list(
        map(packed, reference_token_ids(name, texts))
    )


def test_full_cache_retains_oldest_entries_and_returns_correct_ids():
    cache_misses = []
    cache = TokenIdCache(
        lambda words: cache_misses.extend(words) or [word.upper() for word in words],
        capacity=4,
    )
    for words in (b"a b a c", b"d e f a", b"b c f"):
        assert cache.ids_of(words.split()) == words.upper().split()
    assert cache_misses == b"a b c d e f c".split()


def test_token_count_query_matches_reference(spark, small_archive, given_documents):
    expected = Counter(
        (*row, row[2] > 512)
        for row in reference_token_counts(queries.COUNTING_TOKENIZER, given_documents)
    )
    assert collect_multiset(queries.token_counts(spark, small_archive)) == expected


@pytest.mark.parametrize("name", TOKENIZERS)
def test_chunked_counts_are_exact_and_overlaps_expand_as_needed(spark, name):
    unsplittable_texts = [
        "x" * 5000,
        " " * 3000,
        f"a b c {'9' * 900}{'é' * 900} d e f " * 3,
        "<|endoftext|>" * 200,
    ]
    documents = list(
        enumerate([*generate_edge_case_texts(2, 400, 300), *unsplittable_texts])
    )
    counts_df = count_tokens(
        create_corpus_df(spark, documents),
        vocabulary_path(name),
        chunk_chars=61,
        overlap_chars=45,
    )
    assert collect_multiset(counts_df) == Counter(
        reference_token_counts(name, documents)
    )


def test_sentencepiece_boundaries_align_with_word_ends():
    text = "one  two 漢🙂 three\n four ▁five"
    n_tokens, counts_by_offset = SentencePieceEncoder(
        vocabulary_path(PIECE_MODEL)
    ).boundaries(text, reach=9)
    assert [text[:offset].split()[-1] for offset in counts_by_offset] == [
        "one",
        "two",
        "漢🙂",
        "three",
        "four",
    ]
    prefixes = [text[:offset] for offset in (*counts_by_offset, len(text))]
    assert [*counts_by_offset.values(), n_tokens] == list(
        map(len, reference_token_ids(PIECE_MODEL, prefixes))
    )


def test_counts_tokens_in_edge_case_documents(unfriendly_spark):
    documents = generate_edge_case_documents()
    name = queries.COUNTING_TOKENIZER
    documents += [documents[-1], (None, documents[-1][1][:50_000])]
    counts_df = count_tokens(
        with_conflicting_columns(create_corpus_df(unfriendly_spark, documents)),
        vocabulary_path(name),
    )
    assert collect_multiset(counts_df) == Counter(
        reference_token_counts(name, documents)
    )


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_pre_tokens_match_reference_regex(texts):
    data, offsets = flatten_bytes(pa.array(texts))
    pre_tokens = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(find_pre_token_offsets(data, offsets))
    ]
    assert pre_tokens == [
        match for text in texts for match in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


def test_code_point_classification_matches_tiktoken(library_codec, ranks_path):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    ids = byte_pairs.BytePairCodec(byte_pairs.read_ranks(ranks_path)).encode(
        pa.array([text])
    )["ids"]
    assert ids.to_pylist() == [packed(library_codec.encode_ordinary(text))]


def test_byte_pair_query_matches_tiktoken(
    spark, small_archive, given_documents, library_codec
):
    expected = Counter()
    for doc_id, text in given_documents:
        ids = library_codec.encode_ordinary(text)
        expected[
            doc_id,
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (packed(ids), text.encode())
            ),
        ] += 1
    assert collect_multiset(queries.byte_pair_digests(spark, small_archive)) == expected


def test_edge_case_documents_round_trip_with_correct_offsets(
    spark, library_codec, ranks_path
):
    documents = [
        *generate_edge_case_documents(),
        (7, "ab" * 20_000),
        *enumerate(generate_edge_case_texts(3, 300, 40), 10),
    ]
    tokens_df = byte_pairs.encode(
        with_conflicting_columns(create_corpus_df(spark, documents)), ranks_path
    )
    expected = Counter()
    for doc_id, text in documents:
        ids = library_codec.encode_ordinary(text or "")
        sizes = map(len, library_codec.decode_tokens_bytes(ids))
        expected[doc_id, packed(ids), tuple(accumulate(sizes, initial=0))[:-1]] += 1
    assert (
        Counter(
            (row.doc_id, bytes(row.ids), tuple(row.offsets))
            for row in tokens_df.collect()
        )
        == expected
    )
    decoded = Counter(
        (row.doc_id, bytes(row.decoded))
        for row in byte_pairs.decode(tokens_df, ranks_path).collect()
    )
    assert decoded == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in documents
    )


def test_decode_rejects_unknown_token_ids():
    with pytest.raises(ValueError):
        byte_pairs.BytePairCodec({b"a": 0, b"b": 2}).decode(pa.array([packed([0, 1])]))


def test_empty_input_returns_no_rows(spark, ranks_path):
    empty_df = create_corpus_df(spark, [])
    assert (
        count_tokens(empty_df, vocabulary_path(queries.COUNTING_TOKENIZER)).count() == 0
    )
    assert (
        byte_pairs.decode(byte_pairs.encode(empty_df, ranks_path), ranks_path).count()
        == 0
    )
