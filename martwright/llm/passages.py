"""Represent texts as bags of passages, each with a vector of style and content features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from martwright.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    expand_group_indices,
    chunk_texts,
)

PASSAGE_BYTES = 1024

# Byte classes whose bigrams capture a passage's style. Control characters and non-ASCII bytes form two more classes.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_WORD_LENGTH_BINS = 16
_CONTENT_BITS = 6
_NGRAM_HASH_BITS = 12

NUM_FEATURES = _NUM_BYTE_CLASSES**2 + _WORD_LENGTH_BINS + 2**_CONTENT_BITS + 3


def _build_byte_class_table() -> np.ndarray:
    table = np.repeat(
        np.array([_NUM_BYTE_CLASSES - 2, _NUM_BYTE_CLASSES - 1], np.uint8), 128
    )
    for class_id, chars in enumerate(_BYTE_CLASSES):
        table[list(chars.encode())] = class_id
    return table


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of ``NUM_FEATURES`` features per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``PASSAGE_BYTES``. An empty text has one empty passage.
    """
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    counts = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    row, passage_idx = expand_group_indices(counts)
    passages = unflatten_bytes(
        data,
        np.append(offsets[row] + passage_idx * lengths[row] // counts[row], len(data)),
    )
    return (
        np.vstack(
            [
                _compute_features(*flatten_bytes(passages[chunk]))
                for chunk in chunk_texts(passages)
            ]
        ),
        counts,
    )


def _compute_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute byte-class bigram, word-length and hashed 4-gram histograms, two repetition scores and scaled length."""
    num_passages = len(offsets) - 1
    lengths = np.diff(offsets)
    # Pad each passage with line feeds so that words and n-grams never span adjacent passages.
    padding = 8
    data = np.insert(data, np.repeat(offsets, padding), ord("\n"))
    passage_ids = np.repeat(np.arange(num_passages), lengths + padding)

    def compute_sqrt_frequencies(
        row_ids: np.ndarray, values: np.ndarray, bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * bins + values, minlength=num_passages * bins
        ).reshape(num_passages, bins)
        return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(min=1))

    def score_repetition(hashes: np.ndarray) -> np.ndarray:
        seen = np.zeros(num_passages << _NGRAM_HASH_BITS, bool)
        seen[passage_ids << _NGRAM_HASH_BITS | hashes] = True
        expected_distinct = 2**_NGRAM_HASH_BITS * -np.expm1(
            -(lengths + padding) / 2**_NGRAM_HASH_BITS
        )
        return (
            1
            - np.bitwise_count(seen.view(np.uint64))
            .reshape(num_passages, -1)
            .sum(axis=1)
            / expected_distinct
        )

    classes = _build_byte_class_table().take(data[: len(passage_ids) + 1])
    starts, ends = np.flatnonzero(np.diff(data > ord(" "))).reshape(-1, 2).T
    hashed_4grams, hashed_8grams = (
        _hash_ngrams(data, len(passage_ids), width) for width in (4, 8)
    )
    features = (
        compute_sqrt_frequencies(
            passage_ids,
            classes[:-1] * np.uint8(_NUM_BYTE_CLASSES) + classes[1:],
            _NUM_BYTE_CLASSES**2,
        ),
        compute_sqrt_frequencies(
            passage_ids[starts],
            (ends - starts).clip(max=_WORD_LENGTH_BINS) - 1,
            _WORD_LENGTH_BINS,
        ),
        compute_sqrt_frequencies(
            passage_ids,
            hashed_4grams >> (_NGRAM_HASH_BITS - _CONTENT_BITS),
            2**_CONTENT_BITS,
        ),
        score_repetition(hashed_4grams),
        score_repetition(hashed_8grams),
        np.sqrt(lengths / PASSAGE_BYTES),
    )
    return np.column_stack(features).astype(np.float32)


def _hash_ngrams(data: np.ndarray, count: int, width: int) -> np.ndarray:
    """Hash the ``width``-byte n-gram at each of the first ``count`` positions to ``_NGRAM_HASH_BITS`` bits."""
    ngrams = np.ndarray(count, f"<u{width}", data, strides=1).astype(np.uint64)
    return (
        ngrams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _NGRAM_HASH_BITS)
    ).view(np.int64)
