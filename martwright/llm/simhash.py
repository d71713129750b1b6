"""64-bit SimHash text fingerprints (Charikar, STOC 2002): similar texts differ in few bits."""

from __future__ import annotations

import string
from collections import Counter
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from martwright.llm.batches import apply_text_udf, to_utf8_bytes

BITS = 64
SEED = 42

_VOTE_BATCH_SIZE = 1 << 14
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_RARE_TERM_LENGTH = 12


def shingle_simhash(text: Column, shingle_size: int) -> Column:
    """Compute a SimHash as the strict bitwise majority of the XXH64 hashes of word shingles, including duplicates.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_size``
    words forms a single shingle. Null texts and texts with no words hash to zero.
    """

    def hash_text(data: bytes) -> int:
        words = data.lower().split()
        shingles = zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_size, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        return _weighted_bit_vote(hashes, np.ones(len(hashes)))

    def hash_batch(texts: pa.Array) -> np.ndarray:
        return np.fromiter(map(hash_text, to_utf8_bytes(texts)), np.int64)

    return apply_text_udf(text, hash_batch, "bigint")


def term_simhash(text: Column) -> Column:
    """Compute a weighted SimHash of a text's distinct terms. Null texts and texts with no terms hash to zero.

    Terms are lowercased words split on ASCII whitespace and punctuation. A term's weight grows with its log
    frequency and its length. Length is a proxy for rarity, so fingerprints need no corpus statistics
    and are comparable across corpora.
    """

    def hash_text(content: str) -> int:
        term_counts = Counter(
            content.lower().encode().translate(_PUNCTUATION_TO_SPACES).split()
        )
        hashes = np.fromiter(map(xxh64_intdigest, term_counts, repeat(SEED)), "<u8")
        _, log_counts = np.frexp(np.fromiter(term_counts.values(), np.float64))
        return _weighted_bit_vote(
            hashes,
            log_counts
            * np.fromiter(map(len, term_counts), np.int64).clip(max=_RARE_TERM_LENGTH),
        )

    def hash_batch(texts: pa.Array) -> np.ndarray:
        return np.fromiter(map(hash_text, texts.to_pylist()), np.int64)

    return apply_text_udf(text, hash_batch, "bigint")


def _weighted_bit_vote(hashes: np.ndarray, weights: np.ndarray) -> int:
    """Combine hashes by a per-bit majority vote with integer-valued weights. Ties leave the bit unset."""
    set_bit_weights = np.zeros(BITS)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        batch = slice(start, start + _VOTE_BATCH_SIZE)
        bits = np.unpackbits(hashes[batch].view(np.uint8), bitorder="little").reshape(
            -1, BITS
        )
        # Per-batch sums stay below 2**24, so they are exact in float32.
        set_bit_weights += weights[batch].astype(np.float32) @ bits.astype(np.float32)
    return (
        np.packbits(2 * set_bit_weights > weights.sum(), bitorder="little")
        .view("<i8")
        .item()
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))
