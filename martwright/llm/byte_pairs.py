"""Byte-level BPE encoding and decoding of a corpus using a ranks file, compatible with tiktoken."""

from __future__ import annotations

from base64 import b64decode
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import (
    byte_lengths,
    unflatten_bytes,
    flatten_bytes,
    map_text_batches,
    sizes_to_offsets,
)
from martwright.llm.corpus import text_or_empty
from martwright.llm.pre_tokens import find_pre_token_offsets
from martwright.llm.vocabularies import ID_TYPE, TokenIdCache

_ENCODED_SCHEMA = "doc_id bigint, ids binary, offsets array<int>"


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` as little-endian 32-bit integers, and token byte ``offsets``.

    There are no special tokens. Null and empty texts have no tokens, and long texts and words are never truncated.
    Null ids and duplicate rows pass through, other columns are ignored, and empty input gives empty output.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict[str, object]:
        return {
            "doc_id": batch["doc_id"],
            **_get_codec(ranks_path).encode(batch["text"]),
        }

    return map_text_batches(
        docs.select("doc_id", text_or_empty()), encode_batch, _ENCODED_SCHEMA
    )


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's packed ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    The output is binary because a slice of a document's ids may end mid-character. Null ids decode to empty bytes,
    and an id missing from the ranks file raises an error. Rows are otherwise handled as in ``encode``.
    """

    def decode_batch(batch: pa.RecordBatch) -> dict[str, object]:
        return {
            "doc_id": batch["doc_id"],
            "decoded": _get_codec(ranks_path).decode(batch["text"]),
        }

    packed = tokens.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("text"))
    return map_text_batches(packed, decode_batch, "doc_id bigint, decoded binary")


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Return the columns of ``encode`` plus ``decoded`` in one pass, for verifying a lossless round trip."""

    def round_trip_batch(batch: pa.RecordBatch) -> dict[str, object]:
        codec = _get_codec(ranks_path)
        tokens = codec.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            **tokens,
            "decoded": codec.decode(tokens["ids"]),
        }

    return map_text_batches(
        docs.select("doc_id", text_or_empty()),
        round_trip_batch,
        f"{_ENCODED_SCHEMA}, decoded binary",
    )


class BytePairCodec:
    """A BPE encoder and decoder for a vocabulary in which each token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._ranks = ranks
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
        self._token_sizes = byte_lengths(self._tokens.fill_null(b""))
        self._cache = TokenIdCache(
            lambda pre_tokens: list(map(self._merged, pre_tokens))
        )

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the packed ``ids`` and token ``offsets`` of each text. Identical pre-tokens are encoded once."""
        data, text_offsets = flatten_bytes(texts)
        encoded = self._cache.ids_of_texts(
            data, text_offsets, find_pre_token_offsets(data, text_offsets)
        )
        packed, packed_offsets = flatten_bytes(encoded)
        ids = packed.view(ID_TYPE)
        id_offsets = packed_offsets // ID_TYPE.itemsize
        starts = sizes_to_offsets(self._token_sizes.take(ids))[:-1] - np.repeat(
            text_offsets[:-1], np.diff(id_offsets)
        )
        offsets = pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), starts.astype(np.int32)
        )
        return {"ids": encoded, "offsets": offsets}

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed ids to bytes."""
        packed, offsets = flatten_bytes(ids)
        tokens = self._tokens.take(packed.view(ID_TYPE))
        if tokens.null_count or (offsets % ID_TYPE.itemsize).any():
            raise ValueError("these are not packed ids of this vocabulary")
        data, token_offsets = flatten_bytes(tokens)
        return unflatten_bytes(data, token_offsets[offsets // ID_TYPE.itemsize])

    def _merged(self, pre_token: bytes) -> bytes:
        """Merge adjacent tokens by lowest rank, leftmost first. The heap keeps this fast for very long words."""
        get_rank, size = self._ranks.get, len(pre_token)
        if (token_id := get_rank(pre_token)) is not None:
            return pack("<I", token_id)
        # Tokens form a doubly linked list indexed by start offset; an end of 0 marks one merged into its predecessor.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pairs = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(pre_token[i : i + 2])) is not None
        ]
        heapify(pairs)
        while pairs:
            _, start, middle, end = heappop(pairs)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(pre_token[prev_starts[start] : end])) is not None
            ):
                heappush(pairs, (rank, prev_starts[start], start, end))
            if (
                end < size
                and (rank := get_rank(pre_token[start : ends[end]])) is not None
            ):
                heappush(pairs, (rank, start, end, ends[end]))
        ids = [
            self._ranks[pre_token[start:end]]
            for start, end in enumerate(ends[:-1])
            if end
        ]
        return pack(f"<{len(ids)}I", *ids)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, in which each line holds a Base64-encoded token and its rank."""
    with open(path, "rb") as lines:
        return {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, lines))
        }


@lru_cache(maxsize=1)
def _get_codec(path: str) -> BytePairCodec:
    """Return this worker's codec for a ranks file, reusing it and its token cache across tasks."""
    return BytePairCodec(read_ranks(path))
