"""Tokenizers loaded once per Python worker, with a per-word cache of token ids."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable
from enum import Enum, auto
from functools import lru_cache
from itertools import accumulate, compress, count, islice, pairwise
from operator import itemgetter, not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Encoding, Tokenizer

from martwright.llm.batches import unflatten_bytes, flatten_bytes, to_utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Token ids are packed into binary values in the format trainers read: little-endian uint32.
ID_TYPE = np.dtype("<u4")

# About 150 MB per worker when full.
WORD_CACHE_SIZE = 1 << 20
_MAX_CACHED_WORD_LENGTH = 64

# The regex that tokenizers with end-of-word markers use to match words and drop all whitespace.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The symbol that represents a space in SentencePiece pieces.
_SPACE_MARK = "▁"


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_WHITESPACE_BYTES = _build_byte_mask(string.whitespace.encode())
_LETTER_BYTES = _build_byte_mask(string.ascii_letters.encode())
_PUNCTUATION_BYTES = _build_byte_mask(b".,")
# Bytes that can start a UTF-8 whitespace character.
_POSSIBLE_WHITESPACE_BYTES = _WHITESPACE_BYTES | _build_byte_mask(b"\xc2\xe1\xe2\xe3")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer file's path, under ``$TOKENIZER_DIR`` by default. The file must exist on every executor."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(folder, name)


class TokenIdCache:
    """Cache of packed token ids by word. Evicts the newer half when full, as common words tend to appear early."""

    def __init__(
        self,
        encode: Callable[[list[bytes]], list[bytes]],
        capacity: int = WORD_CACHE_SIZE,
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._known: dict[bytes, bytes] = {}

    def ids_of_texts(
        self, data: np.ndarray, text_offsets: np.ndarray, word_offsets: np.ndarray
    ) -> pa.Array:
        """Return packed token ids for concatenated texts split into words, looking up each distinct word once."""
        words = pc.dictionary_encode(unflatten_bytes(data, word_offsets))
        ids_by_word = pa.array(
            self.ids_of(to_utf8_bytes(words.dictionary)), pa.large_binary()
        )
        ids, offsets = flatten_bytes(ids_by_word.take(words.indices))
        return unflatten_bytes(
            ids, offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def ids_of(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each word, encoding all cache misses in one call."""
        ids = list(map(self._known.get, words))
        miss_indices = list(compress(count(), map(not_, ids)))
        if miss_indices:
            uncached_words = list(dict.fromkeys(map(words.__getitem__, miss_indices)))
            new_entries = dict(zip(uncached_words, self._encode(uncached_words)))
            for index in miss_indices:
                ids[index] = new_entries[words[index]]
            if len(self._known) + len(new_entries) > self._capacity:
                self._known = dict(islice(self._known.items(), self._capacity // 2))
            self._known.update(
                item
                for item in new_entries.items()
                if len(item[0]) <= _MAX_CACHED_WORD_LENGTH
            )
        return ids


class TextEncoder:
    """Encoder for a ``tokenizers`` file, with special token insertion, truncation, padding and dropout disabled.

    The library encodes each pre-token independently. Texts are split into words wherever the config guarantees a
    pre-token boundary, so each word is encoded only once. If the config is not recognized, texts are encoded whole.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            config = json.load(file) | {
                "truncation": None,
                "padding": None,
                "post_processor": None,
            }
        config["model"].pop("dropout", None)
        self._library = Tokenizer.from_str(json.dumps(config))
        self._spacing = _infer_space_handling(config)
        self._cache = TokenIdCache(self._encode_words)
        self.longest_special = max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )

    def boundaries(self, text: str, reach: int) -> tuple[int, dict[int, int]]:
        """Return the token count and a map of offset to token index for the first and last ``reach`` pre-tokens."""
        encoding = self._with_offsets(text)
        start_tokens = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1)).tolist()
        del start_tokens[reach:-reach]
        # Normalization can expand one character into several pre-tokens; boundaries between those have no offset.
        get_span = encoding.token_to_chars
        boundary_tokens = (
            token
            for token in start_tokens
            if not token or get_span(token - 1)[1] <= get_span(token)[0]
        )
        return len(encoding), {get_span(token)[0]: token for token in boundary_tokens}

    def ids_of(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._spacing is _SpaceHandling.LEADS_WORDS:
            is_boundary[:-2] |= (
                (data[:-1] == ord(" "))
                & ~_POSSIBLE_WHITESPACE_BYTES.take(data[1:])
                & ~is_boundary[1:-1]
            )
        elif self._spacing is _SpaceHandling.DROPPED:
            is_whitespace = _WHITESPACE_BYTES.take(data)
            is_boundary[1:-1] |= is_whitespace[1:] | _LETTER_BYTES.take(
                data[:-1]
            ) & _PUNCTUATION_BYTES.take(data[1:])
            data = np.where(is_whitespace, np.uint8(ord(" ")), data)
        return self._cache.ids_of_texts(data, offsets, np.flatnonzero(is_boundary))

    def _with_offsets(self, text: str) -> Encoding:
        return self._library.encode(text, add_special_tokens=False)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in concatenated batches of a few hundred, which is fastest for the library.

        A word that cannot safely be appended to another starts a new batch.
        """
        batches: list[list[str]] = []
        for word in words:
            if (
                not batches
                or len(batches[-1]) == 256
                or len(word) < 2
                or word[0] != ord(" ")
                or _POSSIBLE_WHITESPACE_BYTES[word[1]]
            ):
                batches.append([])
            batches[-1].append(word.decode())
        encoded = []
        for batch in batches:
            encoding = self._with_offsets("".join(batch))
            token_ends = np.fromiter(map(itemgetter(1), encoding.offsets), np.int64)
            offsets = (
                np.searchsorted(
                    token_ends, list(accumulate(map(len, batch), initial=0)), "right"
                )
                * ID_TYPE.itemsize
            )
            ids = np.array(encoding.ids, ID_TYPE).tobytes()
            encoded += [ids[start:end] for start, end in pairwise(offsets.tolist())]
        return encoded


class _SpaceHandling(Enum):
    """How a tokenizer is known to handle spaces."""

    LEADS_WORDS = auto()
    DROPPED = auto()


def _infer_space_handling(config: dict) -> _SpaceHandling | None:
    normalizer = config["normalizer"] or {"normalizers": []}
    splitter = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer])
    first = splitter.get("pretokenizers", [splitter])[0]
    collapse = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    if any(
        tok["lstrip"] or tok["rstrip"] or re.search(r"[\s.,]", tok["content"])
        for tok in config["added_tokens"]
    ):
        return None
    if (
        first.get("type") == "ByteLevel"
        and first.get("use_regex", True)
        and not normalizers
    ):
        return _SpaceHandling.LEADS_WORDS
    if first == word_split and all(
        step in ({"type": "NFC"}, {"type": "Lowercase"}, collapse)
        for step in normalizers
    ):
        return _SpaceHandling.DROPPED
    return None


class SentencePieceEncoder:
    """Encoder for a SentencePiece model, without BOS or EOS tokens.

    SentencePiece has no pre-tokens, but if no piece contains a space after another character, no merge can cross
    a word boundary. This is only safe for BPE models, whose scores are integer ranks. A unigram model's rounded
    score sums depend on all preceding text, so no boundaries are reported for it.
    """

    def __init__(self, path: str) -> None:
        self._library = SentencePieceProcessor(model_file=path)
        ids = list(range(len(self._library)))
        pieces = self._library.id_to_piece(ids)
        scores = self._library.get_score(ids)
        spans_words = any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
        self._keeps_words_apart = not spans_words and all(
            score.is_integer() for score in scores
        )
        self.longest_special = max(map(len, pieces))

    def boundaries(self, text: str, reach: int) -> tuple[int, dict[int, int]]:
        """Return the token count and a map of offset to token index for the first and last ``reach`` word ends."""
        encoding = self._library.encode(text, out_type="offset_mapping")
        piece_pairs = enumerate(
            pairwise(encoding["pieces"] if self._keeps_words_apart else []), 1
        )
        start_tokens = [
            token
            for token, (previous, piece) in piece_pairs
            if piece[0] == _SPACE_MARK != previous[-1]
        ]
        del start_tokens[reach:-reach]
        spans = encoding["offsets"]
        boundary_tokens = (
            token for token in start_tokens if text.startswith(" ", spans[token][0])
        )
        return len(spans), {spans[token][0]: token for token in boundary_tokens}

    def ids_of(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        encoded = self._library.encode(texts.to_pylist(), num_threads=1)
        return pa.array(
            [np.array(ids, ID_TYPE).tobytes() for ids in encoded], pa.large_binary()
        )


Encoder = TextEncoder | SentencePieceEncoder


@lru_cache(maxsize=1)
def text_encoder(path: str) -> Encoder:
    """Return this worker's encoder for a ``.json`` or ``.model`` file, reusing it and its cache across tasks."""
    return SentencePieceEncoder(path) if path.endswith(".model") else TextEncoder(path)
