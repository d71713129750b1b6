"""A wavelet tree with shorter codes for frequent symbols (Claude, Navarro and Ordóñez, Inf. Systems 2015)."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Answers rank queries on a sequence, encoded in less than its entropy plus one bit per symbol.

    All nodes at a given depth share one bit vector, zero branches first. Each 32-bit block is packed into a machine
    word with the number of set bits before it. The sequence must contain every symbol from 0 to its maximum.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        counts = np.bincount(sequence)
        self._depths = (
            np.ceil(np.log2(len(sequence) / counts)).clip(min=1).astype(np.uint8)
        )
        self._paths = _build_prefix_codes(self._depths)
        self._levels: list[tuple[np.ndarray, int]] = []
        codes = self._paths[sequence]
        for depth in range(self._depths.max()):
            bits = codes & (1 << depth) != 0
            self._levels.append(
                (_pack_with_rank_counts(bits), len(bits) - np.count_nonzero(bits))
            )
            next_level_size = counts[self._depths > depth + 1].sum()
            codes = np.concatenate((codes.compress(~bits), codes.compress(bits)))[
                :next_level_size
            ]
        symbols = np.arange(len(counts))
        self._leaf_starts = self._descend(
            symbols, np.zeros((1, len(counts)), np.int64)
        )[0]

    @property
    def stored_bits(self) -> int:
        """The size in bits of the bit vectors, including their rank counts."""
        return sum(64 * len(words) for words, _ in self._levels)

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[j]`` before position ``ends[i, j]``."""
        return self._descend(symbols, ends) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to their symbols' leaves. Longest codes sort first, so active queries always form a prefix."""
        depths = self._depths[symbols]
        order = np.argsort(~depths, kind="stable")
        codes = self._paths[symbols[order]]
        positions = positions.take(order, axis=1)
        active_counts = len(symbols) - np.cumsum(np.bincount(depths))[:-1]
        for depth, ((words, num_zeros), count) in enumerate(
            zip(self._levels, active_counts)
        ):
            active = positions[:, :count]
            word = words.take(active >> 5)
            ones_before = (word >> 32) + np.bitwise_count(
                word & ((1 << (active & 31)) - 1)
            )
            active[:] = np.where(
                codes[:count] & (1 << depth),
                num_zeros + ones_before,
                active - ones_before,
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return positions.take(inverse_order, axis=1)


def _build_prefix_codes(depths: np.ndarray) -> np.ndarray:
    """Build a prefix-free code per symbol, lowest bit first, with each level's leaves after its internal nodes."""
    codes = np.zeros(len(depths), np.uint32)
    nodes = np.zeros(1, np.uint32)
    for depth in range(depths.max()):
        is_leaf = depths == depth + 1
        nodes = np.concatenate((nodes, nodes | (1 << depth)))
        num_internal = len(nodes) - np.count_nonzero(is_leaf)
        codes[is_leaf] = nodes[num_internal:]
        nodes = nodes[: min(num_internal, np.count_nonzero(depths > depth + 1))]
    return codes


def _pack_with_rank_counts(bits: np.ndarray) -> np.ndarray:
    words = (
        np.packbits(np.pad(bits, (0, 32 - len(bits) % 32)), bitorder="little")
        .view("<u4")
        .astype(np.int64)
    )
    popcounts = np.bitwise_count(words)
    return (np.cumsum(popcounts, dtype=np.int64) - popcounts) << 32 | words
