"""Matching statistics by backward search on an FM-index (Ohlebusch, Gog and Kügel, SPIRE 2010)."""

from __future__ import annotations

import numpy as np

from martwright.llm.batches import sizes_to_offsets
from martwright.llm.wavelet import WaveletTree

_END_SYMBOL = 0


class FmIndex:
    """FM-index over passages for finding substrings that a query text shares with passages of a lower owner id.

    ``symbols`` holds the concatenated passages, encoded as dense ids starting at 1, and ``sizes`` their lengths.
    Neither the passages nor the suffix array are retained. The index stores the Burrows-Wheeler transform as a
    wavelet tree, plus the parent interval and minimum owner id of each longest common prefix (LCP) interval.
    """

    def __init__(
        self, symbols: np.ndarray, sizes: np.ndarray, owners: np.ndarray
    ) -> None:
        text = np.insert(symbols, np.cumsum(sizes), _END_SYMBOL)
        suffix_array, self._shared = _build_suffix_array(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._first_suffix = sizes_to_offsets(np.bincount(text))[:-1]
        self._parent_start = _previous_smaller(self._shared)
        self._parent_end = (
            self._size - _previous_smaller(self._shared[::-1].copy())[::-1]
        )
        self._parent_end[0] = self._size
        self._suffix_owner = np.append(
            np.repeat(owners, sizes + 1)[suffix_array], owners[:1]
        )
        self._interval_owner = self._earliest_owners()

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        owners: np.ndarray,
        min_length: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position, among passages with a lower owner id.

        All query texts ``symbols[start:end]`` are scanned right to left in one vectorized loop. A scan stops early,
        leaving zeros, once the remaining text is too short for a match of ``min_length`` symbols.
        """
        symbols = np.where(symbols < len(self._first_suffix), symbols, _END_SYMBOL)
        statistics = np.zeros(len(symbols), np.int32)
        pos, match_length = ends - 1, np.zeros_like(ends)
        interval = np.stack((match_length, match_length + self._size))
        while (
            active := (pos >= starts) & (pos + 1 + match_length - starts >= min_length)
        ).any():
            if not active.all():
                pos, match_length, starts, owners, interval = (
                    values.compress(active, axis=-1)
                    for values in (pos, match_length, starts, owners, interval)
                )
            symbol = symbols[pos]
            extended = self._first_suffix[symbol] + self._preceding.rank(
                symbol, interval
            )
            found = (
                (symbol != _END_SYMBOL)
                & (extended[0] < extended[1])
                & (self._earliest_owner(*extended) < owners)
            )
            # If the match can't be extended, retry from the parent interval, or skip the symbol if the match is empty.
            boundary = np.where(
                self._shared[interval[0]] >= self._shared[interval[1]], *interval
            )
            should_advance = found | (match_length == 0)
            interval = np.where(
                found,
                extended,
                (self._parent_start[boundary], self._parent_end[boundary]),
            )
            match_length = np.where(
                found, match_length + 1, self._shared[boundary].clip(min=0)
            )
            statistics[pos] = match_length * found
            pos = pos - should_advance
        return statistics

    def _slot(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Map each LCP interval to a unique slot, the index of its first or last suffix (Strothmann, TCS 2007)."""
        return np.where(self._shared[start] >= self._shared[end], start, end - 1)

    def _earliest_owner(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return np.where(
            end - start > 1,
            self._interval_owner[self._slot(start, end)],
            self._suffix_owner[start],
        )

    def _earliest_owners(self) -> np.ndarray:
        slot_boundary = np.zeros(self._size + 1, np.int32)
        slot_boundary[self._slot(self._parent_start[1:-1], self._parent_end[1:-1])] = (
            np.arange(1, self._size)
        )
        slots = np.flatnonzero(slot_boundary)
        bounds = np.column_stack(
            (
                self._parent_start[slot_boundary[slots]],
                self._parent_end[slot_boundary[slots]],
            )
        )
        min_owners = np.zeros_like(self._suffix_owner)
        min_owners[slots] = np.minimum.reduceat(self._suffix_owner, bounds.ravel())[::2]
        return min_owners


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and the LCP array, padded with -1 at both ends.

    Each passage terminator is treated as a unique symbol, so comparisons never cross a passage boundary.
    """
    end_counts = np.cumsum(text == _END_SYMBOL)
    rank = np.where(text == _END_SYMBOL, end_counts, end_counts[-1] + text).astype(
        np.int32
    )
    suffix_array = np.argsort(rank)
    keys = rank[suffix_array].astype(np.int64)
    ranks_by_level = []
    while keys[-1] < len(text):
        keys = keys << 32 | rank.take(
            suffix_array + (1 << len(ranks_by_level)), mode="clip"
        )
        ranks_by_level.append(rank)
        order = np.argsort(keys, kind="stable")
        suffix_array = suffix_array[order]
        keys = np.cumsum(np.diff(keys[order], prepend=0) != 0)
        rank = np.empty_like(rank)
        rank[suffix_array] = keys
    left = suffix_array[:-1].copy()
    right = suffix_array[1:].copy()
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        step = (rank[left] == rank[right]) * (1 << level)
        left += step
        right += step
    return suffix_array, np.pad(left - suffix_array[:-1], 1, constant_values=-1).astype(
        np.int32
    )


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each interior position, using pointer jumping."""
    previous = np.arange(-1, len(values) - 1, dtype=np.int32).clip(min=0)
    pending = np.arange(1, len(values) - 1)
    while (
        pending := pending.compress(values[previous[pending]] >= values[pending])
    ).size:
        previous[pending] = previous[previous[pending]]
    return previous
