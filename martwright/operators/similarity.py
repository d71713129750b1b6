"""An exact similarity self-join for edit distances of at most two, within blocks of any size.

Small blocks compare all pairs of strings. Large blocks compare only strings that share a signature.
Each string is split into ``NUM_SEGMENTS`` segments. Two edits affect at most two of them, so the substrings
before, between and after those two must appear unchanged in the other string. This extends the partition
filter of Li, Deng, Wang and Feng (PVLDB 2011), and generates a fixed number of signatures per string.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from martwright.operators.joins import join_dimension
from martwright.scratch import materialize

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 6
SMALL_BLOCK_SIZE = 32

# Pairs of (length difference between the strings, offset of the middle substring caused by the first edit).
_GROWTH_AND_SHIFT = ((0, -1), (0, 0), (0, 1), (1, 0), (1, 1), (2, 1))


def find_similar_pairs(
    df: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    small_block: int = SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Return each block's pairs of distinct strings within two edits, as ``text_a``, ``text_b`` and ``distance``."""
    texts = df.selectExpr(*block_cols, f"{text_col} AS text").distinct()
    block_sizes = texts.groupBy(*block_cols).count().filter("count > 1")
    blocked_texts = materialize(
        join_dimension(texts, block_sizes, block_cols, "inner"), "blocked-texts"
    )
    small_blocks_df = blocked_texts.filter(f"count <= {small_block}").selectExpr(
        *block_cols, "text", "0L AS signature"
    )
    large_blocks_df = blocked_texts.filter(f"count > {small_block}")
    shorter = small_blocks_df.unionByName(
        _generate_signatures(large_blocks_df, block_cols, [(0, 0)])
    ).withColumnRenamed("text", "text_a")
    longer = small_blocks_df.unionByName(
        _generate_signatures(large_blocks_df, block_cols, _GROWTH_AND_SHIFT)
    ).withColumnRenamed("text", "text_b")
    return (
        join_dimension(longer, shorter, [*block_cols, "signature"], "inner")
        .filter(
            "length(text_a) < length(text_b) OR (length(text_a) = length(text_b) AND text_a < text_b)"
        )
        .selectExpr(
            *block_cols,
            "text_a",
            "text_b",
            f"levenshtein(text_a, text_b, {MAX_EDIT_DISTANCE}) AS distance",
        )
        .filter("distance >= 0")
        .distinct()
    )


def _generate_signatures(
    texts: DataFrame, block_cols: Sequence[str], variants: Sequence[tuple[int, int]]
) -> DataFrame:
    """Hash the substrings shared with a string that is ``growth`` shorter and differs in segments ``i`` and ``j``."""
    variant_structs = ", ".join(
        f"struct({i}, {j}, {growth}, {shift})"
        for i, j in combinations(range(NUM_SEGMENTS), 2)
        for growth, shift in variants
    )
    boundary = "int((length(text) - growth) * (%s) div " + f"{NUM_SEGMENTS})"
    prefix = f"left(text, {boundary % 'i'})"
    middle = f"substr(text, {boundary % 'i + 1'} + shift + 1, {boundary % 'j'} - {boundary % 'i + 1'})"
    suffix = f"right(text, length(text) - growth - {boundary % 'j + 1'})"
    exploded = texts.selectExpr(
        "*", f"inline(array({variant_structs})) AS (i, j, growth, shift)"
    )
    signature = f"xxhash64(length(text) - growth, i, j, {prefix}, {middle}, {suffix}) AS signature"
    return exploded.filter("length(text) >= growth").selectExpr(
        *block_cols, "text", signature
    )
