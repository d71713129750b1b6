"""Fuzzy line deduplication using an edit-distance self-join on deletion neighbourhoods.

Two lines within k edits can be aligned to a common length (the *frame*) so that they differ in at most k positions,
where one line may have padding instead of a character. Deleting those positions from both gives the same *variant*.
Each line emits the hashes of its variants, including the deleted positions, so all lines that share a hash are within
k edits of each other. Each line is verified only against the earliest line with that hash, which avoids an all-pairs
comparison.

A line of n characters has about (2n)**k variants, nearly all of them unique to that line. Variants are therefore
generated coarse to fine: whole segments of the frame are deleted first, and only variants shared with another line
are refined, until each deletion covers a single position. This pruning never misses a shared variant.
The implementation uses only DataFrame operations.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.corpus import (
    wrap_documents,
    join_few,
    join_summary,
    let,
    row_key,
    stored,
)

MAX_EDITS = 1

# Approximate number of finer deletions that each deletion is split into per iteration.
_GAP_SPLIT_FACTOR = 32


def find_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Return the ``doc_id`` and 0-based ``line_no`` of each line that ``drop_repeated_lines`` removes."""
    return _find_lines_to_remove(docs, max_edits).select("row_key.doc_id", "line_no")


def drop_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Remove lines within ``max_edits`` of an earlier line in the corpus, preserving all rows and columns.

    Lines are split on line feeds. An edit inserts, deletes or replaces one character; case and whitespace are
    significant. Lines are ordered by document id, then line number, and the earlier line may itself be removed. Null
    ids sort last, and ties are broken by a hash of the text. Rows with the same id and text are treated as one
    document and get the same result. Blank lines, empty texts and null texts are unchanged. A text becomes empty if
    all its lines are removed. Long lines and texts are not truncated, and empty input returns an empty DataFrame.
    """
    dropped = (
        _find_lines_to_remove(docs, max_edits)
        .groupBy("row_key")
        .agg(F.collect_set("line_no").alias("dropped"))
    )

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = F.col("document.text")
    cleaned = F.when(F.isnull("dropped"), text).otherwise(
        let(F.split(text, "\n"), rebuild_text)
    )
    joined = join_summary(wrap_documents(docs), dropped, "row_key", "left")
    return joined.select(
        F.col("document").withField("text", cleaned).alias("document")
    ).select("document.*")


def _find_lines_to_remove(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return ``row_key`` and ``line_no`` of each line to remove. Identical lines are grouped by 128-bit ``digest``."""
    if max_edits < 0:
        raise ValueError("the number of edits can't be negative")
    texts = docs.select(row_key(), "text")
    lines = texts.select(
        "row_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    hashed = lines.filter(F.col("line").rlike(r"\S")).select(
        F.struct("row_key", "line_no").alias("place"),
        F.struct(
            F.xxhash64("line").alias("low"), F.xxhash64(F.lit(1), "line").alias("high")
        ).alias("digest"),
        F.array(
            *(
                _variant_key(*deletion)
                for deletion in _build_coarse_deletions(max_edits)
            )
        ).alias("keys"),
    )
    hashed = stored(hashed, "line-hashes")
    line_stats = hashed.groupBy("digest", "keys").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    unique_lines = stored(line_stats, "distinct-lines")
    # ``first`` is the occurrence to keep. It is null for near duplicates of an earlier line, so all copies are removed.
    duplicates = unique_lines.filter("copies > 1").select("digest", "first")
    if max_edits:
        near_dups = _verify_candidates(
            _find_candidates(unique_lines, texts), max_edits
        ).withColumn("near", F.lit(True))
        duplicates = duplicates.join(near_dups, "digest", "full").selectExpr(
            "digest", "if(near, NULL, first) AS first"
        )
    return (
        join_summary(hashed, duplicates, "digest")
        .filter("NOT place <=> first")
        .select("place.*")
    )


# A deleted range of a frame: (start, end, padding), where padding is 1 if it covers a padding position, else 0.
Gap = tuple[Column, Column, Column]


def _build_coarse_deletions(max_edits: int) -> list[tuple[Column, list[Gap]]]:
    """Return the frame length and gaps for every distribution of the edits over ``max_edits + 1`` segments."""
    num_segments, deletions = max_edits + 1, []
    for pads in product((0, 1), repeat=max_edits):
        frame_length = F.length("line") + sum(pads)
        bounds = [
            (frame_length.cast("bigint") * i / num_segments).cast("int")
            for i in range(num_segments + 1)
        ]
        for edited in combinations_with_replacement(range(num_segments), max_edits):
            deletions.append(
                (
                    frame_length,
                    [
                        (bounds[n], bounds[n + 1], F.lit(pad))
                        for n, pad in zip(edited, pads)
                    ],
                )
            )
    return deletions


def _variant_key(frame_length: Column, gaps: list[Gap]) -> Column:
    """Hash the frame length, the gap boundaries and the characters of ``line`` outside the gaps."""
    hash_inputs = [frame_length]
    pos = F.lit(0)
    pad_count = F.lit(0)
    for start, end, pad in gaps:
        hash_inputs += [_substring_or_null(pos - pad_count, start - pos), start, end]
        pos, pad_count = end, pad_count + pad
    return F.xxhash64(
        *hash_inputs, _substring_or_null(pos - pad_count, frame_length - pos)
    )


def _substring_or_null(start: Column, length: Column) -> Column:
    """Return a substring of ``line``, or null if it would be empty, so Spark skips scanning to its start offset."""
    return F.when(length > 0, F.substring("line", start + 1, length))


def _find_shared_keys(variants: DataFrame) -> DataFrame:
    """Return each variant ``key`` shared by more than one distinct line."""
    key_stats = variants.groupBy("key").agg(
        (F.min("digest.low") < F.max("digest.low")).alias("shared")
    )
    return key_stats.filter("shared").select("key")


def _find_candidates(unique_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``digest``, ``first``, shared ``keys`` and ``line`` for the few lines that share a coarse variant."""
    variants = unique_lines.select("digest", "first", F.explode("keys").alias("key"))
    shared_variants = join_few(variants, _find_shared_keys(variants), "key")
    matches = shared_variants.groupBy("digest", "first").agg(
        F.collect_set("key").alias("keys")
    )
    by_doc = matches.groupBy("first.row_key").agg(
        F.collect_list(F.struct("digest", "first", "keys")).alias("wanted")
    )

    def add_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda entry: entry.withField("line", lines[entry["first"]["line_no"]]),
        )

    candidates = join_few(texts, by_doc, "row_key").select(
        F.inline(let(F.split("text", "\n"), add_line_text))
    )
    # Hint a sort-merge join: near-duplicate lines compress so well that file size underestimates the broadcast size.
    return stored(candidates.distinct(), "suspect-lines").hint("merge")


def _verify_candidates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``digest`` of each line verified to be within ``max_edits`` of an earlier, different line."""
    variants = _find_shared_variants(candidates, max_edits)
    earliest = variants.groupBy("key").agg(F.min_by("digest", "first").alias("earlier"))
    matches = join_summary(variants, earliest, "key").filter("digest != earlier")
    # Spark's levenshtein takes quadratic time, so check the expected common prefix and suffix by equality instead.
    affixes = F.struct(
        F.col("start_0").alias("head"),
        (F.col("frame") - F.col(f"end_{max_edits - 1}")).alias("tail"),
    )
    pairs = (
        matches.groupBy("digest", "earlier")
        .agg(F.max(affixes).alias("ends"))
        .select("digest", "earlier", "ends.*")
    )
    earlier_lines = candidates.selectExpr("digest AS earlier", "line AS other")
    middle_exprs = (
        f"substring({name}, head + 1, length({name}) - head - tail)"
        for name in ("line", "other")
    )
    verified = (
        pairs.join(candidates, "digest")
        .join(earlier_lines, "earlier")
        .filter(
            "left(line, head) = left(other, head) AND right(line, tail) = right(other, tail)"
        )
        .filter(f"levenshtein({', '.join(middle_exprs)}, {max_edits}) >= 0")
    )
    return verified.select("digest").distinct()


def _find_shared_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Refine gaps to single positions and return one row per line for each variant shared by multiple lines."""
    gap_cols = [
        (f"start_{edit}", f"end_{edit}", f"blank_{edit}") for edit in range(max_edits)
    ]
    gaps = [tuple(map(F.col, gap)) for gap in gap_cols]
    coarse_deletions = [
        F.struct(
            length.alias("frame"),
            *(
                col.alias(name)
                for pair in zip(spans, gap_cols)
                for col, name in zip(*pair)
            ),
        )
        for length, spans in _build_coarse_deletions(max_edits)
    ]
    key = _variant_key(F.col("frame"), gaps)
    deletions = candidates.select("*", F.inline(F.array(*coarse_deletions))).filter(
        F.array_contains("keys", key)
    )
    while True:
        keyed = (
            _split_gaps(deletions, gap_cols).withColumn("key", key).drop("line", "keys")
        )
        variants = stored(
            join_summary(keyed, _find_shared_keys(keyed), "key"), "line-variants"
        )
        if variants.filter(
            " OR ".join(f"{end} - {start} > 1" for start, end, _ in gap_cols)
        ).isEmpty():
            return variants
        deletions = variants.join(candidates.drop("first"), "digest")


def _split_gaps(
    deletions: DataFrame, gap_cols: list[tuple[str, str, str]]
) -> DataFrame:
    """Explode each gap into subranges, keeping edits in order and allowing at most one pad per position."""
    prev_start = "-1"
    num_splits = math.ceil(_GAP_SPLIT_FACTOR ** (1 / len(gap_cols)))
    for start, end, pad in gap_cols:
        deletions = (
            deletions.filter(f"{start} < {end}")
            .withColumn("step", F.expr(f"int(ceil(({end} - {start}) / {num_splits}))"))
            .withColumn(start, F.expr(f"explode(sequence({start}, {end} - 1, step))"))
            .withColumn(end, F.expr(f"least({end}, {start} + step)"))
            .filter(
                f"{start} > {prev_start} OR {start} = {prev_start} AND {end} - {start} > {pad}"
            )
        )
        prev_start = start
    return deletions.drop("step")
