"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every document against every shard would be quadratic in corpus size, so shards are partitioned by content.
A window's *anchor* is its minimizer (smallest word n-gram hash), and a *passage* is a run of consecutive windows
with the same anchor. Identical windows have identical anchors, so a passage is routed only to its anchor's shard,
or skipped if no other document has that anchor. Each shard computes matching statistics against the indexed
passages of earlier documents, and matches at least one window long are the spans to remove.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from martwright.llm.batches import (
    map_text_batches,
    expand_group_indices,
    sizes_to_offsets,
    to_utf8_bytes,
)
from martwright.llm.corpus import (
    ROW_KEY_TYPE,
    join_few,
    join_summary,
    row_key,
    stored,
    text_or_empty,
)
from martwright.llm.fm_index import FmIndex
from martwright.session import get_shuffle_partitions

WINDOW_WORDS = 50
SHARD_WORDS = 600_000
ANCHOR_PASSAGES = 1_000

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_words: int = SHARD_WORDS,
    anchor_passages: int = ANCHOR_PASSAGES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, always against the original input.
    Returns one row per input row with ``doc_id``, ``n_words``, the ``removed`` spans (zero-based word positions,
    end exclusive) and the remaining ``text`` with its whitespace preserved.

    Null text is treated as empty, and long texts are not truncated. Duplicates within a document or between rows
    with the same id are kept. Rows with a null id are excluded from matching. Duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.

    ``shard_words`` is the target shard size, and anchors with more than ``anchor_passages`` distinct passages
    are split to limit skew. Neither affects the result.
    """
    if window < 1:
        raise ValueError("a window needs a word at least")
    texts = docs.select(row_key(), text_or_empty())
    full_texts = texts.filter("NOT row_key.no_id").withColumn("start", F.lit(0))
    passages = _find_shared_passages(full_texts, window, anchor_words=-(-window // 4))
    passages = _split_skewed_anchors(passages, texts, window, anchor_passages)
    matches = _find_duplicate_spans(passages, texts, window, shard_words)
    hits = passages.join(matches, ["anchor", "digest"]).filter(
        "(row_key.doc_id = first_holder) = for_first_holder"
    )
    span = F.expr("struct(start + match_start AS start, start + match_end AS end)")
    spans = hits.groupBy("row_key").agg(F.collect_set(span).alias("spans"))
    schema = "doc_id bigint, n_words bigint, removed array<struct<start: bigint, end: bigint>>, text string"
    return map_text_batches(
        join_summary(texts, spans, "row_key", "left"), _remove_spans_from_batch, schema
    )


def _find_shared_passages(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return the position, size and hash of each passage whose anchor occurs in multiple documents.

    The input ``start`` column is the word offset of each text within its document.
    """

    def extract_passages(batch: pa.RecordBatch) -> dict[str, object]:
        words = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in to_utf8_bytes(batch["text"])
        ]
        word_counts = np.fromiter(map(len, words), np.int64)
        hashes = np.concatenate(words)
        row, word_offset = expand_group_indices((word_counts - window + 1).clip(min=0))
        position = sizes_to_offsets(word_counts)[row] + word_offset
        anchor = _compute_anchors(hashes, window, anchor_words)[position]
        first = _find_run_starts(
            (word_offset == 0) | (anchor != np.roll(anchor, 1)),
            longest=window - anchor_words + 1,
        )
        size = np.diff(first, append=len(anchor)) + window - 1
        digests = (
            xxh3_64_intdigest(hashes[i : i + n])
            for i, n in zip(position[first].tolist(), size.tolist())
        )
        return {
            "row_key": batch["row_key"].take(row[first]),
            "start": batch["start"].to_numpy()[row[first]] + word_offset[first],
            "size": size,
            "anchor": anchor[first].view(np.int64),
            "digest": np.fromiter(digests, np.uint64).view(np.int64),
        }

    schema = (
        f"row_key {ROW_KEY_TYPE}, start int, size int, anchor bigint, digest bigint"
    )
    passages = stored(map_text_batches(texts, extract_passages, schema), "passages")
    doc_id = F.col("row_key.doc_id")
    doc_id_ranges = passages.groupBy("anchor").agg(
        F.min(doc_id).alias("low"), F.max(doc_id).alias("high")
    )
    return stored(
        join_summary(passages, doc_id_ranges.filter("low < high"), "anchor"),
        "shared-passages",
    )


def _compute_anchors(hashes: np.ndarray, window: int, anchor_words: int) -> np.ndarray:
    """Return the minimum hash over all n-grams of ``anchor_words`` words in each sliding window."""
    padded = np.pad(hashes, (0, anchor_words))
    min_hashes = np.zeros_like(hashes)
    for shift in range(anchor_words):
        min_hashes *= _ODD_MULTIPLIER
        min_hashes += padded[shift : shift + len(hashes)]
    covered = 1
    ngram_count = window - anchor_words + 1
    while step := min(covered, ngram_count - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes


def _find_run_starts(changes: np.ndarray, longest: int) -> np.ndarray:
    """Return the start index of each run, splitting at every change and capping run length at ``longest``."""
    positions = np.arange(len(changes))
    return np.flatnonzero(
        (positions - np.maximum.accumulate(positions * changes)) % longest == 0
    )


def _split_skewed_anchors(
    passages: DataFrame, texts: DataFrame, window: int, anchor_passages: int
) -> DataFrame:
    """Split the passages of skewed anchors into single windows, each anchored by its own hash."""
    passage_counts = passages.groupBy("anchor").agg(
        F.count_distinct("digest").alias("passages")
    )
    hot_keys = stored(
        passage_counts.filter(F.col("passages") > anchor_passages).select("anchor"),
        "crowded-anchors",
    )
    if hot_keys.isEmpty():
        return passages
    hot_texts = _join_passage_text(
        passages.join(hot_keys, "anchor", "left_semi"), texts, [], join_few
    )
    return passages.join(hot_keys, "anchor", "left_anti").unionByName(
        _find_shared_passages(hot_texts, window, window)
    )


def _join_passage_text(
    passages: DataFrame,
    texts: DataFrame,
    extra_columns: Sequence[str],
    join_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Return each passage's ``row_key``, ``start``, ``size`` and ``extra_columns``, with its words as ``text``."""
    passages = passages.select("row_key", "start", "size", *extra_columns)
    fields = passages.columns[1:]

    def extract_text(batch: pa.RecordBatch) -> dict[str, object]:
        spans = batch["wanted"].flatten()
        row = batch["wanted"].value_parent_indices()
        words = [text.split() for text in to_utf8_bytes(batch["text"])]
        locations = (
            values.to_numpy().tolist()
            for values in (row, spans.field("start"), spans.field("size"))
        )
        slices = [
            b" ".join(words[row_index][start : start + size])
            for row_index, start, size in zip(*locations)
        ]
        return {
            "row_key": batch["row_key"].take(row),
            **{name: spans.field(name) for name in fields},
            "text": slices,
        }

    spans_by_row = passages.groupBy("row_key").agg(
        F.collect_set(F.struct(*fields)).alias("wanted")
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*passages.dtypes, ("text", "string")]
    )
    return map_text_batches(
        join_fn(texts, spans_by_row, "row_key"), extract_text, schema
    )


def _find_duplicate_spans(
    passages: DataFrame, texts: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Find the spans of each distinct passage that also occur in earlier documents.

    Spans are reported separately for the first document containing the passage and for all later ones. At most two
    copies of a passage are shuffled: the first is indexed, and the last is queried on behalf of the rest.
    """
    location = F.struct("row_key", "start", "size")
    copies = passages.groupBy("anchor", "digest", "low", "high")
    distinct = stored(
        copies.agg(F.min(location).alias("first"), F.max(location).alias("last")),
        "distinct-passages",
    )
    # Estimate 3 * window words per passage: 1.5 windows on average, times up to two shuffled copies.
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    num_shards = num_partitions * (
        1 + distinct.count() * 3 * window // (num_partitions * shard_words)
    )
    explode_sql = "inline(if(last.row_key.doc_id > first.row_key.doc_id, array(first, last), array(first)))"
    representatives = distinct.selectExpr(
        "*", "first.row_key.doc_id AS first_holder", explode_sql
    ).selectExpr(
        "*",
        "row_key.doc_id = first_holder AND first_holder < high AS indexed",
        "row_key.doc_id > low AS streamed",
    )
    extra_columns = ["anchor", "digest", "first_holder", "indexed", "streamed"]
    # Spark reuses this shuffle of the texts when the spans are removed.
    sharded = _join_passage_text(
        representatives, texts, extra_columns, join_summary
    ).selectExpr(
        "* EXCEPT (row_key, start)",
        "row_key.doc_id",
        f"int(pmod(xxhash64(anchor), {num_shards})) AS shard",
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("indexed", "descending")])
        words = pc.split_pattern(shard["text"].combine_chunks(), " ").flatten()
        symbols = pc.dictionary_encode(words).indices.to_numpy() + 1
        sizes = shard["size"].to_numpy()
        offsets = sizes_to_offsets(sizes)
        num_indexed = pc.sum(shard["indexed"]).as_py()
        doc_ranks = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)[
            1
        ].astype(np.int32)
        index = FmIndex(
            symbols[: offsets[num_indexed]],
            sizes[:num_indexed],
            doc_ranks[:num_indexed],
        )
        queries = np.flatnonzero(shard["streamed"].to_numpy())
        lengths = index.matching_statistics(
            symbols, offsets[queries], offsets[queries + 1], doc_ranks[queries], window
        )
        # Skip matches that are already covered by the previous match.
        starts = np.flatnonzero(
            (lengths >= window) & (np.diff(lengths, prepend=0) >= 0)
        )
        row = np.searchsorted(offsets, starts, "right") - 1
        matches = shard.drop_columns("text").take(row)
        start = starts - offsets[row]
        passage = {name: matches[name] for name in ("anchor", "digest", "first_holder")}
        span = {"match_start": start, "match_end": start + lengths[starts]}
        return pa.table(
            {
                **passage,
                "for_first_holder": pc.equal(
                    matches["doc_id"], matches["first_holder"]
                ),
                **span,
            }
        )

    schema = "anchor long, digest long, first_holder long, for_first_holder boolean, match_start long, match_end long"
    return (
        sharded.repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, schema)
    )


def _remove_spans_from_batch(batch: pa.RecordBatch) -> dict[str, object]:
    texts = to_utf8_bytes(batch["text"])
    removed = [_merged(spans or []) for spans in batch["spans"].to_pylist()]
    return {
        "doc_id": batch["row_key"].field("doc_id"),
        "n_words": [len(text.split()) for text in texts],
        "removed": removed,
        "text": [
            _remove_spans(text, spans) if spans else text
            for text, spans in zip(texts, removed)
        ],
    }


def _merged(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    merged = []
    for span in sorted(spans, key=lambda span: span["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove the words in ``spans`` from the text, along with their trailing whitespace."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts = np.append(
        np.flatnonzero(in_word & np.diff(in_word, prepend=False)), len(text)
    )
    bounds = [
        0,
        *(word_starts[span[key]] for span in spans for key in ("start", "end")),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
