"""Exact token counts, with very large documents encoded as overlapping chunks across executors.

A tokenizer scans pre-tokens from left to right and encodes each independently. A chunk may start or end inside a
pre-token, so its first and last tokens can be wrong. But if a pre-token starts at the same offset in two adjacent
chunks, far enough from both chunk edges, the left chunk is correct up to that offset and the right chunk from it
onward. The counts are merged at that boundary. If any overlap has no such boundary, the document is re-chunked
with a larger overlap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.batches import byte_lengths, map_text_batches, apply_text_udf
from martwright.llm.corpus import stored, text_or_empty
from martwright.llm.vocabularies import ID_TYPE, Encoder, text_encoder
from martwright.session import get_shuffle_partitions

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128

_OVERLAP_GROWTH_FACTOR = 8
# A chunk edge can change the pre-token it splits and, through regex lookahead, the adjacent one.
_UNSAFE_PRE_TOKENS = 2


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row, exactly as if each text were encoded whole.

    ``tokenizer_path`` points to a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file.
    No special tokens are added; any that appear in the text are counted as the library encodes them. Null and empty
    texts have zero bytes and tokens. Null ids and duplicate rows are preserved, other columns are ignored, and empty
    input produces empty output.
    Chunks start every ``chunk_chars`` characters and overlap by ``overlap_chars``; neither affects the result.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")

    def count_unchunked_tokens(texts: pa.Array) -> np.ndarray:
        return (
            byte_lengths(text_encoder(tokenizer_path).ids_of(texts)) // ID_TYPE.itemsize
        )

    # Count single-chunk texts during the scan. Only longer texts are materialized and repartitioned.
    text = F.col("text")
    is_long = F.length(text) > chunk_chars + overlap_chars
    rows = docs.select("doc_id", text_or_empty()).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        apply_text_udf(F.when(~is_long, text), count_unchunked_tokens, "bigint").alias(
            "n_tokens"
        ),
        F.when(is_long, text).alias("text"),
    )
    rows = stored(rows, "single-chunk-counts")
    counts = rows.filter(text.isNull()).drop("text")
    pending = rows.filter(text.isNotNull())
    while not pending.isEmpty():
        merged = stored(
            _count_chunked_tokens(pending, tokenizer_path, chunk_chars, overlap_chars),
            "spliced-counts",
        )
        resolved = rows.select("row", "doc_id", "n_bytes").join(
            merged.filter("aligned").drop("aligned"), "row"
        )
        counts = counts.unionByName(resolved)
        pending = pending.join(merged.filter("NOT aligned"), "row", "left_semi")
        overlap_chars *= _OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, overlap_chars)
    return counts.drop("row")


def _count_chunked_tokens(
    texts: DataFrame, tokenizer_path: str, stride: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``row``, valid only if ``aligned`` (all adjacent chunks share a safe boundary)."""

    def split_into_chunks(batch: pa.RecordBatch) -> dict[str, object]:
        chunks = [
            (row_id, start, text[start : start + stride + overlap])
            for row_id, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist())
            for start in range(0, max(len(text) - overlap, 1), stride)
        ]
        return dict(zip(("row", "start", "text"), zip(*chunks)))

    def encode(batch: pa.RecordBatch) -> dict[str, object]:
        encoder = text_encoder(tokenizer_path)
        encoded = [
            _encode_chunk(encoder, text, stride, overlap)
            for text in batch["text"].to_pylist()
        ]
        return {
            "row": batch["row"],
            "start": batch["start"],
            **dict(zip(("tokens", "head", "tail"), zip(*encoded))),
        }

    chunks = map_text_batches(
        texts.select("row", "text"),
        split_into_chunks,
        "row bigint, start bigint, text string",
    )
    shuffled = chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), "row", "start"
    )
    encoded = map_text_batches(
        shuffled,
        encode,
        "row long, start long, tokens long, head map<int, int>, tail map<int, int>",
    )
    paired = encoded.withColumn(
        "next_head", F.lead("head").over(Window.partitionBy("row").orderBy("start"))
    )
    boundary = "array_min(array_intersect(map_keys(tail), map_keys(next_head)))"
    net_count = F.expr(
        f"tokens - if(next_head IS NULL, 0, tail[{boundary}] + next_head[{boundary}])"
    )
    return paired.groupBy("row").agg(
        F.sum(net_count).alias("n_tokens"),
        F.every(net_count.isNotNull()).alias("aligned"),
    )


def _encode_chunk(
    encoder: Encoder, text: str, stride: int, overlap: int
) -> tuple[int, list, list]:
    """Return a chunk's token count and the safe boundaries in its head and tail overlaps.

    Each boundary pairs its offset in the overlap with the number of tokens before it (head) or from it onward (tail).
    """
    num_tokens, token_index_by_offset = encoder.boundaries(
        text, reach=overlap + 2 * _UNSAFE_PRE_TOKENS
    )
    # The chunk may also end in the middle of a special token.
    candidates = sorted(
        offset
        for offset in token_index_by_offset
        if offset <= len(text) - encoder.longest_special
    )
    safe_offsets = candidates[_UNSAFE_PRE_TOKENS:-_UNSAFE_PRE_TOKENS]
    head = [
        (offset, token_index_by_offset[offset])
        for offset in safe_offsets
        if offset < overlap
    ]
    tail = [
        (offset - stride, num_tokens - token_index_by_offset[offset])
        for offset in safe_offsets
        if offset >= stride
    ]
    return num_tokens, head, tail
