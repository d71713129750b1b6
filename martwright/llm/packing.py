"""Pack a corpus into training sequences without splitting documents that fit in one (Ding et al., ICML 2024)."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    map_text_batches,
    expand_group_indices,
    sizes_to_offsets,
    configure_workers,
)
from martwright.llm.bin_completion import complete_bins
from martwright.llm.corpus import stored, text_or_empty
from martwright.llm.vocabularies import ID_TYPE, text_encoder
from martwright.session import get_shuffle_partitions

SEQUENCE_TOKENS = 4096
PIECES_PER_SHARD = 16_384
STEPS_PER_PIECE = 100

# Base step budget that lets the search run to completion on small shards.
_STEPS_PER_SHARD = 200_000

_PIECE_KEY = ("box.doc_id", "box.piece", "box.length")


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split anything over ``capacity`` into full pieces and a remainder.

    Returns one row per piece: ``doc_id``, 0-based ``piece``, ``start`` token offset in the document, ``length``, and
    ``ids`` as little-endian 32-bit integers. A null or empty text yields only the EOS token. Null ids and duplicate
    rows are tokenized like any other, other columns are ignored, and empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for a token at least")

    def tokenize_batch(batch: pa.RecordBatch) -> dict[str, object]:
        token_bytes, offsets = flatten_bytes(
            text_encoder(tokenizer_path).ids_of(batch["text"])
        )
        tokens_with_eos = np.insert(
            token_bytes.view(ID_TYPE), offsets[1:] // ID_TYPE.itemsize, eos_id
        )
        sizes = np.diff(offsets) // ID_TYPE.itemsize + 1
        row, piece = expand_group_indices(-(-sizes // capacity))
        length = np.minimum(sizes[row] - piece * capacity, capacity)
        doc_id = batch["doc_id"].take(row)
        ids = unflatten_bytes(tokens_with_eos, sizes_to_offsets(length))
        return {
            "doc_id": doc_id,
            "piece": piece,
            "start": piece * capacity,
            "length": length,
            "ids": ids,
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_text_batches(
        docs.select("doc_id", text_or_empty()), tokenize_batch, schema
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    lot_pieces: int = PIECES_PER_SHARD,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Bin-pack pieces to minimize the sequence count, adding a ``sequence_id`` and a contiguous 0-based ``offset``.

    Pieces need ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length is an error. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and other columns pass through. Duplicate rows are packed
    separately, and empty input returns an empty DataFrame.

    Pieces are hash-partitioned into shards of about ``lot_pieces``, so each shard has the corpus's length
    distribution. The least-filled sequences of all shards are then repacked together. The search is limited by
    ``steps_per_piece`` rather than by time, and ties are broken by id, so reruns and task retries are deterministic.
    """
    configure_workers(pieces.sparkSession)
    wrapped = stored(
        pieces.drop("sequence_id", "offset").select(F.struct("*").alias("box")),
        "pieces",
    )
    schema = StructType(
        [
            *wrapped.schema,
            *StructType.fromDDL("sequence_id bigint, offset bigint, emptiest boolean"),
        ]
    )

    def shard_and_pack(
        df: DataFrame, num_shards: int, first_shard_id: int
    ) -> DataFrame:
        def pack_group(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by(
                [(name, "ascending") for name in ("doc_id", "piece", "length", "tie")]
            )
            lengths = shard["length"].to_pylist()
            base_sequence_id = (first_shard_id + shard["lot"][0].as_py()) << 32
            sequence_ids, offsets = _pack_shard(lengths, capacity, steps_per_piece)
            least_filled = sequence_ids == np.bincount(sequence_ids, lengths).argmin()
            return pa.table(
                [shard["box"], sequence_ids + base_sequence_id, offsets, least_filled],
                names=schema.names,
            )

        sharded = _assign_shards(df.select("box"), num_shards, lot_pieces)
        keyed = sharded.selectExpr("*", *_PIECE_KEY, "xxhash64(string(box)) AS tie")
        num_partitions = min(num_shards, get_shuffle_partitions(df.sparkSession))
        return (
            keyed.repartitionById(num_partitions, "lot")
            .groupBy("lot")
            .applyInArrow(pack_group, schema)
        )

    num_shards = wrapped.count() // lot_pieces + 1
    packed = shard_and_pack(wrapped, num_shards, 0)
    if num_shards > 1:
        packed = stored(packed, "packed-lots")
        to_repack = packed.filter("emptiest")
        packed = packed.filter("NOT emptiest").union(
            shard_and_pack(to_repack, to_repack.count() // lot_pieces + 1, num_shards)
        )
    return packed.select("box.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``pieces`` metadata for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def _assign_shards(pieces: DataFrame, num_shards: int, lot_pieces: int) -> DataFrame:
    """Assign each ``box`` a shard id in ``lot``, salting shards skewed by duplicate keys across all shards.

    Identical rows are indistinguishable, so they are counted and regenerated in parallel with a copy number as salt.
    """
    sharded = pieces.withColumn("lot", F.pmod(F.hash(*_PIECE_KEY), num_shards))
    if num_shards == 1:
        return sharded
    skewed_shards = stored(
        sharded.groupBy("lot").count().filter(F.col("count") > 2 * lot_pieces),
        "overfull-lots",
    )
    if skewed_shards.isEmpty():
        return sharded
    copy_counts = sharded.join(skewed_shards, "lot", "left_semi").groupBy("box").count()
    copy_ranges = copy_counts.selectExpr(
        "*", f"explode(sequence(0, count - 1, {lot_pieces}L)) AS first"
    )
    shuffled = copy_ranges.repartition(
        get_shuffle_partitions(pieces.sparkSession), F.expr("hash(string(box), first)")
    )
    copies = shuffled.selectExpr(
        "box",
        f"explode(sequence(first, least(first + {lot_pieces}, count) - 1)) AS copy",
    )
    salted = copies.selectExpr(
        "box", f"pmod(hash(string(box), copy), {num_shards}) AS lot"
    )
    return sharded.join(skewed_shards, "lot", "left_anti").unionByName(salted)


def _pack_shard(
    lengths: list[int], capacity: int, steps_per_piece: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack one shard and return each piece's 0-based sequence id and offset."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    slots_by_length = defaultdict(list)
    for bin_id, items in enumerate(
        complete_bins(
            lengths, capacity, _STEPS_PER_SHARD + steps_per_piece * len(lengths)
        )
    ):
        offset = 0
        for length in items:
            slots_by_length[length].append((bin_id, offset))
            offset += length
    sequence_ids, offsets = np.array(
        [slots_by_length[length].pop() for length in lengths], np.int64
    ).T
    return sequence_ids, offsets
