"""A Hamming self-join on a Gray-order hierarchical index (Tang et al., EDBT 2015).

Adjacent fingerprints in Gray order differ in few bits, so a contiguous range shares most of its leading bits. Each
node stores the bits common to its subtree, and a search prunes the subtree once the accumulated distance exceeds
the radius. Spark range-partitions the fingerprints into shards. A global index routes each fingerprint to the
shards it must probe, and each shard's task builds and searches a local index.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import sizes_to_offsets, configure_workers
from martwright.llm.corpus import stored
from martwright.session import get_shuffle_partitions

SHARD_ROWS = 2_000_000

_FAN_OUT = 4

# Batch sizes limit the search frontier in the local and global index, respectively.
_PROBE_BATCH_SIZE = 512
_ROUTING_BATCH_SIZE = 2048


class GrayIndex:
    """Tree index over leaves in Gray order. Each leaf is a bit pattern with a mask of its known bits."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray) -> None:
        self._levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        self._leaves = len(patterns)
        while len(patterns) > 1 or not self._levels:
            num_nodes = len(patterns)
            patterns, masks = (
                np.pad(values, (0, -num_nodes % _FAN_OUT), mode="edge").reshape(
                    -1, _FAN_OUT
                )
                for values in (patterns.view(np.uint64), masks.view(np.uint64))
            )
            shared = np.bitwise_and.reduce(
                masks & ~(patterns ^ patterns[:, :1]), axis=1
            )
            # Move bits shared by siblings to their parent, if any, so each bit is compared only once per path.
            self._levels.insert(
                0,
                (
                    num_nodes,
                    patterns,
                    masks & ~shared[:, None] if num_nodes > _FAN_OUT else masks,
                ),
            )
            patterns, masks = patterns[:, 0], shared

    def search(self, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and leaf indices of all pairs that differ in at most ``radius`` known bits."""
        probes = probes.view(np.uint64)
        probe_idx = np.arange(len(probes) if self._leaves else 0)
        node = np.zeros_like(probe_idx)
        dist = np.zeros(len(probe_idx), np.uint8)
        for num_nodes, patterns, masks in self._levels:
            child_dist = dist[:, None] + np.bitwise_count(
                (probes[probe_idx, None] ^ patterns[node]) & masks[node]
            )
            parent, child = np.nonzero(child_dist <= radius)
            node = node[parent] * _FAN_OUT + child
            is_valid = node < num_nodes
            probe_idx = probe_idx[parent[is_valid]]
            node = node[is_valid]
            dist = child_dist[parent, child][is_valid]
        return probe_idx, node


def gray_rank(fingerprint: Column) -> Column:
    """Return a 64-bit value's rank in the reflected Gray code by XORing each bit with all higher bits."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprint = fingerprint.bitwiseXOR(F.shiftrightunsigned(fingerprint, shift))
    return fingerprint


def find_connecting_edges(
    fingerprints: DataFrame, radius: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all distinct fingerprint pairs within ``radius``.

    Shards are equal-sized ranges, so large clusters of near duplicates are split like any other data. Each task
    reduces its matching pairs to star graphs. ``fingerprints`` is read several times.
    """
    spark = fingerprints.sparkSession
    configure_workers(spark)
    num_shards = max(
        get_shuffle_partitions(spark), -(-fingerprints.count() // shard_rows)
    )
    rank = gray_rank(F.col("fingerprint"))
    sorted_df = (
        fingerprints.select("fingerprint")
        .repartitionByRange(num_shards, rank)
        .sortWithinPartitions(rank)
    )
    sharded = stored(
        sorted_df.withColumn("shard", F.spark_partition_id()), "gray-shards"
    )
    routed = _route_to_shards(sharded.withColumn("rank", rank), radius)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (shard.as_py(), is_remote.as_py(), values.values.to_numpy())
            for batch in batches
            for shard, is_remote, values in zip(
                batch["shard"], batch["visitors"], batch["fingerprints"]
            )
        )
        for (_, is_remote), group in groupby(rows, itemgetter(0, 1)):
            chunks = map(itemgetter(2), group)
            if not is_remote:
                local_values = np.concatenate(list(chunks))
                index = GrayIndex(local_values, np.full_like(local_values, -1))
                chunks = [local_values]
            for probes in _iter_probe_batches(chunks):
                probe_idx, match_idx = index.search(probes, radius)
                yield pa.record_batch(
                    _build_star_edges(probes[probe_idx], local_values[match_idx]),
                    names=["a", "b"],
                )

    partitioned = routed.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "visitors", "rank"
    )
    return partitioned.mapInArrow(search_shards, "a bigint, b bigint")


def _route_to_shards(sharded: DataFrame, radius: int) -> DataFrame:
    """Route fingerprints in batches to their own shard and, flagged as ``visitors``, to later shards that may match."""
    shard_stats = sharded.groupBy("shard").agg(
        F.bit_and("fingerprint"), F.bit_or("fingerprint")
    )
    shard_ids, and_bits, or_bits = (
        np.array(sorted(shard_stats.collect()), np.int64).reshape(-1, 3).T
    )
    # The broadcast is built from only three values per shard, regardless of shard size.
    global_index = sharded.sparkSession.sparkContext.broadcast(
        (shard_ids, GrayIndex(and_bits, ~(and_bits ^ or_bits)))
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf_to_shard, index = global_index.value
        for chunk in chain.from_iterable(
            pa.table(batch).to_batches(_ROUTING_BATCH_SIZE) for batch in batches
        ):
            values, source_shards, ranks = (
                chunk[name].to_numpy() for name in ("fingerprint", "shard", "rank")
            )
            row, leaf = index.search(values, radius)
            target_shards = leaf_to_shard[leaf]
            should_send = target_shards >= source_shards[row]
            row, route_keys = (
                row[should_send],
                (2 * target_shards + (target_shards > source_shards[row]))[should_send],
            )
            row = row[np.argsort(route_keys, kind="stable")]
            unique_keys, sizes = np.unique(route_keys, return_counts=True)
            offsets = sizes_to_offsets(sizes)
            columns = (
                (unique_keys // 2).astype(np.int32),
                unique_keys % 2 == 1,
                ranks[row[offsets[:-1]]],
            )
            packed = pa.ListArray.from_arrays(offsets.astype(np.int32), values[row])
            yield pa.record_batch(
                [*columns, packed], names=["shard", "visitors", "rank", "fingerprints"]
            )

    return sharded.mapInArrow(
        route_batches,
        "shard int, visitors boolean, rank bigint, fingerprints array<bigint>",
    )


def _iter_probe_batches(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the values of all arrays in batches of at most ``_PROBE_BATCH_SIZE``."""
    buffer = np.empty(0, np.int64)
    for values in arrays:
        buffer = np.concatenate((buffer, values))
        while len(buffer) > _PROBE_BATCH_SIZE:
            yield buffer[:_PROBE_BATCH_SIZE]
            buffer = buffer[_PROBE_BATCH_SIZE:]
    yield buffer


def _build_star_edges(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Return edges from the smallest node of each connected component to every other node in it."""
    nodes, edges = np.unique(np.concatenate((a, b)), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    non_root = nodes[root] != nodes
    return [nodes[root][non_root], nodes[non_root]]
