"""Test SimHash grouping and the Gray-order index against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from martwright.llm import queries
from martwright.llm.gray_index import GrayIndex, find_connecting_edges, gray_rank
from martwright.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.comparing import collect_multiset
from tests.llm.corpora import (
    create_corpus_df,
    generate_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> np.uint64(bit) & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_duplicate_groups(documents):
    hashed_docs = [(doc_id, reference_simhash(text)) for doc_id, text in documents]
    fingerprints = {fingerprint for _, fingerprint in hashed_docs}
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
    docs_with_ids = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in hashed_docs
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in docs_with_ids
                    if other_fingerprint in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in hashed_docs
    ]


def generate_clustered_fingerprints(seed, count):
    """Generate signed fingerprints clustered around a few centres by repeatedly flipping one to three bits."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    return sorted(
        {(fingerprint + 2**63) % 2**64 - 2**63 for fingerprint in fingerprints}
    )


def test_simhash_groups_query_matches_reference(spark, small_archive, given_documents):
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_duplicate_groups(given_documents)
    )
    assert collect_multiset(queries.simhash_groups(spark, small_archive)) == expected


def test_handles_edge_case_rows_and_conflicting_columns(unfriendly_spark):
    documents = generate_edge_case_documents()
    rows = group_near_duplicates(
        with_conflicting_columns(create_corpus_df(unfriendly_spark, documents))
    ).collect()
    assert Counter((row[0], row[1] % 2**64, row[2]) for row in rows) == Counter(
        reference_duplicate_groups(documents)
    )


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    ordered = [
        row.id for row in spark.range(256).orderBy(gray_rank(F.col("id"))).collect()
    ]
    assert all((a ^ b).bit_count() == 1 for a, b in zip(ordered, ordered[1:]))


@pytest.mark.parametrize("count", [0, 1, 2, 5, 700])
@pytest.mark.parametrize("radius", [0, 2, 5])
def test_index_radius_search_matches_brute_force(count, radius):
    probes = np.array(generate_clustered_fingerprints(1, 800))
    leaves = probes[:count]
    expected = np.nonzero(
        np.bitwise_count((probes[:, None] ^ leaves).view(np.uint64)) <= radius
    )
    assert sorted(
        zip(*GrayIndex(leaves, np.full_like(leaves, -1)).search(probes, radius))
    ) == sorted(zip(*expected))


def test_connected_components_are_preserved_across_shards(spark):
    fingerprints = generate_clustered_fingerprints(2, 1500)
    edges = find_connecting_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 2, shard_rows=60
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    fingerprints = list(range(2048))
    edges = find_connecting_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 2
    ).collect()
    assert len(set(find_connected_components(fingerprints, edges).values())) == 1
    assert len(edges) < len(find_pairs_within_radius(fingerprints, 2)) / 4


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    documents = [
        (7, text),
        (3, f"{text} more"),
        (None, text),
        (9, other_text),
        (9, other_text),
        (None, "lone"),
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [*documents, (8, ""), (5, None)])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        [(3, f"{text} more"), (9, other_text), (None, "lone"), (5, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        group_near_duplicates(create_corpus_df(spark, [])).count()
        == drop_near_duplicates(create_corpus_df(spark, [])).count()
        == 0
    )
