"""Near-duplicate document detection using connected components of SimHash fingerprints within a Hamming distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.corpus import wrap_documents, join_summary, row_key, stored
from martwright.llm.gray_index import find_connecting_edges
from martwright.llm.simhash import shingle_simhash
from martwright.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its group.

    Documents are grouped transitively when their fingerprints differ in at most ``max_distance`` bits. Null, empty
    and blank texts have fingerprint zero and are grouped like any other. Long texts are not truncated, and duplicate
    rows are preserved. Rows with null ids are grouped too, but ``component_id`` is null only if every id in the
    group is null. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    grouped = _with_canonical_key(docs, shingle_words, max_distance)
    return grouped.select(
        "row_key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, the one with the smallest id, with all its columns.

    Null ids sort last, and ties are broken by a hash of the text.
    """
    canonical_keys = _with_canonical_key(docs, shingle_words, max_distance).filter(
        "row_key = leader"
    )
    df = wrap_documents(docs).join(
        stored(canonical_keys.groupBy("row_key").count(), "leaders"), "row_key"
    )
    # Only canonical rows with a duplicated row key need a second shuffle.
    return (
        df.filter("count = 1")
        .unionByName(df.filter("count > 1").dropDuplicates(["row_key"]))
        .select("document.*")
    )


def _with_canonical_key(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``row_key``, ``fingerprint`` and the group's smallest key. Only distinct fingerprints are searched."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "a shingle needs a word at least, and a distance can't be negative"
        )
    fingerprint = shingle_simhash(F.col("text"), shingle_words).alias("fingerprint")
    hashed = stored(docs.select(row_key(), fingerprint), "fingerprints")
    distinct = stored(
        hashed.groupBy("fingerprint").agg(F.min("row_key").alias("first")),
        "distinct-fingerprints",
    )
    components = connected_components(find_connecting_edges(distinct, max_distance))
    labelled = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = stored(
        labelled.withColumn("component", F.coalesce("component", "fingerprint")),
        "components",
    )
    canonical = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    return hashed.join(
        join_summary(labelled, canonical, "component").select("fingerprint", "leader"),
        "fingerprint",
    )
