"""Document quality scoring from passage features, with a model trained on document-level labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm import attention
from martwright.llm.attention import AttentionModel
from martwright.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    map_text_batches,
    expand_group_indices,
    sizes_to_offsets,
    apply_text_udf,
)
from martwright.llm.corpus import stored, text_or_empty
from martwright.llm.passages import NUM_FEATURES, extract_passage_features

SAMPLE_DOCUMENTS = 10_000
SAMPLE_PASSAGES = 50_000
THRESHOLD = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_passages: int = SAMPLE_PASSAGES,
) -> AttentionModel:
    """Fit a model to ``labels`` (``doc_id`` and a ``quality`` of 0 or 1), using only text features.

    Spark extracts features for whole documents, sampled by a hash of the id: at most ``sample_documents`` documents
    and ``sample_passages`` passages in total. These two limits bound the memory used for training.
    Labels with a null id, no matching document or an invalid quality are ignored. Multiple labels for an id are
    averaged, and documents are deduplicated by id. With no training examples, the model always scores 0.5.
    """
    valid_labels = labels.select("doc_id", "quality").filter("quality IN (0, 1)")
    targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    matched_targets = targets.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_targets = matched_targets.orderBy(F.xxhash64("doc_id")).limit(
        sample_documents
    )
    texts = docs.select("doc_id", text_or_empty()).join(
        F.broadcast(sampled_targets), "doc_id"
    )
    examples = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    bags = stored(
        map_text_batches(
            examples,
            _build_bags,
            "doc_id bigint, label double, size bigint, features binary",
        ),
        "bags",
    )

    selected_ids, passage_budget = [], sample_passages
    for _, doc_id, num_passages in sorted(
        bags.select(F.xxhash64("doc_id"), "doc_id", "size").collect()
    ):
        if num_passages <= passage_budget:
            selected_ids.append(doc_id)
            passage_budget -= num_passages
    selected_ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    sample = (
        bags.join(F.broadcast(selected_ids_df), "doc_id").toArrow().sort_by("doc_id")
    )
    features = (
        flatten_bytes(sample["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, NUM_FEATURES)
    )
    return attention.fit(
        features, sample["size"].to_numpy(), sample["label"].to_numpy()
    )


def _build_bags(batch: pa.RecordBatch) -> dict[str, object]:
    features, passage_counts = extract_passage_features(batch["text"])
    packed = unflatten_bytes(
        features.ravel(), sizes_to_offsets(passage_counts) * NUM_FEATURES
    )
    return {
        "doc_id": batch["doc_id"],
        "label": batch["label"],
        "size": passage_counts,
        "features": packed,
    }


def quality_score(text: Column, model: AttentionModel) -> Column:
    """Return the predicted probability that a text is labelled 1. Null is scored as an empty string."""

    def score_batch(texts: pa.Array) -> np.ndarray:
        # Floating-point error in a matrix product depends on the other rows, so round to give equal texts equal scores.
        return model.apply(*extract_passage_features(texts)).scores.round(9)

    return apply_text_udf(text, score_batch, "double")


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, using every passage without truncation.

    Null texts are scored as empty strings. Null ids and duplicate rows pass through, other columns are ignored,
    and empty input produces empty output.
    """
    return docs.select("doc_id", quality_score(F.col("text"), model).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: AttentionModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose quality score is at least ``threshold``, preserving all columns."""
    return docs.filter(quality_score(F.col("text"), model) >= threshold)


def get_passage_weights(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Explain scores with ``doc_id``, zero-based ``passage`` and attention ``weight``, summing to 1 per input row."""

    def compute_weights(batch: pa.RecordBatch) -> dict[str, object]:
        features, passage_counts = extract_passage_features(batch["text"])
        row_indices, passage_indices = expand_group_indices(passage_counts)
        weights = model.apply(features, passage_counts).attention[:, 0]
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "passage": passage_indices,
            "weight": weights,
        }

    return map_text_batches(
        docs.select("doc_id", text_or_empty()),
        compute_weights,
        "doc_id bigint, passage int, weight double",
    )
