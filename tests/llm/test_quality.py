"""Test the quality classifier on held-out labels, and its attention weights on documents with a known spam passage."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martwright.llm import attention, quality, queries
from martwright.llm.passages import extract_passage_features
from tests.comparing import collect_multiset
from tests.llm.corpora import (
    create_corpus_df,
    generate_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic low-quality text.
SPAM_TEXT = "BUY!! $$$ NOW!! ### " * 60


def create_labelled_df(spark, labels):
    doc_ids, label_values = list(zip(*labels)) or ((), ())
    table = pa.table(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "quality": pa.array(label_values, pa.int32()),
        }
    )
    return spark.createDataFrame(table)


def generate_text_with_spam(seed, words_before, words_after):
    return f"{generate_text(seed, words_before)} {SPAM_TEXT}{generate_text(seed + 1000, words_after)}"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on multi-passage documents, each with at most two spam passages."""
    documents = [
        (
            n,
            (
                generate_text(n, 900)
                if n % 2
                else generate_text_with_spam(n, n * 7 % 700, 700 - n * 7 % 700)
            ),
        )
        for n in range(200)
    ]
    return quality.fit_quality_model(
        create_corpus_df(spark, documents),
        create_labelled_df(spark, [(n, n % 2) for n in range(200)]),
    )


def test_held_out_recall_meets_thresholds(spark, large_archive):
    scores_df = queries.quality_scores(spark, large_archive)
    held_out_df = scores_df.join(
        queries.read_table(spark, large_archive, "labels"), "doc_id"
    ).filter("held_out")
    recalls = dict(
        held_out_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recalls[1] >= 0.99 and recalls[0] >= 0.95


def test_held_out_labels_and_metadata_columns_do_not_affect_scores(
    spark, small_archive, tmp_path
):
    docs, labels_df = (
        queries.read_table(spark, small_archive, name)
        for name in ("documents", "labels")
    )
    docs.withColumns({"lang": F.lit("xx"), "source": F.lit("yy")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).repartition(3).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_multiset(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_multiset(queries.quality_scores(spark, small_archive))


def test_attention_identifies_spam_passage_at_end_of_long_document(spark, model):
    docs = create_corpus_df(
        spark,
        [(1, generate_text_with_spam(5000, 4000, 0)), (2, generate_text(5000, 4200))],
    )
    assert [row.doc_id for row in quality.filter_by_quality(docs, model).collect()] == [
        2
    ]
    weights = [
        row.weight
        for row in quality.get_passage_weights(docs, model)
        .filter("doc_id = 1")
        .sort("passage")
        .collect()
    ]
    assert (
        len(weights) > 20
        and sum(weights) == pytest.approx(1)
        and sum(weights[-2:]) > 0.5
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sizes = np.array([1, 4, 2])
    labels = np.array([1.0, 0.0, 1.0])
    instances = rng.normal(size=(7, 5))
    model = attention.fit(instances[:0], sizes[:0], labels[:0])
    model.weights.output[:] = rng.normal(size=model.weights.output.shape)

    def compute_loss():
        scores = model.apply(instances, sizes).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for matrix, gradient in zip(
        model.weights, model.gradients(instances, sizes, labels)
    ):
        perturbation = rng.normal(size=matrix.shape) * 1e-7
        baseline_loss = compute_loss()
        matrix += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        matrix -= perturbation


def test_passage_features_are_independent_of_batching():
    texts = ["", generate_text(1, 500), "x", SPAM_TEXT, ""]
    unbatched_features = np.vstack(
        [extract_passage_features(pa.array([text]))[0] for text in texts]
    )
    assert np.array_equal(
        extract_passage_features(pa.array(texts))[0], unbatched_features
    )


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    documents = generate_edge_case_documents()
    docs = with_conflicting_columns(create_corpus_df(spark, documents))
    scores = quality.score_quality(docs, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in documents
    )
    assert (
        all(0 <= row.score <= 1 for row in scores)
        and dict(scores)[1] == dict(scores)[2]
    )
    assert quality.filter_by_quality(docs, model).dtypes == docs.dtypes


def test_training_ignores_invalid_labels_and_respects_sample_limits(spark, monkeypatch):
    monkeypatch.setattr(
        attention,
        "fit",
        lambda instances, sizes, labels: (len(instances), labels.tolist()),
    )
    docs = with_conflicting_columns(
        create_corpus_df(spark, generate_edge_case_documents())
    )
    labels_df = with_conflicting_columns(
        create_labelled_df(
            spark,
            [(1, 0), (2, None), (3, 7), (4, 0), (4, 1), (None, 1), (6, 1), (99, 1)],
        )
    )
    assert quality.fit_quality_model(docs, labels_df, sample_passages=100) == (
        2,
        [0.0, 0.5],
    )
    assert len(quality.fit_quality_model(docs, labels_df, sample_documents=1)[1]) == 1


def test_score_is_one_half_without_training_data(spark):
    empty_df = create_corpus_df(spark, [])
    model = quality.fit_quality_model(empty_df, create_labelled_df(spark, []))
    assert collect_multiset(
        quality.score_quality(create_corpus_df(spark, [(1, "text")]), model)
    ) == Counter([(1, 0.5)])
    assert quality.score_quality(empty_df, model).count() == 0
