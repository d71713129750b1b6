"""The corpus pipeline, stage by stage. The planted documents are made up for the test."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martwright.llm import queries
from martwright.llm.corpus import stored
from martwright.llm.queries import read_table
from tests.comparing import collect_multiset
from tests.llm.corpora import (
    create_corpus_df,
    generate_edge_case_documents,
    with_conflicting_columns,
)
from tests.llm.test_packing import validate_and_count_sequences


def run_stages(spark, docs, folder):
    """Return each stage's output by name, asserting that every stage but the last preserves the schema."""
    expected_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        results[name] = docs = stored(stage(spark, docs, folder), name)
    return results


def test_each_stage_processes_previous_stage_output(spark, small_archive):
    docs = read_table(spark, small_archive, "documents")
    high_quality_df = docs.join(
        read_table(spark, small_archive, "labels").filter("quality = 1"), "doc_id"
    )
    # Reversing the words of each line gives a clean text that no other document has.
    lines = (
        high_quality_df.filter("NOT text RLIKE '[0-9@]'")
        .orderBy(F.desc("n_chars"), "doc_id")
        .first()
        .text.split("\n")
    )
    text = "\n".join(
        dict.fromkeys(
            " ".join(reversed(line.split())) for line in lines if len(line) > 50
        )
    )
    first_line = text.partition("\n")[0]
    injected_texts = {
        -5: text,
        -4: text.replace(" ", "  ", 2).replace("\n", " "),
        -3: f"{first_line}\nWrite to jo.doe@example.com and {first_line[::2]}",
        -2: "BUY!! NOW!! THE!! BEST!! " * 60,
    }
    injected_df = create_corpus_df(spark, injected_texts.items()).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    stages = run_stages(
        spark, docs.unionByName(injected_df, allowMissingColumns=True), small_archive
    )
    pieces_df = stages.pop("packing")
    retained = {
        name: dict(df.filter("doc_id < 0").select("doc_id", "text").collect())
        for name, df in stages.items()
    }
    assert retained["quality"].keys() == retained["line_dedup"].keys() == {-5, -4, -3}
    assert retained["line_dedup"][-3].startswith("Write to jo.doe@example.com")
    assert retained["near_dedup"].keys() == {-5, -3}
    assert (
        retained["pseudonyms"][-5] == text
        and "jo.doe" not in retained["pseudonyms"][-3]
    )
    assert stages["pseudonyms"].filter("n_chars != length(text)").isEmpty()
    assert collect_multiset(
        pieces_df.filter("piece = 0").select("doc_id")
    ) == collect_multiset(stages["pseudonyms"].select("doc_id"))


def test_full_run_packs_into_minimum_sequence_count(spark, data_folder):
    rows = corpus_pipeline.run(spark, str(data_folder / "sf0.001")).collect()
    assert validate_and_count_sequences(rows, 4096) == -(
        -sum(row.length for row in rows) // 4096
    )


def test_export_writes_cleaned_texts_and_token_ids_matching_packing_plan(
    spark, data_folder, tmp_path
):
    input_dir = str(data_folder / "sf0.001")
    output_dir = str(tmp_path / "export")
    corpus_pipeline.export(spark, input_dir, output_dir)
    docs, sequences_df, report_df = (
        read_table(spark, output_dir, name)
        for name in ("documents", "sequences", "report")
    )
    exported_pieces = Counter(
        (
            piece.doc_id,
            row.sequence_id,
            piece.offset,
            zlib.crc32(row.ids[4 * piece.offset :][: 4 * piece.length]),
        )
        for row in sequences_df.collect()
        for piece in row.pieces
    )
    assert exported_pieces == collect_multiset(
        queries.build_packing_plan(docs).select(
            "doc_id", "sequence_id", "offset", "ids_crc32"
        )
    )
    doc_counts = {row.stage: row.n_documents for row in report_df.collect()}
    assert (
        read_table(spark, input_dir, "documents").count()
        == doc_counts["input"]
        > doc_counts["quality"]
        > doc_counts["near_dedup"]
    )
    assert doc_counts["pseudonyms"] == docs.count()
    with pytest.raises(FileExistsError):
        corpus_pipeline.export(spark, input_dir, output_dir)


def test_recomputation_is_deterministic_after_shuffle_output_loss(spark, data_folder):
    input_dir = str(data_folder / "sf0.001")
    spark_env = spark.sparkContext._jsc.sc().env()
    for query in (
        queries.substring_dedup,
        queries.packed_sequences,
        queries.simhash_groups,
    ):
        result_df = query(spark, input_dir)
        expected = collect_multiset(result_df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert collect_multiset(result_df) == expected


@pytest.mark.parametrize(
    "documents", [[], generate_edge_case_documents()], ids=["empty", "odd"]
)
def test_all_stages_handle_edge_cases_and_conflicting_columns(
    spark, small_archive, documents
):
    docs = with_conflicting_columns(create_corpus_df(spark, documents))
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, small_archive)
        assert {row.doc_id for row in result_df.collect()} <= {
            doc_id for doc_id, _ in documents
        }
        assert name == "packing" or result_df.dtypes == docs.dtypes
