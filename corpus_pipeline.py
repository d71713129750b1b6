"""From raw documents to training sequences: filter, deduplicate, pseudonymise and pack.

    spark-submit --conf spark.checkpoint.dir=... --conf spark.martwright.pseudonyms.secret=... \\
        corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory with ``documents.parquet`` and ``labels.parquet``. Each stage is materialized to shared
storage and read back by the next, so losing an executor only requires recomputing part of one stage.
``OUTPUT`` is a new directory for the cleaned documents, their token sequences and per-stage statistics.
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from martwright.llm import queries
from martwright.llm.corpus import stored
from martwright.llm.lines import drop_repeated_lines
from martwright.llm.near_duplicates import drop_near_duplicates
from martwright.llm.packing import assemble_sequences, pack_pieces
from martwright.llm.quality import filter_by_quality
from martwright.scratch import cleanup_scratch_dirs
from martwright.session import build_session
from martwright.sources.files import FileSystem


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labels in ``sf_dir``."""
    return filter_by_quality(docs, queries.train_quality_model(docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines. Documents left empty are treated as duplicates of each other by the next stage."""
    return queries.update_char_counts(drop_repeated_lines(docs))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms."""
    return queries.pseudonymise_with_session_secret(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def export(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Run the pipeline and write the training data as three Parquet tables in the new directory ``output``.

    ``documents`` has the cleaned rows and ``sequences`` their token ids, packed as planned by ``run``. ``report``
    has the document and byte counts after each stage; it is written last, so it serves as a success marker.
    """
    if FileSystem(spark, output).exists(output):
        raise FileExistsError(f"{output} exists already")
    docs = queries.read_table(spark, sf_dir, "documents")
    stage_stats = [_get_stage_stats(docs, 0, "input")]
    for step, (name, stage) in enumerate(STAGES[:-1], 1):
        docs = stored(stage(spark, docs, sf_dir), name)
        stage_stats.append(_get_stage_stats(docs, step, name))
    docs.write.parquet(f"{output}/documents.parquet")
    assemble_sequences(pack_pieces(queries.build_training_pieces(docs))).write.parquet(
        f"{output}/sequences.parquet"
    )
    reduce(DataFrame.union, stage_stats).write.parquet(f"{output}/report.parquet")


def _get_stage_stats(docs: DataFrame, step: int, stage: str) -> DataFrame:
    agg_exprs = (
        "count(*) AS n_documents",
        "coalesce(sum(octet_length(text)), 0) AS n_bytes",
    )
    return docs.selectExpr(f"{step} AS step", f"'{stage}' AS stage", *agg_exprs)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the documents, the sequences and the report"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    if not spark.conf.get(queries.SECRET_SETTING, None):
        parser.error(
            f"set {queries.SECRET_SETTING}, or anyone could undo the pseudonyms"
        )
    try:
        export(spark, args.tables, args.output)
    finally:
        cleanup_scratch_dirs(spark)


if __name__ == "__main__":
    main()
