"""Small corpora, all made up for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row_key document fingerprint leader count first line line_no dropped key start size anchor spans row "
    "n_tokens score label length piece ids offset sequence_id a.b x`y"
).split()


def create_corpus_df(
    spark: SparkSession, documents: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    ids, texts = list(zip(*documents)) or ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences and lines of synthetic words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    syllables = (
        "an ber chi do el fa gü hin is jo ka lé mon nu or pe qui ra sol tu".split()
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1], k=num_words)
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + sep for sep in separators
    ).strip()


def generate_edge_case_documents(long_words: int = 200_000) -> list[Document]:
    """Generate documents with null ids and texts, blank texts, duplicate rows and ids, extreme ids and a very long text."""
    shared_text = generate_text(1, 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r "),
        (None, None),
        (None, shared_text),
        (None, generate_text(2, 70)),
        (4, shared_text),
        (4, shared_text),
        (4, generate_text(3, 90)),
        (5, shared_text),
        (-(2**63), "one"),
        (2**63 - 1, "Two words\x1c\x00 漢字 🙂"),
        (6, f"{generate_text(4, long_words)}\n{shared_text}"),
    ]
