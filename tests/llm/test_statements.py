"""Corpus queries against their DuckDB statements. The odd tables are made up for the test."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.llm import queries, sql
from tests.llm.corpora import generate_edge_case_documents, generate_text

STATEMENTS = {
    queries.substring_dedup: sql.DEDUPLICATED_SUBSTRINGS,
    queries.nearest_embeddings: sql.HAMMING_NEAREST_NEIGHBOURS,
    queries.line_dedup: sql.DEDUPLICATED_LINES,
}
TABLES = ("documents", "embeddings")


def generate_edge_case_rows():
    """Return edge-case rows keyed by table name.

    Documents cover blank texts, duplicates, repeats near the window size and lines that differ by one character.
    Embeddings cover missing values, ties and varying lengths.
    """
    rng = random.Random(0)
    words = generate_text(7, 120).split()
    texts = [text for _, text in generate_edge_case_documents(long_words=2_000)]
    texts += [
        " ".join(words),
        *("\t".join(words[9 : 9 + size]) for size in (49, 50, 51)),
        "la " * 70,
        "la " * 60,
    ]
    texts += [
        "".join(rng.choices("aé🙂 \r\n", [4, 4, 2, 1, 1, 2], k=80)) for _ in range(30)
    ]
    values = [-1.0, -1.0, 0.0, 0.5, 0.5, float("nan"), None]
    vectors = [
        None,
        [],
        *(rng.choices(values, k=rng.choice([3, 8, 9, 24])) for _ in range(200)),
    ]
    return {
        "documents": [
            {"doc_id": index - 3, "text": text} for index, text in enumerate(texts)
        ],
        "embeddings": [
            {"vec_id": rng.choice([None, *range(-200, 900, 25)]), "embedding": vector}
            for vector in vectors
        ]
        * 2,
    }


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def folder(request, small_archive, tmp_path_factory):
    if request.param == "given":
        return small_archive
    data_dir = tmp_path_factory.mktemp(request.param)
    for name, rows in generate_edge_case_rows().items():
        schema = pq.read_schema(f"{small_archive}/{name}.parquet")
        table = pa.Table.from_pylist(rows if request.param == "odd" else [], schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    result_df = query(spark, folder)
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(STATEMENTS[query])
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
            expected.fetchall(), key=repr
        )
