"""The corpus commands, from table to table. The texts and the address in them are made up for the test."""

from itertools import count

import pytest

from martwright.llm.commands import main
from martwright.llm.queries import BYTE_PAIR_RANKS, COUNTING_TOKENIZER, SECRET_SETTING
from martwright.llm.vocabularies import vocabulary_path
from martwright.session import default_settings
from tests.comparing import collect_multiset, collect_sorted_column
from tests.llm.corpora import create_corpus_df, generate_text

TEXTS = {
    1: generate_text(1, 60),
    2: generate_text(1, 60),
    3: "Write to jo.doe@example.com\nthe end\nthe ends!",
}


@pytest.fixture
def table(spark, tmp_path):
    create_corpus_df(spark, TEXTS.items()).write.parquet(str(tmp_path / "documents"))
    return str(tmp_path / "documents")


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command with a new output directory and returns its path."""
    output_paths = (str(tmp_path / f"output-{i}") for i in count())

    def run_command(command, input_path, *options):
        main([command, input_path, output_path := next(output_paths), *options], spark)
        return output_path

    return run_command


def read_column_by_doc_id(spark, path, column="text"):
    return dict(spark.read.parquet(path).select("doc_id", column).collect())


def test_commands_detect_duplicates_with_given_options(spark, run, table):
    assert read_column_by_doc_id(spark, run("dedup-documents", table)) == {
        1: TEXTS[1],
        3: TEXTS[3],
    }
    assert read_column_by_doc_id(
        spark, run("dedup-lines", table, "--max-edits", "0")
    ) == TEXTS | {2: ""}
    assert read_column_by_doc_id(
        spark, run("dedup-substrings", table, "--window", "60")
    ) == TEXTS | {2: ""}
    assert (
        read_column_by_doc_id(spark, run("dedup-substrings", table, "--window", "61"))
        == TEXTS
    )
    assert read_column_by_doc_id(spark, run("fingerprint", table), "n_close") == {
        1: 1,
        2: 1,
        3: 0,
    }


def test_count_encode_decode_and_pack_are_consistent(spark, run, table):
    ranks_args = ("--ranks", vocabulary_path(BYTE_PAIR_RANKS))
    tokenizer_path = vocabulary_path(COUNTING_TOKENIZER)
    token_counts = read_column_by_doc_id(
        spark, run("count-tokens", table, "--tokenizer", tokenizer_path), "n_tokens"
    )
    encoded_path = run("encode", table, *ranks_args)
    assert {
        doc_id: len(ids) // 4
        for doc_id, ids in read_column_by_doc_id(spark, encoded_path, "ids").items()
    } == token_counts
    assert read_column_by_doc_id(
        spark, run("decode", encoded_path, *ranks_args), "decoded"
    ) == {doc_id: text.encode() for doc_id, text in TEXTS.items()}
    packed_path = run(
        "pack",
        table,
        "--tokenizer",
        tokenizer_path,
        "--end-id",
        "0",
        "--capacity",
        "64",
    )
    lengths = [
        len(ids) // 4
        for ids in collect_sorted_column(spark.read.parquet(packed_path), "ids")
    ]
    assert max(lengths) == 64 and sum(lengths) == sum(token_counts.values()) + len(
        TEXTS
    )


def test_pseudonymisation_requires_secret_and_is_reversible(spark, run, table):
    with pytest.raises(SystemExit, match=SECRET_SETTING):
        run("pseudonymise", table)
    with default_settings(spark, {SECRET_SETTING: "made up for the test"}):
        pseudonymised_path = run("pseudonymise", table)
        assert "jo.doe" not in read_column_by_doc_id(spark, pseudonymised_path)[3]
        assert read_column_by_doc_id(spark, run("restore", pseudonymised_path)) == TEXTS


def test_quality_filter_keeps_most_rows_unchanged(spark, run, small_archive):
    docs_path = f"{small_archive}/documents.parquet"
    labels_path = f"{small_archive}/labels.parquet"
    docs_df, filtered_df = map(
        spark.read.parquet,
        (docs_path, run("filter-quality", docs_path, "--labels", labels_path)),
    )
    assert (
        filtered_df.exceptAll(docs_df).isEmpty()
        and docs_df.count() / 2 < filtered_df.count() < docs_df.count()
    )


def test_search_ranks_neighbours_per_query(spark, run, tmp_path):
    codes_path = str(tmp_path / "codes")
    spark.sql(
        "SELECT * FROM VALUES (1, X'00'), (2, X'01'), (3, X'FF') AS codes(id, code)"
    ).write.parquet(codes_path)
    result_df = spark.read.parquet(
        run("search", codes_path, "--queries", codes_path, "--neighbours", "2")
    )
    assert collect_multiset(result_df.filter("rank > 1")) == {
        (1, 2, 2, 1): 1,
        (2, 2, 1, 1): 1,
        (3, 2, 2, 7): 1,
    }


def test_rejects_existing_output_directory(spark, table):
    with pytest.raises(SystemExit, match="exists already"):
        main(["dedup-lines", table, table], spark)
    assert read_column_by_doc_id(spark, table) == TEXTS
