"""Test line deduplication against a brute-force edit distance comparison with all earlier lines."""

import random
import re
from collections import Counter

import pytest

from martwright.llm import corpus as steps
from martwright.llm import queries
from martwright.llm.lines import drop_repeated_lines, find_repeated_lines
from tests.comparing import collect_multiset, get_query_plan
from tests.llm.corpora import create_corpus_df, generate_text, with_conflicting_columns


def is_within_edit_distance(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_length:], right[prefix_length:]
    return any(
        is_within_edit_distance(left[a:], right[b:], max_edits - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def reference_dedup(documents, max_edits):
    seen_by_length = {}
    for doc_id, text in sorted(documents):
        retained_lines = []
        for line in text.split("\n"):
            lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
            candidates = (
                candidate
                for length in lengths
                for candidate in seen_by_length.get(length, ())
            )
            if not line.strip() or not any(
                is_within_edit_distance(line, candidate, max_edits)
                for candidate in candidates
            ):
                retained_lines.append(line)
            if line.strip():
                seen_by_length.setdefault(len(line), set()).add(line)
        yield doc_id, "\n".join(retained_lines)


def add_typos(rng, line, max_edits):
    """A line with typing errors, made up for the test."""
    for _ in range(max_edits):
        pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "漢"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def test_line_dedup_query_matches_reference(spark, small_archive, given_documents):
    result_df = queries.line_dedup(spark, small_archive).select(
        "doc_id", "text", "n_chars"
    )
    assert collect_multiset(result_df) == Counter(
        (doc_id, text, len(text))
        for doc_id, text in reference_dedup(given_documents, 1)
    )


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_removes_exactly_the_lines_within_edit_distance(unfriendly_spark, edits):
    rng = random.Random(edits)
    base_lines = [
        generate_text(seed, num_words).replace("\n", " ")
        for seed, num_words in enumerate([1, 1, 2, 3, 5, 9, 14, 25, 400])
    ]
    base_lines += ["a", "ab", "a" * 70]
    texts = [
        "\n".join(
            add_typos(rng, rng.choice(base_lines), rng.randint(0, 4)) for _ in range(4)
        )
        for _ in range(70)
    ]
    documents = list(enumerate(texts))
    result_df = drop_repeated_lines(
        create_corpus_df(unfriendly_spark, documents), edits
    )
    assert collect_multiset(result_df) == Counter(reference_dedup(documents, edits))


def test_removed_lines_still_match_later_duplicates(spark):
    documents = [
        (1, "Page 10 of the list"),
        (2, "new\nPage 11 of the list"),
        (3, "Page 21 of the list\n\nnew\n\nnews"),
    ]
    assert collect_multiset(
        find_repeated_lines(create_corpus_df(spark, documents))
    ) == Counter([(2, 1), (3, 0), (3, 2), (3, 4)])


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_line = generate_text(1, 100_000).replace("\n", " ")
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, " \n\n \n", " \n\n \n"),
        (4, "alpha\nbravo\nalpha", "alpha\nbravo"),
        (4, "alpha\nbravo\nalpha", "alpha\nbravo"),
        (4, "charlie\ndelta\necho", "charlie\ndelta\necho"),
        (5, "bravo", ""),
        (None, "delta\nfoxtrot", "foxtrot"),
        (None, None, None),
        (6, long_line, long_line),
        (7, f"golf\n{long_line[:400_000]}{long_line[400_001:]}", "golf"),
        (8, "hotel\n" * 50_000, "hotel\n"),
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [row[:2] for row in cases])
    )
    result_df = drop_repeated_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert collect_multiset(result_df.select("doc_id", "text", "line")) == Counter(
        (row[0], row[2], "line") for row in cases
    )


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark, small_archive):
    assert not any(
        operator in get_query_plan(queries.line_dedup(spark, small_archive))
        for operator in ("Python", "Arrow", "Pandas")
    )
    assert drop_repeated_lines(create_corpus_df(spark, [])).count() == 0


def test_lines_and_variants_are_not_auto_broadcast(spark, monkeypatch):
    plans = []
    original_materialize = steps.materialize
    monkeypatch.setattr(
        steps,
        "materialize",
        lambda df, label: plans.append(get_query_plan(df))
        or original_materialize(df, label),
    )
    documents = [
        (doc_id, f"{'made up for the test ' * 9}{doc_id}") for doc_id in range(10)
    ]
    assert collect_multiset(
        find_repeated_lines(create_corpus_df(spark, documents))
    ) == Counter((doc_id, 0) for doc_id in range(1, 10))
    assert set(re.findall(r"BroadcastHashJoin (\w+)", "\n".join(plans))) == {"LeftSemi"}
