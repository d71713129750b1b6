"""Pseudonyms: valid, linked, one to one and reversible. All personal data and secrets here are made up for the test."""

import ipaddress
import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from martwright.llm import queries
from martwright.llm.feistel import FeistelNetwork
from martwright.llm.pseudonyms import pseudonymise, restore
from tests.comparing import collect_multiset, get_query_plan
from tests.llm.corpora import (
    create_corpus_df,
    generate_edge_case_documents,
    with_conflicting_columns,
)

SECRET = "made up for the test"

CARDS = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "4111-1111-1111-1111",
    "3782 822463 10005",
]
PHONES = [
    "+1 (415) 555-0132",
    "415-555-0132",
    "(415) 555-0132",
    "+14155550132",
    "(152) 555-0132",
    "+44 20 7946 0958",
]
DATES = [
    "2011-12-30",
    "12/30/2011",
    "30.12.2011",
    "December 30, 2011",
    "30 December 2011",
]
IBANS = [
    "GB82WEST12345698765432",
    "GB82 WEST 1234 5698 7654 32",
    "DE89370400440532013000",
]
EMAILS = ["jo.doe42@mail.example.com", "Jo.Doe42@Mail.Example.com"]
VALID_PII = [
    *CARDS,
    *PHONES,
    *DATES,
    *IBANS,
    *EMAILS,
    "123-45-6789",
    "667-01-0001",
    "203.0.113.25",
]
INVALID_PII = [
    "4111111111111112",
    "0.4111111111111111",
    "a4111111111111111",
    "GB83WEST12345698765432",
    "2023-02-30",
    "1899-12-31",
    "666-45-6789",
    "256.1.1.1",
    "1.2.3.4.5",
    "115-555-0132",
    "someone@localhost",
    "Licensed under version 4.0 since 1999, 12,345 times.",
]


def pseudonymize_texts(spark, texts, secret=SECRET):
    texts_by_id = dict(
        pseudonymise(create_corpus_df(spark, enumerate(texts)), secret).collect()
    )
    return {text: texts_by_id[doc_id] for doc_id, text in enumerate(texts)}


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + n % 2), 10))
            for n, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def new(unfriendly_spark):
    return pseudonymize_texts(unfriendly_spark, [*VALID_PII, *INVALID_PII])


def test_replaces_only_valid_pii_and_preserves_format(new):
    def get_format_mask(text):
        return re.sub(r"\d", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))

    assert [text for text in new if new[text] != text] == VALID_PII
    assert all(
        get_format_mask(new[text]) == get_format_mask(text)
        for text in VALID_PII
        if "December" not in text
    )


def test_pseudonyms_are_valid_for_their_pii_type(new):
    assert all(passes_luhn(extract_digits(new[card])) for card in CARDS)
    for iban in (new[text].replace(" ", "") for text in IBANS):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert ipaddress.ip_address(new["203.0.113.25"])
    assert re.fullmatch(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", new[PHONES[0]]) and new[
        PHONES[-1]
    ].startswith("+44")


def test_pseudonyms_are_consistent_across_formats(new):
    assert len({extract_digits(new[text]) for text in CARDS[:3]}) == 1
    assert len({extract_digits(new[text])[-10:] for text in PHONES[:4]}) == 1
    assert len({new[text].replace(" ", "") for text in IBANS[:2]}) == 1
    assert len({new[text].lower() for text in EMAILS}) == 1
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
    (parsed_date,) = {
        datetime.strptime(new[text], date_format).date()
        for text, date_format in zip(DATES, date_formats)
    }
    assert date(1900, 1, 1) <= parsed_date <= date(2099, 12, 31)


def test_adjacent_values_in_text_are_replaced_and_restored(unfriendly_spark, new):
    texts = [separator.join(new) for separator in (", ", " and ", ".\n")]
    adjacent_values = [PHONES[0], CARDS[0], "203.0.113.25", DATES[0]]
    actual = pseudonymize_texts(
        unfriendly_spark, [*texts, f"{' '.join(adjacent_values)}T08:00"]
    )
    assert [actual[text] for text in texts] == [
        separator.join(new.values()) for separator in (", ", " and ", ".\n")
    ]
    assert (
        actual[f"{' '.join(adjacent_values)}T08:00"]
        == f"{' '.join(map(new.get, adjacent_values))}T08:00"
    )
    restored_df = restore(
        create_corpus_df(unfriendly_spark, enumerate(actual.values())), SECRET
    )
    assert collect_multiset(restored_df) == Counter(enumerate(actual))


def test_detects_card_number_at_any_position_among_digit_groups(spark, new):
    card, amex = CARDS[1], CARDS[3]
    templates = [
        "2024 {0}",
        "5521 0007 {0} 1225",
        "{0} {0} {0}",
        "{0} {1}",
        "2024 {1}",
        "2000 " * 50_001 + "{0}",
    ]
    years = " ".join(map(str, range(2000, 2100)))
    expected = {
        template.format(card, amex): template.format(new[card], new[amex])
        for template in [*templates, years]
    }
    assert pseudonymize_texts(spark, expected) == expected
    assert collect_multiset(
        restore(create_corpus_df(spark, enumerate(expected.values())), SECRET)
    ) == Counter(enumerate(expected))


def test_global_ipv6_pseudonyms_are_valid_and_consistent_across_formats(spark):
    variants = [
        "2001:db8::8a2e:370:7334",
        "2001:0db8:0000:0000:0000:8a2e:0370:7334",
        "2001:DB8::8A2E:370:7334",
    ]
    non_matches = [
        "std::vector",
        "2024:12:30",
        "::1",
        "2001::",
        "2001:1:2:3:4:5:6::7",
        "2001:db8::12345",
    ]
    actual = pseudonymize_texts(
        spark, [*variants, "2001:db8::", *non_matches, f"[{variants[0]}]:80"]
    )
    assert [text for text in actual if actual[text] == text] == non_matches
    assert len({ipaddress.ip_address(actual[text]) for text in variants}) == 1
    assert all(len(text) == len(pseudonym) for text, pseudonym in actual.items())
    assert collect_multiset(
        restore(create_corpus_df(spark, enumerate(actual.values())), SECRET)
    ) == Counter(enumerate(actual))


def test_different_secret_produces_different_pseudonyms(spark, new):
    assert all(
        pseudonym != new[text]
        for text, pseudonym in pseudonymize_texts(
            spark, VALID_PII, "another made-up secret"
        ).items()
    )


def test_feistel_network_permutes_entire_domain(spark):
    domain_df = spark.range(3 * 10 * 7).selectExpr(
        "array(id % 3, id div 3 % 10, id div 30) AS digits"
    )
    pairs = domain_df.select(
        "digits", FeistelNetwork("made up", "test")(F.col("digits"), F.lit([3, 10, 7]))
    ).collect()
    assert sorted(after for _, after in pairs) == sorted(before for before, _ in pairs)
    assert sum(before == after for before, after in pairs) < 8


def test_query_replaces_only_pii_without_python_udfs_or_shuffles(
    spark, small_archive, given_documents
):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+"
    )
    result_df = queries.pseudonymised_documents(spark, small_archive)
    assert not any(
        operator in get_query_plan(result_df)
        for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
    texts = dict(result_df.select("doc_id", "text").collect())
    assert sum(texts[doc_id] != text for doc_id, text in given_documents) > 20
    for doc_id, text in given_documents:
        assert pii_pattern.split(texts[doc_id]) == pii_pattern.split(text)
        for value in pii_pattern.findall(text):
            is_invalid_card = value.isdigit() and not (
                value[0] in "23456" and passes_luhn(value)
            )
            assert (value in texts[doc_id]) == is_invalid_card


def test_handles_edge_cases_and_conflicting_columns(spark, new):
    documents = generate_edge_case_documents()
    docs = with_conflicting_columns(
        create_corpus_df(
            spark, [*documents, (7, f"{'x' * 500_000} {'9' * 500_000} {EMAILS[0]}")]
        )
    )
    result_df = pseudonymise(docs, SECRET)
    assert result_df.dtypes == docs.dtypes
    expected = Counter(
        [*documents, (7, f"{'x' * 500_000} {'9' * 500_000} {new[EMAILS[0]]}")]
    )
    assert collect_multiset(result_df.select("doc_id", "text")) == expected
    assert pseudonymise(create_corpus_df(spark, []), SECRET).count() == 0
