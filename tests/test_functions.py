"""Tests for column expressions against hand-computed expected values."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.functions.csv_form import parse_csv_fields
from martwright.functions.keys import hash_id, product_key
from martwright.functions.numbers import (
    format_double,
    parse_integer,
    parse_number,
    round_to_decimal,
)
from martwright.functions.text import normalize_text
from martwright.functions.times import (
    to_date_key,
    iso_date,
    parse_utc_date,
    iso_instant,
    from_date_key,
    months_since_epoch,
    month_start,
)
from tests.archives import (
    INFINITY,
    NAN,
    VALID_TIMESTAMPS,
    INVALID_TIMESTAMPS,
    create_arrow_table,
    md5,
)


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Assert an expression's result for each value of column ``x``, in a non-UTC zone with ANSI mode on and off."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")

    def assert_results(expression, expected, data_type="string"):
        df = session.createDataFrame(
            create_arrow_table({"x": data_type}, [{"x": value} for value in expected])
        )
        assert (
            dict(
                zip(expected, (actual for (actual,) in df.select(expression).collect()))
            )
            == expected
        )

    return assert_results


def parse_utc_timestamp(text):
    timestamp = datetime.fromisoformat(text.strip())
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def test_iso_timestamps_are_parsed_strictly(check):
    valid = {
        text: round(parse_utc_timestamp(text).timestamp() * 1_000_000)
        for text in VALID_TIMESTAMPS
    }
    check(F.unix_micros(iso_instant("x")), valid | dict.fromkeys(INVALID_TIMESTAMPS))


def test_parse_utc_date_returns_date_in_utc(check):
    valid = {text: parse_utc_timestamp(text).date() for text in VALID_TIMESTAMPS}
    check(
        parse_utc_date("x"),
        valid | dict.fromkeys([*INVALID_TIMESTAMPS, "2023-02-29T10:00:00Z"]),
    )


def test_iso_date_rejects_timestamps_and_invalid_dates(check):
    check(
        iso_date("x"),
        {
            " 2000-02-29 ": date(2000, 2, 29),
            "1900-02-29": None,
            "2000-01-01T00:00:00": None,
        },
    )


def test_date_keys_must_be_valid_eight_digit_dates(check):
    valid = {
        20240229: date(2024, 2, 29),
        10000101: date(1000, 1, 1),
        99991231: date(9999, 12, 31),
    }
    invalid = [
        20230229,
        20230431,
        20231301,
        20230100,
        2023011,
        -20230101,
        0,
        2**31 - 1,
        None,
    ]
    check(from_date_key("x"), valid | dict.fromkeys(invalid), "int")
    check(to_date_key("x"), {day: key for key, day in valid.items()}, "date")


def test_month_index_handles_dates_before_and_after_epoch(check):
    check(
        months_since_epoch("x"),
        {date(1969, 12, 31): -1, date(1970, 1, 31): 0, date(2024, 2, 29): 649},
        "date",
    )
    check(month_start("x"), {-1: date(1969, 12, 1), 649: date(2024, 2, 1)}, "int")


def test_parse_integer_rejects_malformed_and_out_of_range_values(check):
    invalid = ["1.0", "1e3", "", "\t1", "two", "2147483648", None]
    check(
        parse_integer("x", "int"),
        {" +05 ": 5, "-2147483648": -(2**31)} | dict.fromkeys(invalid),
    )


def test_parse_number_requires_digits_on_both_sides_of_decimal_point(check):
    check(
        parse_number("x"),
        {"73": 73.0, " -2.50": -2.5}
        | dict.fromkeys([".5", "5.", "1e3", "NaN", "9" * 400]),
    )


def test_rounding_is_half_away_from_zero_on_shortest_representation(check):
    in_range = {
        2.125: Decimal("2.13"),
        1.005: Decimal("1.01"),
        -1.005: Decimal("-1.01"),
        99.994: Decimal("99.99"),
    }
    check(
        round_to_decimal("x", "decimal(4,2)"),
        in_range | dict.fromkeys([99.995, NAN, INFINITY]),
        "double",
    )


def test_format_double_uses_shortest_representation(check):
    expected = {
        73.0: "73.0",
        18.125: "18.125",
        1e7: "1.0E7",
        5e-4: "5.0E-4",
        2e23: "2.0E23",
        NAN: "NaN",
        None: None,
    }
    check(format_double("x"), expected, "double")


def test_normalize_text_only_trims_spaces_and_lowercases_ascii(check):
    check(
        normalize_text("x"), {"  Ab  C ": "ab  c", "ÄB": "Äb", "\tA": "\ta", "  ": None}
    )


def test_parse_csv_fields_splits_only_well_formed_lines(check):
    valid = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"back\\",x': ["back\\", "x"],
        '"' + 'q""' * 20_000 + '"': ['q"' * 20_000],
    }
    # These lines are intentionally malformed.
    check(
        parse_csv_fields("x"),
        valid | dict.fromkeys(['a"b', '"a', '"a"b', 'x, "a"', '"""']),
    )


def test_hash_id_hashes_decimal_representation(check):
    check(
        hash_id("x"),
        {1: "c4ca4238a0b923820dcc509a6f75849b", -(2**63): md5(-(2**63)), None: None},
        "bigint",
    )


def test_product_key_hashes_nulls_as_empty_strings(spark):
    schema = {
        "product_id": "bigint",
        "price": "double",
        "title": "string",
        "category": "string",
        "vendor": "string",
    }
    full_row = {
        "product_id": 7,
        "price": 29.463,
        "title": "Lämp",
        "category": "Light",
        "vendor": "Vexo",
    }
    df = spark.createDataFrame(
        create_arrow_table(schema, [full_row, {"product_id": 7}, {"price": 1.0}])
    )
    keys = [key for (key,) in df.select(product_key()).collect()]
    assert keys == [md5("7:29.463:Lämp:Light:Vexo"), md5("7::::"), None]
