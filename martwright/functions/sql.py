"""DuckDB equivalents of the column expressions.

Each package has an ``sql`` module with reference implementations of its queries over an archive's tables.
They are independent of Spark and not designed to scale. The tests compare the Spark jobs' output against them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_OFFSET = r"Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00)"
_FIELD = '"(?:[^"]|"")*"|[^,"]*'


def parse_iso_date(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *{_DATE} *') AND trim({text}, ' ') >= '0001'
                    THEN try_cast(trim({text}, ' ') AS DATE) END"""


def parse_iso_timestamp(text: str) -> str:
    trimmed = f"trim({text}, ' ')"
    offset_minutes = (
        f"try_cast({trimmed}[-5:-4] AS INT) * 60 + try_cast({trimmed}[-2:] AS INT)"
    )
    return rf"""CASE WHEN regexp_full_match({trimmed}, '{_DATE}({_TIME}({_OFFSET})?)?') AND {trimmed} >= '0001'
                     THEN try_cast(regexp_extract({trimmed}, '{_DATE}({_TIME})?') AS TIMESTAMP) - to_minutes(
                          CASE regexp_extract({trimmed}, '([+-])\d\d:\d\d$', 1)
                               WHEN '+' THEN {offset_minutes} WHEN '-' THEN -({offset_minutes}) ELSE 0 END) END"""


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def to_date_key(day: str) -> str:
    return f"(year({day}) * 10000 + month({day}) * 100 + day({day}))::INT"


def from_date_key(key: str) -> str:
    return f"CASE WHEN {key} BETWEEN 10000000 AND 99999999 THEN try_strptime({key}::TEXT, '%Y%m%d')::DATE END"


def round_to_decimal(number: str, dtype: str) -> str:
    return f"try_cast(if(abs({number}) < 1e-4, '0', {number}::TEXT) AS {dtype})"


def format_double(number: str) -> str:
    candidates = f"list_transform(range(1, 17), lambda digits: printf('%.' || digits || 'e', {number}))"
    shortest = f"list_filter({candidates}, lambda spelt: try_cast(spelt AS DOUBLE) = {number})[1]"
    return rf"""CASE WHEN isnan({number}) THEN 'NaN'
                     WHEN isinf({number}) THEN if({number} > 0, 'Infinity', '-Infinity')
                     WHEN {number} = 0 OR (abs({number}) >= 1e-3 AND abs({number}) < 1e7) THEN {number}::TEXT
                     ELSE regexp_replace({shortest}, 'e\+?(-?)0*', 'E\1') END"""


def product_key(product_id: str) -> str:
    return f"md5({product_id} || concat(':', {format_double('price')}, ':', title, ':', category, ':', vendor))"


def ascii_lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def normalize_text(text: str) -> str:
    return ascii_lower(f"nullif(trim({text}, ' '), '')")


def parse_integer(text: str, dtype: str = "BIGINT") -> str:
    return rf"CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *') THEN try_cast({text} AS {dtype}) END"


def parse_number(text: str, dtype: str = "DOUBLE") -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?\d+(\.\d+)? *') AND isfinite(try_cast({text} AS DOUBLE))
                     THEN try_cast({text} AS {dtype}) END"""


def parse_csv_fields(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line}, '({_FIELD})(,({_FIELD}))*') THEN list_transform(
                    regexp_extract_all({line} || ',', '({_FIELD}),', 1),
                    lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) END"""


def total(number: str) -> str:
    return f"coalesce(sum({number}), 0)::BIGINT"


def sum_money(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(38, 2)"
