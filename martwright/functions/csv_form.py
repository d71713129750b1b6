"""Strict single-line CSV parsing: a field is either unquoted, or fully quoted with embedded quotes doubled.

Spark's CSV parser silently repairs stray and unclosed quotes, so validation uses these patterns.
Their quantifiers are possessive: matching takes linear time and constant stack space for any line length.
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def parse_csv_fields(line: str) -> Column:
    """Parse a line into an array of unquoted fields; null if the line is malformed."""
    return F.expr(rf"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} RLIKE r'^{_FIELD}(?:,{_FIELD})*+\z' THEN transform(
                 regexp_extract_all(concat({line}, ','), r'({_FIELD}),', 1),
                 field -> if(startswith(field, '"'),
                             replace(substr(field, 2, length(field) - 2), '""', '"'),
                             field))
        END""")


def parse_header(line: str) -> list[str] | None:
    """Parse a header in Python with the same rules as ``parse_csv_fields``, lowercasing ASCII letters."""
    lowercased = line.encode().lower().decode()
    return (
        next(csv.reader([lowercased])) or [""]
        if re.fullmatch(f"{_FIELD}(?:,{_FIELD})*+", line)
        else None
    )


def csv_field_count(line: str) -> Column:
    """Count the fields in a line as the number of unquoted commas plus one."""
    return F.expr(f"""regexp_count(regexp_replace({line}, '"[^"]*+"', ''), ',') + 1""")
