"""ISO 8601 parsing, and conversions between timestamps, UTC dates and yyyyMMdd date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"


def iso_date(text: str) -> Column:
    """Parse ``YYYY-MM-DD``, ignoring surrounding spaces; null for other formats and invalid dates."""
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'^ *{_DATE} *\z' THEN try_cast({text} AS date) END"
    )


def iso_instant(text: str) -> Column:
    """Parse an ISO date with optional time, fractional seconds and offset as a timestamp; null if invalid.

    Values without an offset are treated as UTC. The regex rejects the lenient formats that Spark's cast
    accepts, and the cast rejects invalid dates and offsets.
    """
    return F.expr(_parse_timestamp_sql(text))


def parse_utc_date(text: str) -> Column:
    """Return the UTC date of ``iso_instant``. UTC strings are cast directly to a date, which is twice as fast."""
    is_utc = rf"{text} RLIKE r'^{_DATE}{_TIME}Z?\z'"
    return F.expr(
        f"if({is_utc}, try_cast({text} AS date), {_utc_date_sql(_parse_timestamp_sql(text))})"
    )


def _parse_timestamp_sql(text: str) -> str:
    return rf"""
        try_cast(CASE WHEN {text} RLIKE r'^ *{_DATE}{_TIME}{_OFFSET} *\z' THEN {text}
                      WHEN {text} RLIKE r'^ *{_DATE}{_TIME} *\z' THEN concat(trim({text}), 'Z')
                      WHEN {text} RLIKE r'^ *{_DATE} *\z' THEN concat(trim({text}), 'T00:00:00Z') END
                 AS timestamp_ltz)"""


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(_utc_date_sql(timestamp))


def _utc_date_sql(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def to_local_date(timestamp: str, time_zone: str) -> Column:
    """Return the date of a timestamp in a time zone, accounting for daylight saving time."""
    return to_utc_date(f"from_utc_timestamp({timestamp}, {time_zone})")


def to_date_key(day: str) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return F.expr(f"year({day}) * 10000 + month({day}) * 100 + day({day})")


def from_date_key(key: str) -> Column:
    """Convert a yyyyMMdd key to a date; null unless it has eight digits and is a valid date."""
    month = f"int({key} div 100 % 100)"
    day = f"int({key} % 100)"
    first_of_month = (
        f"add_months(DATE'1970-01-01', int({key} div 10000 - 1970) * 12 + {month} - 1)"
    )
    return F.expr(f"""
        CASE WHEN {key} >= 10000101 AND {key} <= 99991231 AND {month} >= 1 AND {month} <= 12
              AND {day} >= 1 AND ({day} <= 28 OR {day} <= day(last_day({first_of_month})))
             THEN date_add({first_of_month}, {day} - 1) END""")


def months_since_epoch(day: str) -> Column:
    """Return the number of whole months since January 1970, for month arithmetic and window range frames."""
    return F.expr(f"(year({day}) - 1970) * 12 + month({day}) - 1")


def month_start(epoch_month: str) -> Column:
    """Return the first day of the month for a ``months_since_epoch`` value."""
    return F.expr(f"add_months(DATE'1970-01-01', {epoch_month})")
