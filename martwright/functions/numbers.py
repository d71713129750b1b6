"""Numeric parsing, rounding, formatting and aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.schema import MONEY_TYPE

INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
NUMBER_PATTERN = r"^ *[+-]?\d+(?:\.\d+)? *\z"


def parse_integer(text: str, dtype: str = "bigint") -> Column:
    """Parse an optionally signed integer as ``dtype``; null on invalid input or overflow."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS {dtype}) END"
    )


def parse_number(text: str, dtype: str = "double") -> Column:
    """Parse digits with an optional sign and fraction as ``dtype``; null on invalid input or overflow."""
    is_finite = f"abs(try_cast({text} AS double)) < double('Infinity')"
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{NUMBER_PATTERN}' AND {is_finite} THEN try_cast({text} AS {dtype}) END"
    )


def round_to_decimal(number: str, dtype: str) -> Column:
    """Round half away from zero to a decimal type; null if the value is non-finite or overflows."""
    return F.expr(f"try_cast({number} AS {dtype})")


def format_double(number: str) -> Column:
    """Format a double as its shortest round-trip string: ``73.0``, ``18.125``, ``1.0E7``.

    Java before version 19 formats some very large and very small doubles with redundant digits.
    Those are reformatted with 15 or 16 significant digits if the result round-trips, so that keys
    hashed from this string stay stable across JVM upgrades.
    """
    round_trip_cases = " ".join(
        f"WHEN double({formatted}) = {number} THEN regexp_replace({formatted}, r'(\\d)0*E\\+?(-?)0*', '$1E$2')"
        for formatted in (
            f"format_string('%.{decimals}E', {number})" for decimals in (14, 15)
        )
    )
    magnitude = f"abs({number})"
    use_cast = f"({magnitude} >= 1e-3 AND {magnitude} < 1e15) OR {magnitude} = 0 OR {magnitude} >= double('Infinity')"
    return F.expr(
        f"CASE WHEN {number} IS NULL OR {use_cast} THEN string({number}) {round_trip_cases} ELSE string({number}) END"
    )


def total(number: str) -> Column:
    """Sum integers, ignoring nulls; 0 if there are no non-null values."""
    return F.expr(f"coalesce(sum({number}), 0L)")


def sum_money(amount: str) -> Column:
    """Sum monetary amounts exactly, ignoring nulls; 0 if there are no non-null values."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TYPE})")
