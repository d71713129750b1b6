"""String cleaning and normalization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: str) -> Column:
    """Convert empty strings to null. All other strings, including whitespace-only ones, are unchanged."""
    return F.expr(f"nullif({text}, '')")


def ascii_lower(text: str) -> Column:
    """Lowercase ASCII letters only, so that accented and non-Latin characters keep their meaning."""
    return F.expr(f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')")


def normalize_text(text: str) -> Column:
    """Normalize a string for record matching: trim spaces and lowercase ASCII letters; null if empty."""
    return ascii_lower(f"nullif(trim({text}), '')")
