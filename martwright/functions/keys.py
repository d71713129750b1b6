"""Surrogate keys built from content hashes, so they are deterministic across tasks and reruns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.numbers import format_double


def hash_id(natural_key: str) -> Column:
    """Return the hex MD5 of an id's decimal string; null for a null id."""
    return F.expr(f"md5(string({natural_key}))")


def hash_content(natural_key: str, *attributes: Column | str) -> Column:
    """Return the hex MD5 of an id and string attributes joined by colons; null only for a null id.

    A null attribute is hashed as an empty string, so that an incomplete row still has a join key.
    """
    empty = F.lit("")
    content = F.concat_ws(
        ":", *(F.coalesce(attribute, empty) for attribute in attributes)
    )
    return F.md5(F.concat(F.expr(f"concat(string({natural_key}), ':')"), content))


def product_key() -> Column:
    """Hash ``product_id:price:title:category:vendor`` into a product version's key, using the unrounded price."""
    return hash_content(
        "product_id", format_double("price"), "title", "category", "vendor"
    )
