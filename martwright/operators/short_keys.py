"""Surrogate key compression for shuffles, where the keys make up most of a fact row's bytes.

A hex MD5 is encoded as its 16 bytes, or as zero bytes if it is the hash of an id in the same row.
Any other string is kept in full, so the encoding is lossless and only equal keys have equal encodings.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.keys import hash_id

# Maps each surrogate key to the id column it is hashed from, if any.
_HASHED_IDS = {"order_sk": "order_id", "user_sk": "user_id", "product_sk": None}

_DIGEST_BYTES = 16

# Prefix that makes any non-digest key longer than a digest.
_PADDING = bytes(_DIGEST_BYTES + 1)

SurrogateKeyMap = Mapping[str, str | None]


def short_key(key: Column, hashed_id: str | None = None) -> Column:
    """Encode a key in its compressed binary form, preserving nulls."""
    is_digest = (F.octet_length(key) == 2 * _DIGEST_BYTES) & (
        F.lower(F.hex(F.unhex(key))) == key
    )
    encoded = F.when(is_digest, F.unhex(key)).otherwise(
        F.concat(F.lit(_PADDING), key.cast("binary"))
    )
    return (
        F.when(key == hash_id(hashed_id), F.lit(b"")).otherwise(encoded)
        if hashed_id
        else encoded
    )


def full_key(short: Column, hashed_id: str | None = None) -> Column:
    """Decode a key encoded by ``short_key``."""
    num_bytes = F.octet_length(short)
    text = F.substr(short, F.lit(len(_PADDING) + 1)).cast("string")
    key = F.when(num_bytes == _DIGEST_BYTES, F.lower(F.hex(short))).otherwise(text)
    return (
        F.when(num_bytes == 0, hash_id(hashed_id)).otherwise(key) if hashed_id else key
    )


def find_compressible_keys(
    *tables: DataFrame, joined_on: Collection[str] = ()
) -> SurrogateKeyMap:
    """Map each compressible key in the tables to be joined to the id column it can be recomputed from, if any."""

    def find_tables_with_column(name: str | None, expected_type: str) -> set[int]:
        matches = [
            (index, dtype)
            for index, table in enumerate(tables)
            for column, dtype in table.dtypes
            if column == name
        ]
        is_eligible = all(dtype == expected_type for _, dtype in matches) and (
            len(matches) == 1 or name in joined_on
        )
        return {index for index, _ in matches if is_eligible}

    return {
        key: (
            hashed_id
            if key not in joined_on
            and tables_with_key <= find_tables_with_column(hashed_id, "bigint")
            else None
        )
        for key, hashed_id in _HASHED_IDS.items()
        if (tables_with_key := find_tables_with_column(key, "string"))
    }


def compress_keys(df: DataFrame, keys: SurrogateKeyMap) -> DataFrame:
    """Compress each of the given key columns that is present in ``df``."""
    return df.withColumns(
        {key: short_key(F.col(key), keys[key]) for key in keys if key in df.columns}
    )


def decompress_keys(df: DataFrame, keys: SurrogateKeyMap) -> DataFrame:
    """Restore the key columns compressed by ``compress_keys``."""
    return df.withColumns(
        {key: full_key(F.col(key), keys[key]) for key in keys if key in df.columns}
    )


def shuffle_with_compressed_keys(
    df: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a shuffle or sort with the surrogate keys compressed. ``shuffle`` must not depend on their values."""
    keys = find_compressible_keys(df)
    return decompress_keys(shuffle(compress_keys(df, keys)), keys)
