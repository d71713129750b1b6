"""Slowly changing dimensions of type 1 (overwrite) and type 2 (keep every version)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension
from martwright.operators.winners import max_row_per_key, min_row_per_key


def get_unmatched_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the target rows whose key is null or absent from the source; a merge leaves them unchanged."""
    return join_dimension(target, source.select(key), key, "left_anti").select(
        *target.columns
    )


def merge_scd1(
    target: DataFrame, source: DataFrame, key: str, overlap: DataFrame | None = None
) -> DataFrame:
    """Upsert as SCD type 1: each source row replaces all target rows with its key, and unmatched rows are kept.

    ``source`` must have one row per key. If the keys it shares with the target are known, pass them
    as ``overlap``; when there are few, this avoids shuffling the target.
    """
    unmatched = get_unmatched_rows(target, source if overlap is None else overlap, key)
    return source.select(*target.columns).unionByName(unmatched)


def get_new_versions(
    target: DataFrame, source: DataFrame, key: str, version_key: str
) -> DataFrame:
    """Return the earliest source row of each version that isn't in the target yet."""
    keys = [key, version_key]
    return min_row_per_key(source, keys, ["drop_date"]).join(
        target.select(*keys).distinct(), keys, "left_anti"
    )


def get_expiring_versions(
    target: DataFrame, source: DataFrame, key: str, version_key: str
) -> DataFrame:
    """Return the current target rows that a merge would expire, with ``is_current`` already set to 0."""
    joined = join_dimension(
        target.filter("is_current = 1"),
        _get_latest_version_keys(source, key, version_key),
        key,
        "inner",
    )
    return (
        _update_current_flags(joined, version_key)
        .filter("is_current = 0")
        .select(*target.columns)
    )


def merge_scd2(
    target: DataFrame, source: DataFrame, key: str, version_key: str
) -> DataFrame:
    """Merge as SCD type 2: insert new versions and move ``is_current`` to each member's latest source version.

    ``source`` must have one row per key and ``drop_date``. Merging several drops at once is equivalent to
    merging them in date order. A member that reverts to earlier values reactivates its old row.
    """
    new_versions = get_new_versions(target, source, key, version_key).withColumn(
        "is_current", F.lit(0)
    )
    versions = target.unionByName(new_versions.select(*target.columns))
    joined = join_dimension(
        versions,
        _get_latest_version_keys(source, key, version_key),
        key,
        skewed_like=target,
    )
    return _update_current_flags(joined, version_key).select(*target.columns)


def _get_latest_version_keys(
    source: DataFrame, key: str, version_key: str
) -> DataFrame:
    latest = max_row_per_key(
        source.select(key, "drop_date", version_key), [key], ["drop_date"]
    )
    return latest.selectExpr(key, f"{version_key} AS latest_key")


def _update_current_flags(versions: DataFrame, version_key: str) -> DataFrame:
    """Flag only the version matching ``latest_key`` as current; members absent from the source keep their flags."""
    flag_sql = f"if(latest_key IS NULL, is_current, int({version_key} <=> latest_key))"
    return versions.withColumn("is_current", F.expr(flag_sql))
