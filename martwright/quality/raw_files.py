"""Pre-load checks on raw CSV files, represented as a DataFrame with one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.csv_form import parse_csv_fields
from martwright.functions.numbers import NUMBER_PATTERN, parse_integer
from martwright.functions.times import iso_date, iso_instant
from martwright.schema import FEEDS
from martwright.sources.lines import (
    parse_data_lines,
    extract_headers,
    get_malformed_lines,
    field_by_name_sql,
)

_FEED_FILE_PATTERN = rf"/({'|'.join(feed.name for feed in FEEDS)})\.csv\z"
_DROP_FILE_PATTERN = rf"(?s)^(.+)/(\d{{4}}-\d\d-\d\d){_FEED_FILE_PATTERN}"

# Ordered narrowest to widest. Numeric and temporal types widen within their own group; a mix falls back to string.
_TYPES = ("int", "bigint", "double", "date", "timestamp", "string")
_TYPE_RANK = {name: rank for rank, name in enumerate(_TYPES, start=1)}


def unusable_lines(lines: DataFrame) -> DataFrame:
    """Return data lines that are malformed or lack a valid id, with their location and first failure reason."""
    parsed_lines = (
        parse_data_lines(lines)
        .selectExpr("*", f"{field_by_name_sql('id')} AS id")
        .withColumn("number", parse_integer("id"))
    )
    reason_sql = """
        CASE WHEN NOT array_contains(names, 'id') THEN 'bad_header'
             WHEN reason IS NOT NULL THEN reason
             WHEN id IS NULL OR trim(id) = '' THEN 'missing_id'
             WHEN number IS NULL THEN 'bad_id' END"""
    return get_malformed_lines(parsed_lines.withColumn("reason", F.expr(reason_sql)))


def column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column, and flag any loss of leading zeros.

    Type ranks are computed map-side, so only per-column aggregates such as the min and max rank are shuffled.
    """
    fields = parse_data_lines(lines).selectExpr(
        "path", "posexplode(if(reason IS NULL, fields, NULL)) AS (place, value)"
    )
    bigint_value = F.expr("try_cast(value AS bigint)")
    numeric_rank = (
        F.when(F.col("value").contains("."), _TYPE_RANK["double"])
        .when(bigint_value.between(-(2**31), 2**31 - 1), _TYPE_RANK["int"])
        .when(bigint_value.isNotNull(), _TYPE_RANK["bigint"])
        .otherwise(_TYPE_RANK["double"])
    )
    type_rank = (
        F.when(F.col("value").rlike(NUMBER_PATTERN), numeric_rank)
        .when(~F.col("value").contains("-"), _TYPE_RANK["string"])
        .when(iso_date("value").isNotNull(), _TYPE_RANK["date"])
        .when(iso_instant("value").isNotNull(), _TYPE_RANK["timestamp"])
        .otherwise(_TYPE_RANK["string"])
    )
    column_stats = (
        fields.filter("trim(value) != ''")
        .withColumn("rank", type_rank)
        .groupBy("path", "place")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr("min(rank) AS narrowest"),
            F.expr("max(rank) AS widest"),
            F.expr(r"bool_or(value RLIKE r'^ *0\d') AS has_zeros"),
        )
    )
    header_columns = extract_headers(lines).select(
        "path", F.posexplode(parse_csv_fields("header")).alias("place", "column_name")
    )
    is_numeric = f"widest <= {_TYPE_RANK['double']}"
    widest_type = f"elt(widest, {', '.join(map(repr, _TYPES))})"
    return header_columns.join(column_stats, ["path", "place"], "left").selectExpr(
        "path",
        "place + 1 AS position",
        "column_name",
        f"if({is_numeric} OR narrowest >= {_TYPE_RANK['date']}, {widest_type}, 'string') AS inferred_type",
        "coalesce(value_count, 0) AS value_count",
        f"coalesce({is_numeric} AND has_zeros, false) AS loses_zeros",
    )


def header_drift(lines: DataFrame) -> DataFrame:
    """Return files whose header has missing, extra or reordered columns relative to their feed's schema."""
    expected_columns_sql = ", ".join(
        f"'{feed.name}', array({', '.join(map(repr, feed.columns))})" for feed in FEEDS
    )
    files = (
        lines.select("path")
        .distinct()
        .selectExpr("path", f"regexp_extract(path, r'{_FEED_FILE_PATTERN}', 1) AS feed")
    )
    file_headers = files.filter("feed != ''").join(
        extract_headers(lines).filter("header != ''"), "path", "left"
    )
    header_diffs = file_headers.selectExpr(
        "path",
        "feed",
        "coalesce(names, array()) AS names",
        f"map({expected_columns_sql})[feed] AS expected",
    ).selectExpr(
        "path",
        "feed",
        "array_except(expected, names) AS missing",
        "array_except(names, expected) AS extra",
        "array_intersect(names, expected) != array_intersect(expected, names) AS reordered",
    )
    return header_diffs.filter(
        "size(missing) > 0 OR size(extra) > 0 OR reordered"
    ).selectExpr(
        "path",
        "feed",
        "if(size(missing) > 0, array_join(missing, ','), NULL) AS missing_columns",
        "if(size(extra) > 0, array_join(extra, ','), NULL) AS extra_columns",
        "reordered",
    )


def with_path_components(files: DataFrame) -> DataFrame:
    """Split ``path`` into ``base``, ``drop_date`` and ``feed``; the date is null if the path does not match."""
    extract_template = f"regexp_extract(path, r'{_DROP_FILE_PATTERN}', %d)"
    return files.withColumns(
        {
            "base": F.expr(extract_template % 1),
            "drop_date": iso_date(extract_template % 2),
            "feed": F.expr(extract_template % 3),
        }
    )


def folder_inventory(lines: DataFrame) -> DataFrame:
    """Return line counts and the ``complete`` and ``loadable`` flags per shop and drop folder.

    Folders load in date order, so an incomplete folder blocks all later folders for that shop.
    """
    files = lines.groupBy("path").agg(
        F.expr("count_if(line_no > 1 AND line != '') AS line_count")
    )
    folders = (
        with_path_components(files)
        .groupBy("base", "drop_date")
        .agg(
            F.expr("max(line_count) FILTER (WHERE feed = 'users') AS user_lines"),
            F.expr("max(line_count) FILTER (WHERE feed = 'products') AS product_lines"),
            F.expr("max(line_count) FILTER (WHERE feed = 'orders') AS order_lines"),
            F.expr("count(drop_date) AS feeds"),
        )
    )
    inventory = (
        folders.filter("feeds > 0")
        .withColumn("complete", F.expr(f"feeds = {len(FEEDS)}"))
        .drop("feeds")
    )
    return inventory.selectExpr(
        "*",
        "bool_and(complete) OVER (PARTITION BY base ORDER BY drop_date) AS loadable",
    )
