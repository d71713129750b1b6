"""Raw CSV files represented as a table of lines (``path``, ``line_no``, ``line``).

Every file may order, name and omit columns differently. Each line is joined to its file's header
and parsed independently, so no single task has to process a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.csv_form import parse_csv_fields
from martwright.functions.keys import hash_id, product_key
from martwright.functions.numbers import parse_integer, parse_number
from martwright.functions.text import ascii_lower
from martwright.functions.times import iso_date, iso_instant
from martwright.operators.columns import with_column_no_pushdown
from martwright.operators.dimensions import USER_TEXT
from martwright.operators.joins import join_dimension
from martwright.operators.sizes import materialize_for_size_estimate, spread
from martwright.schema import DISCOUNT_TYPE, ORDERS, PRODUCTS, USERS, Feed, Table
from martwright.scratch import materialize
from martwright.session import default_settings

LINE_COLUMNS = {"path": "string", "line_no": "bigint", "line": "string"}
QUARANTINED_LINES = Table(
    "quarantined_lines",
    {"path": "string", "line_no": "bigint", "reason": "string", "line": "string"},
)

_MALFORMED_REASON_SQL = """
    CASE WHEN names IS NULL THEN 'bad_header'
         WHEN fields IS NULL THEN 'bad_quoting'
         WHEN size(fields) < size(names) THEN 'too_few_fields'
         WHEN size(fields) > size(names) THEN 'too_many_fields' END AS reason"""


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read all CSV files under a directory into a table of numbered lines.

    A large file is read in splits by many tasks. Each task numbers its own lines, and the per-split
    line counts give each split's offset, so no file is sorted or moved to a single partition.
    """
    # Spark would otherwise start a task for every directory that it lists, and one for every 32 small files.
    read_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }
    with default_settings(spark, read_settings):
        text_df = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.csv"
        ).text(directory)
        lines = text_df.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            "value AS line",
        )
        lines = materialize(lines, "raw-lines")
    splits = lines.groupBy("path", "split").agg(
        F.expr("min(serial) AS first"), F.expr("count(*) AS size")
    )
    preceding_count_sql = "sum(size) OVER (PARTITION BY path ORDER BY split) - size"
    offsets = splits.selectExpr(
        "path", "split", f"{preceding_count_sql} - first + 1 AS offset"
    )
    return join_dimension(lines, offsets, ["path", "split"]).selectExpr(
        "path", "serial + offset AS line_no", "line"
    )


def filter_feed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the lines from the given feed's files."""
    return lines.filter(f"endswith(path, '/{feed.file_name}')")


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line, if any, as ``header``, with its lowercased ``names`` (null if malformed)."""
    return with_header_names(
        lines.filter("line_no = 1").selectExpr("path", "line AS header")
    )


def with_header_names(df: DataFrame) -> DataFrame:
    """Parse each row's ``header`` into a lowercased ``names`` array."""
    return df.withColumn("names", ascii_lower("header")).withColumn(
        "names", parse_csv_fields("names")
    )


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Parse non-empty, non-header lines into ``fields`` and attach the header's ``names``.

    ``reason`` says why a line is malformed, and is null for a valid line.
    """
    return parse_lines_with_headers(
        join_dimension(
            spread(lines).filter("line_no != 1"),
            materialize_for_size_estimate(extract_headers(lines), "headers"),
            "path",
        )
    )


def parse_lines_with_headers(lines: DataFrame) -> DataFrame:
    """Like ``parse_data_lines``, for lines that already have ``header`` and ``names``. Shared by all readers."""
    data = lines.filter("line != '' AND NOT line <=> header").drop("header")
    return with_column_no_pushdown(data, "fields", parse_csv_fields("line")).selectExpr(
        "*", _MALFORMED_REASON_SQL
    )


def materialize_lines(data: DataFrame) -> DataFrame:
    """Materialize parsed lines for reuse. Valid lines keep only their fields, malformed lines only their raw text."""
    pruned_columns = {
        "line": F.expr("if(reason IS NULL, NULL, line)"),
        "fields": F.expr("if(reason IS NULL, fields, NULL)"),
    }
    return materialize(data.withColumns(pruned_columns), "parsed-lines")


def apply_feed_schema(
    data: DataFrame, feed: Feed, *passthrough_columns: str
) -> DataFrame:
    """Cast all parsed lines to a feed's schema, followed by ``passthrough_columns`` and ``unparsed_line``.

    A malformed line has all null values, and a number that is invalid for its type becomes null. In both cases,
    and when the header has no id column, the raw text is kept in ``unparsed_line``.
    """
    field_exprs = (
        f"if(reason IS NULL, {field_by_name_sql(name)}, NULL) AS {name}"
        for name in feed.columns
    )
    numeric_columns = {
        name: (
            parse_number(name)
            if data_type == "double"
            else parse_integer(name, data_type)
        )
        for name, data_type in feed.columns.items()
        if data_type != "string"
    }
    non_null_count_sql = " + ".join(
        f"int({name} IS NOT NULL)" for name in numeric_columns
    )
    typed_df = data.selectExpr(
        *field_exprs, *passthrough_columns, "line", "names", "reason"
    )
    typed_df = typed_df.withColumns(
        {"given": F.expr(non_null_count_sql), **numeric_columns}
    )
    is_unparsed = f"reason IS NOT NULL OR {non_null_count_sql} < given OR NOT array_contains(names, 'id')"
    return typed_df.selectExpr(
        *feed.columns,
        *passthrough_columns,
        f"if({is_unparsed}, line, NULL) AS unparsed_line",
    )


def get_malformed_lines(data: DataFrame) -> DataFrame:
    """Return the malformed lines from ``parse_data_lines``, in the quarantine table's schema."""
    return data.filter("reason IS NOT NULL").select(*QUARANTINED_LINES.columns)


def field_by_name_sql(name: str) -> str:
    """Return SQL for the field in the first column with this name; null if it is empty or missing."""
    return f"nullif(get(fields, int(array_position(names, '{name}')) - 1), '')"


def _select_valid_records(data: DataFrame, feed: Feed) -> DataFrame:
    return data.filter("reason IS NULL").selectExpr(
        "path", *(f"{field_by_name_sql(n)} AS {n}" for n in feed.columns)
    )


def scan_orders(data: DataFrame) -> DataFrame:
    """Convert valid parsed lines to typed orders. Invalid values become null and their rows are kept."""
    return _select_valid_records(data, ORDERS).select(
        "path",
        parse_integer("id").alias("order_id"),
        iso_instant("created_at").alias("created_at"),
        parse_integer("user_id").alias("user_id"),
        parse_integer("product_id").alias("product_id"),
        parse_number("discount", DISCOUNT_TYPE).alias("discount"),
        parse_integer("quantity", "int").alias("quantity"),
    )


def scan_users(data: DataFrame) -> DataFrame:
    """Convert valid parsed lines to typed users with surrogate keys. Zip codes stay strings to keep leading zeros."""
    return (
        _select_valid_records(data, USERS)
        .withColumn("user_id", parse_integer("id"))
        .select(
            "path",
            hash_id("user_id").alias("user_sk"),
            "user_id",
            *USER_TEXT,
            iso_date("birth_date").alias("birth_date"),
            iso_instant("created_at").alias("created_at"),
        )
    )


def scan_products(data: DataFrame) -> DataFrame:
    """Convert valid parsed lines to typed products with surrogate keys; 73, 73.0 and 73.00 give the same key."""
    return (
        _select_valid_records(data, PRODUCTS)
        .withColumns(
            {"product_id": parse_integer("id"), "price": parse_number("price")}
        )
        .select(
            "path",
            product_key().alias("product_sk"),
            "product_id",
            iso_instant("created_at").alias("created_at"),
            "category",
            "price",
            "title",
            "vendor",
        )
    )
