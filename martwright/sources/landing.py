"""Readers for the landing area: ``<base>/<YYYY-MM-DD>/{users,products,orders}.csv``.

A feed's path may be a single file or a directory of part files. Files are parsed line by line with
``martwright.sources.lines``, so loading and validation treat each line identically. Files exported by Spark
use ``multiline`` mode instead: their values may span lines and their doubles may use scientific notation.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from martwright.functions.csv_form import csv_field_count, parse_header
from martwright.schema import DELIVERY_COLUMNS, FEEDS, Feed, to_ddl
from martwright.sources.files import FileSystem
from martwright.sources.lines import (
    apply_feed_schema,
    parse_lines_with_headers,
    with_header_names,
)
from martwright.sources.literals import create_empty_df

# Standard CSV: a header row, and quotes escaped by doubling so that there is no separate escape character.
CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Streams read files up to this size whole, so each line can be parsed with its own file's header.
WHOLE_FILE_BYTES = 32 * 1024 * 1024

_MULTILINE_OPTIONS = CSV_DIALECT | {
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unparsed_line",
    "enforceSchema": "false",
    # With pruning enabled, corrupt record detection would depend on which columns a job selects.
    "columnPruning": "false",
}


class UnusableDelivery(Exception):
    """Raised when an input file is missing or its header has no id column."""


def folder_date(name: str) -> date | None:
    """Parse a directory name as a ``YYYY-MM-DD`` date, returning None if it is invalid."""
    try:
        return (
            date.fromisoformat(name) if re.fullmatch(r"\d{4}-\d\d-\d\d", name) else None
        )
    except ValueError:
        return None


def _drop_date_sql(depth: int | str) -> str:
    """Build SQL that parses ``drop_date`` from the directory ``depth`` levels above a row's file (null for 0)."""
    dir_name_sql = (
        f"left(substring_index(_metadata.file_path, '/', -1 - {depth}), 10)"
        if depth
        else "NULL"
    )
    return f"try_cast({dir_name_sql} AS date) AS drop_date"


def _nullify_malformed_row_ids(df: DataFrame, expected_field_count: int) -> DataFrame:
    """Set the id to null on rows with the wrong field count, so they are quarantined, not partially loaded."""
    is_malformed = csv_field_count("unparsed_line") != expected_field_count
    return df.withColumn("id", F.when(is_malformed, None).otherwise(F.col("id")))


def drop_of(path: str) -> date | None:
    """Return a file's drop date from its nearest dated parent directory, or None if there is none."""
    return next(filter(None, map(folder_date, reversed(path.split("/")))), None)


class _FileLayout(NamedTuple):
    """Grouping key for files that can share a scan: their header line and depth below their dated directory."""

    header: str
    depth: int

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(parse_header(self.header) or ())


@dataclass(frozen=True)
class Delivery:
    """A batch of files from one feed that are loaded together.

    Spark can't split a ``multiline`` file across tasks, so such a feed should arrive as many part files.
    A header without an id column raises an error unless ``any_header`` is set, which quarantines the file's rows.
    """

    spark: SparkSession
    feed: Feed
    paths: tuple[str, ...]
    multiline: bool = False
    any_header: bool = False

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        feed: Feed,
        paths: Iterable[str],
        multiline: bool = False,
        any_header: bool = False,
    ) -> Delivery:
        """Create a delivery with its paths fully qualified and deduplicated."""
        qualified_paths = dict.fromkeys(
            FileSystem(spark, path).qualified(path) for path in paths
        )
        return cls(spark, feed, tuple(qualified_paths), multiline, any_header)

    @property
    def days(self) -> list[date | None]:
        """The distinct drop dates of the files, with None for files outside any dated directory."""
        return list(dict.fromkeys(map(drop_of, self.paths)))

    def in_order(self) -> Iterator[Delivery]:
        """Yield load batches in input order: consecutive dated files together, undated files individually."""
        for _, paths in groupby(
            self.paths, lambda path: drop_of(path) is not None or path
        ):
            yield replace(self, paths=tuple(paths))

    def read(self) -> DataFrame:
        """Read the files with the feed's declared schema, adding ``drop_date`` and ``unparsed_line``.

        Columns are matched by header name, regardless of order and case: extra columns are dropped
        and missing ones are null. A value that can't be cast becomes null, and its row is retained.
        Malformed lines have a null id.
        """
        scan_fn = self._scan_records if self.multiline else self._scan_lines
        dfs = [scan_fn(layout, paths) for layout, paths in self._by_layout().items()]
        return reduce(
            DataFrame.unionByName,
            dfs or [create_empty_df(self.spark, self.feed.columns | DELIVERY_COLUMNS)],
        )

    def read_inferred(self) -> DataFrame:
        """Read the files with schema inference, for exploring a feed. This requires an extra pass.

        Columns are matched by header name. Conflicting types are cast to string unless all are numeric.
        """
        reader = self.spark.read.options(
            **CSV_DIALECT, multiLine=self.multiline, inferSchema=True, timeZone="UTC"
        )
        dfs = [reader.csv(paths) for paths in self._by_layout().values()] or [
            create_empty_df(self.spark, self.feed.columns)
        ]
        if len(dfs) == 1:
            return dfs[0]
        dfs = [
            df.toDF(*map(str.lower, df.columns)) for df in dfs if not df.isEmpty()
        ] or dfs[:1]
        types_by_column = defaultdict(set)
        for name, dtype in (column for df in dfs for column in df.dtypes):
            types_by_column[name].add(
                "number" if re.match("int|bigint|double|decimal", dtype) else dtype
            )

        def cast_to_compatible_type(name: str, dtype: str) -> Column:
            return (
                F.col("row")[name]
                .cast(dtype if len(types_by_column[name]) == 1 else "string")
                .alias(name)
            )

        aligned_dfs = (
            df.select(F.struct("*").alias("row")).select(
                [cast_to_compatible_type(*column) for column in df.dtypes]
            )
            for df in dfs
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned_dfs
        )

    def _by_layout(self) -> dict[_FileLayout, list[str]]:
        paths_by_layout = defaultdict(list)
        for path in self.paths:
            fs = FileSystem(self.spark, path)
            if not fs.exists(path):
                raise UnusableDelivery(f"{path} does not exist")
            for file_path in (
                [f"{path}/{name}" for name in fs.names(path)]
                if fs.is_folder(path)
                else [path]
            ):
                if (header_line := fs.first_line(file_path)) is not None:
                    paths_by_layout[self._layout(file_path, header_line)].append(
                        path if self.multiline else file_path
                    )
                    if self.multiline:
                        # Spark's CSV parser validates the headers of the remaining part files.
                        break
        return paths_by_layout

    def _layout(self, file_path: str, header_line: str) -> _FileLayout:
        parent_dirs = reversed(file_path.split("/")[:-1])
        depth = next(
            (depth for depth, name in enumerate(parent_dirs, 1) if folder_date(name)), 0
        )
        layout = _FileLayout(header_line.removeprefix("\ufeff"), depth)
        if "id" not in layout.names and not self.any_header:
            raise UnusableDelivery(f"the header of {file_path} has no id column")
        return layout

    def _scan_lines(self, layout: _FileLayout, paths: list[str]) -> DataFrame:
        lines_df = self.spark.read.text(paths).selectExpr(
            "value AS line", _drop_date_sql(layout.depth)
        )
        header_names = F.lit(parse_header(layout.header)).cast("array<string>")
        parsed_df = parse_lines_with_headers(
            lines_df.withColumns(
                {"header": F.lit(layout.header), "names": header_names}
            )
        )
        return apply_feed_schema(parsed_df, self.feed, "drop_date")

    def _scan_records(self, layout: _FileLayout, paths: list[str]) -> DataFrame:
        header_names = layout.names
        feed_schema = self.feed.columns
        unique_names = [
            name if name and name not in header_names[:i] else f"_c{i}"
            for i, name in enumerate(header_names)
        ]
        schema = {name: feed_schema.get(name, "string") for name in unique_names} | {
            "unparsed_line": "string"
        }
        # Spark validates each part file's header against the schema, unless a blank or duplicate name was replaced.
        options = _MULTILINE_OPTIONS | {
            "enforceSchema": tuple(unique_names) != header_names
        }
        select_exprs = [
            name if name in header_names else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in feed_schema.items()
        ]
        df = self.spark.read.schema(to_ddl(schema)).options(**options).csv(paths)
        return _nullify_malformed_row_ids(
            df.selectExpr(*select_exprs, _drop_date_sql(layout.depth), "unparsed_line"),
            len(header_names),
        )


@dataclass(frozen=True)
class Landing:
    """A landing area with one dated directory per drop under ``base``."""

    spark: SparkSession
    base: str
    multiline: bool = False

    def path(self, feed: Feed, drop_date: date) -> str:
        return f"{self.base.rstrip('/')}/{drop_date.isoformat()}/{feed.file_name}"

    def drops(self, after: date | None = None) -> list[date]:
        """List drop dates in ascending order, optionally only those later than the ``after`` watermark."""
        drop_dates = map(
            folder_date, FileSystem(self.spark, self.base).names(self.base)
        )
        return [
            drop_date
            for drop_date in drop_dates
            if drop_date and (after is None or drop_date > after)
        ]

    def missing_files(self, drop_date: date) -> list[str]:
        """Return the paths of the required files that are missing from a drop."""
        fs = FileSystem(self.spark, self.base)
        return [
            path for feed in FEEDS if not fs.exists(path := self.path(feed, drop_date))
        ]

    def require(self, drop_date: date) -> None:
        """Raise ``UnusableDelivery`` if any of a drop's files are missing."""
        if missing_paths := self.missing_files(drop_date):
            raise UnusableDelivery(f"drop {drop_date} lacks {', '.join(missing_paths)}")

    def delivery(self, feed: Feed, days: Iterable[date] | None = None) -> Delivery:
        """Return a delivery of one feed's files for the given drop dates, or for all drops by default."""
        days = self.drops() if days is None else days
        return Delivery.of(
            self.spark,
            feed,
            [self.path(feed, drop_date) for drop_date in days],
            self.multiline,
        )

    def stream(self, feed: Feed, whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
        """Read a feed as a file stream with the same rows as ``Delivery.read``, regardless of file age.

        Files larger than ``whole_file_bytes`` are read in splits without access to the header. If the header of
        a large or multiline file differs from the declared columns, the stream fails rather than misparsing it.
        """
        path_glob = f"{self.base.rstrip('/')}/[0-9][0-9][0-9][0-9]-[0-1][0-9]-[0-3][0-9]/{feed.file_name}"
        drop_date_expr = _drop_date_sql(
            f"if(endswith(_metadata.file_path, '/{feed.file_name}'), 1, 2)"
        )

        def create_stream_reader() -> DataStreamReader:
            return self.spark.readStream.option("maxFileAge", "36500d")

        if self.multiline:
            reader = (
                create_stream_reader()
                .schema(to_ddl(feed.columns | {"unparsed_line": "string"}))
                .options(**_MULTILINE_OPTIONS)
            )
            df = reader.csv(path_glob).selectExpr(
                *feed.columns, drop_date_expr, "unparsed_line"
            )
            return _nullify_malformed_row_ids(df, len(feed.columns))
        is_small_file = F.col("_metadata.file_size") <= whole_file_bytes
        small_files_df = _parse_whole_files(
            create_stream_reader()
            .text(path_glob, wholetext=True)
            .filter(is_small_file)
            .selectExpr("value", drop_date_expr)
        )
        large_files_df = _parse_with_declared_header(
            create_stream_reader()
            .text(path_glob)
            .filter(~is_small_file)
            .selectExpr("value AS line", drop_date_expr),
            feed,
        )
        return apply_feed_schema(
            small_files_df.unionByName(large_files_df), feed, "drop_date"
        )


def _parse_whole_files(files_df: DataFrame) -> DataFrame:
    """Split each file's contents in ``value`` into lines and parse them with that file's header."""
    lines = F.split(F.regexp_replace("value", "^\ufeff", ""), r"\r\n|[\r\n]")
    with_headers_df = with_header_names(
        files_df.select("drop_date", lines.alias("lines")).withColumn(
            "header", F.get("lines", 0)
        )
    )
    return parse_lines_with_headers(
        with_headers_df.selectExpr(
            "drop_date", "header", "names", "explode(lines) AS line"
        )
    )


def _parse_with_declared_header(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse lines with the declared header. A line containing most column names counts as a header and must match it."""
    parsed_df = parse_lines_with_headers(
        lines_df.withColumns(
            {
                "header": F.lit(",".join(feed.columns)),
                "names": F.lit(list(feed.columns)),
            }
        )
    )
    fields_sql = "split(lower(replace(line, '\"')), ',')"
    mismatch_error_sql = f"raise_error(concat('a large {feed.file_name} of ', drop_date, ' has the header ', line))"
    is_header = f"contains(lower(line), 'id') AND 2 * size(array_intersect({fields_sql}, names)) > size(names)"
    return parsed_df.filter(
        f"CASE WHEN {is_header} THEN if({fields_sql} = names, false, {mismatch_error_sql}) ELSE true END"
    )
