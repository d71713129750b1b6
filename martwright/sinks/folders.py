"""Track a published table's directories and partitions, and read them as a single DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from martwright.schema import Table, to_ddl
from martwright.session import default_settings
from martwright.sources.literals import create_empty_df

# A value of a table's partition column.
PartitionValue = int | None

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Without this limit, Spark would start a task for every partition directory it lists.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

_WRITE_COLUMN = {"write": "string"}
_FILE_METADATA_COLUMNS = {
    "file_path": "string",
    "file_size": "bigint",
    "row_index": "bigint",
}
_BINARY_FILE_COLUMNS = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


class Write(NamedTuple):
    """One data directory of a table and its active ``partitions``, i.e. those no later write has replaced.

    Adopted (external) files can have any layout, so their replaced partitions are tracked in ``retired`` instead.
    ``types`` holds the column type overrides applied by schema migrations.
    """

    id: str
    partitions: Sequence[PartitionValue] = ()
    adopted_from: str | None = None
    retired: Sequence[PartitionValue] = ()
    types: Mapping[str, str] = {}

    def folder(self, location: str) -> str:
        return self.adopted_from or f"{location}/write={self.id}"

    def only(self, values: Iterable[PartitionValue]) -> Write:
        """Return a copy pruned to the given partitions, so that readers list only those."""
        selected = set(values)
        return self._replace(
            partitions=[value for value in self.partitions if value in selected]
        )

    def without(self, values: Iterable[PartitionValue]) -> Write:
        """Return a copy that excludes the given replaced partitions."""
        replaced = set(values)
        if self.adopted_from:
            return self._replace(retired=list(replaced.union(self.retired)))
        return self._replace(
            partitions=[value for value in self.partitions if value not in replaced]
        )

    def visible(self, table: Table) -> str:
        """Return a SQL predicate matching the rows of this write that still belong to the table."""
        if self.retired:
            return build_partition_exclusion_filter(table, self.retired)
        return (
            build_partition_filter(table, self.partitions)
            if table.partition_by and not self.adopted_from
            else "true"
        )


def format_partition_name(table: Table, value: PartitionValue) -> str:
    """Return the Hive-style directory name for a partition value."""
    return f"{table.partition_by}={_NULL_PARTITION if value is None else value}"


def parse_partition_value(dir_name: str) -> PartitionValue:
    """Parse the partition value from a Hive-style directory name."""
    raw_value = dir_name.partition("=")[2]
    return None if raw_value == _NULL_PARTITION else int(raw_value)


def collect_partition_values(table: Table, df: DataFrame) -> list[PartitionValue]:
    """Collect the distinct partition values in ``df``: one value per partition, regardless of row count."""
    return [value for (value,) in df.select(table.partition_by).distinct().collect()]


def get_changed_partitions(
    before: Sequence[Write], after: Sequence[Write]
) -> set[PartitionValue] | None:
    """Return the partitions whose directories differ between two table snapshots, or None if unknown."""
    snapshots = (before, after)
    external_paths = [
        {write.adopted_from for write in writes} - {None} for writes in snapshots
    ]
    if external_paths[0] != external_paths[1]:
        return None
    entries = [
        {
            (write.id, value)
            for write in writes
            for value in (*write.partitions, *write.retired)
        }
        for writes in snapshots
    ]
    return {value for _, value in entries[0] ^ entries[1]}


def build_partition_filter(table: Table, values: Iterable[PartitionValue]) -> str:
    """Build a SQL predicate for the given partitions that lets Spark prune directories and Parquet row groups."""
    values, column = set(values), table.partition_by
    in_list = ", ".join(map(str, sorted(values - {None})))
    conditions = [f"{column} IN ({in_list})"] * bool(in_list) + [
        f"{column} IS NULL"
    ] * (None in values)
    return f"({' OR '.join(conditions) or 'false'})"


def build_partition_exclusion_filter(
    table: Table, values: Iterable[PartitionValue]
) -> str:
    """Build the null-safe negation of ``build_partition_filter``; a plain NOT would drop the null partition."""
    values = set(values)
    return f"(NOT {build_partition_filter(table, values)}{'' if None in values else f' OR {table.partition_by} IS NULL'})"


def scan_writes(
    spark: SparkSession,
    table: Table,
    location: str,
    writes: Sequence[Write],
    with_files: bool,
) -> DataFrame:
    """Read the given writes. For managed writes, only active partitions are listed, and all are read in one scan."""
    metadata_columns = (
        [f"_metadata.{name}" for name in _FILE_METADATA_COLUMNS] if with_files else []
    )
    scans = []
    for write in writes:
        if write.adopted_from:
            df = _load_paths(
                spark,
                spark.read.schema(to_ddl(table.columns)),
                "parquet",
                [write.adopted_from],
            )
            scans.append(
                df.filter(write.visible(table)).selectExpr(
                    "*", f"'{write.id}' AS write", *metadata_columns
                )
            )
    if paths := _get_managed_partition_paths(table, location, writes):
        reader = spark.read.schema(to_ddl(table.columns | _WRITE_COLUMN)).option(
            "basePath", location
        )
        scans.append(
            _load_paths(spark, reader, "parquet", paths).selectExpr(
                "*", *metadata_columns
            )
        )
    columns = table.columns | (
        _WRITE_COLUMN | _FILE_METADATA_COLUMNS if with_files else {}
    )
    return (
        reduce(DataFrame.unionByName, scans).selectExpr(*columns)
        if scans
        else create_empty_df(spark, columns)
    )


def list_files(
    spark: SparkSession, table: Table, location: str, writes: Sequence[Write]
) -> DataFrame:
    """Return one row per partition and file in ``writes``. Only external files are opened, to find their partitions."""
    external_df = scan_writes(
        spark,
        table,
        location,
        [write for write in writes if write.adopted_from],
        with_files=True,
    )
    files_df = external_df.select(
        table.partition_by, "write", "file_path", "file_size"
    ).distinct()
    if paths := _get_managed_partition_paths(table, location, writes):
        reader = spark.read.schema(
            to_ddl(_BINARY_FILE_COLUMNS | _WRITE_COLUMN | {table.partition_by: "int"})
        )
        managed_files_df = _load_paths(
            spark, reader.option("basePath", location), "binaryFile", paths
        )
        files_df = files_df.union(
            managed_files_df.select(table.partition_by, "write", "path", "length")
        )
    return files_df


def _get_managed_partition_paths(
    table: Table, location: str, writes: Sequence[Write]
) -> list[str]:
    managed_writes = [write for write in writes if not write.adopted_from]
    if not table.partition_by:
        return [write.folder(location) for write in managed_writes]
    return [
        f"{write.folder(location)}/{format_partition_name(table, value)}"
        for write in managed_writes
        for value in write.partitions
    ]


def _load_paths(
    spark: SparkSession, reader: DataFrameReader, file_format: str, paths: list[str]
) -> DataFrame:
    with default_settings(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        return reader.load(paths, file_format)
