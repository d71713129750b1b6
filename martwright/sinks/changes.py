"""Append and overwrite operations on tables, and the Spark writers that perform them."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from martwright.operators.short_keys import shuffle_with_compressed_keys
from martwright.schema import Table
from martwright.session import default_settings
from martwright.sinks.folders import PartitionValue

# A small load that touches many partitions spends its time opening files, so it should use all cores.
_SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}

# One open writer per partition lets a task avoid sorting and spilling. Past this limit, Spark sorts the remaining rows.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Repeated strings are far apart in unsorted data, and Parquet only dictionary-encodes them until its dictionary fills.
_LARGE_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": str(4 * 1024 * 1024)}

# On a local or mounted disk Hadoop writes a checksum file per data file, which doubles a partition's file count.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class TableChange:
    """Rows to write to a table, and which existing rows they replace. See ``Warehouse.publish``."""

    table: Table
    rows: DataFrame
    replaces_table: bool = False
    replaces_partitions: tuple[PartitionValue, ...] = ()
    arranged: bool = False
    retyped: Mapping[str, str] = field(default_factory=dict)

    def write(self, path: str, types: Mapping[str, str]) -> None:
        """Write the rows to a new directory in the table's layout, with ``types`` overriding the declared types."""
        table = self.table
        lineage_columns = {
            name: data_type
            for name, data_type in table.origin.items()
            if name in self.rows.columns
        }
        rows = conform_to_schema(
            self.rows, {**table.columns, **lineage_columns, **types}
        )
        if table.bucket_by:
            _write_buckets(rows, table, path)
        elif table.partition_by:
            skip_shuffle = self.arranged or table.few_partitions
            _write_partitions(
                rows if skip_shuffle else _sort_by_partition(rows, table.partition_by),
                table,
                path,
            )
        else:
            rows.write.parquet(path)


def conform_to_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select the given columns in order and cast them to the given types."""
    return rows.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        )
    )


def append(table: Table, rows: DataFrame) -> TableChange:
    """Return a change that appends rows to a table, creating it if it doesn't exist."""
    return TableChange(table, rows)


def replace(
    table: Table, rows: DataFrame, retyped: Mapping[str, str] | None = None
) -> TableChange:
    """Return a change that creates or replaces a table. The rows may be derived from the table itself.

    ``retyped`` overrides the declared column types for this change and all later ones.
    """
    return TableChange(table, rows, replaces_table=True, retyped=retyped or {})


def replace_partitions(
    table: Table,
    rows: DataFrame,
    values: Iterable[PartitionValue],
    arranged: bool = False,
) -> TableChange:
    """Return a change that clears the given partitions and appends ``rows``; other partitions aren't rewritten.

    Set ``arranged`` to skip the shuffle if the rows are already distributed across tasks and grouped by output file.
    """
    return TableChange(
        table, rows, replaces_partitions=tuple(values), arranged=arranged
    )


def _sort_by_partition(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance and sort by the partition column for the writer. Sorting with compressed keys reduces spill."""
    return shuffle_with_compressed_keys(
        rows, lambda df: df.hint("rebalance", column).sortWithinPartitions(column)
    )


def _write_partitions(rows: DataFrame, table: Table, path: str) -> None:
    settings, options = (
        (_UNSORTED_WRITE_SETTINGS, _LARGE_DICTIONARY_OPTIONS)
        if table.few_partitions
        else ({}, {})
    )
    with default_settings(rows.sparkSession, _SMALL_WRITE_SETTINGS | settings):
        rows.write.options(**_NO_CHECKSUM_OPTIONS, **options).partitionBy(
            table.partition_by
        ).parquet(path)


def _write_buckets(rows: DataFrame, table: Table, path: str) -> None:
    """Write Spark hash buckets, with each file sorted by the bucket key.

    Rebalancing on the bucket ID gives a small table one file per bucket and lets Spark split
    a large or skewed bucket across tasks. Spark only writes buckets through its catalog, so this
    uses a temporary external table; dropping it leaves the files in place.
    """
    spark, key = rows.sparkSession, table.bucket_by
    rebalanced_df = rows.selectExpr(
        "*", f"pmod(hash({key}), {table.buckets}) AS bucket"
    ).hint("rebalance", "bucket")
    writer = rebalanced_df.drop("bucket").write.bucketBy(table.buckets, key).sortBy(key)
    temp_table = f"{table.name}_{uuid.uuid4().hex}"
    with default_settings(spark, _SMALL_WRITE_SETTINGS):
        writer.saveAsTable(temp_table, format="parquet", path=path)
    spark.sql(f"DROP TABLE {temp_table}")
