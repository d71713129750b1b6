"""Atomic commits for plain Parquet tables.

Spark writes each change to a new directory, ``<root>/<table>/write=<id>``. A directory becomes visible
to readers only when a numbered manifest in ``<root>/_versions`` references it. As a result, a failed job
exposes no partial output, a table can be rebuilt from itself, and earlier versions remain readable.
This module never overwrites or deletes committed data.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from martwright.schema import Table
from martwright.session import TABLE_COMPRESSION, default_settings, run_concurrently
from martwright.sinks.changes import TableChange
from martwright.sinks.folders import (
    PartitionValue,
    Write,
    get_changed_partitions,
    build_partition_filter,
    list_files,
    parse_partition_value,
    scan_writes,
)
from martwright.sources.files import FileSystem
from martwright.sources.literals import create_int_df

# Notes with this prefix hold user settings rather than job state, so a rollback preserves them.
SETTING_PREFIX = "setting:"


class WarehouseError(Exception):
    """Raised when a warehouse operation fails, such as opening a version that does not exist."""


class PublishConflict(WarehouseError):
    """Raised when another writer committed first. None of the rejected change is visible; reopen and retry."""


class Warehouse:
    """A snapshot of the tables under ``root`` at one version, by default the latest. Version 0 has no tables.

    The snapshot advances only through its own commits, which use optimistic concurrency control: if another
    writer committed first, ``PublishConflict`` is raised, so work based on a stale snapshot is never committed.
    This requires atomic directory renames, as provided by HDFS and POSIX file systems.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self._system = FileSystem(spark, root)
        self.root = self._system.qualified(root)
        self.version = self._latest_version() if version is None else version
        self._record = (
            self._read_record(self.version)
            if self.version
            else {"tables": {}, "notes": {}}
        )
        self._in_transaction = False

    def at(self, version: int) -> Warehouse:
        """Return a snapshot of this warehouse at the given version (time travel)."""
        return Warehouse(self.spark, self.root, version)

    def reopen(self) -> Warehouse:
        """Return a new snapshot of this warehouse at the latest committed version."""
        return Warehouse(self.spark, self.root)

    @property
    def published_at(self) -> str | None:
        """The commit timestamp of this version, as an ISO 8601 string."""
        return self._record.get("published_at")

    def exists(self, table: Table) -> bool:
        return bool(self.writes(table))

    def note(self, key: str) -> str | int | None:
        """Return the note (commit metadata, such as a job's checkpoint) stored under ``key``."""
        return self._record["notes"].get(key)

    def notes(self, prefix: str) -> dict[str, str | int]:
        """Return all notes whose keys start with ``prefix``."""
        return {
            key: value
            for key, value in self._record["notes"].items()
            if key.startswith(prefix)
        }

    def columns(self, table: Table) -> dict[str, str]:
        """Return a table's columns and their stored types, which a migration may have widened."""
        return table.columns | self._types(table)

    def location(self, table: Table) -> str:
        """Return the base directory for a table's writes."""
        return f"{self.root}/{table.name}"

    def writes(self, table: Table) -> list[Write]:
        """Return the writes that make up a table, oldest first."""
        return [
            Write(**fields) for fields in self._record["tables"].get(table.name, [])
        ]

    def read(
        self, table: Table, partitions: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Read a table or the given partitions. The result is empty if the table doesn't exist yet."""
        return self._scan(table, self.writes(table), partitions, with_files=False)

    def read_with_files(
        self, table: Table, partitions: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Read a table with the metadata columns ``write``, ``file_path``, ``file_size`` and ``row_index``."""
        return self._scan(table, self.writes(table), partitions, with_files=True)

    def read_since(self, table: Table, version: int) -> DataFrame:
        """Incrementally read the rows written after ``version``, without scanning older writes."""
        previous_write_ids = {write.id for write in self.at(version).writes(table)}
        new_writes = [
            write for write in self.writes(table) if write.id not in previous_write_ids
        ]
        return self._scan(table, new_writes, None, with_files=False)

    def files(self, table: Table) -> DataFrame:
        """List a table's data files per partition, with their ``file_path``, ``write`` and ``file_size``."""
        return list_files(self.spark, table, self.location(table), self.writes(table))

    def partitions(self, table: Table) -> set[PartitionValue]:
        """Return the partition values of a table's own writes. Partitions of adopted files are not tracked."""
        return {value for write in self.writes(table) for value in write.partitions}

    def changed_tables(self, version: int) -> list[str]:
        """Return the names of the tables whose files differ from those at ``version``."""
        current_tables = self._record["tables"]
        other_tables = self.at(version)._record["tables"]
        return sorted(
            name
            for name in current_tables | other_tables
            if current_tables.get(name) != other_tables.get(name)
        )

    def changed_partitions(
        self, table: Table, version: int
    ) -> set[PartitionValue] | None:
        """Return the partitions whose files differ from those at ``version``, or None if any row may have changed."""
        return (
            get_changed_partitions(self.at(version).writes(table), self.writes(table))
            if table.partition_by
            else None
        )

    def read_partition_column(self, table: Table) -> DataFrame:
        """Return all values of the partition column, possibly with duplicates. Only adopted files are scanned."""
        adopted_writes = [write for write in self.writes(table) if write.adopted_from]
        value_dfs = [
            self._scan(table, [write], None, with_files=False).select(
                table.partition_by
            )
            for write in adopted_writes
        ]
        return reduce(
            DataFrame.unionByName,
            value_dfs,
            create_int_df(self.spark, table.partition_by, self.partitions(table)),
        )

    @contextmanager
    def transaction(
        self, notes: Mapping[str, str | int] | None = None
    ) -> Iterator[None]:
        """Atomically commit everything published inside the block, together with ``notes``.

        This instance can read its own uncommitted changes. A nested transaction joins the outer one.
        """
        previous_manifest = self._record
        is_outermost = not self._in_transaction
        self._in_transaction = True
        try:
            yield
            self._record = self._record | {
                "notes": {**self._record["notes"], **(notes or {})}
            }
            if is_outermost:
                self._claim_next_version()
        except BaseException:
            self._record = previous_manifest
            raise
        finally:
            self._in_transaction = not is_outermost

    def publish(self, *changes: TableChange) -> None:
        """Write changes to different tables concurrently, then commit them atomically."""
        if len({change.table.name for change in changes}) < len(changes):
            raise ValueError("a table can have only one change at a time")
        write_results = run_concurrently(self.spark, self._write, changes)
        self._point(
            {change.table: writes for change, writes in zip(changes, write_results)}
        )

    def adopt(self, locations: Mapping[Table, str]) -> None:
        """Register existing Parquet files in place as new tables. The files are never copied or modified."""
        if existing_tables := [table.name for table in locations if self.exists(table)]:
            raise WarehouseError(
                f"can't adopt files for existing tables: {', '.join(existing_tables)}"
            )
        writes_by_table = {}
        for table, path in locations.items():
            fs = FileSystem(self.spark, path)
            if not fs.exists(path):
                raise WarehouseError(f"can't adopt {path}: it does not exist")
            writes_by_table[table] = [Write("adopted", adopted_from=fs.qualified(path))]
        self._point(writes_by_table)

    def restore(self, table: Table, version: int) -> None:
        """Restore a table to an earlier version. This is a metadata-only operation."""
        self._point({table: self.at(version).writes(table)})

    def restore_all(self, version: int) -> None:
        """Restore all tables, watermarks and job notes to an earlier version, so that later loads can be rerun."""
        with self.transaction(self.notes(SETTING_PREFIX)):
            self._record = self.at(version)._record

    def _types(self, table: Table) -> dict[str, str]:
        return {
            name: dtype
            for write in self.writes(table)
            for name, dtype in write.types.items()
        }

    def _scan(
        self,
        table: Table,
        writes: list[Write],
        partitions: Collection[PartitionValue] | None,
        with_files: bool,
    ) -> DataFrame:
        table = dataclasses.replace(table, columns=self.columns(table))
        if partitions is None:
            return scan_writes(
                self.spark, table, self.location(table), writes, with_files
            )
        df = scan_writes(
            self.spark,
            table,
            self.location(table),
            [write.only(partitions) for write in writes],
            with_files,
        )
        return df.filter(build_partition_filter(table, partitions))

    def _write(self, change: TableChange) -> list[Write]:
        """Write a change's rows and return the writes that will make up its table after the commit."""
        table = change.table
        new_write = Write(
            uuid.uuid4().hex[:16], types={**self._types(table), **change.retyped}
        )
        write_dir = new_write.folder(self.location(table))
        with default_settings(change.rows.sparkSession, TABLE_COMPRESSION):
            change.write(write_dir, new_write.types)
        retained_writes = [] if change.replaces_table else self.writes(table)
        if table.partition_by:
            new_write = new_write._replace(
                partitions=[
                    parse_partition_value(name)
                    for name in self._system.names(write_dir)
                ]
            )
            retained_writes = [
                write.without(change.replaces_partitions) for write in retained_writes
            ]
            retained_writes = [
                write
                for write in retained_writes
                if write.partitions or write.adopted_from
            ]
        if (
            retained_writes
            and not new_write.partitions
            and self._scan(table, [new_write], None, with_files=False).isEmpty()
        ):
            # Most batches add no rows to auxiliary tables, so avoid accumulating an empty write per batch.
            self._system.remove(write_dir)
            return retained_writes
        return [*retained_writes, new_write]

    def _point(self, writes_by_table: Mapping[Table, list[Write]]) -> None:
        with self.transaction():
            updated_tables = {
                table.name: [write._asdict() for write in writes]
                for table, writes in writes_by_table.items()
            }
            self._record = self._record | {
                "tables": self._record["tables"] | updated_tables
            }

    def _version_folder(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""
        latest, step = 0, 1
        while step:
            if self._system.exists(self._version_folder(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _read_record(self, version: int) -> dict:
        path = f"{self._version_folder(version)}/version.json"
        if not self._system.exists(path):
            raise WarehouseError(f"{self.root} has no version {version}")
        return json.loads(self._system.first_line(path))

    def _claim_next_version(self) -> None:
        """Rename a staging directory to the next version, then read the manifest back to detect a conflict."""
        version = self.version + 1
        manifest = self._record | {
            "id": uuid.uuid4().hex,
            "published_at": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        }
        staging_dir = f"{self.root}/_versions/_draft-{manifest['id']}"
        self._system.create(f"{staging_dir}/version.json", json.dumps(manifest))
        self._system.move(staging_dir, self._version_folder(version))
        committed_manifest = self._read_record(version)
        if committed_manifest["id"] != manifest["id"]:
            raise PublishConflict(
                f"another run has published version {version} of {self.root}"
            )
        self.version, self._record = version, committed_manifest
