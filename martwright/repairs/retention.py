"""Find files that no retained version references. Deletion is left to the storage owner."""

from __future__ import annotations

from collections import defaultdict

from martwright.schema import Table
from martwright.sinks.folders import format_partition_name
from martwright.sinks.warehouse import Warehouse
from martwright.sources.files import FileSystem


def find_unreferenced_folders(
    warehouse: Warehouse, table: Table, kept_versions: int = 1
) -> list[str]:
    """Return the table's folders that are not referenced by any of the last ``kept_versions`` versions.

    These are superseded snapshots, replaced partitions and orphaned output from failed jobs. An in-progress write
    is indistinguishable from a failed one, so call this between runs. Files imported in place are never listed.
    """
    if kept_versions < 1:
        raise ValueError("the current version must be kept")
    location = warehouse.location(table)
    referenced: dict[str, set[str]] = defaultdict(set)
    for version in range(
        max(warehouse.version - kept_versions, 0) + 1, warehouse.version + 1
    ):
        for write in warehouse.at(version).writes(table):
            referenced[write.folder(location)].update(
                format_partition_name(table, value) for value in write.partitions
            )
    fs = FileSystem(warehouse.spark, location)
    unreferenced = []
    for folder in (
        f"{location}/{name}" for name in fs.names(location) if name.startswith("write=")
    ):
        if folder not in referenced:
            unreferenced.append(folder)
        elif table.partition_by:
            unreferenced += [
                f"{folder}/{name}"
                for name in fs.names(folder)
                if name not in referenced[folder]
            ]
    return unreferenced
