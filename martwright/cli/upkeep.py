"""Maintenance commands that repair tables and manage their versions and files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.cli.arguments import (
    LANDING,
    MULTILINE,
    NAME,
    OUTPUT,
    PATHS,
    TABLE,
    Argument,
    Commands,
)
from martwright.history.changelog import get_changelog
from martwright.repairs import dimensions, facts
from martwright.repairs.compaction import (
    TARGET_FILE_BYTES,
    compact_partitions,
    compact_unpartitioned,
)
from martwright.repairs.reloads import reload_changed_drops
from martwright.repairs.retention import find_unreferenced_folders
from martwright.schema import (
    DIM_PRODUCTS,
    DIM_USERS,
    FACT_ORDERS,
    ORDERS,
    PRODUCTS,
    USERS,
)
from martwright.scratch import materialize
from martwright.sinks import catalog
from martwright.sinks.warehouse import Warehouse
from martwright.sources.landing import Delivery, Landing
from martwright.tables import TABLES

commands = Commands()


def _parse_orders(warehouse: Warehouse, paths: list[str], multiline: bool) -> DataFrame:
    """Parse orders files and materialize them as Parquet, since repairs scan their input several times."""
    return materialize(
        Delivery.of(warehouse.spark, ORDERS, paths, multiline).read(), "parsed-orders"
    )


@commands.add("corrections", PATHS, MULTILINE)
def _apply_corrections(warehouse: Warehouse, paths: list[str], multiline: bool) -> None:
    """Upsert orders files into the fact table by order id."""
    facts.upsert_corrections(warehouse, _parse_orders(warehouse, paths, multiline))


@commands.add("backfill", PATHS, NAME, MULTILINE)
def _backfill(
    warehouse: Warehouse, paths: list[str], name: str, multiline: bool
) -> None:
    """Backfill orders that were added to the files of already committed drops."""
    facts.backfill(warehouse, _parse_orders(warehouse, paths, multiline), name)


@commands.add("reload", LANDING, NAME, MULTILINE)
def _reload(warehouse: Warehouse, landing: str, name: str, multiline: bool) -> None:
    """Replace the fact rows of loaded drops whose orders files have changed."""
    for day, changed in reload_changed_drops(
        warehouse, Landing(warehouse.spark, landing, multiline), name
    ).items():
        print(day, "reloaded" if changed else "skipped")


@commands.add("dedupe")
def _dedupe(warehouse: Warehouse) -> None:
    """Remove duplicate fact rows caused by a repeated append."""
    print(f"rewrote {len(facts.remove_duplicate_facts(warehouse))} days")


@commands.add(
    "compact",
    Argument("--table", choices=TABLES, metavar="TABLE", default=FACT_ORDERS.name),
    Argument("--target-bytes", type=int, default=TARGET_FILE_BYTES),
)
def _compact(warehouse: Warehouse, table: str, target_bytes: int) -> None:
    """Compact the small files of a table, by default the fact table."""
    if TABLES[table].partition_by:
        compact_partitions(warehouse, TABLES[table], target_bytes)
    else:
        compact_unpartitioned(warehouse, TABLES[table])


@commands.add("repair-flags")
def _repair_flags(warehouse: Warehouse) -> None:
    """Ensure each product has exactly one version flagged as current."""
    dimensions.repair_flags(warehouse)


@commands.add("placeholders", LANDING, MULTILINE)
def _add_placeholders(warehouse: Warehouse, landing: str, multiline: bool) -> None:
    """Add placeholder dimension rows for late-arriving users and products that orders reference."""
    source = Landing(warehouse.spark, landing, multiline)
    dimensions.add_placeholders(
        warehouse, *(source.delivery(feed).read() for feed in (ORDERS, USERS, PRODUCTS))
    )


@commands.add("restore-versions", LANDING, MULTILINE)
def _restore_versions(warehouse: Warehouse, landing: str, multiline: bool) -> None:
    """Restore product versions that are referenced by facts but missing from the dimension."""
    exports_df = Landing(warehouse.spark, landing, multiline).delivery(PRODUCTS).read()
    print(
        f"restored {dimensions.restore_versions(warehouse, exports_df).count()} versions"
    )


@commands.add("widen-prices", LANDING, MULTILINE)
def _widen_prices(warehouse: Warehouse, landing: str, multiline: bool) -> None:
    """Migrate prices to three decimal places, recovering the values from the retained exports."""
    dimensions.widen_prices(
        warehouse,
        Landing(warehouse.spark, landing, multiline).delivery(PRODUCTS).read(),
    )


@commands.add("anonymize", LANDING, MULTILINE)
def _anonymize(warehouse: Warehouse, landing: str, multiline: bool) -> None:
    """Erase the PII of users who are no longer exported."""
    dimensions.anonymize_departed(
        warehouse, Landing(warehouse.spark, landing, multiline).delivery(USERS).read()
    )


@commands.add(
    "versions",
    Argument(
        "--last", type=int, default=20, help="how many to list (default: %(default)s)"
    ),
)
def _list_versions(warehouse: Warehouse, last: int) -> None:
    """List the latest versions with their publish timestamps and changed tables."""
    for version in range(max(warehouse.version - last, 0) + 1, warehouse.version + 1):
        snapshot = warehouse.at(version)
        print(version, snapshot.published_at, *snapshot.changed_tables(version - 1))


@commands.add("changes", TABLE, Argument("version", type=int), OUTPUT)
def _write_changelog(
    warehouse: Warehouse, table: str, version: int, output: str
) -> None:
    """Write a changelog of the rows inserted into and deleted from a table since a version."""
    get_changelog(warehouse, TABLES[table], version).write.parquet(output)


@commands.add(
    "rollback",
    Argument("version", type=int),
    Argument("--table", choices=[DIM_USERS.name, DIM_PRODUCTS.name]),
)
def _rollback(warehouse: Warehouse, version: int, table: str | None) -> None:
    """Roll back one dimension, or all tables and watermarks, to an earlier version."""
    if table:
        warehouse.restore(TABLES[table], version)
    else:
        warehouse.restore_all(version)


@commands.add(
    "adopt", TABLE, Argument("location", help="Parquet files with the table's columns")
)
def _import_table(warehouse: Warehouse, table: str, location: str) -> None:
    """Create a table from existing files without copying them."""
    warehouse.adopt({TABLES[table]: location})


@commands.add("unused", TABLE, Argument("--kept-versions", type=int, default=1))
def _list_unused_folders(warehouse: Warehouse, table: str, kept_versions: int) -> None:
    """List a table's directories that no recent version references."""
    for folder in find_unreferenced_folders(warehouse, TABLES[table], kept_versions):
        print(folder)


@commands.add(
    "register",
    Argument("database"),
    Argument("--copy-as", metavar="FORMAT", help="for example iceberg"),
)
def _register(warehouse: Warehouse, database: str, copy_as: str | None) -> None:
    """Register the tables in the catalog, as auto-refreshed views or as copies in another table format."""
    tables = list(filter(warehouse.exists, TABLES.values()))
    if copy_as:
        names = [
            catalog.export_table(warehouse, table, database, copy_as)
            for table in tables
        ]
    else:
        names = catalog.enable_catalog_sync(warehouse, database, tables)
    print(*names, sep="\n")
