"""Register published tables in the catalog so that SQL users can query them by name."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import functions as F

from martwright.schema import CORE_TABLES, SIDE_OUTPUTS, Table, to_ddl
from martwright.sinks.database import Database
from martwright.sinks.warehouse import SETTING_PREFIX, Warehouse, WarehouseError

LOADED_TABLES = (*CORE_TABLES, *SIDE_OUTPUTS)

_DATABASE_KEY = f"{SETTING_PREFIX}database"


def enable_catalog_sync(
    warehouse: Warehouse, database: str, tables: Iterable[Table] = LOADED_TABLES
) -> list[str]:
    """Register views for the tables that exist, and save the database name so that later loads refresh them."""
    with warehouse.transaction({_DATABASE_KEY: database}):
        return [
            register_view(warehouse, table, database)
            for table in tables
            if warehouse.exists(table)
        ]


def refresh_views(
    warehouse: Warehouse,
    since_version: int = 0,
    tables: Iterable[Table] = LOADED_TABLES,
) -> None:
    """Refresh or drop the views of tables changed since the given version, if catalog sync is enabled."""
    if database := warehouse.note(_DATABASE_KEY):
        changed_tables = warehouse.changed_tables(since_version)
        for table in (table for table in tables if table.name in changed_tables):
            if warehouse.exists(table):
                register_view(warehouse, table, database)
            else:
                warehouse.spark.sql(f"DROP VIEW IF EXISTS {database}.{table.name}")


def register_view(warehouse: Warehouse, table: Table, database: str) -> str:
    """Create or replace the view ``<database>.<table>`` over this version's files, and return its name.

    No rows are copied. The view selects the active directories of an external table that declares the buckets
    or partitions, so Spark can prune by them and join on the bucket key without shuffling the dimension.
    """
    spark = warehouse.spark
    writes = warehouse.writes(table)
    columns = ", ".join(table.columns)
    if not writes:
        raise WarehouseError(f"{table.name} has not been published")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quote_literal(f'{warehouse.root}/_catalog')}"
    )
    sources = [
        f"parquet.`{write.adopted_from.replace('`', '``')}` WHERE {write.visible(table)}"
        for write in writes
        if write.adopted_from
    ]
    if filters := [
        f"(write = '{write.id}' AND {write.visible(table)})"
        for write in writes
        if not write.adopted_from
    ]:
        sources.append(
            f"{_create_external_table(warehouse, table, database)} WHERE {' OR '.join(filters)}"
        )
    view = f"{database}.{table.name}"
    query = " UNION ALL ".join(f"SELECT {columns} FROM {source}" for source in sources)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
    return view


def export_table(
    warehouse: Warehouse, table: Table, namespace: str, provider: str
) -> str:
    """Export a table to a catalog in another table format, preserving its layout, and return the target name.

    An existing target is overwritten but keeps its definition. To load such tables incrementally instead of
    copying them in full, see ``martwright.plans.in_catalog``.
    """
    table_name = f"{namespace}.{table.name}"
    if warehouse.spark.catalog.tableExists(table_name):
        Database(warehouse.spark, namespace).overwrite(table, warehouse.read(table))
        return table_name
    writer = warehouse.read(table).writeTo(table_name).using(provider)
    if table.bucket_by:
        writer = writer.partitionedBy(
            F.partitioning.bucket(table.buckets, table.bucket_by)
        )
    elif table.partition_by:
        writer = writer.partitionedBy(F.col(table.partition_by))
    writer.create()
    return table_name


def _create_external_table(warehouse: Warehouse, table: Table, database: str) -> str:
    """Create an external table, partitioned by write, over all of a table's directories, including inactive ones."""
    spark = warehouse.spark
    location = warehouse.location(table)
    schema_ddl = to_ddl(warehouse.columns(table))
    table_name = f"{database}.{table.name}_{hashlib.sha256(f'{location} {schema_ddl}'.encode()).hexdigest()[:8]}"
    layout = (
        f"PARTITIONED BY (write, {table.partition_by})"
        if table.partition_by
        else "PARTITIONED BY (write)"
    )
    if table.bucket_by:
        layout += f" CLUSTERED BY ({table.bucket_by}) SORTED BY ({table.bucket_by}) INTO {table.buckets} BUCKETS"
    storage = f"USING parquet {layout} LOCATION {quote_literal(location)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}, write string) {storage}"
    )
    spark.catalog.recoverPartitions(table_name)
    return table_name


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
