"""Access to an archive: a directory of Parquet tables with historical drops and a warehouse snapshot.

Use it to replay any job or run any report without affecting the live warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from martwright.operators.star import Star
from martwright.schema import (
    DIM_PRODUCTS,
    DIM_USERS,
    FACT_ORDERS,
    FEEDS,
    LOAD_WATERMARKS,
    ORDERS,
    PRODUCTS,
    USERS,
    Feed,
    Table,
    to_ddl,
)
from martwright.scratch import new_scratch_path
from martwright.sinks.changes import replace
from martwright.sinks.warehouse import Warehouse
from martwright.sources.landing import Landing
from martwright.sources.lines import LINE_COLUMNS
from martwright.sources.replay import FeedReplay

DROP_TABLES = {USERS: "user_drops", PRODUCTS: "product_drops", ORDERS: "order_drops"}
STORED_TABLES = {
    DIM_USERS: "stored_users",
    DIM_PRODUCTS: "stored_products",
    FACT_ORDERS: "stored_orders",
    LOAD_WATERMARKS: "etl_metadata",
}


@dataclass(frozen=True)
class Archive:
    """Read-only access to the tables at ``<folder>/<name>.parquet``, using their declared schemas."""

    spark: SparkSession
    folder: str

    def _path(self, table_name: str) -> str:
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    def _read(self, table_name: str, columns: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(self._path(table_name))

    def drops(self, feed: Feed) -> DataFrame:
        """Read all delivered rows of a feed, with the same columns as when reading its source files."""
        df = self._read(DROP_TABLES[feed], feed.columns | {"drop_date": "date"})
        return df.selectExpr("*", "string(NULL) AS unparsed_line")

    def drop_by_drop(self, feed: Feed) -> dict[date, DataFrame]:
        """Return one DataFrame per drop of a feed, keyed and ordered by drop date."""
        df = self.drops(feed)
        drop_dates = sorted(
            drop_date for (drop_date,) in df.select("drop_date").distinct().collect()
        )
        return {
            drop_date: df.filter(f"drop_date = DATE'{drop_date}'")
            for drop_date in drop_dates
        }

    def stored(self, table: Table) -> DataFrame:
        """Read the archived snapshot of a warehouse table."""
        return self._read(STORED_TABLES[table], table.columns)

    def lines(self) -> DataFrame:
        """Read the outlet shops' raw CSV lines, one row per line."""
        return self._read("csv_lines", LINE_COLUMNS)

    def star(self) -> Star:
        """Return the star schema of the archived fact table and its two dimensions."""
        return Star(self.stored)

    def working_copy(self, *tables: Table) -> Warehouse:
        """Create a warehouse in the shared scratch directory, initialized from the archived ``tables``."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        if tables:
            warehouse.adopt(
                {table: self._path(STORED_TABLES[table]) for table in tables}
            )
        return warehouse

    def keep(self, table: Table, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a table in a new scratch warehouse and read it back."""
        warehouse = self.working_copy()
        warehouse.publish(replace(table, df))
        return warehouse.read(table)

    def drop_dates(self) -> DataFrame:
        """Return the ``drop_date`` of every row across all feeds."""
        return reduce(
            DataFrame.unionByName,
            (self.drops(feed).select("drop_date") for feed in FEEDS),
        )

    def replay(self, feeds: Sequence[Feed], drops: Column | str = "true") -> FeedReplay:
        """Stage the archived rows of ``feeds`` matching the date predicate ``drops`` as CSV for later delivery."""
        return FeedReplay(
            self.spark, {feed: self.drops(feed).filter(drops) for feed in feeds}
        )

    def land(
        self, feeds: Sequence[Feed] = FEEDS, drops: Column | str = "true"
    ) -> Landing:
        """Create a scratch landing area with the archived rows of ``feeds`` matching ``drops`` as CSV files."""
        replay = self.replay(feeds, drops)
        for feed in feeds:
            replay.deliver(feed, replay.days)
        return replay.landing
