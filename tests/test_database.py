"""Tests for loading catalog-managed tables, with failures injected at critical points."""

import pytest

from martwright.plans.control import read_watermark
from martwright.plans.in_catalog import catch_up_in_catalog
from martwright.schema import (
    CALENDAR,
    DIM_USERS,
    FACT_ORDERS,
    LOAD_WATERMARKS,
    QUARANTINED_USERS,
    REJECTED_ORDERS,
)
from martwright.sinks.database import Database
from martwright.sinks.warehouse import WarehouseError
from martwright.sources.landing import Landing
from tests.comparing import collect_sorted_column
from tests.shop import FEB, JAN, SHOP_DROPS, make_fact, write_drop


@pytest.fixture
def database(spark, request):
    spark.sql(f"CREATE DATABASE {request.node.name}")
    return Database(spark, request.node.name)


def test_run_interrupted_before_commit_resumes_without_duplicates(
    spark, database, tmp_path, monkeypatch
):
    landing = Landing(spark, str(tmp_path))
    original_overwrite = Database.overwrite

    def truncate_watermarks_and_fail(self, table, df):
        original_overwrite(
            self, table, df.filter("false") if table is LOAD_WATERMARKS else df
        )
        if table is LOAD_WATERMARKS:
            raise OSError("stopped for the test")

    def fail_on_calendar_write(self, table, df):
        if table is CALENDAR:
            raise OSError("stopped for the test")
        original_overwrite(self, table, df)

    for drop_date, failing_overwrite in [
        (JAN, truncate_watermarks_and_fail),
        (FEB, fail_on_calendar_write),
    ]:
        write_drop(tmp_path, drop_date, **SHOP_DROPS[drop_date])
        monkeypatch.setattr(Database, "overwrite", failing_overwrite)
        with pytest.raises(OSError, match="stopped for the test"):
            catch_up_in_catalog(database, landing)
    monkeypatch.undo()
    assert read_watermark(database) == JAN
    assert (
        catch_up_in_catalog(database, landing) == [FEB]
        and catch_up_in_catalog(database, landing) == []
    )
    assert collect_sorted_column(
        spark.table(f"{database.name}.fact_orders"), "order_id"
    ) == [101, 102, 104, 105]
    assert collect_sorted_column(database.read(REJECTED_ORDERS), "id") == [
        None,
        103,
        106,
    ]
    assert collect_sorted_column(database.read(DIM_USERS), "name") == [
        "Ansa Quell",
        "Bo",
        "Orrin",
    ]
    assert (
        database.read(QUARANTINED_USERS).count() == 1
        and database.read(CALENDAR).count() == 29
    )


def test_partial_append_is_completed_or_rejected_without_duplicates(
    database, rows_of, monkeypatch
):
    def create_facts_df(*ids):
        return rows_of(
            FACT_ORDERS, *(make_fact(order_id, 20240101) for order_id in ids)
        )

    def append_only_even_ids(self, table, df):
        original_append(
            self, table, df.filter("order_id % 2 = 0") if table is FACT_ORDERS else df
        )

    def simulate_partial_append(load_id, *ids):
        with monkeypatch.context() as patch:
            patch.setattr(Database, "append", append_only_even_ids)
            database.append_once(FACT_ORDERS, create_facts_df(*ids), load_id)

    create_facts_df(2, 9).write.saveAsTable(f"{database.name}.fact_orders")
    original_append = Database.append
    existing_files = set(database.read(FACT_ORDERS).inputFiles())
    simulate_partial_append("first", 1, 1, 2)
    for _ in range(2):
        database.append_once(FACT_ORDERS, create_facts_df(1, 1, 2), "first")
    assert collect_sorted_column(database.read(FACT_ORDERS), "order_id") == [
        1,
        1,
        2,
        2,
        9,
    ]
    assert existing_files < set(database.read(FACT_ORDERS).inputFiles())
    simulate_partial_append("second", 4, 9)
    with pytest.raises(WarehouseError, match="which 1 rows"):
        database.append_once(FACT_ORDERS, create_facts_df(4, 9), "second")
