"""Publishing tables: storage layout, atomic commits, write conflicts, versioning and SQL access."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from martwright.history.changelog import get_changelog
from martwright.plans.loads import load_calendar
from martwright.repairs.compaction import compact_unpartitioned
from martwright.repairs.retention import find_unreferenced_folders
from martwright.schema import CALENDAR, DIM_USERS, FACT_ORDERS, LOAD_WATERMARKS
from martwright.session import run_concurrently
from martwright.sinks import catalog
from martwright.sinks.changes import append, replace, replace_partitions
from martwright.sinks.warehouse import PublishConflict, WarehouseError
from tests.archives import create_arrow_table, md5
from tests.comparing import collect_multiset, collect_sorted_column, get_query_plan
from tests.shop import make_fact


@pytest.fixture
def facts(rows_of):
    """Return a factory that builds a fact DataFrame from ``(order_id, date_sk)`` pairs."""
    return lambda *pairs: rows_of(FACT_ORDERS, *(make_fact(*pair) for pair in pairs))


@pytest.fixture
def users(rows_of):
    return rows_of(
        DIM_USERS,
        *({"user_id": user_id, "user_sk": md5(user_id)} for user_id in range(200)),
    )


@pytest.fixture
def old_files(tmp_path):
    """Return the path of an unpartitioned Parquet file of facts, simulating output from another loader."""
    path = tmp_path / "old.parquet"
    pq.write_table(
        create_arrow_table(
            FACT_ORDERS.columns,
            [make_fact(1, 20240101), make_fact(2, 20240102), make_fact(3, None)],
        ),
        path,
    )
    return path


def read_order_ids(warehouse):
    return collect_sorted_column(warehouse.read(FACT_ORDERS), "order_id")


def test_missing_table_reads_as_empty(warehouse):
    assert not warehouse.exists(FACT_ORDERS)
    assert warehouse.read(FACT_ORDERS).dtypes == list(FACT_ORDERS.columns.items())
    assert read_order_ids(warehouse) == []


def test_dimension_is_stored_in_twenty_sorted_hash_buckets(warehouse, users, tmp_path):
    warehouse.publish(replace(DIM_USERS, users))
    assert collect_multiset(warehouse.read(DIM_USERS)) == collect_multiset(users)
    file_bucket_expr = r"int(regexp_extract(file_path, r'_(\d{5})\.c000', 1))"
    buckets_df = warehouse.read_with_files(DIM_USERS).selectExpr(
        file_bucket_expr, "pmod(hash(user_sk), 20)"
    )
    assert set(collect_multiset(buckets_df)) == {
        (bucket_id, bucket_id) for bucket_id in range(20)
    }
    for path in tmp_path.rglob("*.parquet"):
        keys = pq.ParquetFile(path).read()["user_sk"].to_pylist()
        assert keys == sorted(keys)


def test_facts_are_partitioned_by_day_and_calendar_by_year(warehouse, facts, tmp_path):
    warehouse.publish(
        append(FACT_ORDERS, facts((1, 20231231), (2, 20240101), (3, None)))
    )
    load_calendar(warehouse)
    day_partitions = {
        "date_sk=20231231",
        "date_sk=20240101",
        "date_sk=__HIVE_DEFAULT_PARTITION__",
    }
    assert {
        path.parent.name for path in tmp_path.rglob("*.parquet")
    } == day_partitions | {"year=2023", "year=2024"}
    assert collect_sorted_column(warehouse.read(CALENDAR), "date_") == [
        date(2023, 12, 31),
        date(2024, 1, 1),
    ]
    filtered_df = warehouse.read(FACT_ORDERS, [20240101, None])
    assert (
        collect_sorted_column(filtered_df, "order_id") == [2, 3]
        and len(filtered_df.inputFiles()) == 2
    )


def test_table_can_be_replaced_from_itself_and_restored(warehouse, facts):
    warehouse.publish(append(FACT_ORDERS, facts((1, 20240101))))
    warehouse.publish(append(FACT_ORDERS, facts((2, 20240101))))
    assert collect_sorted_column(warehouse.read_since(FACT_ORDERS, 1), "order_id") == [
        2
    ]
    warehouse.publish(
        replace(FACT_ORDERS, warehouse.read(FACT_ORDERS).filter("order_id = 2"))
    )
    warehouse.restore(FACT_ORDERS, 1)
    assert [read_order_ids(warehouse.at(version)) for version in range(5)] == [
        [],
        [1],
        [1, 2],
        [2],
        [1],
    ]
    assert warehouse.reopen().version == 4
    with pytest.raises(WarehouseError, match="no version 5"):
        warehouse.at(5)


def test_adopted_files_are_never_modified(warehouse, facts, old_files):
    original_bytes = old_files.read_bytes()
    warehouse.adopt({FACT_ORDERS: str(old_files)})
    warehouse.publish(
        replace_partitions(FACT_ORDERS, facts((4, 20240102)), [20240102, None])
    )
    assert read_order_ids(warehouse.reopen()) == [1, 4]
    assert old_files.read_bytes() == original_bytes
    assert warehouse.changed_partitions(FACT_ORDERS, 1) == {20240102, None}
    assert warehouse.changed_partitions(FACT_ORDERS, 0) is None
    with pytest.raises(WarehouseError, match="existing tables"):
        warehouse.adopt({FACT_ORDERS: str(old_files)})


def test_date_filter_is_pushed_down_to_adopted_files(warehouse, facts, old_files):
    warehouse.adopt({FACT_ORDERS: str(old_files)})
    filtered_df = warehouse.read(FACT_ORDERS, [20240101, 20240103, None])
    assert (
        "PushedFilters: [Or(In(date_sk, [20240101,20240103]),IsNull(date_sk))]"
        in get_query_plan(filtered_df)
    )
    warehouse.publish(replace_partitions(FACT_ORDERS, facts(), [20240101]))
    assert collect_sorted_column(filtered_df, "order_id") == [1, 3] and read_order_ids(
        warehouse
    ) == [2, 3]


def test_empty_append_adds_no_folder_and_appends_can_be_compacted(
    warehouse, rows_of, tmp_path
):
    for names in ("a", "", "bc"):
        warehouse.publish(
            append(
                LOAD_WATERMARKS,
                rows_of(LOAD_WATERMARKS, *({"etl_name": name} for name in names)),
            )
        )
    assert (
        len(warehouse.writes(LOAD_WATERMARKS))
        == len(list(tmp_path.rglob("write=*")))
        == 2
    )
    compact_unpartitioned(warehouse, LOAD_WATERMARKS)
    assert len(warehouse.read(LOAD_WATERMARKS).inputFiles()) == 1
    assert collect_sorted_column(warehouse.read(LOAD_WATERMARKS), "etl_name") == [
        "a",
        "b",
        "c",
    ]


def test_failed_write_aborts_multi_table_publish(warehouse, facts, users):
    failing_df = facts((1, 20240101)).selectExpr(
        "* EXCEPT (quantity)", "int(raise_error('disk full')) AS quantity"
    )
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.publish(replace(DIM_USERS, users), append(FACT_ORDERS, failing_df))
    assert not warehouse.exists(DIM_USERS) and warehouse.reopen().version == 0


def test_transaction_is_isolated_until_commit(warehouse, facts):
    with pytest.raises(KeyboardInterrupt), warehouse.transaction({"step": 1}):
        warehouse.publish(append(FACT_ORDERS, facts((1, 20240101))))
        assert (
            read_order_ids(warehouse) == [1]
            and read_order_ids(warehouse.reopen()) == []
        )
        raise KeyboardInterrupt
    assert read_order_ids(warehouse) == [] and warehouse.note("step") is None
    with warehouse.transaction({"step": 2}):
        warehouse.publish(append(FACT_ORDERS, facts((2, 20240101))))
        warehouse.publish(append(FACT_ORDERS, facts((3, 20240101))))
    snapshot = warehouse.reopen()
    assert (snapshot.version, snapshot.note("step"), read_order_ids(snapshot)) == (
        1,
        2,
        [2, 3],
    )


def test_exactly_one_concurrent_writer_commits(spark, warehouse, rows_of):
    writers = {f"writer {i}": warehouse.reopen() for i in range(6)}

    def try_publish(name):
        try:
            writers[name].publish(
                append(LOAD_WATERMARKS, rows_of(LOAD_WATERMARKS, {"etl_name": name}))
            )
        except PublishConflict:
            return False
        return True

    successful_writers = [
        name
        for name, succeeded in zip(
            writers, run_concurrently(spark, try_publish, writers)
        )
        if succeeded
    ]
    assert len(successful_writers) == 1
    assert (
        collect_sorted_column(warehouse.reopen().read(LOAD_WATERMARKS), "etl_name")
        == successful_writers
    )


def test_changelog_reads_only_changed_partitions(warehouse, facts):
    warehouse.publish(
        append(FACT_ORDERS, facts((1, 20240101), *[(2, 20240102)] * 3, (3, 20240102)))
    )
    warehouse.publish(
        replace_partitions(
            FACT_ORDERS, facts((2, 20240102), (3, 20240102), (4, None)), [20240102]
        )
    )
    changelog_df = get_changelog(warehouse, FACT_ORDERS, 1)
    assert collect_multiset(
        changelog_df.select("change", "copies", "order_id")
    ) == Counter([("removed", 2, 2), ("added", 1, 4)])
    assert not any(
        "20240101" in Path(path).parent.name for path in changelog_df.inputFiles()
    )


def test_unreferenced_folders_exclude_those_used_by_retained_versions(warehouse, facts):
    warehouse.publish(append(FACT_ORDERS, facts((1, 20240101), (2, 20240102))))
    stale_writer = warehouse.reopen()
    warehouse.publish(replace_partitions(FACT_ORDERS, facts((3, 20240102)), [20240102]))
    with pytest.raises(PublishConflict):
        stale_writer.publish(append(FACT_ORDERS, facts((4, 20240103))))
    (orphaned_folder,) = find_unreferenced_folders(
        warehouse, FACT_ORDERS, kept_versions=2
    )
    (expired_folder,) = set(find_unreferenced_folders(warehouse, FACT_ORDERS)) - {
        orphaned_folder
    }
    assert expired_folder.endswith("date_sk=20240102")
    active_files = collect_sorted_column(
        warehouse.read_with_files(FACT_ORDERS), "file_path"
    )
    assert len(active_files) == 2 and not any(
        path.startswith((orphaned_folder, expired_folder)) for path in active_files
    )


def test_view_shows_snapshot_as_of_registration(spark, warehouse, facts, old_files):
    warehouse.adopt({FACT_ORDERS: str(old_files)})
    warehouse.publish(append(FACT_ORDERS, facts((4, 20240102), (5, None))))
    warehouse.publish(replace_partitions(FACT_ORDERS, facts((6, 20240102)), [20240102]))
    assert collect_sorted_column(
        spark.table(catalog.register_view(warehouse, FACT_ORDERS, "live")), "order_id"
    ) == [1, 3, 5, 6]
    warehouse.publish(replace(FACT_ORDERS, facts((7, 20240103))))
    assert collect_sorted_column(spark.table("live.fact_orders"), "order_id") == [
        1,
        3,
        5,
        6,
    ]
    assert collect_sorted_column(
        spark.table(catalog.register_view(warehouse, FACT_ORDERS, "live")), "order_id"
    ) == [7]


def test_registered_dimension_groups_by_bucket_key_without_shuffle(
    spark, warehouse, users
):
    warehouse.publish(replace(DIM_USERS, users))
    key_counts_df = (
        spark.table(catalog.register_view(warehouse, DIM_USERS, "bucketed"))
        .groupBy("user_sk")
        .count()
    )
    assert "Exchange" not in get_query_plan(key_counts_df)
    assert collect_sorted_column(key_counts_df, "count") == [1] * 200


def test_exported_table_preserves_rows_and_bucketing(spark, warehouse, users):
    warehouse.publish(replace(DIM_USERS, users))
    spark.sql("CREATE DATABASE exported")
    table_name = catalog.export_table(warehouse, DIM_USERS, "exported", "parquet")
    assert collect_multiset(spark.table(table_name)) == collect_multiset(users)
    assert [
        column.name
        for column in spark.catalog.listColumns(table_name)
        if column.isBucket
    ] == ["user_sk"]
    warehouse.publish(replace(DIM_USERS, users.filter("user_id = 7")))
    assert collect_sorted_column(
        spark.table(catalog.export_table(warehouse, DIM_USERS, "exported", "parquet")),
        "user_id",
    ) == [7]
