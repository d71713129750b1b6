"""File-based tests of scheduled runs, catch-ups, multi-shop loads and totals: reruns, failures and incomplete drops."""

import shutil
from collections import Counter
from pathlib import Path

import pytest

from martwright.operators.star import Star
from martwright.plans import loads, queries
from martwright.plans.catch_up import PARKED_ORDERS, RELEASED_ORDERS, catch_up
from martwright.plans.control import commit_watermark, read_watermark
from martwright.plans.receipts import ChangedDelivery
from martwright.plans.runs import plan_run, run_next
from martwright.plans.shops import (
    REJECTED_SHOP_ORDERS,
    SHOP_FACTS,
    SHOP_WATERMARKS,
    consolidate_shops,
    load_shops,
)
from martwright.plans.totals import (
    CATEGORY_TOTALS,
    compute_category_totals,
    refresh_totals,
)
from martwright.repairs.reloads import reload_changed_drops
from martwright.schema import (
    CALENDAR,
    DIM_USERS,
    FACT_ORDERS,
    LOAD_WATERMARKS,
    ORDERS,
    PRODUCTS,
    QUARANTINED_PRODUCTS,
    QUARANTINED_USERS,
    REJECTED_ORDERS,
    USERS,
)
from martwright.sinks.changes import append, replace_partitions
from martwright.sinks.warehouse import PublishConflict, Warehouse
from martwright.sources.landing import Delivery, Landing, UnusableDelivery
from martwright.sources.lines import QUARANTINED_LINES, read_lines
from martwright.sources.replay import FeedReplay
from tests.archives import md5
from tests.comparing import collect_multiset, collect_sorted_column
from tests.shop import (
    APR,
    FEB,
    JAN,
    MAR,
    SHOP_DROPS,
    snapshot_warehouse,
    make_fact,
    make_order,
    write_drop,
)

LAMP_AT_10 = md5("1:10.0:Lamp::")
LAMP_AT_12 = md5("1:12.0:Lamp::")


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Return the baseline warehouse state after each successful scheduled run, keyed by drop date."""
    base_dir = tmp_path_factory.mktemp("undisturbed")
    states = {}
    for drop_date, feeds in SHOP_DROPS.items():
        write_drop(base_dir / "landing", drop_date, **feeds)
        states[drop_date] = Warehouse(spark, str(base_dir / "warehouse"))
        assert (
            run_next(states[drop_date], Landing(spark, str(base_dir / "landing")))
            == drop_date
        )
    return states


def test_facts_reference_product_version_as_of_drop_date(after):
    product_sk_by_order = dict(
        after[MAR].read(FACT_ORDERS).select("order_id", "product_sk").collect()
    )
    assert product_sk_by_order == {
        101: LAMP_AT_10,
        102: md5("2:20.5:::"),
        104: LAMP_AT_12,
        105: LAMP_AT_12,
        107: LAMP_AT_10,
    }


def test_runs_load_all_users_extend_calendar_and_advance_watermark(after):
    assert collect_sorted_column(after[MAR].read(DIM_USERS), "name") == [
        "Ansa Quell",
        "Bo",
        "Orrin",
    ]
    assert [after[drop_date].read(CALENDAR).count() for drop_date in after] == [
        3,
        29,
        57,
    ]
    assert [read_watermark(after[drop_date]) for drop_date in after] == [JAN, FEB, MAR]


def test_invalid_rows_are_rejected_or_quarantined(after):
    rejected_df = after[MAR].read(REJECTED_ORDERS).select("id", "drop_date", "reason")
    assert collect_multiset(rejected_df) == Counter(
        [
            (None, JAN, "null_id"),
            (103, JAN, "unknown_user"),
            (106, FEB, "unknown_product"),
        ]
    )
    assert collect_sorted_column(after[MAR].read(QUARANTINED_USERS), "name") == [
        "No Id"
    ]
    assert collect_sorted_column(after[MAR].read(QUARANTINED_PRODUCTS), "price") == [
        1.0
    ]


@pytest.mark.parametrize("drops_per_pass", [2, 12])
def test_catch_up_matches_one_run_per_drop(after, warehouse, landing, drops_per_pass):
    assert catch_up(warehouse, landing, drops_per_pass=drops_per_pass) == [
        JAN,
        FEB,
        MAR,
    ]
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(after[MAR])


def test_load_recovers_from_lost_cache_blocks_and_shuffle_output(
    after, spark, warehouse, landing, monkeypatch
):
    original_publish = Warehouse.publish
    spark_env = spark.sparkContext._jsc.sc().env()
    evicted_rdd_ids = []

    def publish_after_executor_loss(*args):
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        original_publish(*args)

    monkeypatch.setattr(Warehouse, "publish", publish_after_executor_loss)
    catch_up(warehouse, landing)
    assert evicted_rdd_ids and snapshot_warehouse(warehouse) == snapshot_warehouse(
        after[MAR]
    )


def test_writes_nothing_without_new_drop(warehouse, landing, tmp_path):
    commit_watermark(warehouse, MAR)
    files_before = set(tmp_path.rglob("*"))
    assert run_next(warehouse, landing) is None and catch_up(warehouse, landing) == []
    assert set(tmp_path.rglob("*")) == files_before


def test_reloading_drop_is_idempotent(after, warehouse, landing):
    run_next(warehouse, landing)
    commit_watermark(warehouse, JAN.replace(year=2020))
    assert run_next(warehouse, landing) == JAN
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(after[JAN])


def test_duplicate_drop_is_skipped_and_changed_drop_raises(
    spark, warehouse, landing, tmp_path
):
    run_next(warehouse, landing)
    landing_copy = Landing(spark, shutil.copytree(landing.base, f"{tmp_path}/copy"))
    write_drop(landing_copy.base, JAN, orders=SHOP_DROPS[JAN]["orders"][::-1])
    undated_path = shutil.copy(landing_copy.path(ORDERS, JAN), f"{tmp_path}/orders.csv")
    assert (
        len(
            loads.load_orders(
                warehouse,
                Delivery.of(
                    spark, ORDERS, [landing_copy.path(ORDERS, JAN), undated_path]
                ),
            )
        )
        == 2
    )
    write_drop(
        landing.base, JAN, orders=[*SHOP_DROPS[JAN]["orders"], make_order(108, 1, 1)]
    )
    with pytest.raises(ChangedDelivery):
        loads.load_orders(warehouse, landing.delivery(ORDERS, [JAN, FEB]))
    assert collect_sorted_column(warehouse.reopen().read(FACT_ORDERS), "order_id") == [
        101,
        102,
    ]


def test_undated_files_are_deduplicated_by_content_and_merged_in_input_order(
    spark, warehouse, landing, tmp_path
):
    loads.load_products(warehouse, landing.delivery(PRODUCTS, [JAN]))
    for file_stem, name in [("old", "Zora"), ("new", "Ansa")]:
        (tmp_path / f"{file_stem}.csv").write_text(f"id,name\n1,{name}\n")
    loads.load_users(
        warehouse,
        Delivery.of(spark, USERS, [f"{tmp_path}/old.csv", f"{tmp_path}/new.csv"]),
    )
    for order_id in (1, 2, 1):
        (tmp_path / "orders.csv").write_text(f"id,user_id,product_id\n{order_id},1,1\n")
        loads.load_orders(
            warehouse, Delivery.of(spark, ORDERS, [f"{tmp_path}/orders.csv"])
        )
    write_drop(landing.base, APR, orders=[{"id": 2, "user_id": 1, "product_id": 1}])
    assert loads.load_orders(warehouse, landing.delivery(ORDERS, [APR]))
    assert collect_sorted_column(warehouse.read(DIM_USERS), "name") == ["Ansa"]
    assert collect_sorted_column(warehouse.read(FACT_ORDERS), "order_id") == [1, 2]


@pytest.mark.parametrize("load", [run_next, catch_up])
def test_order_files_are_read_once_with_broadcast_joins_disabled(
    unfriendly_spark, landing, tmp_path, load
):
    """Pad the orders file with a wide extra column so that it dominates the total bytes read."""
    path = Path(landing.path(ORDERS, JAN))
    path.write_text(
        "id,user_id,product_id,extra\n"
        + "".join(f"{n},1,1,{'x' * 20_000}\n" for n in range(1000))
    )

    def get_bytes_read():
        fs_stats = (
            unfriendly_spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )
        return sum(stats.getBytesRead() for stats in fs_stats)

    bytes_before = get_bytes_read()
    load(
        Warehouse(unfriendly_spark, str(tmp_path / "warehouse")),
        Landing(unfriendly_spark, landing.base),
    )
    assert 1 <= (get_bytes_read() - bytes_before) / path.stat().st_size < 1.5


def test_replayed_run_exports_only_its_own_drop(spark, data_folder, monkeypatch):
    exported_dates = set()
    monkeypatch.setattr(
        FeedReplay,
        "deliver",
        lambda replay, feed, days: exported_dates.update(replay.days),
    )
    queries.run_next_drop(spark, str(data_folder / "sf0.001"))
    assert exported_dates == {JAN}


@pytest.mark.parametrize("in_one_pass", [False, True])
def test_changed_drop_is_reloaded_against_point_in_time_dimensions(
    warehouse, landing, in_one_pass
):
    while not in_one_pass and run_next(warehouse, landing):
        continue
    catch_up(warehouse, landing)
    version_before = warehouse.version
    write_drop(
        landing.base,
        FEB,
        orders=[
            make_order(105, 2, 1),
            make_order(108, 3, 1, "2023-12-31"),
            make_order(109, 9, 1),
        ],
    )
    assert reload_changed_drops(warehouse, landing) == {
        JAN: False,
        FEB: True,
        MAR: False,
    }
    product_versions = collect_multiset(
        warehouse.read(FACT_ORDERS)
        .filter("order_id != 102")
        .select("order_id", "product_sk")
    )
    assert product_versions == Counter(
        [(101, LAMP_AT_10), (105, LAMP_AT_12), (107, LAMP_AT_10), (108, LAMP_AT_12)]
    )
    assert collect_sorted_column(warehouse.read(REJECTED_ORDERS), "id") == [
        None,
        103,
        109,
    ]
    assert warehouse.changed_tables(version_before) == [
        CALENDAR.name,
        FACT_ORDERS.name,
        REJECTED_ORDERS.name,
    ]
    assert (
        not any(reload_changed_drops(warehouse, landing).values())
        and warehouse.version == version_before + 1
    )


def test_shop_consolidation_shares_dimensions_and_is_idempotent(
    after, spark, warehouse, tmp_path
):
    for drop_date, feeds in SHOP_DROPS.items():
        write_drop(
            tmp_path / "shops" / "north",
            drop_date,
            users=feeds["users"],
            orders=feeds["orders"][:1],
        )
        write_drop(
            tmp_path / "shops" / "south",
            drop_date,
            products=feeds["products"],
            orders=feeds["orders"][1:],
        )
    with open(tmp_path / "shops" / "south" / str(JAN) / "products.csv", "a") as file:
        file.write('1,,,99.0,Lamp,"cut off for the test\n')
    for _ in range(2):
        consolidate_shops(warehouse, read_lines(spark, str(tmp_path / "shops")))
    assert (
        snapshot_warehouse(warehouse) == snapshot_warehouse(after[MAR])
        and warehouse.version == 1
    )
    assert collect_sorted_column(warehouse.read(QUARANTINED_LINES), "reason") == [
        "bad_quoting"
    ]


def test_failed_run_resumes_after_corrupt_file_is_fixed(after, warehouse, landing):
    # The header is corrupted on purpose.
    Path(landing.path(ORDERS, JAN)).write_text("garbled\n")
    with pytest.raises(UnusableDelivery):
        run_next(warehouse, landing)
    reopened = warehouse.reopen()
    assert (
        read_watermark(reopened) is None
        and not reopened.exists(FACT_ORDERS)
        and not reopened.exists(CALENDAR)
    )
    write_drop(landing.base, JAN, **SHOP_DROPS[JAN])
    version_before = reopened.version
    run_next(reopened, landing)
    assert snapshot_warehouse(reopened) == snapshot_warehouse(after[JAN])
    assert DIM_USERS.name not in reopened.changed_tables(version_before)


def test_concurrent_run_causes_publish_conflict(after, warehouse, landing):
    with pytest.raises(PublishConflict):
        plan_run(warehouse, landing).execute(
            after_job=lambda job: run_next(warehouse.reopen(), landing)
        )
    assert snapshot_warehouse(warehouse.reopen()) == snapshot_warehouse(after[JAN])


def test_watermark_stops_before_incomplete_drop(warehouse, landing):
    write_drop(landing.base, JAN.replace(day=15), users=[], products=[])
    for load in (catch_up, run_next):
        with pytest.raises(UnusableDelivery, match="2024-01-15/orders.csv"):
            load(warehouse, landing)
        assert read_watermark(warehouse.reopen()) == JAN


def test_watermarks_are_keyed_by_exact_etl_name(warehouse):
    for drop_date, etl_name in [(JAN, "it's"), (FEB, "It's"), (MAR, "it's")]:
        commit_watermark(warehouse, drop_date, etl_name)
    assert collect_multiset(warehouse.reopen().read(LOAD_WATERMARKS)) == Counter(
        [("it's", MAR), ("It's", FEB)]
    )


@pytest.mark.parametrize("drops_per_pass", [1, 12])
def test_parked_orders_are_loaded_once_or_stay_parked(
    warehouse, landing, drops_per_pass
):
    catch_up(warehouse, landing, drops_per_pass=drops_per_pass, park_orders=True)
    released_df = warehouse.read(RELEASED_ORDERS).select(
        "order_id", "product_sk", "drop_date", "loaded_on"
    )
    assert collect_multiset(released_df) == {(103, LAMP_AT_12, JAN, FEB): 1}
    assert collect_sorted_column(warehouse.read(FACT_ORDERS), "order_id") == [
        101,
        102,
        103,
        104,
        105,
        107,
    ]
    assert collect_sorted_column(warehouse.read(PARKED_ORDERS), "id") == [106]
    assert collect_sorted_column(warehouse.read(REJECTED_ORDERS), "reason") == [
        "null_id"
    ]


def test_incomplete_drop_blocks_only_its_own_shop(spark, warehouse, landing, tmp_path):
    loads.load_users(warehouse, landing.delivery(USERS))
    loads.load_products(warehouse, landing.delivery(PRODUCTS))
    north_dir = tmp_path / "shops" / "north"
    south_dir = tmp_path / "shops" / "south"
    write_drop(
        north_dir,
        JAN,
        users=[],
        products=[],
        orders=[make_order(1, 1, 1), make_order(2, 99, 1)],
    )
    write_drop(south_dir, JAN, orders=[make_order(3, 1, 1)])
    write_drop(south_dir, APR, users=[], products=[], orders=[make_order(4, 1, 1)])
    with open(north_dir / str(JAN) / "orders.csv", "a") as file:
        file.write('5,"cut off for the test\n')

    def load_and_collect():
        load_shops(warehouse, read_lines(spark, str(tmp_path / "shops")))
        return collect_sorted_column(
            warehouse.read(SHOP_FACTS), "order_id"
        ), collect_sorted_column(warehouse.read(SHOP_WATERMARKS), "loaded_until")

    assert load_and_collect() == load_and_collect() == ([1], [JAN])
    write_drop(south_dir, JAN, users=[], products=[])
    assert load_and_collect() == ([1, 3, 4], [JAN, APR])
    assert collect_sorted_column(warehouse.read(REJECTED_SHOP_ORDERS), "reason") == [
        "unknown_user"
    ]
    assert collect_multiset(
        warehouse.read(QUARANTINED_LINES).select("line_no", "reason")
    ) == {(4, "bad_quoting"): 1}


def test_totals_refresh_reads_only_changed_partitions_after_append_repair_and_rollback(
    warehouse, rows_of, tmp_path
):
    def refresh_and_collect():
        refresh_totals(warehouse)
        return dict(
            warehouse.read(CATEGORY_TOTALS).select("date_sk", "order_count").collect()
        )

    warehouse.publish(
        append(
            FACT_ORDERS,
            rows_of(FACT_ORDERS, make_fact(1, 20240101), make_fact(2, 20240102)),
        )
    )
    assert refresh_and_collect() == {20240101: 1, 20240102: 1}
    (unchanged_partition_file,) = tmp_path.rglob("date_sk=20240101/*.parquet")
    original_bytes = unchanged_partition_file.read_bytes()
    unchanged_partition_file.write_bytes(b"made unreadable for the test")
    warehouse.publish(
        append(
            FACT_ORDERS,
            rows_of(FACT_ORDERS, make_fact(3, 20240102), make_fact(4, None)),
        )
    )
    assert (
        refresh_and_collect()
        == refresh_and_collect()
        == {20240101: 1, 20240102: 2, None: 1}
    )
    warehouse.publish(replace_partitions(FACT_ORDERS, rows_of(FACT_ORDERS), [20240102]))
    assert refresh_and_collect() == {20240101: 1, None: 1}
    warehouse.restore(FACT_ORDERS, 1)
    assert refresh_and_collect() == {20240101: 1, 20240102: 1}
    unchanged_partition_file.write_bytes(original_bytes)
    assert collect_multiset(warehouse.read(CATEGORY_TOTALS)) == collect_multiset(
        compute_category_totals(Star(warehouse.read))
    )
