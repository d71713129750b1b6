"""Repairs rewrite no more than they must, and can be run again. All names are made up for the tests."""

from collections import Counter

import pytest

from martwright.plans.loads import publish_orders, publish_products, publish_users
from martwright.repairs.compaction import compact_partitions, get_file_layout
from martwright.repairs.dimensions import (
    UNKEYED_PRODUCTS,
    add_placeholders,
    anonymize_departed,
    repair_flags,
    restore_versions,
    widen_prices,
)
from martwright.repairs.facts import (
    backfill,
    remove_duplicate_facts,
    upsert_corrections,
)
from martwright.repairs.queries import compact_fact_partitions
from martwright.repairs.sql import DAYS_AS_LOADED
from martwright.schema import (
    DIM_PRODUCTS,
    DIM_USERS,
    FACT_ORDERS,
    LOAD_WATERMARKS,
    ORDERS,
    PRODUCTS,
    REJECTED_ORDERS,
    USERS,
)
from martwright.sinks.changes import append
from tests.archives import md5
from tests.comparing import assert_matches_sql, collect_multiset, collect_sorted_column
from tests.shop import FEB, JAN, MAR, make_fact, make_order


@pytest.fixture
def stocked(warehouse, rows_of):
    """Seed the warehouse with one user, one product, a January watermark and two fact partitions with duplicates."""
    warehouse.publish(
        append(
            DIM_USERS,
            rows_of(
                DIM_USERS, {"user_id": 1, "user_sk": "u", "name": "Bo", "state": "QX"}
            ),
        ),
        append(
            DIM_PRODUCTS,
            rows_of(
                DIM_PRODUCTS, {"product_id": 1, "product_sk": "p", "is_current": 1}
            ),
        ),
        append(
            FACT_ORDERS,
            rows_of(
                FACT_ORDERS,
                make_fact(1, 20240101),
                *[make_fact(2, 20240102), make_fact(None, 20240101)] * 2
            ),
        ),
        append(
            LOAD_WATERMARKS,
            rows_of(LOAD_WATERMARKS, {"etl_name": "sales", "loaded_until": JAN}),
        ),
    )
    return warehouse


def count_files_per_day(warehouse):
    return dict(
        get_file_layout(warehouse, FACT_ORDERS).select("date_sk", "files").collect()
    )


def test_deduplication_rewrites_only_affected_partitions(stocked):
    assert remove_duplicate_facts(stocked) == [20240102]
    assert remove_duplicate_facts(stocked) == []
    assert stocked.changed_partitions(FACT_ORDERS, 1) == {20240102}
    assert collect_sorted_column(stocked.read(FACT_ORDERS), "order_id") == [
        None,
        None,
        1,
        2,
    ]


def test_upsert_moves_corrected_order_to_new_partition_and_is_idempotent(
    stocked, rows_of
):
    corrections_df = rows_of(
        ORDERS,
        make_order(2, 1, 1, "2024-01-09", drop_date=FEB),
        make_order(1, 99, 1, drop_date=FEB),
    )
    for _ in range(2):
        upsert_corrections(stocked, corrections_df)
        order_dates = collect_multiset(
            stocked.read(FACT_ORDERS).select("order_id", "date_sk")
        )
        assert order_dates == {(1, 20240101): 1, (2, 20240109): 1, (None, 20240101): 2}
        assert collect_sorted_column(stocked.read(REJECTED_ORDERS), "reason") == [
            "unknown_user"
        ]
    assert stocked.changed_partitions(FACT_ORDERS, 1) == {20240102, 20240109}
    assert stocked.changed_partitions(FACT_ORDERS, 2) == set()


def test_backfill_adds_only_missing_orders_and_preserves_watermark(stocked, rows_of):
    committed_orders = [
        make_order(order_id, 1, 1, drop_date=JAN) for order_id in (1, 3, 3)
    ]
    for _ in range(2):
        backfill(
            stocked,
            rows_of(ORDERS, *committed_orders, make_order(4, 1, 1, drop_date=FEB)),
        )
        assert collect_sorted_column(
            stocked.read_since(FACT_ORDERS, 1), "order_id"
        ) == [3]
    assert LOAD_WATERMARKS.name not in stocked.changed_tables(1)


def test_compaction_rewrites_only_fragmented_partitions(stocked, rows_of):
    for order_id in (5, 6):
        stocked.publish(
            append(
                FACT_ORDERS,
                rows_of(
                    FACT_ORDERS,
                    make_fact(order_id, 20240102),
                    make_fact(order_id, None),
                ),
            )
        )
    rows_before = collect_multiset(stocked.read(FACT_ORDERS))
    version_before = stocked.version
    with pytest.raises(KeyboardInterrupt), stocked.transaction():
        compact_partitions(stocked, FACT_ORDERS)
        raise KeyboardInterrupt
    assert count_files_per_day(stocked.reopen()) == {20240101: 1, 20240102: 3, None: 2}
    compact_partitions(stocked, FACT_ORDERS)
    assert count_files_per_day(stocked) == {20240101: 1, 20240102: 1, None: 1}
    assert stocked.changed_partitions(FACT_ORDERS, version_before) == {20240102, None}
    assert collect_multiset(stocked.read(FACT_ORDERS)) == rows_before


def test_partition_above_target_size_is_compacted_into_multiple_files(
    warehouse, rows_of
):
    for _ in range(6):
        warehouse.publish(
            append(FACT_ORDERS, rows_of(FACT_ORDERS, *[make_fact(1, 20240101)] * 50))
        )
    compact_partitions(
        warehouse,
        FACT_ORDERS,
        target_bytes=get_file_layout(warehouse, FACT_ORDERS).first().bytes // 3 + 1,
    )
    assert 1 < count_files_per_day(warehouse)[20240101] <= 3
    assert warehouse.read(FACT_ORDERS).count() == 300


@pytest.mark.parametrize("archive", ["awkward_archive", "empty_archive"])
def test_compaction_preserves_daily_totals(request, unfriendly_spark, archive):
    archive_dir = request.getfixturevalue(archive)
    partitions_df = compact_fact_partitions(unfriendly_spark, archive_dir)
    assert_matches_sql(
        partitions_df.drop("files_before", "files_after"), archive_dir, DAYS_AS_LOADED
    )
    assert partitions_df.filter("files_after != 1 OR files_before < loads").isEmpty()


def test_repair_flags_keeps_one_row_per_version(stocked, rows_of):
    versions = [
        (1, "a", 1),
        (1, "a", 0),
        (2, "c", 0),
        (2, "b", 0),
        (None, "x", 1),
        (3, None, 1),
    ]
    rows = (
        dict(zip(("product_id", "product_sk", "is_current"), version))
        for version in versions
    )
    stocked.publish(append(DIM_PRODUCTS, rows_of(DIM_PRODUCTS, *rows)))
    for _ in range(2):
        repair_flags(stocked)
        flags = collect_multiset(
            stocked.read(DIM_PRODUCTS).select("product_sk", "is_current")
        )
        assert flags == Counter([("p", 1), ("a", 0), ("b", 1), ("c", 0)])
        assert collect_sorted_column(stocked.read(UNKEYED_PRODUCTS), "product_id") == [
            None,
            3,
        ]


def test_placeholders_match_orders_and_are_superseded_by_late_arriving_members(
    stocked, rows_of
):
    orders_df = rows_of(ORDERS, make_order(7, 5, 6, drop_date=JAN))
    for expected_count in (2, 0):
        assert (
            add_placeholders(
                stocked, orders_df, rows_of(USERS), rows_of(PRODUCTS)
            ).count()
            == expected_count
        )
    publish_orders(stocked, orders_df)
    publish_users(stocked, rows_of(USERS, {"id": 5, "name": "Orrin", "drop_date": FEB}))
    publish_products(
        stocked, rows_of(PRODUCTS, {"id": 6, "price": 1.0, "drop_date": FEB})
    )
    assert collect_multiset(
        stocked.read_since(FACT_ORDERS, 1).select("user_sk", "product_sk")
    ) == {(md5(5), md5("6::::")): 1}
    assert collect_multiset(
        stocked.read(DIM_USERS).select("user_sk", "name")
    ) == Counter([("u", "Bo"), (md5(5), "Orrin")])
    versions_df = (
        stocked.read(DIM_PRODUCTS)
        .filter("product_id = 6")
        .select("product_sk", "is_current")
    )
    assert collect_multiset(versions_df) == Counter(
        [(md5("6::::"), 0), (md5("6:1.0:::"), 1)]
    )


@pytest.mark.parametrize(("last_export", "name"), [(JAN, None), (FEB, "Bo")])
def test_user_is_anonymized_when_absent_from_two_drops(
    stocked, rows_of, last_export, name
):
    other_user_rows = ({"id": 2, "drop_date": drop_date} for drop_date in (FEB, MAR))
    anonymize_departed(
        stocked, rows_of(USERS, {"id": 1, "drop_date": last_export}, *other_user_rows)
    )
    assert collect_multiset(
        stocked.read(DIM_USERS).select("user_sk", "name", "state")
    ) == {("u", name, "QX"): 1}


def test_widen_prices_recovers_decimals_and_later_loads_preserve_scale(
    warehouse, rows_of
):
    def read_prices():
        return sorted(
            map(
                str,
                collect_sorted_column(warehouse.reopen().read(DIM_PRODUCTS), "price"),
            )
        )

    exports_df = rows_of(PRODUCTS, {"id": 1, "price": 18.1255}, {"id": 2, "price": 7.5})
    publish_products(warehouse, exports_df)
    for _ in range(2):
        assert collect_sorted_column(
            widen_prices(warehouse, exports_df.filter("id = 1")), "recovered"
        ) == [False, True]
        assert read_prices() == ["18.126", "8.000"]
    publish_products(warehouse, rows_of(PRODUCTS, {"id": 3, "price": 0.25}))
    assert read_prices() == ["0.250", "18.126", "8.000"]
    warehouse.restore(DIM_PRODUCTS, 1)
    assert read_prices() == ["18", "8"]


def test_missing_versions_are_restored_once_from_earliest_export_or_as_placeholders(
    warehouse, rows_of
):
    product_keys = [md5("1:10.0:::"), md5("1:10.0:::"), "gone", None]
    warehouse.publish(
        append(
            FACT_ORDERS,
            rows_of(
                FACT_ORDERS,
                *(make_fact(1, 20240101, product_sk=key) for key in product_keys)
            ),
        )
    )
    versions = [(10.0, FEB), (10.0, JAN), (99.0, JAN)]
    exports_df = rows_of(
        PRODUCTS,
        *(
            {"id": 1, "price": price, "drop_date": drop_date}
            for price, drop_date in versions
        )
    )
    restored_df = restore_versions(warehouse, exports_df).select(
        "product_id", "is_current", "found_in", "orphan_facts"
    )
    assert collect_multiset(restored_df) == {(1, 0, JAN, 2): 1, (None, 0, None, 1): 1}
    assert (
        restore_versions(warehouse, exports_df).isEmpty()
        and warehouse.read(DIM_PRODUCTS).count() == 2
    )
