"""Streaming jobs on real files: restarts, replayed batches and late rows. All names are made up for the tests."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from martwright.plans.control import commit_watermark
from martwright.plans.loads import publish_users
from martwright.repairs.dimensions import anonymize_departed
from martwright.schema import DIM_USERS, ORDERS, PRODUCTS, QUARANTINED_USERS, USERS
from martwright.sinks.warehouse import Warehouse
from martwright.sources.landing import Landing
from martwright.streaming.alerts import PRICE_ALERTS, price_alerts
from martwright.streaming.daily import (
    DAILY_SUMMARY,
    LATE_ORDERS,
    ORDER_VERSIONS,
    get_day_totals,
    daily_close,
    daily_summary,
)
from martwright.streaming.dedup import DISTINCT_ORDERS, distinct_orders
from martwright.streaming.runner import run_available_now, start
from martwright.streaming.sessions import SESSIONS, order_sessions
from martwright.streaming.signups import SIGNUP_ORDERS, signup_orders
from martwright.streaming.star import user_dimension
from tests.comparing import collect_multiset, collect_sorted_column
from tests.shop import FEB, JAN, MAR, make_order, write_drop


@pytest.fixture
def arrive(spark, warehouse, tmp_path):
    """Return a helper that writes an optional drop, runs a job from its checkpoint and reopens the warehouse."""
    landing = Landing(spark, str(tmp_path / "arrivals"))

    def deliver_and_run(job, feeds, day=None, **rows):
        if day:
            write_drop(landing.base, day, **rows)
        run_available_now(spark, job(warehouse, *map(landing.stream, feeds)))
        return warehouse.reopen()

    return deliver_and_run


def intercept_next_publish(monkeypatch, handler):
    """Intercept the next commit only, calling ``handler`` with the warehouse and the original commit method."""
    original_commit = Warehouse._claim_next_version

    def patched_commit(warehouse):
        monkeypatch.undo()
        handler(warehouse, original_commit)

    monkeypatch.setattr(Warehouse, "_claim_next_version", patched_commit)


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_is_written_exactly_once_after_crash(arrive, monkeypatch, published):
    def crash(warehouse, commit):
        if published:
            commit(warehouse)
        raise OSError("lost for the test")

    intercept_next_publish(monkeypatch, crash)
    with pytest.raises(StreamingQueryException, match="lost for the test"):
        arrive(
            distinct_orders,
            [ORDERS],
            JAN,
            orders=[make_order(1, 1, 1), make_order(1, 1, 1), make_order(2, 1, 1)],
        )
    arrive(distinct_orders, [ORDERS])
    resent_orders = [
        make_order(1, 1, 1, "2024-01-05T01:00:00+01:00"),
        make_order(2, 1, 1, quantity=5),
    ]
    deduped_df = arrive(distinct_orders, [ORDERS], FEB, orders=resent_orders).read(
        DISTINCT_ORDERS
    )
    assert collect_multiset(
        deduped_df.select("order_id", "quantity", "first_drop")
    ) == Counter([(1, 1, JAN), (2, 1, JAN), (2, 5, FEB)])


def test_batch_is_retried_after_publish_conflict(arrive, monkeypatch):
    def commit_with_conflict(warehouse, commit):
        commit_watermark(warehouse.reopen(), JAN)
        commit(warehouse)

    intercept_next_publish(monkeypatch, commit_with_conflict)
    snapshot = arrive(distinct_orders, [ORDERS], JAN, orders=[make_order(1, 1, 1)])
    assert snapshot.version == 2 and collect_sorted_column(
        snapshot.read(DISTINCT_ORDERS), "order_id"
    ) == [1]


def test_header_mismatch_fails_stream_only_for_large_files(
    spark, arrive, warehouse, tmp_path
):
    landing = Landing(spark, str(tmp_path / "arrivals"))

    def write_drop_with_swapped_header(day):
        write_drop(landing.base, day, orders=[make_order(1, 2, 3)])
        path = Path(landing.path(ORDERS, day))
        path.write_text(
            path.read_text().replace("user_id,product_id", "product_id,user_id")
        )

    def run_in_large_file_mode():
        run_available_now(
            spark,
            distinct_orders(warehouse, landing.stream(ORDERS, whole_file_bytes=0)),
        )

    write_drop_with_swapped_header(JAN)
    arrive(distinct_orders, [ORDERS])
    write_drop(landing.base, FEB, orders=[make_order(2, 2, 3)])
    run_in_large_file_mode()
    assert collect_multiset(
        warehouse.reopen().read(DISTINCT_ORDERS).select("order_id", "user_id")
    ) == Counter([(1, 3), (2, 2)])
    write_drop_with_swapped_header(MAR)
    with pytest.raises(StreamingQueryException, match="orders.csv"):
        run_in_large_file_mode()


def test_batch_jobs_preserve_drop_dates_and_users_stay_anonymized(
    arrive, warehouse, rows_of
):
    arrive(user_dimension, [USERS], JAN, users=[{"id": 2, "name": "Departed"}])
    current = arrive(user_dimension, [USERS], MAR, users=[{"id": 1, "name": "March"}])
    anonymize_departed(
        current, rows_of(USERS, {"id": 1, "drop_date": MAR}), recent_drops=1
    )
    publish_users(current, rows_of(USERS, {"id": 3, "name": "Batch", "drop_date": MAR}))
    snapshot = arrive(
        user_dimension,
        [USERS],
        FEB,
        users=[{"id": user_id, "name": "February"} for user_id in (1, 2, 3)],
    )
    assert dict(snapshot.read(DIM_USERS).select("user_id", "name").collect()) == {
        1: "March",
        2: None,
        3: "Batch",
    }


def test_older_export_does_not_overwrite_newer_export(arrive, warehouse, rows_of):
    publish_users(
        warehouse,
        rows_of(USERS, *({"id": user_id, "name": "Batch"} for user_id in (1, 3))),
    )
    arrive(user_dimension, [USERS], FEB, users=[{"id": 1, "name": "Newer"}])
    snapshot = arrive(
        user_dimension,
        [USERS],
        JAN,
        users=[{"id": 1, "name": "Older"}, {"id": 2}, {"name": "No Id"}],
    )
    assert collect_multiset(
        snapshot.read(DIM_USERS).select("user_id", "name")
    ) == Counter([(1, "Newer"), (2, None), (3, "Batch")])
    assert collect_sorted_column(snapshot.read(QUARANTINED_USERS), "name") == ["No Id"]


def test_correction_removes_emptied_summary_group(arrive):
    arrive(
        daily_summary,
        [ORDERS],
        JAN,
        orders=[
            make_order(1, 1, 1, "2023-12-31"),
            make_order(2, 1, 2),
            make_order(3, 1, 3),
        ],
    )
    snapshot = arrive(
        daily_summary,
        [ORDERS],
        FEB,
        orders=[make_order(1, 1, 2, quantity=4), make_order(3, 1, None)],
    )
    assert collect_multiset(snapshot.read(DAILY_SUMMARY).drop("month")) == {
        (date(2024, 1, 5), 2, 2, 5): 1
    }


def test_only_corrected_orders_are_logged_and_second_correction_retracts_first(arrive):
    arrive(
        daily_summary,
        [ORDERS],
        JAN,
        orders=[make_order(order_id, 1, 1) for order_id in range(50)],
    )
    arrive(
        daily_summary,
        [ORDERS],
        FEB,
        orders=[make_order(7, 1, 2, quantity=4), make_order(50, 1, 1)],
    )
    snapshot = arrive(
        daily_summary, [ORDERS], MAR, orders=[make_order(7, 1, 3, quantity=9)]
    )
    assert collect_multiset(
        snapshot.read(DAILY_SUMMARY).select("product_id", "order_count", "units")
    ) == {(1, 50, 50): 1, (3, 1, 9): 1}
    assert collect_sorted_column(snapshot.read(ORDER_VERSIONS), "id") == [7, 7]


def test_closed_day_keeps_totals_and_records_late_orders(arrive):
    arrive(
        daily_close,
        [ORDERS],
        JAN,
        orders=[make_order(1, 1, 1, "2024-01-02"), make_order(2, 1, 1, "2024-01-10")],
    )
    snapshot = arrive(
        daily_close,
        [ORDERS],
        FEB,
        orders=[make_order(3, 1, 1, "2024-01-02"), make_order(4, 1, 1, "2024-01-03")],
    )
    totals_df = get_day_totals(snapshot).selectExpr(
        "day(order_day)", "order_count", "late_count"
    )
    assert collect_multiset(totals_df) == Counter([(2, 1, 1), (3, 1, 0), (10, 1, 0)])
    assert collect_sorted_column(snapshot.read(LATE_ORDERS), "id") == [3]


def test_late_order_merges_sessions_across_month_boundary(arrive):
    initial_orders = [
        make_order(1, 1, 1, "2024-01-31T23:40:00"),
        make_order(2, 1, 1, "2024-02-01T00:40:00"),
        make_order(3, 2, 1),
    ]
    assert (
        arrive(order_sessions, [ORDERS], JAN, orders=initial_orders)
        .read(SESSIONS)
        .count()
        == 3
    )
    snapshot = arrive(
        order_sessions,
        [ORDERS],
        FEB,
        orders=[make_order(4, 1, 1, "2024-02-01T00:10:00")],
    )
    assert collect_multiset(
        snapshot.read(SESSIONS).select("user_id", "order_count")
    ) == Counter([(1, 3), (2, 1)])


def test_very_late_order_rewrites_only_its_month_partition(arrive):
    monthly_orders = [
        make_order(month, 1, 1, f"2023-{month:02}-15") for month in range(1, 13)
    ]
    before = arrive(order_sessions, [ORDERS], JAN, orders=monthly_orders)
    after = arrive(
        order_sessions,
        [ORDERS],
        FEB,
        orders=[make_order(13, 1, 1, "2023-02-15T00:30:00")],
    )
    assert after.changed_partitions(SESSIONS, before.version) == {
        (2023 - 1970) * 12 + 1
    }
    assert collect_sorted_column(after.read(SESSIONS), "order_count") == [1] * 11 + [2]


def test_signup_join_uses_no_python_udfs(spark, warehouse, landing):
    job = signup_orders(warehouse, landing.stream(USERS), landing.stream(ORDERS))
    query = start(spark, job.trigger(availableNow=True))
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert (
        "StreamingSymmetricHashJoin" in plan
        and "Arrow" not in plan
        and "Python" not in plan
    )


def test_price_alerts_compare_against_last_valid_price(arrive):
    for day, price_1, price_2 in [
        (JAN, 10.0, 10.0),
        (FEB, -1.0, 11.999),
        (MAR, 8.0, 11.0),
    ]:
        snapshot = arrive(
            price_alerts,
            [PRODUCTS],
            day,
            products=[{"id": 1, "price": price_1}, {"id": 2, "price": price_2}],
        )
    alerts_df = snapshot.read(PRICE_ALERTS).select(
        "product_id", "drop_date", "previous_drop", "direction"
    )
    assert collect_multiset(alerts_df) == {(1, MAR, JAN, "down"): 1}


def test_order_matches_late_arriving_signup_exactly_once(arrive):
    signup = {"id": 1, "created_at": "2024-01-01"}
    orders = [
        make_order(1, 1, 1, "2024-01-07T23:59:59.9"),
        make_order(2, 1, 1, "2024-01-08"),
        make_order(3, 2, 1, "2030-01-01"),
    ]
    for day, users in [(JAN, []), (FEB, [signup]), (MAR, [signup])]:
        snapshot = arrive(
            signup_orders, [USERS, ORDERS], day, users=users, orders=orders * 2
        )
        matches = collect_multiset(
            snapshot.read(SIGNUP_ORDERS).select("order_id", "seconds_after")
        )
        assert matches == ({(1, 7 * 86400 - 1): 1} if users else {})
