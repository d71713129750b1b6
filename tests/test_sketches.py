"""Tests that sketch estimates match DuckDB's exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from martwright.schema import FACT_ORDERS, ORDERS
from martwright.sinks.changes import append
from martwright.sketches import queries, sql
from martwright.sketches.buyers import (
    BUYER_SKETCHES,
    update_buyer_sketches,
    estimate_trailing_buyers,
)
from martwright.sketches.membership import probe_bloom_filter
from tests.comparing import fetch_rows
from tests.shop import make_fact


@pytest.fixture(params=["large_archive", "awkward_archive", "empty_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def test_approx_buyer_counts_are_within_tolerance(spark, archive):
    approx_rows = sorted(queries.approx_buyer_counts(spark, archive).collect())
    exact_rows = sorted(fetch_rows(archive, sql.TRAILING_BUYERS))
    assert [row[0] for row in approx_rows] == [row[0] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        for estimate, count in zip(approx_row[1:], exact_row[1:]):
            assert abs(estimate - count) <= 0.05 * count


def test_approx_quantiles_are_observed_values_within_rank_error(spark, archive):
    revenues = {
        (category, month): values
        for category, month, values in fetch_rows(archive, sql.SORTED_REVENUES)
    }
    approx_rows = queries.approx_revenue_quantiles(spark, archive).collect()
    assert len(approx_rows) == len(revenues)
    for row in approx_rows:
        values = revenues[row.category, row.month_start]
        assert row.order_count == len(values) and row.p50 <= row.p90 <= row.p99
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert value in values
            assert bisect_left(values, value) <= (quantile + 0.005) * len(values) + 1
            assert bisect_right(values, value) >= (quantile - 0.005) * len(values) - 1


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, archive):
    hot_keys = {
        tuple(row[:3]): row for row in queries.approx_hot_keys(spark, archive).collect()
    }
    for *key, key_rows, total_rows in fetch_rows(archive, sql.ROWS_PER_KEY):
        if row := hot_keys.pop(tuple(key), None):
            assert row.total_rows == total_rows and key_rows >= 0.005 * total_rows
            assert abs(row.estimated_rows - key_rows) <= 0.005 * total_rows
        else:
            assert key_rows < 0.01 * total_rows
    assert not hot_keys


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, archive):
    approx_rows = sorted(queries.approx_loaded_screen(spark, archive).collect())
    exact_rows = sorted(fetch_rows(archive, sql.LOADED_IDS))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    assert all(
        row.maybe_loaded
        for row, (*_, is_loaded) in zip(approx_rows, exact_rows)
        if is_loaded
    )
    false_positive_flags = [
        row.maybe_loaded
        for row, (*_, is_loaded) in zip(approx_rows, exact_rows)
        if not is_loaded
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 10


def test_incremental_loads_update_daily_sketches(warehouse, rows_of):
    first_batch = [make_fact(1, 20240101, user_sk="a")]
    second_batch = [
        *first_batch,
        make_fact(2, 20240101, user_sk="b"),
        make_fact(3, 20240103, user_sk="c"),
    ]
    for facts in (first_batch, second_batch, first_batch):
        warehouse.publish(append(FACT_ORDERS, rows_of(FACT_ORDERS, *facts)))
        update_buyer_sketches(warehouse)
    daily_estimates = sorted(
        estimate_trailing_buyers(warehouse.read(BUYER_SKETCHES), spans=(1, 3)).collect()
    )
    assert [row[1:] for row in daily_estimates] == [(2, 2), (0, 2), (1, 3)]


def test_probe_raises_when_bloom_filter_is_missing(warehouse, rows_of):
    with pytest.raises(ValueError, match="not been summarized"):
        probe_bloom_filter(warehouse, rows_of(ORDERS))
