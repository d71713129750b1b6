"""The dimension merges, the key lookup and the calendar on a few rows. All names are made up for the tests."""

from collections import Counter
from datetime import date
from decimal import Decimal

from martwright.operators.calendar import build_calendar
from martwright.operators.dimensions import (
    get_latest_users,
    merge_products,
    merge_users,
    build_product_versions,
    cast_users,
)
from martwright.operators.facts import select_facts, resolve_orders
from martwright.schema import (
    DIM_PRODUCTS,
    DIM_USERS,
    FACT_ORDERS,
    ORDERS,
    PRODUCTS,
    USERS,
)
from martwright.scratch import materialize
from tests.archives import md5
from tests.comparing import collect_multiset, collect_sorted_column
from tests.shop import FEB, JAN, MAR, make_fact, make_order

CATALOGUE = [
    {"id": 1, "price": 10.0, "drop_date": JAN},
    {"id": 2, "price": 20.0, "drop_date": JAN},
    {"id": 3, "price": 30.0, "drop_date": JAN},
    {"id": 1, "price": 10.25, "drop_date": FEB},
    {"id": 2, "price": 20.0, "drop_date": FEB},
    {"id": 1, "price": 10.0, "drop_date": MAR},
]


def test_merge_users_upserts_without_deleting(rows_of):
    existing_df = rows_of(
        DIM_USERS,
        *[
            {"user_id": 1, "name": "Old", "zip": "02134"},
            {"user_id": 2, "name": "Bo"},
            {},
        ]
        * 2,
    )
    incoming_df = rows_of(
        USERS,
        {"id": 1, "name": "Zed", "created_at": "2020-01-01", "drop_date": FEB},
        {
            "id": 1,
            "name": "New",
            "zip": "",
            "created_at": "2021-01-01",
            "drop_date": FEB,
        },
        {"id": 1, "name": "Earlier", "created_at": "2022-01-01", "drop_date": JAN},
        {"name": "No Id", "drop_date": FEB},
    )
    merged_df = merge_users(
        existing_df, get_latest_users(cast_users(incoming_df))
    ).select("user_id", "name", "zip")
    assert collect_multiset(merged_df) == {
        (1, "New", None): 1,
        (2, "Bo", None): 2,
        (None, None, None): 2,
    }


def test_merge_products_keeps_history_and_marks_latest_version_current(rows_of):
    merged_df = merge_products(
        rows_of(DIM_PRODUCTS), build_product_versions(rows_of(PRODUCTS, *CATALOGUE))
    )
    expected = {
        "1:10.0:::": (10, 1),
        "1:10.25:::": (10, 0),
        "2:20.0:::": (20, 1),
        "3:30.0:::": (30, 1),
    }
    actual = collect_multiset(merged_df.select("product_sk", "price", "is_current"))
    assert actual == Counter(
        (md5(hash_input), *values) for hash_input, values in expected.items()
    )


def test_incremental_merge_is_idempotent_and_matches_single_batch(rows_of):
    incoming_df = rows_of(PRODUCTS, *CATALOGUE)
    dim_df = rows_of(
        DIM_PRODUCTS,
        {"product_id": 1, "is_current": 1},
        {"product_sk": "orphan", "is_current": 1},
    )
    expected = collect_multiset(
        merge_products(dim_df, build_product_versions(incoming_df))
    )
    for drop_date in (JAN, FEB, MAR, MAR):
        versions_df = build_product_versions(
            incoming_df.filter(f"drop_date = '{drop_date}'")
        )
        dim_df = materialize(merge_products(dim_df, versions_df), "products")
    assert collect_multiset(dim_df) == expected


def test_decimal_price_type_preserves_cents(rows_of):
    versions_df = build_product_versions(
        rows_of(PRODUCTS, {"id": 1, "price": 10.255, "drop_date": JAN}), "decimal(10,2)"
    )
    assert collect_sorted_column(versions_df, "price") == [Decimal("10.26")]


def test_each_order_yields_one_fact_or_one_rejection_reason(rows_of):
    users_df = rows_of(
        DIM_USERS,
        {"user_id": 1, "user_sk": "b"},
        {"user_id": 1, "user_sk": "a"},
        {"user_sk": "c"},
    )
    versions = [(1, "old", 0), (1, "x", 1), (1, "y", 1), (2, "gone", 0)]
    products_df = rows_of(
        DIM_PRODUCTS,
        *(
            dict(zip(("product_id", "product_sk", "is_current"), row))
            for row in versions
        ),
    )
    orders_df = rows_of(
        ORDERS,
        make_order(1, 1, 1, "2024-01-01T23:30:00-01:00", discount=100.0),
        *(
            make_order(*ids)
            for ids in [(None, 1, 1), (2, None, 1), (3, 9, 9), (4, 1, None), (5, 1, 2)]
        ),
    )
    resolved_df = resolve_orders(orders_df, users_df, products_df)
    assert collect_multiset(select_facts(resolved_df)) == {
        (md5(1), 20240102, "a", "x", 1, None, 1): 1
    }
    reasons = {
        1: None,
        None: "null_id",
        2: "null_user",
        3: "unknown_user",
        4: "null_product",
        5: "unknown_product",
    }
    assert dict(resolved_df.select("id", "reason").collect()) == reasons


def test_small_batch_resolves_surrogate_keys_from_large_dimensions(spark, rows_of):
    users_df = spark.range(2_000_000).selectExpr(
        "id AS user_id", "concat('u', id) AS user_sk"
    )
    products_df = spark.range(2_000_000).selectExpr(
        "id AS product_id", "concat('p', id) AS product_sk", "1 AS is_current"
    )
    resolved_df = resolve_orders(
        rows_of(
            ORDERS, make_order(1, 7, 9), make_order(1, 7, 9), make_order(2, -1, None)
        ),
        users_df,
        products_df,
    )
    assert collect_multiset(resolved_df.select("id", "user_sk", "product_sk")) == {
        (1, "u7", "p9"): 2,
        (2, None, None): 1,
    }


def test_calendar_has_no_gaps_and_ignores_invalid_date_keys(rows_of):
    facts_df = rows_of(
        FACT_ORDERS,
        *(
            make_fact(1, date_key)
            for date_key in (20240228, 20240303, 20240230, 99, None)
        ),
    )
    days = sorted(map(tuple, build_calendar(facts_df).collect()))
    assert [day[0] for day in days] == [
        20240228,
        20240229,
        20240301,
        20240302,
        20240303,
    ]
    assert days[-1] == (20240303, date(2024, 3, 3), 2024, 1, 3, "March", 7, "Sunday", 3)


def test_calendar_for_empty_facts_has_single_sentinel_date(rows_of):
    assert collect_sorted_column(build_calendar(rows_of(FACT_ORDERS)), "date_sk") == [
        99990101
    ]
