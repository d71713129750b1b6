"""Check the trickiest rule of each report, quality and history query against hand-computed rows on a small archive.

All names and malformed lines are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from martwright.history import queries as history
from martwright.quality import queries as quality
from martwright.reports import queries as reports
from martwright.schema import ORDERS, PRODUCTS, USERS
from tests.archives import md5, write_archive
from tests.shop import APR, FEB, JAN, MAR, make_order

STORED_USERS = [
    ("u1", 1, "QX", date(1992, 2, 29), datetime(2022, 1, 31, 23, tzinfo=UTC)),
    ("u2", 2, None, date(1900, 1, 1), datetime(2022, 1, 5, tzinfo=UTC)),
    *[("u3", 3, "QX", None, datetime(2022, 1, 20, tzinfo=UTC))] * 2,
]
STORED_PRODUCTS = [
    ("old lamp", 1, Decimal(10), "Lamps", "Vexo  Works", 0),
    ("lamp", 1, Decimal(12), "Lights", " vexo works", 1),
    ("bulb", 2, Decimal(5), "Lamps", None, 1),
    ("saw", 3, Decimal(1), "Tools", None, 1),
]
# Revenue per order is 20, 19, -10, 70 and 1; it is null for the last two.
STORED_ORDERS = [
    ("a", 1, 20220228, "u1", "old lamp", 2, None),
    ("b", 2, 20220301, "u1", "bulb", 4, Decimal(1)),
    ("c", 3, 20220307, "u2", "old lamp", -1, None),
    ("d", 4, 20230301, "u1", "lamp", 6, Decimal(2)),
    ("e", 5, 20221201, "u2", "bulb", 1, Decimal(4)),
    ("f", 6, 20230229, "nobody", "nothing", 1, None),
    ("g", 7, 20230301, "u2", "bulb", None, None),
]
USER_DROPS = [
    (JAN, 1, "Bo", None, "", None),
    (JAN, 4, "Ansa", None, None, "2001-02-29"),
    (JAN, 4, "ansa", None, None, "2001-02-29"),
    (JAN, None, "No Id", None, None, None),
    (FEB, 1, "Bo", "Quellby", None, None),
    (FEB, 5),
    (MAR, 1, "Bo", "Quellby", None, None),
    (MAR, 4, "ansa"),
    (MAR, 5),
]
PRODUCT_DROPS = [
    (JAN, 1, 10.0),
    (FEB, 1, 12.5),
    (MAR, 1, 10.0),
    (JAN, 2, 5.0),
    (MAR, 2, 5.0),
]
ORDER_DROPS = [
    make_order(11, 1, 1, "2024-01-04T18:00:00Z", quantity=2, drop_date=JAN),
    make_order(12, 1, 1, "2024-01-04T09:00:00Z", quantity=-1, drop_date=JAN),
    make_order(
        13, 5, 1, "2024-01-03T23:30:00Z", quantity=7, discount=99.999, drop_date=JAN
    ),
    make_order(
        14,
        1,
        1,
        "2024-02-01T00:30:00+01:00",
        quantity=-1,
        discount=2.125,
        drop_date=FEB,
    ),
    make_order(15, 5, 9, "2024-02-02", drop_date=FEB),
    make_order(16, 1, 1, "2024-02-28T12:00:00Z", quantity=3, drop_date=FEB),
    make_order(14, 1, 1, "2024-02-01T00:30:00+01:00", quantity=-2, drop_date=MAR),
    *(
        make_order(100 + n, 1, 3, None, quantity=units, drop_date=APR)
        for n, units in enumerate([1] * 18 + [4, 5])
    ),
]
FILES = {
    "a/2024-01-01/users.csv": ["ZIP,id,note", "02134, 7 ,x", '"1,2', "1,x,y"],
    "a/2024-01-01/orders.csv": [",".join(ORDERS.columns), "1,2024-01-01,2,3,1.005,two"],
    "a/2024-02-01/users.csv": [",".join(USERS.columns)],
    "a/2024-02-01/orders.csv": [",".join(ORDERS.columns)],
    "a/2024-02-01/products.csv": [
        ",".join(PRODUCTS.columns),
        '1,,,73,"a ""b""",',
        '1,,,73.00,"a ""b""",',
    ],
}

# Maps each query to (filter condition, selected columns, expected rows). "-" represents null.
EXAMPLES = {
    reports.publish_sales_mart: (
        "order_id IN (2, 6)",
        "order_id order_date day_of_week user_id category revenue",
        ["2 2022-03-01 2 1 Lamps 19.00", "6 - - - - -"],
    ),
    reports.revenue_calendar_rollup: (
        "quarter IS NULL",
        "level year order_count units discounts revenue",
        [
            "year 2022 4 6 5.00 30.00",
            "year 2023 2 6 2.00 70.00",
            "total - 6 12 7.00 100.00",
        ],
    ),
    reports.daily_sales_trend: (
        "string(date_) IN ('2022-03-06', '2022-03-07', '2023-01-01')",
        "*",
        [
            "2022-03-06 0 0.00 39.00 39.00",
            "2022-03-07 1 -10.00 9.00 29.00",
            "2023-01-01 0 0.00 0.00 0.00",
        ],
    ),
    reports.category_growth: (
        "category = 'Lamps'",
        "month_start revenue previous_month_revenue previous_year_revenue yearly_growth",
        [
            "2022-02-01 20.00 - - -",
            "2022-03-01 9.00 20.00 - -",
            "2022-12-01 1.00 - - -",
            "2023-03-01 0.00 - 9.00 -1.0",
        ],
    ),
    reports.top_products: (
        "year = 2022 AND quarter = 1",
        "place product_id revenue",
        ["1 2 19.00", "2 1 10.00"],
    ),
    reports.vendor_scorecard: (
        "true",
        "*",
        ["vexo works 3 1 1 2 80.00 0.8", "- 4 0 1 3 20.00 0.2"],
    ),
    reports.product_abc_classes: (
        "true",
        "*",
        ["1 1 80.00 80.00 A", "2 2 20.00 100.00 B"],
    ),
    reports.state_category_cube: (
        "level IN ('state', 'total')",
        "level state order_count buyers revenue",
        ["state QX 3 1 109.00", "state - 4 2 -9.00", "total - 7 3 100.00"],
    ),
    reports.weekday_sales_pivot: (
        "category = 'Lamps'",
        "monday tuesday wednesday thursday",
        [f"{1 / 53} {4 / 53} 0.0 {1 / 52}"],
    ),
    reports.restate_sales_current: (
        "true",
        "*",
        [
            "Lamps Lights 2 2 10.00 12.00",
            "Lamps Lamps 2 0 20.00 20.00",
            "Lights Lights 1 0 70.00 70.00",
        ],
    ),
    reports.idle_products: (
        "true",
        "product_id last_sold idle_days",
        ["2 2022-12-01 90", "3 - -"],
    ),
    reports.age_band_sales: (
        "year = 2022",
        "age_band order_count revenue",
        ["20 1 20.00", "30 1 19.00", "- 2 -9.00"],
    ),
    reports.signup_cohort_retention: (
        "cohort_size = 3",
        "months_since buyers",
        ["1 1", "2 2", "11 1", "14 2"],
    ),
    reports.customer_rfm_scores: (
        "true",
        "*",
        ["u1 0 3 109.00 1 1 3", "u2 0 3 -9.00 1 1 1"],
    ),
    reports.buyer_growth_accounting: (
        "year(month_start) = 2022 AND month(month_start) IN (3, 4, 12)",
        "*",
        ["2022-03-01 2 1 1 0 0", "2022-04-01 0 0 0 0 2", "2022-12-01 1 0 0 1 0"],
    ),
    reports.discount_effect: (
        "true",
        "*",
        [
            "Lamps 1 2 5.00 2.0 2.5 1.25",
            "Lights 0 1 2.00 - 6.0 -",
            "- 1 0 0.00 1.0 - -",
        ],
    ),
    reports.customer_milestones: (
        "true",
        "user_sk first_purchase second_purchase first_return days_to_first",
        [
            "u1 2022-02-28 2022-03-01 - 28",
            "u2 2022-12-01 - 2022-03-07 330",
            "u3 - - - -",
        ],
    ),
    reports.monthly_product_snapshot: (
        "product_id = 1 AND month_start <= '2022-04-01'",
        "month_start units revenue units_to_date revenue_to_date",
        [
            "2022-02-01 2 20.00 2 20.00",
            "2022-03-01 -1 -10.00 1 10.00",
            "2022-04-01 0 0.00 1 10.00",
        ],
    ),
    reports.quantity_outliers: (
        "true",
        "order_id quantity q1 q3 upper_fence",
        ["119 5 1 1 4"],
    ),
    reports.daily_orders_by_zone: (
        "time_zone = 'Asia/Tokyo' AND date_sk <= 20240105",
        "date_sk order_count units shifted_count",
        ["20240104 2 6 1", "20240105 1 2 1"],
    ),
    history.user_change_feed: (
        "drop_date > '2024-01-01'",
        "*",
        [
            "1 2024-02-01 changed city",
            "4 2024-02-01 missing -",
            "5 2024-02-01 added -",
            "4 2024-03-01 returned -",
        ],
    ),
    history.product_change_feed: (
        "drop_date > '2024-01-01'",
        "product_id change_type old_price new_price",
        [
            "1 changed 10.0 12.5",
            "1 reverted 12.5 10.0",
            "2 absent 5.0 -",
            "2 unchanged 5.0 5.0",
        ],
    ),
    history.product_validity_history: (
        "product_id = 2 OR version > 1",
        "product_id version price valid_from valid_to is_current",
        [
            "1 2 12.5 2024-02-01 2024-03-01 0",
            "1 3 10.0 2024-03-01 - 1",
            "2 1 5.0 2024-01-01 - 1",
        ],
    ),
    history.price_orders_as_of: (
        "order_id = 14",
        "drop_date order_day price_at_order price_at_load",
        ["2024-02-01 2024-01-31 10.0 12.5", "2024-03-01 2024-01-31 10.0 10.0"],
    ),
    history.price_change_impact: (
        "true",
        "*",
        ["1 2024-02-01 10.0 12.5 2 3", "1 2024-03-01 12.5 10.0 3 0"],
    ),
    history.product_load_changelog: (
        "product_id = 1",
        "change price is_current",
        ["removed 12 1", "added 12 0", "added 13 0", "added 10 1"],
    ),
    history.match_returns: (
        "true",
        "order_id drop_date quantity purchase_order_id days_kept",
        ["12 2024-01-01 -1 - -", "14 2024-03-01 -2 11 27"],
    ),
    quality.order_rejects: (
        "true",
        "order_id reason",
        ["13 unknown_user", "15 unknown_product"],
    ),
    quality.load_reconciliation: (
        "drop_date = '2024-01-01'",
        "feed rows_read null_ids superseded unmatched loaded",
        ["users 4 1 1 0 2", "products 2 0 0 0 2", "orders 3 0 0 1 2"],
    ),
    quality.feed_column_profile: (
        "drop_date = '2024-01-01' AND column_name IN ('name', 'zip')",
        "column_name row_count null_count distinct_count empty_count max_length",
        ["name 4 0 4 0 5", "zip 4 3 1 1 0"],
    ),
    quality.drop_health_check: (
        "drop_date = '2024-04-01' AND measure = 'rows'",
        "feed value previous_value passed",
        ["users 0.0 3.0 False", "products 0.0 2.0 False", "orders 20.0 1.0 True"],
    ),
    quality.duplicate_key_report: ("true", "*", ["users 2024-01-01 4 2 2 name"]),
    quality.cast_loss_audit: (
        "nulled + rounded > 0",
        "column_name delivered nulled rounded",
        ["birth_date 2 2 0", "price 1 0 1", "discount 1 1 0", "discount 1 0 1"],
    ),
    quality.late_order_report: (
        "late_rows > 0",
        "order_month max_days_late",
        ["2024-01-01 1", "2024-01-01 30"],
    ),
    quality.star_integrity_audit: (
        "NOT passed",
        "check_name violations",
        [
            "user_repeated_key 1",
            "fact_orphan_user 1",
            "fact_orphan_product 1",
            "fact_bad_date 1",
        ],
    ),
    quality.scan_users_csv: ("true", "user_id zip name", ["7 02134 -", "- 1 -"]),
    quality.scan_orders_csv: ("true", "order_id discount quantity", ["1 1.01 -"]),
    quality.scan_products_csv: ("true", "product_sk", [md5('1:73.0:a "b"::')] * 2),
    quality.quarantine_csv_lines: (
        "true",
        "line_no reason",
        ["3 bad_quoting", "4 bad_id"],
    ),
    quality.infer_csv_types: (
        "path = 'a/2024-01-01/users.csv'",
        "column_name inferred_type value_count loses_zeros",
        ["ZIP int 2 True", "id string 2 False", "note string 2 False"],
    ),
    quality.csv_header_drift: (
        "true",
        "missing_columns extra_columns reordered",
        ["name,email,address,city,state,birth_date,created_at note True"],
    ),
    quality.drop_folder_inventory: (
        "true",
        "*",
        ["a 2024-01-01 3 - 1 False False", "a 2024-02-01 0 2 0 True False"],
    ),
}


def rows_to_dicts(columns, rows):
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected query with its rows as text. Run concurrently: each mostly waits on small Spark jobs."""
    lines = [
        (path, *line)
        for path, file_lines in FILES.items()
        for line in enumerate(file_lines, 1)
    ]
    archive = write_archive(
        tmp_path_factory.mktemp("worked"),
        stored_users=rows_to_dicts(
            "user_sk user_id state birth_date created_at", STORED_USERS
        ),
        stored_products=rows_to_dicts(
            "product_sk product_id price category vendor is_current", STORED_PRODUCTS
        ),
        stored_orders=rows_to_dicts(
            "order_sk order_id date_sk user_sk product_sk quantity discount",
            STORED_ORDERS,
        ),
        user_drops=rows_to_dicts("drop_date id name city zip birth_date", USER_DROPS),
        product_drops=rows_to_dicts("drop_date id price", PRODUCT_DROPS),
        order_drops=ORDER_DROPS,
        csv_lines=rows_to_dicts("path line_no line", lines),
    )

    def run_query(query):
        condition, columns, _ = EXAMPLES[query]
        rows = (
            query(spark, archive).filter(condition).select(*columns.split()).collect()
        )
        return [
            " ".join("-" if value is None else str(value) for value in row)
            for row in rows
        ]

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {query: pool.submit(run_query, query) for query in selected_queries}


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    assert sorted(results[query].result()) == sorted(EXAMPLES[query][2])
