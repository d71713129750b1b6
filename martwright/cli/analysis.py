"""Data quality and reporting commands for the warehouse and the landing area."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from martwright.cli.arguments import (
    LANDING,
    MULTILINE,
    OUTPUT,
    PATHS,
    Argument,
    Commands,
)
from martwright.graphs.accounts import link_accounts, fuzzy_match_accounts
from martwright.graphs.baskets import build_baskets
from martwright.graphs.bundles import find_affinity_pairs, find_frequent_itemsets
from martwright.graphs.centrality import compute_product_pagerank
from martwright.graphs.customers import build_golden_records
from martwright.history import changes, prices
from martwright.history.returns import match_returns_to_purchases
from martwright.models.anomalies import score_orders
from martwright.models.elasticity import estimate_category_elasticity
from martwright.models.forecast import category_forecast
from martwright.models.recommendations import extract_purchases, recommend
from martwright.models.repeat_purchase import predict_repeat_purchases
from martwright.models.segments import segment_buyers
from martwright.operators.facts import split_latest_drop
from martwright.operators.star import Star
from martwright.plans.totals import refresh_totals
from martwright.quality import raw_files
from martwright.quality.drops import (
    cast_losses,
    column_profile,
    for_each_feed,
    compute_lateness,
    repeated_ids,
)
from martwright.quality.health import health_of
from martwright.quality.integrity import count_integrity_violations
from martwright.reports import customers, orders, products, revenue, snapshots
from martwright.schema import FEEDS, ORDERS, PRODUCTS, USERS, Feed
from martwright.sinks.changes import replace
from martwright.sinks.warehouse import Warehouse
from martwright.sketches.buyers import (
    BUYER_SKETCHES,
    update_buyer_sketches,
    estimate_trailing_buyers,
)
from martwright.sketches.distributions import find_hot_keys, revenue_quantiles
from martwright.sketches.membership import probe_bloom_filter, refresh_bloom_filter
from martwright.sources.landing import Delivery, Landing
from martwright.sources.lines import read_lines

STAR_REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "calendar-rollup": revenue.calendar_rollup,
    "daily-trend": revenue.daily_trend,
    "category-growth": revenue.monthly_growth,
    "weekdays": revenue.weekday_units,
    "state-category": revenue.state_category_totals,
    "order-value-quantiles": revenue_quantiles,
    "best-sellers": products.best_sellers,
    "vendors": products.vendor_totals,
    "abc-classes": products.abc_classes,
    "restated-sales": products.restated_sales,
    "idle-products": products.unsold_products,
    "discounts": products.discount_uplift,
    "product-months": snapshots.product_months,
    "age-bands": customers.sales_by_age,
    "cohorts": customers.cohort_retention,
    "buyer-growth": customers.growth_accounting,
    "rfm-scores": customers.rfm_scores,
    "milestones": snapshots.milestones,
    "segments": segment_buyers,
    "similar-accounts": lambda star: fuzzy_match_accounts(star.users),
    "forecast": lambda star: category_forecast(star, held_out_days=0).drop(
        "actual_orders"
    ),
    "repeat-purchase": lambda star: predict_repeat_purchases(
        star, held_out_days=0
    ).drop("bought_again"),
}
DROP_REPORTS: dict[str, Callable[[Mapping[Feed, DataFrame]], DataFrame]] = {
    "profile": partial(for_each_feed, column_profile),
    "health": health_of,
    "repeated-ids": partial(for_each_feed, repeated_ids),
    "cast-losses": partial(for_each_feed, cast_losses),
    "lateness": lambda drops: compute_lateness(drops[ORDERS]),
    "hot-keys": lambda drops: find_hot_keys(drops[ORDERS]),
    "user-changes": lambda drops: changes.detect_user_changes(drops[USERS]),
    "product-changes": lambda drops: changes.detect_product_changes(drops[PRODUCTS]),
    "product-periods": lambda drops: changes.build_product_periods(drops[PRODUCTS]),
    "order-prices": lambda drops: prices.join_order_prices(
        drops[ORDERS], drops[PRODUCTS]
    ),
    "price-changes": lambda drops: prices.sum_units_around_changes(
        drops[ORDERS], drops[PRODUCTS]
    ),
    "elasticity": lambda drops: estimate_category_elasticity(
        drops[ORDERS], drops[PRODUCTS]
    ),
    "returns": lambda drops: match_returns_to_purchases(drops[ORDERS]),
    "local-days": lambda drops: orders.count_orders_by_local_day(drops[ORDERS]),
    "oversized-orders": lambda drops: orders.find_quantity_outliers(drops[ORDERS]),
    "unusual-orders": lambda drops: score_orders(
        *split_latest_drop(drops[ORDERS]), drops[USERS], drops[PRODUCTS]
    ),
    "linked-accounts": lambda drops: link_accounts(drops[USERS]),
    "golden-records": lambda drops: build_golden_records(drops[USERS]),
    "product-pairs": lambda drops: find_affinity_pairs(build_baskets(drops[ORDERS])),
    "product-sets": lambda drops: find_frequent_itemsets(build_baskets(drops[ORDERS])),
    "product-rank": lambda drops: compute_product_pagerank(
        build_baskets(drops[ORDERS])
    ),
    "recommendations": lambda drops: recommend(extract_purchases(drops[ORDERS])),
}
FILE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "inventory": raw_files.folder_inventory,
    "headers": raw_files.header_drift,
    "types": raw_files.column_types,
    "bad-lines": raw_files.unusable_lines,
}

commands = Commands()


def _report_name_argument(reports: Mapping[str, Callable]) -> Argument:
    return Argument("name", choices=reports, metavar="NAME", help="one of %(choices)s")


@commands.add("audit")
def _audit(warehouse: Warehouse) -> bool:
    """Run key integrity checks on the star schema; fail if any check fails."""
    checks = count_integrity_violations(Star(warehouse.read)).collect()
    print(
        f"version {warehouse.version}",
        *(f"{check.check_name}: {check.violations}" for check in checks),
        sep="\n",
    )
    return all(check.passed for check in checks)


@commands.add("mart")
def _publish_mart(warehouse: Warehouse) -> None:
    """Publish the denormalized sales mart."""
    warehouse.publish(
        replace(revenue.SALES_MART, revenue.build_sales_mart(Star(warehouse.read)))
    )


@commands.add(
    "totals", Argument("--full", action="store_true", help="recompute all days")
)
def _update_totals(warehouse: Warehouse, full: bool) -> None:
    """Refresh the daily totals per category."""
    refresh_totals(warehouse, full)


@commands.add("buyers", OUTPUT)
def _estimate_buyers(warehouse: Warehouse, output: str) -> None:
    """Refresh the daily buyer sketches and write daily, weekly and four-week distinct buyer estimates."""
    update_buyer_sketches(warehouse)
    estimate_trailing_buyers(warehouse.read(BUYER_SKETCHES)).write.parquet(output)


@commands.add("screen", PATHS, OUTPUT, MULTILINE)
def _screen_order_ids(
    warehouse: Warehouse, paths: list[str], output: str, multiline: bool
) -> None:
    """Use a Bloom filter to report which order ids in the given files may already be in the fact table."""
    refresh_bloom_filter(warehouse)
    probe_bloom_filter(
        warehouse, Delivery.of(warehouse.spark, ORDERS, paths, multiline).read()
    ).write.parquet(output)


@commands.add("report", _report_name_argument(STAR_REPORTS), OUTPUT)
def _report(warehouse: Warehouse, name: str, output: str) -> None:
    """Write a report on the star schema."""
    STAR_REPORTS[name](Star(warehouse.read)).write.parquet(output)


@commands.add(
    "report-drops", _report_name_argument(DROP_REPORTS), OUTPUT, LANDING, MULTILINE
)
def _report_drops(
    warehouse: Warehouse, name: str, output: str, landing: str, multiline: bool
) -> None:
    """Write a report on the rows of all drops."""
    landing_area = Landing(warehouse.spark, landing, multiline)
    DROP_REPORTS[name](
        {feed: landing_area.delivery(feed).read() for feed in FEEDS}
    ).write.parquet(output)


@commands.add("report-files", _report_name_argument(FILE_REPORTS), OUTPUT, LANDING)
def _report_files(warehouse: Warehouse, name: str, output: str, landing: str) -> None:
    """Write a report on the structure of all CSV files under a directory."""
    FILE_REPORTS[name](read_lines(warehouse.spark, landing)).write.parquet(output)
