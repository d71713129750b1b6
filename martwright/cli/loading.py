"""Commands that ingest source files into the warehouse."""

from __future__ import annotations

import json
from datetime import date
from functools import partial
from itertools import islice

from martwright.cli.arguments import (
    ANY_HEADER,
    LANDING,
    MULTILINE,
    NAME,
    PATHS,
    Argument,
    Commands,
)
from martwright.plans import loads
from martwright.plans.catch_up import DROPS_PER_BATCH, catch_up
from martwright.plans.control import commit_watermark, read_watermark
from martwright.plans.in_catalog import catch_up_in_catalog
from martwright.plans.runs import plan_run, run_drop, run_next
from martwright.plans.shops import consolidate_shops, load_shops
from martwright.quality.drops import for_each_feed
from martwright.quality.health import MIN_RETAINED_PERCENT, drop_health
from martwright.schema import FACT_ORDERS, FEEDS, ORDERS, PRODUCTS, SIDE_OUTPUTS, USERS
from martwright.sinks.database import Database
from martwright.sinks.warehouse import Warehouse
from martwright.sources.landing import Delivery, Landing
from martwright.sources.lines import read_lines
from martwright.streaming import alerts, daily, dedup, runner, sessions, signups, star

STREAMS = {
    "users": (star.user_dimension, [USERS]),
    "products": (star.product_dimension, [PRODUCTS]),
    "orders": (star.order_facts, [ORDERS]),
    "distinct-orders": (dedup.distinct_orders, [ORDERS]),
    "daily-summary": (daily.daily_summary, [ORDERS]),
    "daily-close": (daily.daily_close, [ORDERS]),
    "sessions": (sessions.order_sessions, [ORDERS]),
    "price-alerts": (alerts.price_alerts, [PRODUCTS]),
    "signup-orders": (signups.signup_orders, [USERS, ORDERS]),
}

commands = Commands()


@commands.add(
    "run",
    LANDING,
    NAME,
    MULTILINE,
    Argument(
        "--date",
        dest="day",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="this drop instead of the next",
    ),
)
def _run(
    warehouse: Warehouse, landing: str, name: str, multiline: bool, day: date | None
) -> None:
    """Load the next drop, if there is one, and commit it. This is the command to schedule."""
    start_version = warehouse.version
    landing_area = Landing(warehouse.spark, landing, multiline)
    if day:
        run_drop(warehouse, landing_area, day, name)
    else:
        day = run_next(warehouse, landing_area, name)
    print(_format_load_summary(warehouse, start_version, [day] if day else []))


@commands.add(
    "catch-up",
    LANDING,
    NAME,
    MULTILINE,
    Argument("--drops-per-pass", type=int, default=DROPS_PER_BATCH),
    Argument(
        "--park-orders",
        action="store_true",
        help="let orders wait for their user or product",
    ),
)
def _load_pending(
    warehouse: Warehouse, landing: str, multiline: bool, **options
) -> None:
    """Load all pending drops."""
    start_version = warehouse.version
    days = catch_up(warehouse, Landing(warehouse.spark, landing, multiline), **options)
    print(_format_load_summary(warehouse, start_version, days))


@commands.add(
    "run-in",
    Argument("database", help="holds the star schema as ordinary tables"),
    LANDING,
    NAME,
    MULTILINE,
)
def _run_in_catalog(
    warehouse: Warehouse, database: str, landing: str, name: str, multiline: bool
) -> None:
    """Load all pending drops, reading and writing catalog tables instead of the warehouse directory."""
    days = catch_up_in_catalog(
        Database(warehouse.spark, database),
        Landing(warehouse.spark, landing, multiline),
        name,
    )
    print(f"loaded {', '.join(map(str, days))}" if days else "no new drop")


def _format_load_summary(warehouse: Warehouse, version: int, days: list[date]) -> str:
    """Format the loaded drop dates and the row counts added to the fact table and side outputs since ``version``."""
    if not days:
        return "no new drop"
    counts = (
        f"{table.name} +{warehouse.read_since(table, version).count()}"
        for table in (FACT_ORDERS, *SIDE_OUTPUTS)
    )
    return f"loaded {', '.join(map(str, days))}: {', '.join(counts)}"


@commands.add("next-drop", LANDING, NAME)
def _print_next_drop(warehouse: Warehouse, landing: str, name: str) -> None:
    """Print the next drop to load and its files as JSON."""
    landing_area = Landing(warehouse.spark, landing)
    day = min(landing_area.drops(after=read_watermark(warehouse, name)), default=None)
    payload = (
        {
            "date": str(day),
            **{f"{feed.name}_csv": landing_area.path(feed, day) for feed in FEEDS},
        }
        if day
        else {}
    )
    print(json.dumps({"nodata": day is None, **payload}))


@commands.add(
    "vet",
    LANDING,
    NAME,
    MULTILINE,
    Argument("--least-percent", type=int, default=MIN_RETAINED_PERCENT),
)
def _validate_drop(
    warehouse: Warehouse, landing: str, name: str, multiline: bool, least_percent: int
) -> bool:
    """Validate the next drop against the previous one; fail if volume or column completeness falls too far."""
    landing_area = Landing(warehouse.spark, landing, multiline)
    run = plan_run(warehouse, landing_area, name)
    if run is None:
        return True
    complete = (
        day
        for day in reversed(landing_area.drops())
        if day <= run.day and not landing_area.missing_files(day)
    )
    days = list(islice(complete, 2))
    drops = {feed: landing_area.delivery(feed, days).read() for feed in FEEDS}
    health_df = for_each_feed(
        partial(drop_health, days=days, least_percent=least_percent), drops
    )
    failures = health_df.filter("NOT passed").collect()
    for failure in failures:
        print(
            f"{failure.feed}: {failure.measure} fell from {failure.previous_value:g} to {failure.value:g}"
        )
    return not failures


@commands.add("users", PATHS, MULTILINE, ANY_HEADER)
def _load_users(warehouse: Warehouse, **files) -> None:
    """Merge users files into the user dimension, ordered by directory date or else in the order given."""
    loads.load_users(warehouse, Delivery.of(warehouse.spark, USERS, **files))


@commands.add("products", PATHS, MULTILINE, ANY_HEADER)
def _load_products(warehouse: Warehouse, **files) -> None:
    """Merge products files into the product dimension, ordered by directory date or else in the order given."""
    loads.load_products(warehouse, Delivery.of(warehouse.spark, PRODUCTS, **files))


@commands.add("orders", PATHS, NAME, MULTILINE, ANY_HEADER)
def _load_orders(warehouse: Warehouse, name: str, **files) -> None:
    """Append orders files to the fact table, skipping what was loaded before and refusing a drop that has changed."""
    for path in loads.load_orders(
        warehouse, Delivery.of(warehouse.spark, ORDERS, **files), name
    ):
        print(f"skipped {path}: loaded before")


@commands.add("calendar")
def _rebuild_calendar(warehouse: Warehouse) -> None:
    """Rebuild the calendar dimension over the fact table's date range."""
    loads.load_calendar(warehouse)


@commands.add(
    "commit",
    Argument("name"),
    Argument("processed", type=date.fromisoformat, metavar="YYYY-MM-DD"),
)
def _commit(warehouse: Warehouse, name: str, processed: date) -> None:
    """Set a control record's watermark to a processed date."""
    commit_watermark(warehouse, processed, name)


@commands.add("shops", Argument("folder", help="holds <shop>/<YYYY-MM-DD>/<feed>.csv"))
def _load_shops(warehouse: Warehouse, folder: str) -> None:
    """Load orders from multiple shops, stopping at each shop's first incomplete drop."""
    load_shops(warehouse, read_lines(warehouse.spark, folder))


@commands.add(
    "consolidate", Argument("folder", help="holds <shop>/<YYYY-MM-DD>/<feed>.csv"), NAME
)
def _consolidate(warehouse: Warehouse, folder: str, name: str) -> None:
    """Load users, products and orders from multiple shops into a single star schema."""
    consolidate_shops(warehouse, read_lines(warehouse.spark, folder), name)


@commands.add(
    "stream",
    Argument("name", choices=STREAMS, metavar="NAME", help="one of %(choices)s"),
    LANDING,
    MULTILINE,
    Argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, for example every '5 minutes'",
    ),
)
def _stream(
    warehouse: Warehouse, name: str, landing: str, multiline: bool, every: str | None
) -> None:
    """Run a streaming job over the available files, resuming from its checkpoint."""
    spark, (job, feeds) = warehouse.spark, STREAMS[name]
    writer = job(warehouse, *map(Landing(spark, landing, multiline).stream, feeds))
    if every:
        runner.start(spark, writer.trigger(processingTime=every)).awaitTermination()
    else:
        runner.run_available_now(spark, writer)
