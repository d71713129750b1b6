"""Run the streaming jobs against a replayed archive.

Archived drops are delivered to a landing area in batches. After each delivery the job resumes from its
checkpoint, processes the new files and stops. Each ``stream_*`` function returns the job's final table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from martwright.schema import (
    DIM_PRODUCTS,
    DIM_USERS,
    FACT_ORDERS,
    ORDERS,
    PRODUCTS,
    USERS,
    Feed,
    Table,
)
from martwright.sinks.warehouse import Warehouse
from martwright.sources.archive import Archive
from martwright.streaming.alerts import PRICE_ALERTS, price_alerts
from martwright.streaming.daily import (
    DAILY_SUMMARY,
    get_day_totals,
    daily_close,
    daily_summary,
)
from martwright.streaming.dedup import DISTINCT_ORDERS, distinct_orders
from martwright.streaming.runner import run_available_now
from martwright.streaming.sessions import SESSION_COLUMNS, SESSIONS, order_sessions
from martwright.streaming.signups import SIGNUP_ORDERS, signup_orders
from martwright.streaming.star import (
    DATED_USERS,
    order_facts,
    product_dimension,
    user_dimension,
)

DROPS_PER_BATCH = 3


def _batch_dates(days: Sequence[date], batch_size: int) -> Iterator[Sequence[date]]:
    return (
        days[start : start + batch_size] for start in range(0, len(days), batch_size)
    )


def replay(
    archive: Archive,
    feed: Feed,
    job: Callable[[Warehouse, DataFrame], DataStreamWriter],
    stored: Sequence[Table] = (),
    drops_per_wave: int = DROPS_PER_BATCH,
    newest_first: bool = False,
) -> Warehouse:
    """Stream all archived drops of a feed through a job, into a working copy of the ``stored`` tables."""
    warehouse = archive.working_copy(*stored)
    source = archive.replay([feed])
    for batch_days in _batch_dates(
        sorted(source.days, reverse=newest_first), drops_per_wave
    ):
        source.deliver(feed, batch_days)
        run_available_now(archive.spark, job(warehouse, source.landing.stream(feed)))
    return warehouse.reopen()


def stream_dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Build the user dimension from exports that arrive newest first."""
    return replay(
        Archive(spark, folder), USERS, user_dimension, newest_first=True
    ).read(DATED_USERS)


def stream_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the versioned product dimension from streamed catalogue exports."""
    return replay(Archive(spark, folder), PRODUCTS, product_dimension).read(
        DIM_PRODUCTS
    )


def stream_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table from streamed orders and the stored dimensions."""
    return replay(
        Archive(spark, folder), ORDERS, order_facts, stored=[DIM_USERS, DIM_PRODUCTS]
    ).read(FACT_ORDERS)


def stream_order_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return streamed orders with duplicates and redeliveries removed and corrections kept."""
    return replay(Archive(spark, folder), ORDERS, distinct_orders).read(DISTINCT_ORDERS)


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return order and unit counts per day and product, with corrections applied."""
    return (
        replay(Archive(spark, folder), ORDERS, daily_summary)
        .read(DAILY_SUMMARY)
        .drop(DAILY_SUMMARY.partition_by)
    )


def stream_daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily totals with seven days of allowed lateness, and the count of orders that missed the cutoff."""
    return get_day_totals(
        replay(Archive(spark, folder), ORDERS, daily_close, drops_per_wave=1)
    )


def stream_order_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's shopping sessions, which end after 30 minutes of inactivity."""
    return (
        replay(Archive(spark, folder), ORDERS, order_sessions)
        .read(SESSIONS)
        .select(*SESSION_COLUMNS)
    )


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for prices that rose or fell by 20% or more."""
    return replay(Archive(spark, folder), PRODUCTS, price_alerts).read(PRICE_ALERTS)


def stream_signup_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders placed within a week of signup, replaying the order stream ahead of the user stream."""
    archive = Archive(spark, folder)
    warehouse = archive.working_copy()
    source = archive.replay([USERS, ORDERS])
    date_batches = _batch_dates(source.days, DROPS_PER_BATCH), _batch_dates(
        source.days, DROPS_PER_BATCH + 1
    )
    for user_days, order_days in zip_longest(*date_batches, fillvalue=()):
        source.deliver(USERS, user_days)
        source.deliver(ORDERS, order_days)
        run_available_now(
            spark,
            signup_orders(
                warehouse, source.landing.stream(USERS), source.landing.stream(ORDERS)
            ),
        )
    return warehouse.reopen().read(SIGNUP_ORDERS)
