"""Receipts for idempotent order loads, identified by load name, drop date and fingerprint rather than file path.

A receipt is committed atomically with its rows, so the two are always consistent.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.schema import ORDERS
from martwright.sinks.warehouse import Warehouse
from martwright.sources.landing import Delivery, UnusableDelivery, drop_of, folder_date

EMPTY_FINGERPRINT = "0:0"

log = logging.getLogger(__name__)


class ChangedDelivery(UnusableDelivery):
    """Raised when a loaded drop is redelivered with different orders. Appending it would duplicate most of them."""


class LoadReceipt(NamedTuple):
    """A load's fingerprint and the dimensions it used: those at ``version``, plus drops from ``merged_from`` onward."""

    content: str
    version: int
    merged_from: date | None = None

    def noted(self, load_name: str, drop_date: date | None) -> dict[str, str]:
        """Serialize the receipt as a warehouse metadata entry. Undated files are keyed by fingerprint."""
        return {
            f"{_receipt_key_prefix(load_name)}{drop_date or self.content}": f"{self.content} {self.version} {self.merged_from}"
        }


class IngestionPlan(NamedTuple):
    """The drop dates to load from a delivery, their serialized receipts, and the file paths to skip."""

    days: list[date | None]
    receipts: dict[str, str]
    skipped: list[str]


def _receipt_key_prefix(load_name: str) -> str:
    return f"loaded:{load_name!r}:{ORDERS.name}:"


def read_receipts(
    warehouse: Warehouse, load_name: str
) -> dict[date | str, LoadReceipt]:
    """Return a load's receipts keyed by drop date, or by fingerprint for undated files."""
    receipts = {}
    for key, value in warehouse.notes(_receipt_key_prefix(load_name)).items():
        fingerprint, version, merged_from = value.split()
        drop_date = folder_date(key.removeprefix(_receipt_key_prefix(load_name)))
        receipts[drop_date or fingerprint] = LoadReceipt(
            fingerprint, int(version), folder_date(merged_from)
        )
    return receipts


def fingerprint_drops(
    orders: DataFrame, days: Iterable[date | None]
) -> dict[date | None, str]:
    """Fingerprint each drop's orders. Duplicates affect the result; row order, column order and formatting don't."""
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in (*ORDERS.columns, "unparsed_line")
    )
    fingerprint = F.expr(
        f"concat(count(*), ':', sum(CAST(xxhash64({hash_inputs}) AS decimal(28, 0))))"
    )
    return dict.fromkeys(days, EMPTY_FINGERPRINT) | dict(
        orders.groupBy("drop_date").agg(fingerprint).collect()
    )


def is_in_drops(days: Sequence[date | None]) -> Column:
    """Return a predicate for ``drop_date`` in ``days`` that is never null and supports Parquet row group skipping."""
    matches_date = F.isnotnull("drop_date") & F.col("drop_date").isin(
        list(filter(None, days))
    )
    return matches_date | F.isnull("drop_date") if None in days else matches_date


def plan_ingestion(
    warehouse: Warehouse,
    load_name: str,
    delivery: Delivery,
    orders: DataFrame,
    merged_from: date | None = None,
) -> IngestionPlan:
    """Identify a delivery's new drops by fingerprinting its ``orders``, and log the files that are skipped."""
    receipts = read_receipts(warehouse, load_name)
    plan = IngestionPlan([], {}, [])
    for drop_date, fingerprint in fingerprint_drops(orders, delivery.days).items():
        # Two dated drops can legitimately have identical rows, but any match involving an undated file is a duplicate.
        if any(
            receipt.content == fingerprint
            for key, receipt in receipts.items()
            if not drop_date or key in (drop_date, fingerprint)
        ):
            plan.skipped.extend(
                path for path in delivery.paths if drop_of(path) == drop_date
            )
        elif drop_date in receipts and receipts[drop_date].content != EMPTY_FINGERPRINT:
            raise ChangedDelivery(
                f"the orders of {drop_date} were loaded with other rows; reload, backfill or correct them"
            )
        else:
            plan.days.append(drop_date)
            plan.receipts.update(
                LoadReceipt(fingerprint, warehouse.version, merged_from).noted(
                    load_name, drop_date
                )
            )
    for path in plan.skipped:
        log.warning("skipped %s: its orders were loaded before", path)
    return plan
