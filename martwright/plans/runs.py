"""Scheduled runs: load the next drop one job at a time, then commit its date as the watermark."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from martwright.plans.control import DEFAULT_LOAD_NAME, commit_watermark, read_watermark
from martwright.plans.loads import load_calendar, load_orders, load_products, load_users
from martwright.schema import ORDERS, PRODUCTS, USERS
from martwright.sinks import catalog
from martwright.sinks.warehouse import Warehouse
from martwright.sources.landing import Landing

# The orders job needs the surrogate keys from both dimension jobs, and the calendar needs the orders' date range.
JOBS = ("users", "products", "orders", "calendar")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadRun:
    """A load of one drop, based on the warehouse version at the time the drop was selected."""

    warehouse: Warehouse
    landing: Landing
    day: date
    name: str = DEFAULT_LOAD_NAME

    def execute(self, after_job: Callable[[str], None] | None = None) -> None:
        """Run the jobs in order, calling ``after_job`` with each job name, then commit the watermark.

        Each job commits its tables atomically with a checkpoint. After a failure the watermark is
        unchanged, and the next run resumes from the first incomplete job. Raises ``PublishConflict``
        if a concurrent run commits first. Catalog views are refreshed only at the end of the run.
        """
        warehouse = self.warehouse
        checkpoint_key = f"run:{self.name}"
        checkpoint_date, _, last_completed_job = (
            warehouse.note(checkpoint_key) or ""
        ).partition(" ")
        start_index = (
            JOBS.index(last_completed_job) + 1
            if checkpoint_date == self.day.isoformat()
            else 0
        )
        for job in JOBS[start_index:]:
            with warehouse.transaction({checkpoint_key: f"{self.day} {job}"}):
                self._run_job(job)
            log.info(
                "drop %s: %s job published as version %d",
                self.day,
                job,
                warehouse.version,
            )
            if after_job:
                after_job(job)
        with warehouse.transaction({checkpoint_key: ""}):
            commit_watermark(warehouse, self.day, self.name)
        catalog.refresh_views(warehouse)

    def _run_job(self, job: str) -> None:
        match job:
            case "users":
                load_users(self.warehouse, self.landing.delivery(USERS, [self.day]))
            case "products":
                load_products(
                    self.warehouse, self.landing.delivery(PRODUCTS, [self.day])
                )
            case "orders":
                load_orders(
                    self.warehouse, self.landing.delivery(ORDERS, [self.day]), self.name
                )
            case "calendar":
                load_calendar(self.warehouse)


def plan_run(
    warehouse: Warehouse, landing: Landing, name: str = DEFAULT_LOAD_NAME
) -> LoadRun | None:
    """Return a run for the earliest drop after the watermark, or None. Raise if that drop is missing a file."""
    pending_dates = landing.drops(after=read_watermark(warehouse, name))
    return (
        _create_run(warehouse, landing, pending_dates[0], name)
        if pending_dates
        else None
    )


def _create_run(
    warehouse: Warehouse, landing: Landing, drop_date: date, name: str
) -> LoadRun:
    landing.require(drop_date)
    return LoadRun(warehouse, landing, drop_date, name)


def run_drop(
    warehouse: Warehouse,
    landing: Landing,
    drop_date: date,
    name: str = DEFAULT_LOAD_NAME,
) -> None:
    """Load the given drop and unconditionally set the watermark to its date. Any skipped drops remain unloaded."""
    _create_run(warehouse, landing, drop_date, name).execute()


def run_next(
    warehouse: Warehouse, landing: Landing, name: str = DEFAULT_LOAD_NAME
) -> date | None:
    """Load the next drop and return its date. If no drop is pending, write nothing and return None."""
    run = plan_run(warehouse, landing, name)
    if run is None:
        return None
    run.execute()
    return run.day
