"""Recovery drills: simulate failed and concurrent runs on a working copy of the warehouse."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import cycle

from pyspark.sql import DataFrame

from martwright.plans.control import read_watermark
from martwright.plans.runs import JOBS, LoadRun, plan_run, run_next
from martwright.schema import CALENDAR, DIM_PRODUCTS, DIM_USERS, FACT_ORDERS
from martwright.session import run_concurrently
from martwright.sinks.warehouse import PublishConflict, Warehouse
from martwright.sources.landing import Landing
from martwright.sources.literals import create_empty_df, create_single_row_df

RESTART_REPORT_SCHEMA = {
    "drop_date": "date",
    "stopped_after": "string",
    "mark_after_stop": "date",
    "mark_after_restart": "date",
    "user_rows": "bigint",
    "product_rows": "bigint",
    "current_product_rows": "bigint",
    "fact_rows": "bigint",
    "calendar_days": "bigint",
}
OVERLAP_REPORT_SCHEMA = {
    "drop_date": "date",
    "commits_accepted": "int",
    "commits_refused": "int",
    "loaded_until": "date",
    "user_rows": "bigint",
    "product_rows": "bigint",
    "fact_rows": "bigint",
}
_ROW_COUNT_SPECS = {
    "user_rows": (DIM_USERS, "true"),
    "product_rows": (DIM_PRODUCTS, "true"),
    "current_product_rows": (DIM_PRODUCTS, "is_current = 1"),
    "fact_rows": (FACT_ORDERS, "true"),
    "calendar_days": (CALENDAR, "true"),
}

log = logging.getLogger(__name__)


class InjectedFailure(Exception):
    """Raised by a drill to fail a run deliberately."""


@dataclass(frozen=True)
class _RestartResult:
    """A failed run, with the warehouse snapshots visible to readers after the failure and after the restart."""

    day: date
    job: str
    stopped: Warehouse
    restarted: Warehouse

    def report(self) -> DataFrame:
        return create_single_row_df(
            self.stopped.spark,
            RESTART_REPORT_SCHEMA,
            drop_date=self.day,
            stopped_after=self.job,
            mark_after_stop=read_watermark(self.stopped),
            mark_after_restart=read_watermark(self.restarted),
            **_count_rows(self.restarted, RESTART_REPORT_SCHEMA),
        )


def inject_failure_after(run: LoadRun, last_job: str) -> None:
    """Execute a run and raise ``InjectedFailure`` as soon as ``last_job`` has published."""

    def fail_if_last_job(job: str) -> None:
        if job == last_job:
            raise InjectedFailure(f"drop {run.day} was stopped after the {job} job")

    run.execute(after_job=fail_if_last_job)


def run_restart_drill(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Fail and restart each pending drop's run once, and report the state visible to readers.

    The failure point cycles through the jobs. Each attempt reopens the warehouse, so it sees only persisted state.
    """
    results = []
    for day, job in zip(landing.drops(after=read_watermark(warehouse)), cycle(JOBS)):
        try:
            inject_failure_after(LoadRun(warehouse.reopen(), landing, day), job)
        except InjectedFailure as failure:
            log.info("run failed: %s", failure)
        failure_snapshot = warehouse.reopen()
        run_next(warehouse.reopen(), landing)
        results.append(
            _RestartResult(day, job, failure_snapshot, restarted=warehouse.reopen())
        )
    reports = run_concurrently(warehouse.spark, _RestartResult.report, results)
    return reduce(
        DataFrame.unionByName,
        reports,
        create_empty_df(warehouse.spark, RESTART_REPORT_SCHEMA),
    )


def run_concurrency_drill(
    warehouse: Warehouse, landing: Landing, num_runs: int = 2
) -> DataFrame:
    """Plan several runs for the next drop before any writes, execute them concurrently, and report the outcome."""
    planned_runs = [plan_run(warehouse.reopen(), landing) for _ in range(num_runs)]
    if None in planned_runs:
        return create_empty_df(warehouse.spark, OVERLAP_REPORT_SCHEMA)
    num_committed = sum(run_concurrently(warehouse.spark, _try_commit, planned_runs))
    final_snapshot = warehouse.reopen()
    return create_single_row_df(
        warehouse.spark,
        OVERLAP_REPORT_SCHEMA,
        drop_date=planned_runs[0].day,
        commits_accepted=num_committed,
        commits_refused=num_runs - num_committed,
        loaded_until=read_watermark(final_snapshot),
        **_count_rows(final_snapshot, OVERLAP_REPORT_SCHEMA),
    )


def _try_commit(run: LoadRun) -> bool:
    try:
        run.execute()
    except PublishConflict as conflict:
        log.warning("run for drop %s refused: %s", run.day, conflict)
        return False
    return True


def _count_rows(warehouse: Warehouse, report_schema: dict[str, str]) -> dict[str, int]:
    def count_matching_rows(metric: str) -> int:
        table, condition = _ROW_COUNT_SPECS[metric]
        return warehouse.read(table).filter(condition).count()

    metrics = [name for name in report_schema if name in _ROW_COUNT_SPECS]
    return dict(
        zip(metrics, run_concurrently(warehouse.spark, count_matching_rows, metrics))
    )
