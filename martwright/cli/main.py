"""Command-line parsing and subcommand dispatch."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from martwright import scratch
from martwright.cli import analysis, loading, upkeep
from martwright.cli.arguments import Job
from martwright.session import build_session
from martwright.sinks import catalog
from martwright.sinks.warehouse import PublishConflict, Warehouse, WarehouseError
from martwright.sources.landing import UnusableDelivery
from martwright.tables import TABLES

WAREHOUSE_SETTING = "spark.martwright.warehouse"

# Exit code 2 is reserved for argparse usage errors.
EXIT_FAILED = 1
EXIT_CONFLICT = 3


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martwright", description="Load, repair and analyse the sales warehouse."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in (*loading.commands, *upkeep.commands, *analysis.commands):
        help_text = inspect.getdoc(command.job)
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        for argument in command.arguments:
            subparser.add_argument(argument.flag, **argument.details)
        subparser.add_argument(
            "--warehouse",
            dest="root",
            help=f"the warehouse's folder (default: {WAREHOUSE_SETTING}, else 'sales' in spark.sql.warehouse.dir)",
        )
        subparser.set_defaults(job=command.job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Spark starts only after the arguments parse successfully.

    If the caller supplies a session, its scratch directories are not cleaned up.
    """
    args = vars(build_parser().parse_args(argv))
    if spark:
        return _run(spark, **args)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    spark = build_session()
    try:
        return _run(spark, **args)
    finally:
        scratch.cleanup_scratch_dirs(spark)


def _run(spark: SparkSession, job: Job, root: str | None, **job_kwargs: object) -> int:
    root = root or spark.conf.get(
        WAREHOUSE_SETTING, f"{spark.conf.get('spark.sql.warehouse.dir')}/sales"
    )
    try:
        warehouse = Warehouse(spark, root)
        start_version = warehouse.version
        succeeded = job(warehouse, **job_kwargs)
        catalog.refresh_views(warehouse.reopen(), start_version, TABLES.values())
    except (UnusableDelivery, WarehouseError) as error:
        print(f"martwright: {error}", file=sys.stderr)
        return EXIT_CONFLICT if isinstance(error, PublishConflict) else EXIT_FAILED
    return EXIT_FAILED if succeeded is False else 0
