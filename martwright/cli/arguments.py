"""Subcommand registration and shared CLI arguments."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from martwright.plans.control import DEFAULT_LANDING_PATH, DEFAULT_LOAD_NAME
from martwright.tables import TABLES

# A job takes the warehouse and its parsed arguments. It returns False to signal a failed check.
Job = Callable[..., bool | None]


class Argument:
    """The arguments for a deferred ``ArgumentParser.add_argument`` call."""

    def __init__(self, flag: str, **kwargs: object) -> None:
        self.flag, self.details = flag, kwargs


class Command(NamedTuple):
    """A subcommand. The job's docstring is used as its help text."""

    name: str
    job: Job
    arguments: tuple[Argument, ...]


class Commands(list[Command]):
    """A registry of one module's subcommands."""

    def add(self, name: str, *arguments: Argument) -> Callable[[Job], Job]:
        """Return a decorator that registers a job as the subcommand ``name``."""

        def decorator(job: Job) -> Job:
            self.append(Command(name, job, arguments))
            return job

        return decorator


PATHS = Argument(
    "paths",
    nargs="+",
    metavar="PATH",
    help="a CSV file with a header, or a folder of part files",
)
MULTILINE = Argument(
    "--multiline",
    action="store_true",
    help="read Spark's exports, whose values may span lines",
)
ANY_HEADER = Argument(
    "--any-header",
    action="store_true",
    help="set a file without an id column aside, not refuse it",
)
LANDING = Argument(
    "--landing",
    default=DEFAULT_LANDING_PATH,
    help="the folder of dated drops (default: %(default)s)",
)
NAME = Argument(
    "--name",
    default=DEFAULT_LOAD_NAME,
    help="the control record (default: %(default)s)",
)
TABLE = Argument("table", choices=TABLES, metavar="TABLE", help="one of %(choices)s")
OUTPUT = Argument("output", help="a new folder for Parquet files")
