"""Replay historical drops as CSV files, so that the production jobs can load them."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from datetime import date
from itertools import groupby
from operator import itemgetter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.sizes import spread
from martwright.schema import Feed
from martwright.scratch import new_scratch_path
from martwright.session import run_concurrently
from martwright.sources.files import FileSystem
from martwright.sources.landing import CSV_DIALECT, Landing

# Exported values may contain line breaks, so part files are not splittable; this caps the rows a task reads per file.
MAX_ROWS_PER_FILE = 1_000_000

_WRITE_OPTIONS = CSV_DIALECT | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": MAX_ROWS_PER_FILE,
    # Part files are not splittable anyway, so gzip doesn't reduce parallelism.
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}


class FeedReplay:
    """Stages feed rows unchanged in the shared scratch directory for later delivery to ``landing``."""

    def __init__(self, spark: SparkSession, drops: Mapping[Feed, DataFrame]) -> None:
        self._folder = new_scratch_path(spark, "replay")
        self._system = FileSystem(spark, self._folder)
        self._exported = dict(
            zip(
                drops,
                run_concurrently(
                    spark, lambda feed: self._export(feed, drops[feed]), drops
                ),
            )
        )
        self.landing = Landing(spark, f"{self._folder}/landing", multiline=True)
        self.days = sorted(
            {day for dirs_by_date in self._exported.values() for day in dirs_by_date}
        )

    def deliver(self, feed: Feed, days: Iterable[date]) -> None:
        """Move a feed's files to the landing area, one complete drop at a time. Empty drops get a header-only file."""
        for day in days:
            target = self.landing.path(feed, day)
            if day not in self._exported[feed]:
                self._system.create(target, ",".join(feed.columns))
            elif not self._system.move(self._exported[feed][day], target):
                raise OSError(f"could not deliver {target}")

    def deliver_again(self, drops: Mapping[Feed, DataFrame]) -> None:
        """Overwrite the files that this replay has delivered with new rows for the same drop dates."""
        redelivery = FeedReplay(self.landing.spark, drops)
        redelivery.landing = self.landing
        for feed in drops:
            for day in self.days:
                self._system.remove(self.landing.path(feed, day))
            redelivery.deliver(feed, self.days)

    def _export(self, feed: Feed, df: DataFrame) -> dict[date, str]:
        """Write a feed as CSV partitioned by drop date, and return each date's partition directory."""
        feed_dir = f"{self._folder}/{feed.name}"
        export_df = spread(df).select(*feed.columns, "drop_date")
        export_df.write.partitionBy("drop_date").options(**_WRITE_OPTIONS).csv(feed_dir)
        partition_names = self._system.names(feed_dir)
        return {
            date.fromisoformat(name.removeprefix("drop_date=")): f"{feed_dir}/{name}"
            for name in partition_names
        }


def write_landing_files(lines: DataFrame) -> str:
    """Write lines in ``line_no`` order to ``<base>/<drop_date>/<feed>.csv`` under a new root, and return that root.

    A base with unsafe path segments is hex-encoded, since it could be hidden or allow path traversal.
    """
    spark = lines.sparkSession
    root = new_scratch_path(spark, "shops")
    safe_pattern = r"^[A-Za-z0-9][\w-]*(/[A-Za-z0-9][\w-]*)*\z"
    base_dir = F.when(F.col("base").rlike(safe_pattern), F.col("base")).otherwise(
        F.concat(F.lit("~"), F.hex("base"))
    )
    path = F.concat(base_dir, F.expr("concat('/', drop_date, '/', feed, '.csv')"))
    file_lines = lines.select(path.alias("path"), "line_no", "line")
    files = file_lines.groupBy("path").agg(F.min("line_no").alias("line_no"))
    blank_headers = files.filter("line_no > 1").withColumns(
        {"line_no": F.lit(1), "line": F.lit("")}
    )
    all_lines = file_lines.unionByName(blank_headers)
    if mounted_root := FileSystem(spark, root).mounted(root):
        _write_in_place(all_lines, mounted_root)
    else:
        _write_and_rename(all_lines, root)
    return root


def _write_in_place(lines: DataFrame, root: str) -> None:
    """Write files to their final paths directly from each task. Each write is atomic, even if its task runs twice."""

    def write_partition(rows: Iterable[tuple[str, bytes]]) -> None:
        for path, file_rows in groupby(rows, itemgetter(0)):
            target = Path(root, path)
            target.parent.mkdir(parents=True, exist_ok=True)
            temp_path = target.with_name(f"_{uuid.uuid4().hex}")
            with temp_path.open("wb") as file:
                file.writelines(line for _, line in file_rows)
            temp_path.replace(target)

    Path(root).mkdir(parents=True)
    sorted_lines = lines.repartition("path").sortWithinPartitions("path", "line_no")
    sorted_lines.selectExpr(
        "path", r"binary(concat(coalesce(line, ''), '\n'))"
    ).foreachPartition(write_partition)


def _write_and_rename(lines: DataFrame, root: str) -> None:
    """Write part files with Spark, which can't set output file names, then rename each to its final path."""
    spark = lines.sparkSession
    lines = lines.withColumn("file", F.md5("path"))
    sorted_lines = lines.repartition("file").sortWithinPartitions("file", "line_no")
    sorted_lines.select("file", "line").write.partitionBy("file").option(
        "maxRecordsPerFile", 0
    ).text(f"{root}/_parts")
    fs = FileSystem(spark, root)

    def move_part_file(hash_and_path: tuple[str, str]) -> None:
        partition_dir = f"{root}/_parts/file={hash_and_path[0]}"
        target = f"{root}/{hash_and_path[1]}"
        (part_file,) = fs.names(partition_dir)
        if not fs.move(f"{partition_dir}/{part_file}", target):
            raise OSError(f"could not deliver {target}")

    run_concurrently(
        spark, move_part_file, lines.select("file", "path").distinct().collect()
    )


def extract_base_path(directory_column: str, root: str) -> Column:
    """Recover the original base from the full path of a directory created by ``write_landing_files``."""
    name = F.substring_index(directory_column, f"/{root.rpartition('/')[2]}/", -1)
    return F.when(
        name.startswith("~"), F.unhex(F.substr(name, F.lit(2))).cast("string")
    ).otherwise(name)
