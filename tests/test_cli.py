"""End-to-end CLI tests, from an empty warehouse to reports."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from martwright.cli import analysis
from martwright.cli.main import EXIT_FAILED, main
from martwright.plans.control import read_watermark
from martwright.plans.totals import CATEGORY_TOTALS
from martwright.reports.revenue import SALES_MART
from martwright.schema import (
    CALENDAR,
    DIM_PRODUCTS,
    DIM_USERS,
    FACT_ORDERS,
    FEEDS,
    ORDERS,
)
from tests.comparing import collect_sorted_column
from tests.shop import APR, FEB, JAN, MAR, SHOP_DROPS, write_drop


@pytest.fixture
def command(spark, warehouse, capsys):
    """Run a CLI command against the test warehouse, assert its exit code and return its output."""

    def run(*args, exit_code=0):
        assert (
            main([*map(str, args), "--warehouse", warehouse.root], spark) == exit_code
        )
        return "".join(capsys.readouterr()).strip()

    return run


@pytest.mark.parametrize("job", ["users", "products", "orders", "commit"])
def test_job_with_missing_arguments_prints_usage_and_fails(job):
    repo_root = Path(__file__).parents[1]
    result = subprocess.run(
        [sys.executable, "-m", "martwright", job],
        capture_output=True,
        text=True,
        cwd=repo_root,
    )
    assert result.returncode == 2 and result.stderr.startswith(
        f"usage: martwright {job}"
    )


def test_jobs_can_run_individually(command, warehouse, landing):
    next_drop = json.loads(command("next-drop", "--landing", landing.base))
    for feed in FEEDS:
        command(feed.name, next_drop[f"{feed.name}_csv"])
    command("calendar")
    command("commit", "sales", next_drop["date"])
    assert collect_sorted_column(warehouse.reopen().read(FACT_ORDERS), "order_id") == [
        101,
        102,
    ]
    assert warehouse.reopen().read(CALENDAR).count() == 3
    assert [
        line.split()[2:] for line in command("versions", "--last", 2).splitlines()
    ] == [
        ["cdim_calendar"],
        ["etl_metadata"],
    ]
    row_deltas = "fact_orders +2, quarantined_users +0, quarantined_products +0, rejected_orders +1"
    assert command("run", "--landing", landing.base) == f"loaded {FEB}: {row_deltas}"
    command("rollback", 5)
    assert read_watermark(warehouse.reopen()) == JAN
    assert command("catch-up", "--landing", landing.base).startswith(
        f"loaded {FEB}, {MAR}: fact_orders +3"
    )
    assert collect_sorted_column(warehouse.reopen().read(FACT_ORDERS), "order_id") == [
        101,
        102,
        104,
        105,
        107,
    ]
    assert command("run", "--landing", landing.base) == "no new drop"
    assert json.loads(command("next-drop", "--landing", landing.base)) == {
        "nodata": True
    }


def test_registered_tables_stay_in_sync_and_drop_can_be_selected_by_date(
    spark, command, landing
):
    def read_registered_tables():
        watermarks_df = spark.table("followed.etl_metadata")
        facts_df = spark.table("followed.fact_orders")
        return collect_sorted_column(
            watermarks_df, "loaded_until"
        ), collect_sorted_column(facts_df, "order_id")

    command("register", "followed")
    command("run", "--landing", landing.base)
    assert read_registered_tables() == ([JAN], [101, 102])
    assert command("run", "--landing", landing.base, "--date", MAR).startswith(
        f"loaded {MAR}: fact_orders +1"
    )
    assert read_registered_tables() == ([MAR], [101, 102, 107])
    assert "fact_orders +0" in command("run", "--landing", landing.base, "--date", MAR)
    assert "lacks" in command(
        "run", "--landing", landing.base, "--date", APR, exit_code=EXIT_FAILED
    )
    command("rollback", 6)
    assert read_registered_tables() == ([JAN], [101, 102])


def test_errors_print_message_and_exit_nonzero(command, tmp_path):
    assert "does not exist" in command(
        "orders", tmp_path / "absent.csv", exit_code=EXIT_FAILED
    )
    assert "no version 9" in command("rollback", 9, exit_code=EXIT_FAILED)


def test_drop_with_blank_column_fails_validation(command, landing):
    command("commit", "sales", MAR)
    assert command("vet", "--landing", landing.base) == ""
    write_drop(landing.base, APR, **SHOP_DROPS[MAR])
    assert command("vet", "--landing", landing.base) == ""
    write_drop(landing.base, APR, users=[{"id": 3}])
    assert (
        command("vet", "--landing", landing.base, exit_code=EXIT_FAILED)
        == "users: name fell from 1 to 0"
    )
    write_drop(landing.base, APR, users=[], products=[], orders=[])
    assert (
        command("vet", "--landing", landing.base, exit_code=EXIT_FAILED).count(
            "rows fell from 1 to 0"
        )
        == 3
    )


def test_loaded_warehouse_can_be_repaired_and_published(
    spark, command, warehouse, landing, tmp_path
):
    command("catch-up", "--landing", landing.base)
    write_drop(tmp_path / "resent", JAN, orders=SHOP_DROPS[JAN]["orders"][:1])
    resent_path = tmp_path / "resent" / str(JAN) / ORDERS.file_name
    assert "loaded with other rows" in command(
        "orders", resent_path, exit_code=EXIT_FAILED
    )
    assert "loaded before" in command("orders", landing.path(ORDERS, JAN))
    command("orders", resent_path, "--name", "outlet")
    assert "fact_repeated_key: 1" in command("audit", exit_code=EXIT_FAILED)
    assert command("dedupe") == "rewrote 1 days"
    command("placeholders", "--landing", landing.base)
    command("backfill", landing.path(ORDERS, JAN))
    command("corrections", landing.path(ORDERS, FEB))
    command("anonymize", "--landing", landing.base)
    for name in ("compact", "repair-flags", "audit", "mart", "totals"):
        command(name)
    reopened = warehouse.reopen()
    assert collect_sorted_column(reopened.read(SALES_MART), "order_id") == list(
        range(101, 108)
    )
    assert (
        sum(collect_sorted_column(reopened.read(CATEGORY_TOTALS), "order_count")) == 7
    )
    assert collect_sorted_column(reopened.read(DIM_USERS), "name") == [
        None,
        "Ansa Quell",
        "Orrin",
    ]
    assert "date_sk=20240105" in command("unused", FACT_ORDERS.name)
    command("changes", DIM_PRODUCTS.name, 1, tmp_path / "changes")
    assert collect_sorted_column(
        spark.read.parquet(str(tmp_path / "changes")), "product_id"
    ) == [9]
    assert "shop.fact_orders" in command("register", "shop")
    assert (
        spark.sql(
            "SELECT * FROM shop.fact_orders JOIN shop.dim_products USING (product_sk)"
        ).count()
        == 7
    )


def test_sketches_stay_in_sync_with_fact_table(
    spark, command, warehouse, landing, tmp_path
):
    def get_maybe_loaded_ids(output_dir):
        command(
            "screen",
            landing.path(ORDERS, JAN),
            landing.path(ORDERS, FEB),
            tmp_path / output_dir,
        )
        return collect_sorted_column(
            spark.read.parquet(str(tmp_path / output_dir)).filter("maybe_loaded"),
            "order_id",
        )

    assert (
        get_maybe_loaded_ids("first") == get_maybe_loaded_ids("second") == []
        and warehouse.reopen().version == 1
    )
    command("run", "--landing", landing.base)
    assert get_maybe_loaded_ids("third") == [101, 102]
    command("buyers", tmp_path / "buyers")
    assert collect_sorted_column(
        spark.read.parquet(str(tmp_path / "buyers")), "buyers_7d"
    ) == [1, 1, 2]


def test_stream_ingests_available_files(command, warehouse, landing):
    command("stream", "products", "--landing", landing.base)
    assert collect_sorted_column(
        warehouse.reopen().read(DIM_PRODUCTS).filter("is_current = 1"), "price"
    ) == [10, 21]


@pytest.mark.parametrize("name", ["forecast", "repeat-purchase", "similar-accounts"])
def test_reports_run_on_adopted_tables(spark, command, small_archive, tmp_path, name):
    for table, file_suffix in [
        (DIM_USERS, "users"),
        (DIM_PRODUCTS, "products"),
        (FACT_ORDERS, "orders"),
    ]:
        command("adopt", table.name, f"{small_archive}/stored_{file_suffix}.parquet")
    command("report", name, tmp_path / "report")
    assert not spark.read.parquet(str(tmp_path / "report")).isEmpty()


@pytest.mark.parametrize(
    ("kind", "name"),
    [("drops", name) for name in analysis.DROP_REPORTS]
    + [("files", name) for name in analysis.FILE_REPORTS],
)
def test_reports_run_on_landing_files(command, landing, tmp_path, kind, name):
    command(f"report-{kind}", name, tmp_path / "report", "--landing", landing.base)
    assert (tmp_path / "report" / "_SUCCESS").exists()
