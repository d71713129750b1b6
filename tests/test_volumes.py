"""Jobs shuffle and write little beyond what their rows hold. All rows and keys here are made up for the tests."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from martwright.operators import sizes
from martwright.operators.calendar import build_calendar
from martwright.operators.facts import (
    build_product_key_timelines,
    resolve_orders,
    resolve_orders_by_drop,
    build_user_key_timelines,
)
from martwright.operators.joins import join_dimensions
from martwright.operators.star import Star
from martwright.plans import loads, queries
from martwright.repairs import facts as fact_repairs
from martwright.repairs.compaction import compact_partitions
from martwright.reports.revenue import SALES_MART, build_sales_mart
from martwright.schema import CALENDAR, DIM_PRODUCTS, DIM_USERS, FACT_ORDERS, ORDERS
from martwright.sinks import changes
from martwright.sinks.database import Database
from martwright.sinks.warehouse import Warehouse
from martwright.sources import replay
from martwright.sources.files import FileSystem
from tests.comparing import collect_multiset, get_query_plan

ROWS, MEMBERS = 20_000, 500


def generate_synthetic_data(session, dataset):
    """Generate ``MEMBERS`` rows for a user or product dimension, otherwise ``ROWS`` rows that reference them."""
    row_count = MEMBERS if dataset in (DIM_USERS, DIM_PRODUCTS) else ROWS
    member_id_expr = f"id % {MEMBERS}"
    column_exprs = {
        "id": "id",
        "order_id": "id",
        "order_sk": "md5(string(id))",
        "date_sk": "20240101 + id % 3",
        "created_at": "'2024-01-01'",
        "user_id": member_id_expr,
        "user_sk": f"md5(string({member_id_expr}))",
        "product_id": member_id_expr,
        "product_sk": f"md5(concat('product', {member_id_expr}))",
        "is_current": "1",
        "quantity": "1",
    }
    columns = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in dataset.columns.items()
    )
    df = session.range(row_count, numPartitions=2).selectExpr(*columns)
    return (
        df.selectExpr("*", "DATE'2024-01-02' AS drop_date", "'' AS unparsed_line")
        if dataset is ORDERS
        else df
    )


def measure_shuffle_bytes_per_row(df):
    """Execute ``df`` and return its uncompressed shuffle bytes divided by ``ROWS``."""

    def sum_shuffle_bytes(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return sum_shuffle_bytes(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        node_bytes = (
            node.metrics().apply("dataSize").value() if name == "Exchange" else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_bytes(execution.executedPlan()) / ROWS


def track_writer_shuffle(monkeypatch, module, writer_name):
    """Patch a writer function and return a list that collects the shuffle bytes per row of each input DataFrame."""
    measurements = []
    original_write = getattr(module, writer_name)
    monkeypatch.setattr(
        module,
        writer_name,
        lambda df, *args: measurements.append(measure_shuffle_bytes_per_row(df))
        or original_write(df, *args),
    )
    return measurements


def test_partitioned_calendar_join_does_not_shuffle_facts(spark, tmp_path):
    spark.sql(f"CREATE DATABASE volumes LOCATION '{tmp_path}'")
    database = Database(spark, "volumes")
    generate_synthetic_data(spark, FACT_ORDERS).write.saveAsTable(
        f"volumes.{FACT_ORDERS.name}"
    )
    database.overwrite(CALENDAR, build_calendar(database.read(FACT_ORDERS)))
    assert "hashpartitioning(date_sk" not in get_query_plan(
        queries._query_catalog_sales(database)
    )
    assert all(".zstd." in path for path in database.read(CALENDAR).inputFiles())


def test_dimension_joins_shuffle_compact_keys(unfriendly_spark):
    facts_df, users_df = (
        generate_synthetic_data(unfriendly_spark, table)
        for table in (FACT_ORDERS, DIM_USERS)
    )
    joined_df = join_dimensions(facts_df, {"user_sk": users_df})
    baseline_df = facts_df.join(users_df, "user_sk", "left")
    assert joined_df.dtypes == baseline_df.dtypes and collect_multiset(
        joined_df
    ) == collect_multiset(baseline_df)
    assert measure_shuffle_bytes_per_row(
        joined_df
    ) < 0.7 * measure_shuffle_bytes_per_row(baseline_df)


def test_join_keys_of_any_format_match_exactly_and_round_trip(unfriendly_spark):
    digest = "c4ca4238a0b923820dcc509a6f75849b"
    keys = [
        None,
        "",
        digest,
        digest.upper(),
        digest[1:],
        f"{digest}\n",
        "a" * 16,
        "61" * 16,
        "é" * 16,
        "\0" * 17,
    ]
    rows = [(key, order_id, key) for key in keys for order_id in (None, 1, 2)]
    facts_df = unfriendly_spark.createDataFrame(
        rows, "order_sk string, order_id bigint, user_sk string"
    )
    users_df = unfriendly_spark.createDataFrame(
        list(enumerate(keys, -1)), "user_id bigint, user_sk string"
    )
    assert collect_multiset(
        join_dimensions(facts_df, {"user_sk": users_df})
    ) == collect_multiset(facts_df.join(users_df, "user_sk", "left"))
    assert collect_multiset(
        join_dimensions(users_df.select("user_id"), {"user_id": users_df})
    ) == collect_multiset(users_df)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_tasks_write_directly_to_final_paths_on_mounted_disk(
    spark, monkeypatch, is_mounted
):
    move_calls, original_move = [], FileSystem.move
    monkeypatch.setattr(
        FileSystem,
        "move",
        lambda *args: move_calls.append(args) or original_move(*args),
    )
    if not is_mounted:
        monkeypatch.setattr(FileSystem, "mounted", lambda *_: None)
    lines = [("a", 2, "é,1"), ("a", 1, "name,id"), ("a", 3, ""), ("..", 2, "7")]
    lines = spark.createDataFrame(lines, "base string, line_no bigint, line string")
    root = Path(
        replay.write_landing_files(
            lines.selectExpr("*", "DATE'2024-01-01' AS drop_date", "'users' AS feed")
        )
    )
    file_contents = {
        str(path.relative_to(root)): path.read_text("utf-8")
        for path in root.rglob("*.csv")
    }
    assert file_contents == {
        "a/2024-01-01/users.csv": "name,id\né,1\n\n",
        "~2E2E/2024-01-01/users.csv": "\n7\n",
    }
    assert len(move_calls) == (0 if is_mounted else 2)


def test_replayed_drops_are_compressed_and_round_trip(spark):
    orders_df = generate_synthetic_data(spark, ORDERS)
    source = replay.FeedReplay(spark, {ORDERS: orders_df})
    source.deliver(ORDERS, source.days)
    assert collect_multiset(
        source.landing.delivery(ORDERS).read().drop("unparsed_line")
    ) == collect_multiset(orders_df.drop("unparsed_line"))
    part_files = Path(source.landing.path(ORDERS, date(2024, 1, 2))).glob("part-*")
    assert 0 < sum(path.stat().st_size for path in part_files) < 12 * ROWS


def test_upsert_corrections_shuffles_only_ids_of_stored_facts(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    warehouse = Warehouse(session, str(tmp_path))
    tables = (DIM_USERS, DIM_PRODUCTS, FACT_ORDERS)
    warehouse.publish(
        *(
            changes.append(table, generate_synthetic_data(session, table))
            for table in tables
        )
    )
    shuffle_sizes = track_writer_shuffle(monkeypatch, fact_repairs, "materialize")
    fact_repairs.upsert_corrections(
        warehouse,
        generate_synthetic_data(session, ORDERS).withColumn(
            "id", F.col("id") + ROWS - 10
        ),
    )
    assert collect_multiset(warehouse.read(FACT_ORDERS).select("order_id")) == Counter(
        (n,) for n in range(2 * ROWS - 10)
    )
    assert shuffle_sizes[1] < 40


def test_tables_use_zstd_unless_codec_is_configured(spark, tmp_path):
    snappy_session = spark.newSession()
    snappy_session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    for session, codec in [(spark, "zstd"), (snappy_session, "snappy")]:
        warehouse = Warehouse(session, str(tmp_path / codec))
        warehouse.publish(
            changes.replace(DIM_USERS, generate_synthetic_data(session, DIM_USERS))
        )
        assert {
            path.split(".")[-2] for path in warehouse.read(DIM_USERS).inputFiles()
        } == {codec}


def test_sales_mart_shuffles_compact_keys(unfriendly_spark):
    assert (
        measure_shuffle_bytes_per_row(
            build_sales_mart(
                Star(lambda table: generate_synthetic_data(unfriendly_spark, table))
            )
        )
        < 185
    )


def test_sales_mart_does_not_shuffle_product_text_with_facts(unfriendly_spark):
    def measure_shuffle_with_title(title):
        star = Star(lambda table: generate_synthetic_data(unfriendly_spark, table))
        star.products = star.products.withColumn("title", F.lit(title))
        return measure_shuffle_bytes_per_row(build_sales_mart(star))

    assert measure_shuffle_with_title("x" * 80) - measure_shuffle_with_title("") < 10


def test_sales_mart_uses_sort_merge_join_only_for_dimensions_too_large_to_hash(
    unfriendly_spark, monkeypatch
):
    star = Star(lambda table: generate_synthetic_data(unfriendly_spark, table))
    hash_join_df = build_sales_mart(star)
    monkeypatch.setattr(sizes, "HASHED_BYTES_PER_TASK", 100)
    sort_merge_df = build_sales_mart(star)
    assert "SortMergeJoin" not in get_query_plan(
        hash_join_df
    ) and "ShuffledHashJoin" not in get_query_plan(sort_merge_df)
    assert collect_multiset(hash_join_df) == collect_multiset(sort_merge_df)


@pytest.mark.parametrize("years", [3, 40])
def test_sales_mart_year_partitions_use_concurrent_writers(
    spark, warehouse, monkeypatch, years
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: writer_limits.append(int(spark.conf.get(conf_key)))
        or original_write(*args),
    )
    mart_df = generate_synthetic_data(spark, SALES_MART).withColumn(
        "year", F.expr(f"int(2000 + order_id % {years})")
    )
    warehouse.publish(changes.replace(SALES_MART, mart_df))
    assert collect_multiset(warehouse.read(SALES_MART)) == collect_multiset(mart_df)
    assert writer_limits[0] > 3 and spark.conf.get(conf_key, None) is None


def test_partitioned_fact_write_shuffles_compact_keys(spark, warehouse, monkeypatch):
    shuffle_sizes = track_writer_shuffle(monkeypatch, changes, "_write_partitions")
    facts_df = generate_synthetic_data(spark, FACT_ORDERS)
    warehouse.publish(changes.append(FACT_ORDERS, facts_df))
    assert collect_multiset(warehouse.read(FACT_ORDERS)) == collect_multiset(facts_df)
    assert shuffle_sizes[0] < 100


def test_pending_orders_shuffle_compact_key_timelines(unfriendly_spark):
    orders_df, users_df, products_df = (
        generate_synthetic_data(unfriendly_spark, dataset)
        for dataset in (ORDERS, DIM_USERS, DIM_PRODUCTS)
    )
    versions_df = products_df.selectExpr("*", "DATE'2024-01-02' AS drop_date")
    timelines = build_user_key_timelines(
        users_df, orders_df.limit(0)
    ), build_product_key_timelines(products_df, versions_df)
    resolved_df = resolve_orders_by_drop(
        orders_df, *timelines, wait_from=date(2024, 1, 2)
    )
    keys_df = resolved_df.select("id", "user_sk", "product_sk")
    assert measure_shuffle_bytes_per_row(keys_df) < 140
    assert collect_multiset(keys_df) == collect_multiset(
        generate_synthetic_data(unfriendly_spark, FACT_ORDERS).select(
            "order_id", "user_sk", "product_sk"
        )
    )


def test_resolve_orders_does_not_shuffle_user_keys_derivable_from_id(unfriendly_spark):
    resolved_df = resolve_orders(
        *(
            generate_synthetic_data(unfriendly_spark, dataset)
            for dataset in (ORDERS, DIM_USERS, DIM_PRODUCTS)
        )
    )
    assert (
        measure_shuffle_bytes_per_row(
            resolved_df.select("id", "user_id", "user_sk", "product_sk")
        )
        < 90
    )


@pytest.mark.parametrize(("threshold", "keys_fit"), [("24k", True), ("1k", False)])
def test_load_materializes_and_shuffles_orders_only_if_keys_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch, threshold, keys_fit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    orders_df = generate_synthetic_data(session, ORDERS).withColumn(
        "created_at", F.expr("format_string('2024-01-01 12:00:00.%06d', id)")
    )
    orders_df = orders_df.orderBy(F.hash("id"))
    warehouse = Warehouse(session, str(tmp_path))
    source = replay.FeedReplay(session, {ORDERS: orders_df})
    source.deliver(ORDERS, source.days)
    long_text_template = (
        "array_join(transform(sequence(1, 40), n -> md5(concat({}, n))), ' ')"
    )
    users_df = generate_synthetic_data(session, DIM_USERS).withColumn(
        "address", F.expr(long_text_template.format("user_sk"))
    )
    products_df = generate_synthetic_data(session, DIM_PRODUCTS).withColumn(
        "title", F.expr(long_text_template.format("product_sk"))
    )
    warehouse.publish(
        changes.append(DIM_USERS, users_df), changes.append(DIM_PRODUCTS, products_df)
    )
    materializations = track_writer_shuffle(monkeypatch, loads, "materialize")
    plans = []
    original_cached = loads.cached
    monkeypatch.setattr(
        loads,
        "cached",
        lambda df, fill: plans.append(get_query_plan(df)) or original_cached(df, fill),
    )
    loads.load_orders(warehouse, source.landing.delivery(ORDERS))
    assert collect_multiset(
        warehouse.read(FACT_ORDERS).drop("date_sk")
    ) == collect_multiset(generate_synthetic_data(session, FACT_ORDERS).drop("date_sk"))
    assert len(materializations) == (0 if keys_fit else 1)
    assert "SortMergeJoin" not in plans[0]
    assert ("BroadcastHashJoin" in plans[0], "ShuffledHashJoin" in plans[0]) == (
        keys_fit,
        not keys_fit,
    )


def test_compaction_shuffles_neither_file_names_nor_full_keys(
    spark, warehouse, monkeypatch
):
    facts_df = generate_synthetic_data(spark, FACT_ORDERS)
    for parity in (0, 1):
        warehouse.publish(
            changes.append(FACT_ORDERS, facts_df.filter(f"order_id % 2 = {parity}"))
        )
    shuffle_sizes = track_writer_shuffle(monkeypatch, changes, "_write_partitions")
    compact_partitions(warehouse, FACT_ORDERS)
    assert collect_multiset(warehouse.read(FACT_ORDERS)) == collect_multiset(facts_df)
    assert shuffle_sizes[0] < 130
