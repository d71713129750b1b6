"""Tests that dimension joins preserve rows and keep partitions balanced under key skew."""

import pytest
from pyspark.sql import functions as F

from martwright.operators.joins import (
    _find_hot_key_hashes,
    join_dimension,
    join_dimensions,
    prune_dimension,
)
from martwright.operators.sizes import (
    fits_broadcast,
    materialize_for_size_estimate,
    spread,
)
from tests.comparing import collect_multiset, get_query_plan

ROW_COUNT = 24_000


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session without auto-broadcast or partition coalescing, so join partitions can be measured."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def create_skewed_df(session):
    """Create a DataFrame where a third of the rows are duplicates with key 7 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 2000 END AS key"
    return session.range(0, ROW_COUNT, numPartitions=8).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS payload"
    )


def create_dimension_df(session):
    return session.range(1000).selectExpr("id AS key", "id * 2 AS value")


def get_max_partition_size(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(shuffling, how):
    skewed_df = create_skewed_df(shuffling)
    dim_df = create_dimension_df(shuffling)
    actual_df = join_dimension(skewed_df, dim_df, "key", how)
    assert "_salt" in get_query_plan(actual_df)
    assert collect_multiset(actual_df) == collect_multiset(
        skewed_df.join(dim_df, "key", how)
    )


def test_hot_key_is_split_across_partitions(shuffling):
    skewed_df = create_skewed_df(shuffling)
    dim_df = create_dimension_df(shuffling)
    assert (
        get_max_partition_size(skewed_df.join(dim_df, "key", "left")) >= ROW_COUNT / 3
    )
    assert (
        get_max_partition_size(join_dimension(skewed_df, dim_df, "key")) < ROW_COUNT / 4
    )


def test_hot_key_from_single_input_partition_is_redistributed(shuffling):
    assert (
        get_max_partition_size(
            join_dimension(
                create_skewed_df(shuffling).coalesce(1),
                create_dimension_df(shuffling),
                "key",
            )
        )
        < ROW_COUNT / 4
    )


def test_number_of_hot_keys_is_not_capped(shuffling):
    session = shuffling.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4000")
    df = session.range(3_000_000).selectExpr("id % 1500 AS key")
    assert len(_find_hot_key_hashes(df, [("key",)])["key",]) == 1500


def test_each_dimension_is_salted_on_its_own_join_key(shuffling):
    skewed_df = create_skewed_df(shuffling)
    dim_df = create_dimension_df(shuffling)
    labels_df = shuffling.range(50).selectExpr("id AS payload", "string(id) AS label")
    expected_df = skewed_df.join(dim_df, "key", "left").join(
        labels_df, "payload", "left"
    )
    assert collect_multiset(
        join_dimensions(skewed_df, {"key": dim_df, "payload": labels_df})
    ) == collect_multiset(expected_df)


def test_uniformly_distributed_keys_are_not_salted(shuffling):
    df = shuffling.range(ROW_COUNT).selectExpr("id AS key")
    assert "_salt" not in get_query_plan(
        join_dimension(df, create_dimension_df(shuffling), "key")
    )


def test_dimension_is_broadcast_only_within_size_threshold(spark):
    plan = get_query_plan(
        join_dimension(create_skewed_df(spark), create_dimension_df(spark), "key")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan
    assert not fits_broadcast(spark.range(10**9))


def test_small_batch_prunes_large_dimension_without_shuffle(spark):
    dim_df = spark.range(5_000_000).toDF("key")
    batch_df = spark.range(6).selectExpr("nullif(id % 3, 0) AS key")
    pruned_df = prune_dimension(dim_df, batch_df, "key")
    assert "hashpartitioning" not in get_query_plan(pruned_df) and collect_multiset(
        pruned_df
    ) == {(1,): 1, (2,): 1}
    assert (
        prune_dimension(dim_df, dim_df, "key") is dim_df
        and prune_dimension(batch_df, batch_df, "key") is batch_df
    )


def test_materializing_small_subset_corrects_size_estimate(spark):
    subset_df = spark.range(5_000_000).filter("id % 1000000 = 0")
    assert not fits_broadcast(subset_df)
    assert fits_broadcast(materialize_for_size_estimate(subset_df, "extract"))


def test_only_tables_with_few_files_are_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    for num_files, expect_shuffle in [(1, True), (8, False)]:
        spark.range(0, 100_000, numPartitions=num_files).selectExpr(
            "md5(string(id))"
        ).write.parquet(f"{tmp_path}/{num_files}")
        df = spread(spark.read.parquet(f"{tmp_path}/{num_files}"))
        assert (
            "Exchange" in get_query_plan(df)
        ) == expect_shuffle and df.count() == 100_000
