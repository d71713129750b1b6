"""Tests for running totals and quantile scores on multi-partition data, compared with plain Python."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from martwright.operators.ranking import with_quantile_scores, with_running_totals
from tests.archives import create_arrow_table
from tests.comparing import get_query_plan

AMOUNTS = random.Random(3).choices([5] * 40 + list(range(-10, 70)), k=300)


@pytest.fixture(scope="module")
def rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records = [
        {"id": row_id, "amount": amount} for row_id, amount in enumerate(AMOUNTS)
    ]
    return session.createDataFrame(
        create_arrow_table({"id": "bigint", "amount": "bigint"}, records)
    )


def test_running_totals_accumulate_across_partitions(rows):
    totals_df = with_running_totals(rows, [F.desc("amount"), "id"], ["amount"])
    assert "SinglePartition" not in get_query_plan(totals_df)
    actual = sorted(totals_df.collect(), key=lambda row: (-row.amount, row.id))
    assert [row.running_amount for row in actual] == list(
        accumulate(sorted(AMOUNTS, reverse=True))
    )
    assert {row.total_amount for row in actual} == {sum(AMOUNTS)}


def test_quantile_scores_reflect_fraction_of_smaller_values(rows):
    for row in with_quantile_scores(
        rows, {"rising": "amount", "falling": "-amount"}, levels=5
    ).collect():
        assert row.rising == 1 + 5 * sum(
            other < row.amount for other in AMOUNTS
        ) // len(AMOUNTS)
        assert row.falling == 1 + 5 * sum(
            other > row.amount for other in AMOUNTS
        ) // len(AMOUNTS)
