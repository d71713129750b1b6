"""Compare every deterministic query with its DuckDB reference SQL on typical, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_matches_sql, get_query_plan
from tests.statements import STATEMENTS

# Session and archive fixtures per scenario. The edge-case session uses a different time zone and disables broadcast joins.
FIXTURES = {
    "ordinary": ("spark", "small_archive"),
    "awkward": ("unfriendly_spark", "awkward_archive"),
    "empty": ("spark", "empty_archive"),
}
# A product version rarely sells twice in one day, so grouping by product_sk and date would shuffle nearly every fact row.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|hashpartitioning\(product_sk#\d+, (?:order_date|date_)"


def compare(query, spark, archive):
    result_df = query(spark, archive)
    assert not re.findall(UNSCALABLE_PLAN_PATTERN, get_query_plan(result_df))
    assert_matches_sql(result_df, archive, STATEMENTS[query])


@pytest.fixture(scope="module")
def checked_writes():
    """Patch DataFrameWriter so that written DataFrames get the same query plan check as returned ones."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert not re.findall(UNSCALABLE_PLAN_PATTERN, get_query_plan(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.fixture(scope="module")
def comparisons(request, checked_writes):
    """Yield a future per selected comparison. They run in a thread pool because each mostly waits on small Spark jobs."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    inputs = {
        scenario: [request.getfixturevalue(name) for name in fixture_names]
        for scenario, fixture_names in FIXTURES.items()
    }
    pool = ThreadPoolExecutor(6)
    cases = [(params["tables"], params["query"]) for params in selected_params]
    yield {
        (scenario, query): pool.submit(compare, query, *inputs[scenario])
        for scenario, query in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", FIXTURES)
def test_query_matches_reference_sql(comparisons, tables, query):
    comparisons[tables, query].result()
