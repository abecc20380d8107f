"""Check that every deterministic query returns the same rows as its reference SQL."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from marketlake.named_queries import named_queries
from marketlake.sources.parquet import counted
from tests.support import assert_same_table, get_physical_plan

SLOW_OPERATORS_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"


def get_reference_sql(query):
    sql_module = importlib.import_module(query.__module__.replace(".queries", ".sql"))
    return getattr(sql_module, f"{query.__name__.upper()}_SQL", None)


QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def written_plans():
    """Capture the physical plans of written DataFrames, since jobs return only a scan of their output."""
    plans = []

    def capture_plan(df, **metrics):
        plans.append(get_physical_plan(df))
        return counted(df, **metrics)

    with pytest.MonkeyPatch.context() as patch:
        for module in ("parquet", "catalog"):
            patch.setattr(f"marketlake.sources.{module}.counted", capture_plan)
        yield plans


@pytest.fixture(scope="module")
def runs(spark, delivery, written_plans, request):
    """Run the selected queries concurrently, since each is too small to use all cores."""

    def run_query(name):
        df = QUERIES_WITH_SQL[name](spark, delivery.folder)
        return df.toArrow(), get_physical_plan(df)

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    query_names = dict.fromkeys(
        test.callspec.params.get("name") for test in selected_tests
    )
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names if name}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(runs, delivery, market, name):
    actual, _ = runs[name].result()
    expected = delivery.sql(get_reference_sql(QUERIES_WITH_SQL[name]))
    # The sample market has no unbalanced balance sheets; the larger sample has some.
    assert (expected.num_rows == 0) == (
        name == "unbalanced_statements" and delivery is market
    )
    assert_same_table(actual, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_plan_avoids_cross_joins_and_python_udfs_and_prunes_largest_column(
    runs, name
):
    _, plan = runs[name].result()
    assert not re.search(f"{SLOW_OPERATORS_PATTERN}|company_profile_vci", plan)


def test_write_plans_avoid_cross_joins_and_python_udfs(runs, written_plans):
    assert [
        plan for plan in written_plans if re.search(SLOW_OPERATORS_PATTERN, plan)
    ] == []
