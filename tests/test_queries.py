"""Tests that compare the built-in queries with their DuckDB reference SQL."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from airlake.queries import all_queries
from tests.support import (
    assert_matches_sql,
    count_scans,
    executed_plans,
    collect_sorted,
    get_sample_data_dir,
)

QUERIES = all_queries()
REFERENCE_SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = sorted(name for name, sql in REFERENCE_SQL.items() if sql)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def folders(awkward_tables, empty_tables) -> dict[str, str]:
    return {
        "sample": get_sample_data_dir("sf0.01"),
        "awkward": awkward_tables,
        "empty": empty_tables,
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Yield a (rows, plan) future per selected case; small queries finish sooner concurrently."""

    def run_query(name: str, dataset: str):
        result_df = QUERIES[name](spark, folders[dataset])
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(inheritable_thread_target(spark)(run_query), *case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_only_sketches_and_models_lack_reference_sql():
    for name in QUERIES.keys() - set(QUERIES_WITH_SQL):
        assert name.startswith("approx_") or QUERIES[name].__module__.endswith(
            ".models"
        )


@pytest.mark.parametrize(
    "name", ["etl_clean", "etl_curate", "dedupe_curated", "hotspot_slots"]
)
def test_job_scans_readings_once_and_avoids_unscalable_operators(spark, name):
    with executed_plans(spark) as plans:
        QUERIES[name](spark, get_sample_data_dir("sf0.001")).collect()
    assert count_scans(plans, "readings.parquet") == 1
    assert not any(
        operator in plan for operator in UNSCALABLE_OPERATORS for plan in plans
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_sql(outcomes, folders, name, tables):
    rows, plan = outcomes[name, tables].result()
    assert_matches_sql(rows, folders[tables], REFERENCE_SQL[name])
    assert not any(operator in plan for operator in UNSCALABLE_OPERATORS)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("tables", ["empty"])
def test_query_handles_empty_tables(outcomes, name, tables):
    rows, _ = outcomes[name, tables].result()
    assert collect_sorted(rows) == (
        [(0.0, 0.0, 0.0)] if name == "metric_job_outcomes" else []
    )
