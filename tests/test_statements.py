"""Tests that each plan returns the same columns, types and rows as its reference SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from fibregrade.plans.catalog import discover_plans, get_plan_sql
from tests.support import assert_same_rows, run_statement

PLANS = {name: plan for name, plan in discover_plans().items() if get_plan_sql(plan)}

# Step plans are parts of other plans, so they only need the edge-case ("awkward") dataset.
CASES = [
    (name, data)
    for data in ("awkward", "sample", "empty")
    for name, plan in PLANS.items()
    if data == "awkward" or ".steps." not in plan.__module__
]


@pytest.fixture(scope="module")
def results(request, spark, sources) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since each leaves most cores idle on small tables."""

    def run_plan(name: str, data: str) -> tuple[list, list]:
        result = PLANS[name](spark.newSession(), sources[data])
        return result.dtypes, [tuple(row) for row in result.collect()]

    # The first stream would start the callback server itself, but concurrent streams would race.
    ensure_callback_server_started(spark.sparkContext._gateway)
    tests = [item for item in request.session.items if item.module is request.module]
    selected = [test.callspec.params for test in tests]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_plan, **case)
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_plan_matches_reference_sql(results, sources, name, data):
    expected_dtypes, expected_rows = run_statement(
        sources[data], get_plan_sql(PLANS[name])
    )
    dtypes, rows = results.pop((name, data)).result()
    assert dtypes == expected_dtypes
    assert_same_rows(rows, expected_rows)
    assert rows or data == "empty", "the comparison proves nothing without rows"
