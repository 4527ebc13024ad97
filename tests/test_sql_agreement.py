"""Check that every query with a SQL equivalent matches DuckDB's result for that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_sql
from tickwarden.plans.catalog import QUERIES, get_sql_statement


@pytest.fixture(scope="module")
def inputs(spark, splitting, small_dir, rough_dir):
    """Map each dataset to its session and directory: ``sample`` runs normally, ``rough`` splits all hot keys."""
    return {"sample": (spark, small_dir), "rough": (splitting, rough_dir)}


@pytest.fixture(scope="module")
def results(request, inputs):
    """Yield futures for the selected queries, run concurrently because each is too small to saturate the cores."""

    def run_query(name, data):
        return QUERIES[name](*inputs[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "rough"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_statement(name)])
def test_query_matches_reference_sql(name, data, inputs, results):
    _, data_dir = inputs[data]
    expected = run_sql(data_dir, get_sql_statement(name))
    assert (
        expected.num_rows > 0 or data == "sample"
    ), "the rough tables should give every query something to find"
    assert_same_rows(results[name, data].result(), expected)
