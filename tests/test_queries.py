"""Run every query on sample, edge-case and empty data, comparing with its reference SQL where available."""

import inspect
from contextlib import nullcontext

import pytest
from pyspark.sql import DataFrame

from eventlake.analytics import queries as analytics
from eventlake.ingest import queries as ingest
from eventlake.lake import queries as lake
from eventlake.ml import queries as ml
from eventlake.plain_sql import has_statement, load_statement
from eventlake.plans import queries as plans
from eventlake.quality import queries as quality
from eventlake.streaming import queries as streaming
from tests.comparison import assert_matches_sql
from tests.scale import as_if_large
from tests.side_by_side import submit_selected_checks

QUERIES = {
    name: query
    for module in (plans, streaming, ml, ingest, lake, quality, analytics)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and query.__annotations__["return"] is DataFrame
    and not name.startswith("_")
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def query_checks(request, spark):
    data_dir = request.getfixturevalue(request.param)

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        if has_statement(name):
            assert_matches_sql(result_df, data_dir, load_statement(name))
        else:
            result_df.collect()

    with as_if_large() if request.param == "odd_dir" else nullcontext():
        yield from submit_selected_checks(request, check_query)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(query_checks, name):
    query_checks[name].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
def test_query_without_reference_sql_runs(query_checks, name):
    """Smoke test only; each module's own tests verify the results of these queries."""
    query_checks[name].result()
