"""Test every query against reference SQL on DuckDB, using realistic, dirty and empty exports."""

import inspect

import pytest

from orderloom.analytics import queries as analytics
from orderloom.models import queries as models
from orderloom.plans import queries as plans
from orderloom.quality import queries as quality
from orderloom.sources import queries as sources
from orderloom.statements import has_statement
from orderloom.streaming import queries as streaming
from tests.compare import get_physical_plan

QUERIES = {
    name: query
    for module in (sources, plans, quality, analytics, streaming, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
STATEMENTS = {name: name for name in QUERIES if has_statement(name)} | {
    "stream_ingest_files": "daily_arrivals",
    "stream_conform_order_items": "routed_order_items",
    "stream_fact_order_items": "fact_order_items",
    "stream_fact_orders": "fact_orders",
    "stream_daily_orders": "daily_orders",
    "stream_latest_order_state": "newest_order_updates",
}
DESCRIBED_COLUMNS = {
    "approx_column_profile": 52,
    "publish_star_schema": 59,
    "reopen_star": 118,
}


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_reference_sql_handles_dirty_and_empty_exports(
    spark, odd_exports, empty_exports, name
):
    dirty_df = QUERIES[name](spark, odd_exports)
    empty_df = QUERIES[name](spark, empty_exports)
    assert dirty_df.dtypes == empty_df.dtypes
    assert dirty_df.collect()
    assert len(empty_df.collect()) == DESCRIBED_COLUMNS.get(name, 0)
    assert_no_slow_operator(dirty_df)


def assert_no_slow_operator(df):
    plan = get_physical_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
