"""Tests that approximate aggregations stay within their stated error bounds."""

import bisect

import pytest

from orderloom.analytics.queries import approx_active_buyers, approx_price_quantiles
from orderloom.quality.keys import SKEW_PRONE_COLUMNS
from orderloom.quality.queries import approx_column_profile, approx_hot_join_keys
from orderloom.schema import TABLES
from tests.compare import to_sorted_rows, run_sql


@pytest.fixture(params=["large_exports", "odd_exports"])
def exports(request):
    return request.getfixturevalue(request.param)


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_profile(spark, exports):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{spec.name}', '{name}', count(*), count(*) - count({name}),
            max(length({name})), count(DISTINCT {name}) FROM raw_{spec.name}"""
        for spec in TABLES
        for name in spec.columns
    )
    expected = [
        (*rest, about(distinct_count))
        for *rest, distinct_count in to_sorted_rows(run_sql(exports, exact_sql))
    ]
    assert to_sorted_rows(approx_column_profile(spark, exports)) == expected


def test_active_buyers(spark, exports):
    exact_sql = """
        WITH bought AS (SELECT *, $month_of(order_purchase_timestamp) AS first_day FROM $purchases)
        SELECT first_day, count(*), count(DISTINCT customer_unique_id), (
            SELECT count(DISTINCT customer_unique_id) FROM bought AS other
            WHERE date_diff('month', other.first_day, bought.first_day) BETWEEN 0 AND 11
        )
        FROM bought
        GROUP BY first_day
    """
    expected = [
        (*row[:2], *map(about, row[2:]))
        for row in to_sorted_rows(run_sql(exports, exact_sql))
    ]
    assert to_sorted_rows(approx_active_buyers(spark, exports)) == expected
