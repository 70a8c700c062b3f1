"""Forecast daily unit sales per category.

Most categories are too sparse to model individually, so the forecast is top-down: the shop-wide
trend and weekday seasonality are allocated to categories by their recent share of sales.
"""

from datetime import date
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from orderloom.analytics.attributes import get_product_categories
from orderloom.functions.dates import utc_date
from orderloom.operators.joins import lookup_join
from orderloom.storage.scratch import materialize

# The full history is used, with weights that decay exponentially at these half-lives.
TREND_HALF_LIFE_WEEKS = 52
SHARE_HALF_LIFE_DAYS = 120

# Longer periods without sales (e.g. after an outlier date) are missing data, not zero demand.
_MAX_GAP_WEEKS = 8
_FIT_ITERATIONS = 50


def forecast_units(
    item_facts: DataFrame, products: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return daily forecast and actual units from ``start_date`` for previously sold categories."""
    day_offset = datediff(utc_date("order_purchase_timestamp"), lit(start_date)).alias(
        "day"
    )
    sales = lookup_join(
        item_facts, get_product_categories(products), "product_id"
    ).select("category", day_offset)
    daily_sales = materialize(sales.dropna().groupBy("category", "day").count())

    history = daily_sales.filter(col("day") < 0)
    # Collects only one row per calendar day.
    units_by_day = dict(history.groupBy("day").sum("count").collect())
    last_day = max(units_by_day, default=0)
    forecast_totals = lit(forecast_daily_totals(units_by_day, horizon_days))

    def recency_weight(day: Column | int) -> Column | float:
        return 2 ** ((day - last_day) / SHARE_HALF_LIFE_DAYS)

    weight = F.sum(col("count") * recency_weight(col("day"))).alias("weight")
    total_weight = sum(
        units * recency_weight(day) for day, units in units_by_day.items()
    )

    category_share = zeroifnull(try_divide("weight", lit(total_weight)))
    return (
        history.groupBy("category")
        .agg(weight)
        .select("category", "weight", posexplode(forecast_totals).alias("day", "total"))
        .join(daily_sales, ["category", "day"], "left")
        .select(
            "category",
            date_add(lit(start_date), "day").alias("forecast_date"),
            zeroifnull("count").alias("actual_units"),
            (category_share * col("total")).alias("forecast_units"),
        )
    )


def forecast_daily_totals(
    daily_totals: dict[int, int], horizon_days: int
) -> list[float]:
    """Forecast daily totals from day 0, given a history keyed by negative day offsets.

    The trend is a least absolute deviations fit to the weekly totals, so it is robust to promotion
    weeks. If the history ends with a gap, the forecast continues from the last week before it.
    """
    if not daily_totals:
        return [0.0] * horizon_days
    weeks = np.concatenate(
        [
            np.arange(
                week, next_week if next_week - week <= _MAX_GAP_WEEKS else week + 1
            )
            for week, next_week in pairwise(
                [*sorted({day // 7 for day in daily_totals}), 0]
            )
        ]
    )
    sales = np.array(
        [[daily_totals.get(7 * week + day, 0) for day in range(7)] for week in weeks]
    )
    weeks = weeks - weeks[-1] - 1
    weights = 2 ** (weeks / TREND_HALF_LIFE_WEEKS)
    intercept, slope = _fit_lad_regression(weeks, sales.sum(axis=1), weights)
    weekday_profile = weights @ sales / (weights @ sales).sum()
    day_offsets = np.arange(horizon_days)
    return (
        np.maximum(intercept + slope * (day_offsets // 7), 0)
        * weekday_profile[day_offsets % 7]
    ).tolist()


def _fit_lad_regression(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the intercept and slope, fitted by iteratively reweighted least squares (IRLS)."""
    irls_weights = weights
    for _ in range(_FIT_ITERATIONS):
        x_mean = np.average(x, weights=irls_weights)
        y_mean = np.average(y, weights=irls_weights)
        x_sum_squares = irls_weights @ (x - x_mean) ** 2
        slope = (
            irls_weights @ ((x - x_mean) * (y - y_mean)) / x_sum_squares
            if len(x) > 1 and x_sum_squares
            else 0.0
        )
        intercept = y_mean - slope * x_mean
        irls_weights = weights / np.maximum(np.abs(y - intercept - slope * x), 1)
    return intercept, slope
