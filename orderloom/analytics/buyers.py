"""Buyer RFM, retention and activity reports built on ``attributes.get_purchases``."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    hll_sketch_estimate,
    lit,
    months_between,
    sequence,
    when,
    zeroifnull,
)

from orderloom.functions.amounts import finite_or_null
from orderloom.functions.dates import utc_date, utc_month
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import with_running_totals
from orderloom.operators.sketches import distinct_estimate, distinct_sketch
from orderloom.plans.rollups import sum_payments
from orderloom.storage.scratch import materialize

_NUM_SCORE_BUCKETS = 5


def compute_rfm_scores(
    purchases: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value, and score each from 1 to 5.

    Scores are quintiles based on the fraction of buyers with a strictly worse value, so ties get
    the same score. Only distinct values are ranked to find the score thresholds.
    """
    orders = purchases.groupBy("customer_unique_id", "order_id").agg(
        F.max("order_purchase_timestamp").alias("bought_at")
    )
    buyers = materialize(
        lookup_join(orders, sum_payments(payments), "order_id")
        .groupBy("customer_unique_id")
        .agg(
            datediff(lit(as_of), utc_date(F.max("bought_at"))).alias("recency_days"),
            count("*").alias("frequency"),
            F.round(zeroifnull(F.sum(finite_or_null("total_payment"))), 2).alias(
                "monetary"
            ),
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    thresholds = _compute_score_thresholds(buyers.withColumns(metrics).select(*metrics))
    return buyers.withColumns(
        {name: _assign_score(metrics[name], thresholds[name]) for name in metrics}
    )


def compute_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by first purchase month."""
    # The collected set is bounded: at most one entry per calendar month for each buyer.
    months = collect_set(utc_month("order_purchase_timestamp")).alias("months")
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    activity_df = (
        purchases.groupBy("customer_unique_id")
        .agg(months)
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_buyers"))
    )
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    cohorts_df = activity_df.withColumn("cohort_size", cohort_size)
    return cohorts_df.withColumn("retention", col("active_buyers") / col("cohort_size"))


def estimate_active_buyers(purchases: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct buyers per month and over a trailing window of ``months`` months.

    Orders are scanned once. The trailing estimate is the union of the monthly HLL sketches.
    """
    monthly_sketches = purchases.groupBy(
        utc_month("order_purchase_timestamp").alias("month")
    ).agg(
        count("*").alias("rows"), distinct_sketch("customer_unique_id").alias("buyers")
    )
    is_current_month = col("age") == 0
    return (
        monthly_sketches.withColumn("age", explode(sequence(lit(0), lit(months - 1))))
        .groupBy(add_months("month", "age").alias("purchase_month"))
        .agg(
            F.max(when(is_current_month, col("rows"))).alias("order_rows"),
            F.max(when(is_current_month, hll_sketch_estimate("buyers"))).alias(
                "approx_buyers"
            ),
            distinct_estimate("buyers").alias(f"approx_buyers_{months}m"),
        )
        .dropna(subset="order_rows")
    )


def _compute_score_thresholds(metrics_df: DataFrame) -> dict[str, dict[int, float]]:
    """Return the minimum value for each score, keyed by metric column."""
    value_counts = (
        metrics_df.unpivot([], None, "name", "merit").groupBy("name", "merit").count()
    )
    ranked_df = with_running_totals(
        value_counts, ["merit"], ["count"], group_by=["name"]
    )
    score_expr = expr(
        f"1 + {_NUM_SCORE_BUCKETS} * (running_count - count) div total_count"
    )
    thresholds = {name: {} for name in metrics_df.columns}
    for name, score, min_value in (
        ranked_df.groupBy("name", score_expr).min("merit").collect()
    ):
        thresholds[name][score] = min_value
    return thresholds


def _assign_score(metric: Column, thresholds: dict[int, float]) -> Column:
    thresholds_desc = sorted(thresholds.items(), reverse=True)
    return coalesce(
        *(when(metric >= min_value, score) for score, min_value in thresholds_desc),
        lit(1),
    )
