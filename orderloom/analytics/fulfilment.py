"""Order fulfilment reports: delivery times, delays and backlog."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    stack,
    when,
)

from orderloom.analytics.attributes import get_addresses
from orderloom.functions.amounts import fraction_where
from orderloom.functions.dates import (
    SECONDS_PER_DAY,
    days_between,
    seconds_between,
    utc_date,
)
from orderloom.operators.joins import lookup_join
from orderloom.operators.quantiles import Quantile, exact_quantiles
from orderloom.plans.rollups import aggregate_reviews
from orderloom.storage.scratch import materialize

ABANDONED_STATUSES = ("canceled", "unavailable")

_STATUS_FUNNEL_SQL = """
SELECT
    order_status,
    count(*) AS order_rows,
    count(order_purchase_timestamp) AS purchased,
    count(order_approved_at) AS approved,
    count(order_delivered_carrier_date) AS shipped,
    count(order_delivered_customer_date) AS delivered
FROM conformed_orders
GROUP BY order_status
"""


def days_late() -> Column:
    """Return the calendar days from estimated to actual delivery; negative if delivered early."""
    return days_between(
        "order_estimated_delivery_date", "order_delivered_customer_date"
    )


def compute_status_funnel(spark: SparkSession) -> DataFrame:
    """Count order rows with a timestamp for each stage, by status. Requires ``Shop.create_views``."""
    return spark.sql(_STATUS_FUNNEL_SQL)


def compute_delivery_times(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize days from purchase to delivery and the late delivery rate by customer state.

    Rows whose delivery timestamp precedes the purchase timestamp are excluded.
    """
    seconds = seconds_between(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )
    durations = orders.select(
        "customer_id",
        (seconds / SECONDS_PER_DAY).alias("days"),
        (days_late() > 0).alias("is_late"),
    )
    joined_df = lookup_join(
        durations.filter(durations.days >= 0),
        get_addresses(customers, "customer"),
        "customer_id",
    )
    deliveries = materialize(joined_df.select("customer_state", "days", "is_late"))

    quantiles = {
        "median_days": Quantile("days", 0.5),
        "p90_days": Quantile("days", 0.9),
    }
    state_stats = deliveries.groupBy("customer_state").agg(
        count("*").alias("delivered_count"),
        avg("days").alias("avg_days"),
        fraction_where(col("is_late")).alias("late_share"),
    )
    report = lookup_join(
        state_stats,
        exact_quantiles(deliveries, "customer_state", quantiles),
        "customer_state",
    )
    return report.select(
        "customer_state", "delivered_count", "avg_days", *quantiles, "late_share"
    )


def aggregate_scores_by_delay(
    orders: DataFrame, reviews: DataFrame, low_score_threshold: float = 2
) -> DataFrame:
    """Aggregate review scores by delivery delay in days."""
    delays = orders.select("order_id", days_late().alias("days_late")).dropna()
    score = col("avg_review_score")
    return (
        lookup_join(delays, aggregate_reviews(reviews), "order_id")
        .groupBy("days_late")
        .agg(
            count("*").alias("order_rows"),
            count(score).alias("scored_rows"),
            avg(score).alias("avg_score"),
            fraction_where(score <= low_score_threshold).alias("low_score_share"),
        )
    )


def compute_backlog(orders: DataFrame) -> DataFrame:
    """Count open orders at the end of each day that has a purchase or delivery.

    Each order counts once, from its earliest purchase to its latest delivery, and is excluded if
    any of its rows has an abandoned status. The unpartitioned window has only one row per day.
    """
    lifecycles = orders.groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("bought_at"),
        F.max("order_delivered_customer_date").alias("delivered_at"),
        count_if(col("order_status").isin(*ABANDONED_STATUSES)).alias("abandoned"),
    )
    closed_at = when(isnotnull("delivered_at"), greatest("bought_at", "delivered_at"))
    events = stack(lit(2), col("bought_at"), lit(True), closed_at, lit(False))
    daily_counts = (
        lifecycles.filter(isnotnull("bought_at") & (col("abandoned") == 0))
        .select(events.alias("time", "opens"))
        .dropna()
        .groupBy(utc_date("time").alias("calendar_date"))
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
    )
    net_change = col("opened") - col("closed")
    return daily_counts.withColumn(
        "open_orders", F.sum(net_change).over(Window.orderBy("calendar_date"))
    )
