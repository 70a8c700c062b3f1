"""Seller performance reports. Fact rows are included regardless of order status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from orderloom.functions.amounts import finite_or_null
from orderloom.functions.dates import utc_date
from orderloom.operators.joins import lookup_join
from orderloom.plans.rollups import aggregate_reviews
from orderloom.storage.scratch import materialize


def build_scorecards(item_facts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summarize each seller's volume, revenue, late handover rate and review score.

    An order's score counts once per seller, regardless of unit count. Grouping sets aggregate by
    order and by product in one pass, spreading large sellers across tasks to reduce skew.
    """
    is_late = col("order_delivered_carrier_date") > col("shipping_limit_date")
    order_keys = ["seller_id", "order_id"]
    product_keys = ["seller_id", "product_id"]
    grouped = item_facts.groupingSets(
        [order_keys, product_keys], "seller_id", "order_id", "product_id"
    )
    partial_aggs = grouped.agg(
        count("*").alias("units"),
        F.sum(finite_or_null("price")).alias("revenue"),
        count(is_late).alias("handovers"),
        count_if(is_late).alias("late_handovers"),
    )
    # Join only the (seller, order) keys to the review scores to limit shuffled data.
    partial_aggs = materialize(partial_aggs)
    order_scores = lookup_join(
        partial_aggs.select(order_keys).dropna(),
        aggregate_reviews(reviews),
        "order_id",
        "inner",
    )
    seller_scores = order_scores.groupBy("seller_id").agg(
        avg("avg_review_score").alias("avg_review_score")
    )

    def get_order_metric(name: str) -> Column:
        return when(isnotnull("order_id"), col(name))

    totals = partial_aggs.groupBy("seller_id").agg(
        F.sum(get_order_metric("units")).alias("units"),
        count("order_id").alias("order_count"),
        count("product_id").alias("product_count"),
        F.sum(get_order_metric("revenue")).alias("revenue"),
        try_divide(F.sum("late_handovers"), F.sum("handovers")).alias(
            "late_handover_share"
        ),
    )
    return totals.join(seller_scores, "seller_id", "left")


def compute_rolling_revenue(item_facts: DataFrame, days: int = 28) -> DataFrame:
    """Compute each seller's daily sales and trailing totals over ``days`` calendar days.

    Sales are pre-aggregated, so even the largest seller's window partition has one row per day.
    """
    daily_sales = (
        item_facts.dropna(subset="order_purchase_timestamp")
        .groupBy(
            "seller_id", utc_date("order_purchase_timestamp").alias("purchase_date")
        )
        .agg(
            count("*").alias("units"),
            zeroifnull(F.sum(finite_or_null("price"))).alias("revenue"),
        )
    )
    seller_window = Window.partitionBy("seller_id").orderBy(unix_date("purchase_date"))
    rolling_window = seller_window.rangeBetween(1 - days, Window.currentRow)
    totals = {
        f"{name}_{days}d": F.sum(name).over(rolling_window)
        for name in ("units", "revenue")
    }
    return daily_sales.withColumns(totals)
