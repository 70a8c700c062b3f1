"""Per-order aggregates of conformed items, reviews and payments.

Rows are not deduplicated, and the referenced order need not exist. Sums ignore nulls and
propagate NaN.

Collecting an order's values takes a single shuffle, but is only done after ruling out skew on
``order_id``. Skewed data is pre-aggregated across the cluster instead, which takes two shuffles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    avg,
    collect_list,
    collect_set,
    count,
    flatten,
    size,
    sort_array,
    struct,
    transform,
)

from orderloom.operators.skew import is_skewed


def aggregate_items(items: DataFrame) -> DataFrame:
    """Aggregate units, distinct products and sellers, amounts and last ship-by date per order."""
    count_distinct = (
        F.count_distinct if is_skewed(items, "order_id") else _count_distinct
    )
    return items.groupBy("order_id").agg(
        count("*").alias("qty_products"),
        count_distinct("product_id").alias("qty_distinct_products"),
        count_distinct("seller_id").alias("qty_distinct_sellers"),
        F.sum("price").alias("order_total"),
        F.sum("freight_value").alias("order_freight_total"),
        F.max("shipping_limit_date").alias("shipping_limit_date"),
    )


def aggregate_reviews(reviews: DataFrame) -> DataFrame:
    """Return each order's review count, including unscored reviews, and mean score."""
    return reviews.groupBy("order_id").agg(
        count("*").alias("ct_reviews"), avg("review_score").alias("avg_review_score")
    )


def sum_payments(payments: DataFrame) -> DataFrame:
    """Return only ``total_payment`` per order, which needs no skew check."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment")
    )


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Return each order's payment types (sorted, with duplicates), installments and total."""
    if is_skewed(payments, "order_id"):
        return _aggregate_payments_by_type(payments)
    payment_types = sort_array(collect_list("payment_type"))
    return payments.groupBy("order_id").agg(
        size(array_distinct(payment_types)).cast("bigint").alias("ct_payment_types"),
        payment_types.alias("payment_types"),
        F.sum("payment_installments").alias("payment_installments"),
        F.sum("payment_value").alias("total_payment"),
    )


def _aggregate_payments_by_type(payments: DataFrame) -> DataFrame:
    """Pre-aggregate by order and payment type, expanding the counts into a list only at the end."""
    by_type = payments.groupBy("order_id", "payment_type").agg(
        count("payment_type").cast("int").alias("uses"),
        F.sum("payment_installments").alias("installments"),
        F.sum("payment_value").alias("value"),
    )
    type_counts = sort_array(collect_list(struct("payment_type", "uses")))
    repeated_types = transform(
        type_counts, lambda entry: array_repeat(entry.payment_type, entry.uses)
    )
    return by_type.groupBy("order_id").agg(
        count("payment_type").alias("ct_payment_types"),
        flatten(repeated_types).alias("payment_types"),
        F.sum("installments").alias("payment_installments"),
        F.sum("value").alias("total_payment"),
    )


def _count_distinct(column: str) -> Column:
    return size(collect_set(column)).cast("bigint")
