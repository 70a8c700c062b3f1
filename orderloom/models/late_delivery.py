"""Predict at purchase time whether an order will miss its estimated delivery date.

The target is log delivery time, which carries far more information per order than a binary late
flag. The model is a regression on distance and order size, plus smoothed residual delays for the
customer's state and the order's sellers. The probability of a late delivery is derived from the
difference between the predicted and promised delivery times.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    nullifzero,
    sqrt,
    stddev,
    zeroifnull,
)

from orderloom.analytics.attributes import with_route
from orderloom.functions.dates import days_between, utc_date
from orderloom.models.regression import fit_linear
from orderloom.operators.joins import many_to_many_join, lookup_join
from orderloom.storage.scratch import materialize

# Smoothing prior: the number of zero-residual pseudo-orders added to each state or seller.
_PRIOR_ORDERS = 10
_MIN_SPREAD = 0.05


def predict_lateness(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train on orders delivered before ``cutoff`` and score those purchased on or after it.

    Orders need purchase, estimated delivery and actual delivery timestamps. For duplicate orders,
    the latest of each is used. A scored order's actual delivery time is used only for ``is_late``.
    """
    shipments = with_route(
        _build_shipments(orders, items, cutoff), customers, sellers, geolocation
    )
    order_cols = [
        "order_id",
        "is_training",
        "days_taken",
        "days_promised",
        "customer_state",
    ]
    shipments = materialize(
        shipments.select(*order_cols, "seller_id", "units", "distance_km")
    )
    order_features = materialize(
        shipments.groupBy(*order_cols).agg(
            F.max("distance_km").alias("km"),
            count("seller_id").alias("sellers"),
            F.sum("units").alias("units"),
        )
    )

    log_days_taken = _log_days("days_taken")
    features = [col("km"), sqrt("km"), log1p("sellers"), log1p("units")]
    baseline = fit_linear(
        order_features.filter("is_training"), features, log_days_taken
    )
    predictions = order_features.withColumn("expected", baseline)
    with_state_delay = lookup_join(
        predictions,
        _estimate_smoothed_delay(predictions, "customer_state"),
        "customer_state",
    )
    predictions = materialize(_apply_delay(with_state_delay))

    order_sellers = lookup_join(
        shipments.select("order_id", "seller_id"), predictions, "order_id"
    )
    with_seller_delay = lookup_join(
        order_sellers.filter(~order_sellers.is_training),
        _estimate_smoothed_delay(order_sellers, "seller_id"),
        "seller_id",
    )
    scored_orders = _apply_delay(
        with_seller_delay.groupBy(*predictions.columns).agg(
            F.max("delay").alias("delay")
        )
    )

    residual_stddev = (
        predictions.filter("is_training")
        .agg(stddev(log_days_taken - col("expected")))
        .first()[0]
    )
    logistic_scale = max(residual_stddev or 0.0, _MIN_SPREAD) * math.sqrt(3) / math.pi
    log_margin = _log_days(col("days_promised") + 0.5) - col("expected")
    return scored_orders.select(
        "order_id",
        (col("days_taken") > col("days_promised")).alias("is_late"),
        (1 / (1 + exp(log_margin / logistic_scale))).alias("late_probability"),
    )


def _build_shipments(orders: DataFrame, items: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per order and seller. Orders without items get one row with a null seller."""
    order_timestamps = orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.max("order_purchase_timestamp").alias("bought"),
        F.max("order_estimated_delivery_date").alias("promised"),
        F.max("order_delivered_customer_date").alias("delivered"),
    )
    is_training = utc_date("bought") < cutoff
    has_training_label = (utc_date("delivered") < cutoff) & (
        col("delivered") >= col("bought")
    )
    valid_orders = order_timestamps.dropna().filter(~is_training | has_training_label)
    durations = valid_orders.select(
        "order_id",
        "customer_id",
        is_training.alias("is_training"),
        days_between("bought", "delivered").alias("days_taken"),
        days_between("bought", "promised").alias("days_promised"),
    )
    order_items = many_to_many_join(
        durations, items.select("order_id", "seller_id"), "order_id"
    )
    return order_items.groupBy(*order_items.columns).agg(
        nullifzero(count("seller_id")).alias("units")
    )


def _log_days(days: Column | str) -> Column:
    return log1p(greatest(days, lit(0)))


def _estimate_smoothed_delay(df: DataFrame, key: str) -> DataFrame:
    """Return the mean training residual against ``expected`` per key, shrunk towards 0."""
    residual = _log_days("days_taken") - col("expected")
    delay = F.sum(residual) / (count("*") + _PRIOR_ORDERS)
    return df.filter("is_training").groupBy(key).agg(delay.alias("delay"))


def _apply_delay(df: DataFrame) -> DataFrame:
    return df.withColumn("expected", col("expected") + zeroifnull("delay")).drop(
        "delay"
    )
