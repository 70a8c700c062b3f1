"""Predict the freight cost of an item from its size, price and route."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt

from orderloom.functions.amounts import finite_or_null
from orderloom.functions.dates import utc_date
from orderloom.models.regression import fit_linear
from orderloom.storage.scratch import materialize

_PASSTHROUGH_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "freight_value",
)
_FEATURE_COLUMNS = ("product_weight_g", "product_volume_cm3", "price", "distance_km")


def predict_freight(routed_items: DataFrame, cutoff: date) -> DataFrame:
    """Train on items purchased before ``cutoff`` and predict for those purchased on or after it.

    Requires item facts with a ``distance_km`` column. Rows without a valid freight value are
    dropped. The model is linear in square roots, which damps outliers and keeps predictions
    non-negative.
    """
    is_training = (utc_date("order_purchase_timestamp") < cutoff).alias("is_training")
    valid_items = routed_items.filter(finite_or_null("freight_value") >= 0)
    dataset = materialize(
        valid_items.select(*_PASSTHROUGH_COLUMNS, *_FEATURE_COLUMNS, is_training)
    )

    sqrt_weight, sqrt_volume, sqrt_price, sqrt_distance = map(
        _safe_sqrt, _FEATURE_COLUMNS
    )
    km = col("distance_km")
    features = [
        sqrt_weight,
        sqrt_volume,
        sqrt_price,
        sqrt_distance,
        km,
        sqrt_weight * km,
        sqrt_volume * km,
    ]
    sqrt_prediction = fit_linear(
        dataset.filter(dataset.is_training), features, _safe_sqrt("freight_value")
    )
    prediction = F.pow(greatest(sqrt_prediction, lit(0.0)), 2).alias(
        "predicted_freight"
    )
    return dataset.filter(~dataset.is_training).select(
        *_PASSTHROUGH_COLUMNS, prediction
    )


def _safe_sqrt(measure: str) -> Column:
    return finite_or_null(sqrt(measure))
