"""Deduplicated attribute lookups for products, customers and sellers.

The sources contain duplicate IDs with conflicting values. Reports use the minimum non-null value
of each attribute, so lookup joins are deterministic and never fan out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.geo import great_circle_km
from orderloom.operators.joins import lookup_join
from orderloom.plans.star import compute_zip_centroids
from orderloom.storage.scratch import materialize


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return one row per ``product_id`` with its nullable ``category``."""
    return products.groupBy("product_id").agg(
        F.min("product_category_name").alias("category")
    )


def get_addresses(df: DataFrame, role: str) -> DataFrame:
    """Return the state and zip prefix for each ID. ``role`` is "customer" or "seller"."""
    address_cols = (f"{role}_state", f"{role}_zip_code_prefix")
    return df.groupBy(f"{role}_id").agg(
        *(F.min(name).alias(name) for name in address_cols)
    )


def get_purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return order rows with a purchase timestamp and a known buyer, adding ``customer_unique_id``.

    ``customer_unique_id`` identifies the buyer, who gets a new ``customer_id`` with each order.
    """
    buyers = (
        customers.dropna(subset="customer_unique_id")
        .groupBy("customer_id")
        .agg(F.min("customer_unique_id").alias("customer_unique_id"))
    )
    return lookup_join(
        orders.dropna(subset="order_purchase_timestamp"), buyers, "customer_id", "inner"
    )


def get_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return the centroid (``lat``, ``lng``) of each ``zip_code_prefix`` that has one.

    The result is materialized so that every use of a prefix sees identical coordinates.
    """
    return materialize(
        compute_zip_centroids(geolocation)
        .select("zip_code_prefix", "lat", "lng")
        .dropna()
    )


def with_route(
    df: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Add seller and customer states and coordinates, and the ``distance_km`` between them."""
    centroids = get_zip_centroids(geolocation)
    for role, role_df in (("seller", sellers), ("customer", customers)):
        zip_col = f"{role}_zip_code_prefix"
        role_centroids = centroids.toDF(zip_col, f"{role}_lat", f"{role}_lng")
        df = lookup_join(
            df,
            lookup_join(get_addresses(role_df, role), role_centroids, zip_col),
            f"{role}_id",
        )
    distance = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return df.withColumn("distance_km", distance)
