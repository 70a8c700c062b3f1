"""Geographic reports: shipping lanes, nearest sellers and candidate depot sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from orderloom.analytics.attributes import get_zip_centroids, with_route
from orderloom.functions.amounts import finite_or_null
from orderloom.operators.clustering import cluster
from orderloom.operators.nearest import with_nearest_site
from orderloom.storage.scratch import materialize

_DEPOT_TOLERANCE_DEGREES = 0.005


def aggregate_shipping_lanes(
    item_facts: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Aggregate units, average distance and average freight by seller state and customer state."""
    routes = with_route(item_facts, customers, sellers, geolocation)
    return routes.groupBy("seller_state", "customer_state").agg(
        count("*").alias("units"),
        count("distance_km").alias("located_units"),
        avg("distance_km").alias("avg_distance_km"),
        avg(finite_or_null("freight_value")).alias("avg_freight"),
    )


def find_nearest_sellers(
    customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Find the nearest seller to each geocoded customer zip prefix, with no distance limit.

    A seller with multiple addresses is a candidate at each of them.
    """
    centroids = get_zip_centroids(geolocation)
    sites = (
        sellers.groupBy(col("seller_zip_code_prefix").alias("zip_code_prefix"))
        .agg(F.min("seller_id").alias("site_id"))
        .join(centroids, "zip_code_prefix")
    )
    nearest_df = with_nearest_site(_count_customers_by_zip(customers, centroids), sites)
    return nearest_df.withColumnRenamed("site_id", "seller_id").drop("lat", "lng")


def cluster_depot_sites(
    customers: DataFrame, geolocation: DataFrame, num_sites: int = 8
) -> DataFrame:
    """Cluster geocoded zip prefixes around ``num_sites`` depot sites, weighted by customer count."""
    zip_counts = materialize(
        _count_customers_by_zip(customers, get_zip_centroids(geolocation))
    )
    return cluster(
        zip_counts, "customer_count", num_sites, _DEPOT_TOLERANCE_DEGREES
    ).drop("lat", "lng")


def _count_customers_by_zip(customers: DataFrame, centroids: DataFrame) -> DataFrame:
    zip_col = "customer_zip_code_prefix"
    counts = customers.groupBy(zip_col).agg(
        count_distinct("customer_id").alias("customer_count")
    )
    return counts.join(centroids.withColumnRenamed("zip_code_prefix", zip_col), zip_col)
