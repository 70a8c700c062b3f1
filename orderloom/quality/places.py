"""Audits of addresses and coordinates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, first

from orderloom.functions.geo import great_circle_km, is_on_globe
from orderloom.functions.text import normalize_text
from orderloom.operators.combine import union_all
from orderloom.operators.joins import lookup_join
from orderloom.operators.quantiles import Quantile, exact_quantiles


def find_outlier_points(
    geolocation: DataFrame, max_km: float = 50, min_points: int = 3
) -> DataFrame:
    """Find points more than ``max_km`` from the median position of their zip prefix.

    Invalid coordinates are excluded, as are prefixes with too few points for a robust median.
    """
    points = (
        geolocation.select(
            "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
        )
        .toDF("zip_code_prefix", "lat", "lng")
        .filter(is_on_globe("lat", "lng"))
    )
    medians = {"median_lat": Quantile("lat", 0.5), "median_lng": Quantile("lng", 0.5)}
    centres = exact_quantiles(points, "zip_code_prefix", medians)
    robust_centres = centres.filter(col("count") >= min_points).drop("count")
    return (
        lookup_join(points, robust_centres, "zip_code_prefix", "inner")
        .withColumn("distance_km", great_circle_km("lat", "lng", *medians))
        .filter(col("distance_km") > max_km)
    )


def standardize_city_spellings(
    customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Map each spelling of a city to its most frequent spelling within the state.

    Spellings are grouped if they differ only in case, accents, whitespace or Unicode form. Rows
    are aggregated first, so later steps scale with distinct spellings rather than addresses.
    """
    tables = {"customer": customers, "seller": sellers, "geolocation": geolocation}
    addresses = union_all(
        df.select(f"{prefix}_state", f"{prefix}_city").toDF("state", "city")
        for prefix, df in tables.items()
    )
    spellings = (
        addresses.dropna().groupBy("state", "city").agg(count("*").alias("row_count"))
    )
    frequency_window = Window.partitionBy("state", "city_key").orderBy(
        desc("row_count"), "city"
    )
    normalized = spellings.withColumn("city_key", normalize_text("city"))
    return normalized.withColumn("standard_city", first("city").over(frequency_window))
