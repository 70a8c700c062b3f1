"""Model queries over a data directory. Training uses only data before the UTC cutoff, if any."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics.attributes import get_purchases, with_route
from orderloom.models import demand, freight, late_delivery, recommendations, reviews
from orderloom.operators.conform import get_conformed_rows
from orderloom.plans.shop import open_shop
from orderloom.plans.star import ITEM_FACTS
from orderloom.schema import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from orderloom.sources.exports import SURVEY_REVIEWS

# By default the last four months of the exports are held out, and for demand the last four weeks.
TRAINING_CUTOFF = date(2022, 9, 1)
FORECAST_CUTOFF = date(2022, 12, 4)

# Survey responses are longer than reviews and cover more topics.
NUM_SURVEY_TOPICS = 12


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each holdout order's probability of late delivery as of purchase time."""
    shop = open_shop(spark, data_dir)
    tables = map(shop.conformed, (ORDERS, ITEMS, CUSTOMERS, SELLERS, GEOLOCATION))
    return late_delivery.predict_lateness(*tables, cutoff)


def freight_cost_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual freight cost for each holdout item."""
    shop = open_shop(spark, data_dir)
    location_tables = map(shop.conformed, (CUSTOMERS, SELLERS, GEOLOCATION))
    return freight.predict_freight(
        with_route(shop.star(ITEM_FACTS), *location_tables), cutoff
    )


def review_sentiment_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each holdout review is negative, using only its text."""
    return reviews.predict_sentiment(
        open_shop(spark, data_dir).conformed(REVIEWS), cutoff
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics of all review comments, with score statistics per topic."""
    return reviews.find_topics(open_shop(spark, data_dir).conformed(REVIEWS))


def survey_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics of deduplicated survey responses, with score statistics per topic."""
    responses = get_conformed_rows(SURVEY_REVIEWS.read(spark, data_dir), REVIEWS)
    return reviews.find_topics(
        responses.drop("response_id").distinct(), NUM_SURVEY_TOPICS
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Rank the top ten products that each buyer has not yet purchased."""
    shop = open_shop(spark, data_dir)
    purchases = get_purchases(shop.conformed(ORDERS), shop.conformed(CUSTOMERS))
    return recommendations.recommend(shop.conformed(ITEMS), purchases, cutoff)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return daily forecast and actual units per category for the four weeks from ``cutoff``."""
    shop = open_shop(spark, data_dir)
    return demand.forecast_units(
        shop.star(ITEM_FACTS), shop.conformed(PRODUCTS), cutoff
    )
