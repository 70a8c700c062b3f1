"""Tests that models beat simple baselines on holdout data, with no leakage past the cutoff."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
from pyspark.sql.functions import col, expr, sort_array, when

from orderloom.analytics.attributes import with_route
from orderloom.analytics.queries import depot_site_clusters
from orderloom.functions.dates import utc_date
from orderloom.models import (
    demand,
    freight,
    late_delivery,
    queries,
    recommendations,
    reviews,
)
from orderloom.models.queries import TRAINING_CUTOFF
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
from tests import samples
from tests.compare import (
    assert_rows_equal,
    assert_frames_equal,
    to_sorted_rows,
    run_sql,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def query_scalar(exports, sql):
    [(value,)] = to_sorted_rows(run_sql(exports, sql))
    return value


def compute_roc_auc(labels, probabilities):
    assert probabilities.between(0, 1).all()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (probabilities.rank()[labels].mean() - (positives + 1) / 2) / negatives


def modify_after_cutoff(df, cutoff, column, replacement_expr):
    is_holdout = utc_date("order_purchase_timestamp") >= cutoff
    return df.withColumn(
        column, when(is_holdout, expr(replacement_expr)).otherwise(col(column))
    )


def test_late_orders_get_higher_probabilities(spark, large_exports):
    predictions_df = queries.late_delivery_model(spark, large_exports)
    holdout_sql = """
        SELECT
            order_id,
            max(order_delivered_customer_date)::DATE > max(order_estimated_delivery_date)::DATE
                AS is_late
        FROM $conform_orders
        GROUP BY order_id
        HAVING is_late IS NOT NULL AND max(order_purchase_timestamp) >= '2022-09-01'
    """
    assert_frames_equal(
        predictions_df.drop("late_probability"), run_sql(large_exports, holdout_sql)
    )
    predictions_df = to_pandas(predictions_df)
    assert (
        compute_roc_auc(predictions_df.is_late, predictions_df.late_probability) > 0.85
    )


def test_late_delivery_model_does_not_leak_holdout_delivery_dates(spark, tiny_exports):
    shop = open_shop(spark, tiny_exports)
    orders_df, *other_dfs = map(
        shop.conformed, (ORDERS, ITEMS, CUSTOMERS, SELLERS, GEOLOCATION)
    )
    column = "order_delivered_customer_date"
    delayed_df = modify_after_cutoff(
        orders_df, TRAINING_CUTOFF, column, f"{column} + INTERVAL 50 DAYS"
    )
    prediction_dfs = (
        late_delivery.predict_lateness(df, *other_dfs, TRAINING_CUTOFF)
        for df in (orders_df, delayed_df)
    )
    assert_frames_equal(
        *(predictions_df.drop("is_late") for predictions_df in prediction_dfs)
    )


def test_freight_model_does_not_leak_holdout_freight_values(spark, tiny_exports):
    shop = open_shop(spark, tiny_exports)
    location_dfs = map(shop.conformed, (CUSTOMERS, SELLERS, GEOLOCATION))
    items_df = with_route(shop.star(ITEM_FACTS), *location_dfs)
    inflated_df = modify_after_cutoff(
        items_df, TRAINING_CUTOFF, "freight_value", "freight_value * 3F"
    )
    prediction_dfs = (
        freight.predict_freight(df, TRAINING_CUTOFF) for df in (items_df, inflated_df)
    )
    assert_frames_equal(*(df.drop("freight_value") for df in prediction_dfs))


def test_negative_reviews_get_higher_probabilities(spark, large_exports):
    predictions_df = queries.review_sentiment_model(spark, large_exports)
    holdout_sql = """
        SELECT review_id, order_id, review_score <= 2 AS is_negative
        FROM $conform_order_reviews
        WHERE review_score BETWEEN 1 AND 5
            AND review_comment_message IS NOT NULL
            AND review_creation_date >= '2022-09-01'
    """
    assert_frames_equal(
        predictions_df.drop("negative_probability"), run_sql(large_exports, holdout_sql)
    )
    predictions_df = to_pandas(predictions_df)
    assert (
        compute_roc_auc(predictions_df.is_negative, predictions_df.negative_probability)
        > 0.9
    )


def test_sentiment_ignores_case_and_does_not_truncate_text(spark):
    # Synthetic reviews.
    train_rows = [("r", "o", "1", None, "péssimo", "2022-01-01")] * 3
    train_rows += [("r", "o", "5", "ótimo", "", "2022-01-01")] * 3
    texts = {
        "lower": "péssimo",
        "upper": "PÉSSIMO!",
        "long": "hm " * 9_000 + "péssimo",
        "none": "",
    }
    holdout_rows = [
        (review_id, "o", "3", None, text, "2022-09-01")
        for review_id, text in texts.items()
    ]
    reviews_df = samples.conformed(spark, REVIEWS, train_rows + holdout_rows)
    predictions_df = reviews.predict_sentiment(reviews_df, TRAINING_CUTOFF)
    probabilities = dict(
        to_sorted_rows(predictions_df.select("review_id", "negative_probability"))
    )
    assert (
        probabilities["lower"]
        == probabilities["upper"]
        == probabilities["long"]
        > probabilities["none"]
        == 0.5
    )


def test_topics_separate_negative_and_positive_reviews(spark):
    # Synthetic reviews.
    words_by_score = {
        1: ["broken", "late", "missing", "refund"],
        5: ["fast", "great", "lovely", "thanks"],
    }
    rng = random.Random(3)
    rows = [
        ("r", "o", str(score), None, " ".join(rng.choices(words, k=8)))
        for score, words in list(words_by_score.items()) * 150
    ]
    topics_df = reviews.find_topics(
        samples.conformed(spark, REVIEWS, rows), topics=2, top_words=4
    )
    assert_rows_equal(
        topics_df.select(
            sort_array("top_words"), "review_count", "avg_score", "low_score_share"
        ),
        [
            (tuple(words_by_score[1]), 150, 1.0, 1.0),
            (tuple(words_by_score[5]), 150, 5.0, 0.0),
        ],
    )


def test_topics_count_all_commented_reviews_with_large_vocabulary(spark):
    # Synthetic reviews.
    texts = [*(f"word{number}" for number in range(15_000)), "...", "", None]
    reviews_df = samples.conformed(
        spark, REVIEWS, [("r", "o", "3", None, text) for text in texts]
    )
    counts = dict(
        to_sorted_rows(
            reviews.find_topics(reviews_df).select("topic_id", "review_count")
        )
    )
    assert counts.pop(None) == 2
    assert sum(counts.values()) == 15_000


def test_survey_topics_include_multiple_negative_and_positive_topics(
    spark, large_exports
):
    topics_df = to_pandas(queries.survey_topics(spark, large_exports)).query(
        "review_count > 100"
    )
    assert (topics_df.low_score_share > 0.6).sum() >= 2 and (
        topics_df.low_score_share < 0.15
    ).sum() >= 2


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(5)
    products = [f"p{number:03d}" for number in range(150)]
    products_by_buyer = {
        f"b{n}": set(rng.choices(products[:25], k=rng.randint(1, 5)))
        for n in range(120)
    }
    products_by_buyer |= {
        "all": {*products},
        "most": {*products} - {*products[::40]},
        "top": {*products[:70]},
    }

    buyer_counts = Counter(
        product for purchased in products_by_buyer.values() for product in purchased
    )
    anchors = {
        buyer: min(purchased, key=lambda p: (-buyer_counts[p], p))
        for buyer, purchased in products_by_buyer.items()
    }
    co_purchase_counts = defaultdict(Counter)
    for buyer, anchor in anchors.items():
        for product in products_by_buyer[buyer] - {anchor}:
            co_purchase_counts[anchor][product] += 1
            co_purchase_counts[product][anchor] += 1

    def rank_products(anchor):
        def score_product(product):
            count = co_purchase_counts[anchor][product]
            affinity = count / (
                co_purchase_counts[anchor].total() + recommendations.PRIOR_LINKS
            )
            has_min_support = count >= recommendations.MIN_LINK_BUYERS
            return buyer_counts[product] / buyer_counts.total() + (
                affinity if has_min_support else 0
            )

        return sorted(products, key=lambda product: (-score_product(product), product))

    expected = []
    for buyer, anchor in anchors.items():
        candidates = [
            product
            for product in rank_products(anchor)
            if product not in products_by_buyer[buyer]
        ]
        expected += [
            (buyer, rank, product) for rank, product in enumerate(candidates[:10], 1)
        ]

    items = [
        (buyer, "1", product, "s1")
        for buyer in products_by_buyer
        for product in products_by_buyer[buyer]
    ]
    orders_df = samples.conformed(
        spark, ORDERS, [(buyer, buyer, "", "2022-01-01") for buyer in products_by_buyer]
    )
    purchases_df = orders_df.withColumnRenamed("customer_id", "customer_unique_id")
    items_df = samples.conformed(spark, ITEMS, items + items[::3])
    assert_rows_equal(
        recommendations.recommend(items_df, purchases_df, TRAINING_CUTOFF), expected
    )


def test_demand_forecast_does_not_leak_future_sales(spark, tiny_exports):
    shop = open_shop(spark, tiny_exports)
    start_date = date(2022, 6, 1)
    facts_df = shop.star(ITEM_FACTS)
    products_df = shop.conformed(PRODUCTS)
    history_df = facts_df.where(utc_date("order_purchase_timestamp") < start_date)
    forecast_dfs = (
        demand.forecast_units(df, products_df, start_date)
        for df in (facts_df, history_df)
    )
    assert_frames_equal(*(df.drop("actual_units") for df in forecast_dfs))


def test_forecast_trend_uses_full_history():
    recent_sales = {day: 10 for day in range(-364, 0)}
    assert np.allclose(demand.forecast_daily_totals(recent_sales, 7), 10)
    assert np.allclose(
        demand.forecast_daily_totals(recent_sales | {-19_000: 1, -700_000: 1}, 7), 10
    )
    assert np.allclose(
        demand.forecast_daily_totals({day - 700: 10 for day in recent_sales}, 7), 10
    )

    weekly_peak_sales = {day: 10 + 30 * (day % 7 == 0) for day in range(-728, -364)}
    first_day, second_day = demand.forecast_daily_totals(
        recent_sales | weekly_peak_sales, 2
    )
    assert first_day > 1.5 * second_day
    low_early_sales = {day: 1 for day in range(-1456, -364)}
    assert min(demand.forecast_daily_totals(recent_sales | low_early_sales, 7)) > 10


def test_depot_clusters_beat_single_centroid_baseline(spark, small_exports):
    locations = """
        SELECT customer_zip_code_prefix, count(DISTINCT customer_id) AS customer_count, lat, lng
        FROM $conform_customers JOIN $zip_positions ON customer_zip_code_prefix = zip_code_prefix
        WHERE lat IS NOT NULL
        GROUP BY ALL
    """
    locations = run_sql(small_exports, locations).to_pandas()
    assignments_df = to_pandas(depot_site_clusters(spark, small_exports)).merge(
        locations, how="outer"
    )
    assert len(assignments_df) == len(locations)
    assert set(assignments_df.site_id) == set(range(8))

    coords = assignments_df[["lat", "lng"]].to_numpy()
    weights = assignments_df.customer_count.to_numpy()
    cluster_sse = (
        weights @ (coords - assignments_df[["site_lat", "site_lng"]].to_numpy()) ** 2
    )
    baseline_sse = weights @ (coords - np.average(coords, 0, weights)) ** 2
    assert cluster_sse.sum() < 0.25 * baseline_sse.sum()
