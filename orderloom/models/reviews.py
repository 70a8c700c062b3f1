"""Language-agnostic sentiment and topic models for review text."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    log,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from orderloom.functions.amounts import fraction_where
from orderloom.functions.dates import utc_date
from orderloom.functions.text import tokenize
from orderloom.models.topics import get_top_words, assign_topics
from orderloom.operators.joins import lookup_join
from orderloom.storage.scratch import materialize

_TEXT_COLUMNS = ("review_comment_title", "review_comment_message")


def predict_sentiment(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Train a classifier for negative reviews (score 1 or 2) on those created before ``cutoff``.

    Returns the holdout reviews with their ``negative_probability``. Only reviews with a message
    and a score from 1 to 5 are used. The model is naive Bayes, stored as one row per word, so it
    needs no iterative training and no vocabulary limit.
    """
    review_cols = ["review_id", "order_id", "is_negative"]
    is_training = (utc_date("review_creation_date") < cutoff).alias("is_training")
    comment_id = monotonically_increasing_id().alias("comment")
    labelled = _prepare_comments(reviews).dropna(
        subset=["score", "review_comment_message"]
    )
    comments = materialize(
        labelled.select(comment_id, *review_cols, "words", is_training)
    )

    prior_log_odds, word_log_odds = _fit_log_odds(comments.filter("is_training"))
    holdout_words = comments.filter("NOT is_training").withColumn(
        "word", explode_outer("words")
    )
    log_odds = prior_log_odds + zeroifnull(F.sum("log_odds"))
    return (
        lookup_join(holdout_words, word_log_odds, "word")
        .groupBy("comment", *review_cols)
        .agg((1 / (1 + exp(-log_odds))).alias("negative_probability"))
        .drop("comment")
    )


def find_topics(
    reviews: DataFrame, topics: int = 6, top_words: int = 8, seed: int = 0
) -> DataFrame:
    """Return up to ``topics`` comment topics, each with its top words and score statistics.

    Each review with a title or message is assigned to one topic based on its full text. Reviews
    with no tokens are grouped under a null ``topic_id``. Scores outside 1 to 5 are excluded from
    the averages.
    """
    tokenized = _prepare_comments(reviews.dropna("all", subset=_TEXT_COLUMNS)).select(
        "words", "score", "is_negative"
    )
    comments = materialize(assign_topics(tokenized, topics, seed))
    topic_stats = comments.groupBy("topic_id").agg(
        count("*").alias("review_count"),
        avg("score").alias("avg_score"),
        fraction_where(col("is_negative")).alias("low_score_share"),
    )
    topic_summary = topic_stats.join(
        get_top_words(comments, top_words), "topic_id", "left"
    )
    top_words_or_empty = coalesce("top_words", array()).alias("top_words")
    return topic_summary.select(
        "topic_id", top_words_or_empty, *topic_stats.columns[1:]
    )


def _prepare_comments(reviews: DataFrame) -> DataFrame:
    score = when(col("review_score").between(1, 5), col("review_score"))
    text = concat_ws(" ", *_TEXT_COLUMNS)
    return reviews.withColumns(
        {"words": tokenize(text), "score": score, "is_negative": score <= 2}
    )


def _fit_log_odds(training_df: DataFrame) -> tuple[float, DataFrame]:
    """Return the prior log odds of a negative review and the log-likelihood ratio per ``word``.

    Counts use add-one smoothing. The ratios are decimals so that their sum is order-independent.
    """
    class_count_aggs = [
        (count_if("is_negative") + 1).alias("negative"),
        (count_if(~col("is_negative")) + 1).alias("other"),
    ]
    word_counts = (
        training_df.withColumn("word", explode("words"))
        .groupBy("word")
        .agg(*class_count_aggs)
    )
    word_counts = materialize(word_counts)
    review_counts = training_df.agg(*class_count_aggs).first()
    total_negative, total_other = word_counts.agg(
        F.sum("negative"), F.sum("other")
    ).first()
    likelihood_ratio = (col("negative") / total_negative) / (col("other") / total_other)
    word_log_odds = word_counts.select(
        "word", log(likelihood_ratio).cast("decimal(8, 6)").alias("log_odds")
    )
    return math.log(review_counts.negative / review_counts.other), word_log_odds
