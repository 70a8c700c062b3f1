"""Cluster comments by topic with a multinomial mixture model fitted on the full corpus.

No words are dropped. Feature hashing keeps the model size fixed regardless of vocabulary size, and
each expectation maximisation (EM) iteration is a single pass with partial aggregation. Several
random restarts share those passes, and the best fit is kept.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from orderloom.operators.joins import lookup_join
from orderloom.storage.scratch import materialize

NUM_FEATURES = 1 << 16
NUM_RESTARTS = 4
NUM_ITERATIONS = 10

_SMOOTHING = 0.5
# Trades off a word's frequency in a topic against its specificity to that topic
# (the relevance metric of Sievert and Shirley, 2014).
_FREQUENCY_WEIGHT = 0.3


def assign_topics(comments: DataFrame, num_topics: int, seed: int = 0) -> DataFrame:
    """Add the most likely ``topic_id`` for each row's ``words``, or null if it has no words."""
    hashed_words = transform(
        "words", lambda word: pmod(F.hash(word), lit(NUM_FEATURES))
    )
    # Append a bias feature to each comment. Its weights are the topic priors.
    featurized = comments.withColumn(
        "features", array_append(hashed_words, NUM_FEATURES)
    )
    corpus = materialize(featurized)

    weights = np.random.default_rng(seed).standard_normal(
        (NUM_RESTARTS, num_topics, NUM_FEATURES + 1)
    )
    weights[..., NUM_FEATURES] = 0
    for _ in range(NUM_ITERATIONS):
        expected_counts = _compute_expected_counts(corpus, weights)
        weights = _compute_log_probabilities(expected_counts)
    best_weights = weights[(expected_counts * weights).sum(axis=(1, 2)).argmax()]

    @arrow_udf("int")
    def predict_topic(features: pa.Array) -> pa.Array:
        offsets = features.offsets.to_numpy()[:-1]
        feature_ids = features.flatten().to_numpy()
        scores = np.add.reduceat(
            best_weights[:, feature_ids], offsets - offsets[0], axis=1
        )
        return pa.array(scores.argmax(axis=0), pa.int32())

    topic_id = when(size("features") > 1, predict_topic("features"))
    return corpus.withColumn("topic_id", topic_id).drop("features")


def get_top_words(comments: DataFrame, num_words: int) -> DataFrame:
    """Return the ``top_words`` per ``topic_id`` by relevance, as raw counts favour stop words."""
    topic_words = comments.select("topic_id", explode("words").alias("word"))
    topic_words = topic_words.groupBy("topic_id", "word").count()
    word_totals = topic_words.groupBy("word").agg(F.sum("count").alias("overall"))
    relevance = col("count") / F.pow("overall", 1 - _FREQUENCY_WEIGHT)
    rank = row_number().over(
        Window.partitionBy("topic_id").orderBy(relevance.desc(), "word")
    )
    top_words = (
        lookup_join(topic_words, word_totals, "word")
        .withColumn("place", rank)
        .filter(f"place <= {num_words:d}")
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("topic_id").agg(sorted_words.alias("top_words"))


def _compute_expected_counts(comments: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute expected feature counts per restart and topic under the given weights (E-step)."""
    broadcast_weights = comments.sparkSession.sparkContext.broadcast(
        weights.astype(np.float32)
    )
    num_restarts, num_topics, feature_dim = weights.shape

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_restarts * num_topics, feature_dim))
        topic_weights = broadcast_weights.value.reshape(-1, feature_dim)
        for batch in filter(len, batches):
            offsets, feature_ids = batch[0].offsets.to_numpy(), batch[
                0
            ].flatten().to_numpy().astype(int)
            scores = [
                np.add.reduceat(row[feature_ids], offsets[:-1] - offsets[0])
                for row in topic_weights
            ]
            scores = np.reshape(scores, (num_restarts, num_topics, -1))
            exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            posteriors = (exp_scores / exp_scores.sum(axis=1, keepdims=True)).reshape(
                len(topic_weights), -1
            )
            for topic_counts, posterior in zip(counts, posteriors, strict=True):
                topic_counts += np.bincount(
                    feature_ids, np.repeat(posterior, np.diff(offsets)), feature_dim
                )
        active_features = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [active_features, *np.ascontiguousarray(counts[:, active_features])],
            ["feature", *count_cols],
        )

    count_cols = [f"uses_{index}" for index in range(num_restarts * num_topics)]
    schema = ", ".join(["feature long", *(f"{name} double" for name in count_cols)])
    partial_counts = comments.select("features").mapInArrow(
        compute_partial_counts, schema
    )
    features, *sums = (
        partial_counts.groupBy("feature").sum(*count_cols).toArrow().columns
    )
    broadcast_weights.destroy()
    counts = np.zeros((len(count_cols), feature_dim))
    counts[:, features.to_numpy()] = [column.to_numpy() for column in sums]
    return counts.reshape(weights.shape)


def _compute_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Compute each topic's smoothed feature log probabilities and log prior (M-step)."""
    word_counts, topic_sizes = np.split(counts + _SMOOTHING, [NUM_FEATURES], axis=2)
    vocab_size = np.count_nonzero(counts.any(axis=(0, 1))) + 1
    totals = (
        counts[..., :NUM_FEATURES].sum(axis=2, keepdims=True) + _SMOOTHING * vocab_size
    )
    return np.log(
        np.dstack(
            [word_counts / totals, topic_sizes / topic_sizes.sum(axis=1, keepdims=True)]
        )
    )
