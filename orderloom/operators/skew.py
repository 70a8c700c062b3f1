"""Detect skewed keys, which have too many rows for a single task.

Counts are estimated from a sample of the key columns. They are only used to choose between
equivalent plans, so sampling does not affect results.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from orderloom.storage.scratch import materialize

SKEW_THRESHOLD = 10_000
# Expected sample count for a key at the limit. A key at twice the limit is missed once in 10^14.
_SAMPLES_AT_LIMIT = 100
# With this smaller sample, a key at three times the limit is missed once in 10^5.
_COARSE_SAMPLES_AT_LIMIT = 10
_SMALL_ROW_COUNT = 10_000
_UNKNOWN_BYTES = 2**63 - 1


def is_skewed(df: DataFrame, key: str, limit: int = SKEW_THRESHOLD) -> bool:
    """Return whether any key exceeds about ``limit`` rows. Always false for broadcastable tables."""
    return (
        not is_broadcastable(df)
        and _find_keys_over_limit(df, key, limit, _SAMPLES_AT_LIMIT).count() > 0
    )


def find_skewed_keys(
    df: DataFrame, key: str, limit: int = SKEW_THRESHOLD
) -> DataFrame | None:
    """Return the keys exceeding about ``limit`` rows and their ``count``, or None if not skewed."""
    return (
        None
        if is_broadcastable(df)
        else materialize_if_nonempty(
            _find_keys_over_limit(df, key, limit, _SAMPLES_AT_LIMIT)
        )
    )


def find_frequent_keys(df: DataFrame, key: str, limit: int) -> DataFrame | None:
    """Like ``find_skewed_keys``, but use a smaller sample and also check broadcastable tables."""
    return materialize_if_nonempty(
        _find_keys_over_limit(df, key, limit, _COARSE_SAMPLES_AT_LIMIT)
    )


def materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialize a typically small DataFrame for reuse, or return None if it is empty."""
    head = df.limit(_SMALL_ROW_COUNT + 1).toArrow()
    if len(head) > _SMALL_ROW_COUNT:
        return materialize(df)
    return df.sparkSession.createDataFrame(head, df.schema) if len(head) else None


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without executing the query."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the estimated total size of the source tables, ignoring those of unknown size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def _find_keys_over_limit(
    df: DataFrame, key: str, limit: int, samples_at_limit: int
) -> DataFrame:
    fraction = min(1.0, samples_at_limit / limit)
    sampled_keys = df.select(key).sample(fraction=fraction, seed=0)
    counts = sampled_keys.groupBy(key).agg((count("*") / fraction).alias("count"))
    return counts.filter(col("count") > limit)
