"""Skew-resistant equi-joins.

Adaptive query execution (AQE) splits keys that are skewed on the left side. It can only do so when
the join has a dedicated shuffle on both sides, which ``lookup_join``, ``semi_join`` and
``anti_join`` ensure. Spark never handles right-side skew in a left join, or skew in the join
output, so ``many_to_many_join`` salts those keys.

Tables get no broadcast hints: Spark broadcasts a side if it is under the session's threshold, and
shuffles it otherwise. The only hint is for a fixed-size bitmap.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from orderloom.functions.identifiers import quoted
from orderloom.operators.skew import (
    SKEW_THRESHOLD,
    materialize_if_nonempty,
    find_frequent_keys,
    is_broadcastable,
)
from orderloom.storage.scratch import materialize

JoinKey = str | Sequence[str]

# With 64-bit words, ten million keys give a false positive rate of 7%.
_BITMAP_WORDS = 1 << 21
# Output-to-input row ratio above which a task's keys are worth splitting.
_FAN_OUT_THRESHOLD = 100
_TILES_PER_TASK = 8
_MAX_TASKS = 100_000

_join_counter = itertools.count(1)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: JoinKey, how: str = "left"
) -> DataFrame:
    """Join a lookup table that has one row, or a small bounded number of rows, per key.

    The join is null-safe: null keys match each other.
    """
    renamed = {name: f"_lookup_{name}" for name in _get_key_columns(key)}
    key_pairs = [tuple(map(quoted, pair)) for pair in renamed.items()]
    condition = expr(
        " AND ".join(
            [*map(" <=> ".join, key_pairs), _make_shuffle_isolation_key(*key_pairs[0])]
        )
    )
    return df.join(lookup_df.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame, key: JoinKey) -> DataFrame:
    """Return the rows whose key exists in ``keys_df``."""
    return lookup_join(df, keys_df.select(*_get_key_columns(key)), key, "semi")


def prefiltered_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table with few matches, without shuffling most unmatched rows."""
    return semi_join(prefilter_by_keys(df, keys_df, key), keys_df, key)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter out most rows whose key is not in ``keys_df`` before a shuffle.

    If the keys are too large to broadcast, a bitmap of their hashes is probed during the scan. The
    key must have the same type on both sides.
    """
    return df if is_broadcastable(keys_df) else _bitmap_join(df, keys_df, key, "semi")


def sparse_lookup_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run ``lookup_join`` on wide rows with few matches, without shuffling most unmatched rows."""
    if is_broadcastable(lookup_df):
        return lookup_join(df, lookup_df, key)
    candidates, unmatched = (
        _bitmap_join(df, lookup_df, key, how) for how in ("semi", "anti")
    )
    return lookup_join(candidates, lookup_df, key).unionByName(
        unmatched, allowMissingColumns=True
    )


def anti_join(df: DataFrame, keys_df: DataFrame, key: JoinKey) -> DataFrame:
    """Return the rows whose key does not exist in ``keys_df``."""
    return lookup_join(df, keys_df.select(*_get_key_columns(key)), key, "anti")


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, limit: int = SKEW_THRESHOLD
) -> DataFrame:
    """Left-join two DataFrames that may both have any number of rows per key.

    Spark splits a join by input size, but a key's cost is the product of its row counts on both
    sides. A key is therefore salted into tiles if it has more than about ``limit`` right rows, or
    produces more than ``100 * limit`` output rows. All other keys use a regular join.
    """
    max_output_rows = _FAN_OUT_THRESHOLD * limit
    hot_keys = _find_hot_join_keys(left, right, key, limit, max_output_rows)
    if hot_keys is None:
        return left.join(right, key, "left")
    salted = _tiled_join(
        semi_join(left, hot_keys, key),
        semi_join(right, hot_keys, key),
        key,
        max_output_rows / 4,
    )
    unsalted = anti_join(left, hot_keys, key).join(
        anti_join(right, hot_keys, key), key, "left"
    )
    return unsalted.unionByName(salted)


def repartitioned_join(
    left: DataFrame, right: DataFrame, key: JoinKey, min_partitions: int = 1
) -> DataFrame:
    """Run a high fan-out inner join across all shuffle partitions.

    Both sides are explicitly repartitioned to the shuffle partition count, or ``min_partitions`` if
    greater. Otherwise AQE would coalesce the partitions based on their small input size.
    """
    num_partitions = max(
        min_partitions, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    left, right = (
        df.repartition(num_partitions, *_get_key_columns(key)) for df in (left, right)
    )
    return left.join(right, _get_key_columns(key))


def _find_hot_join_keys(
    left: DataFrame, right: DataFrame, key: str, limit: int, max_output_rows: int
) -> DataFrame | None:
    """Return the keys with too many right rows or output rows, or None if there are none.

    The left side is counted only for keys that are frequent on the right, and only if any exist.
    """
    frequency_threshold = min(math.ceil(limit / 10), _FAN_OUT_THRESHOLD)
    frequent_keys = find_frequent_keys(
        right.filter(isnotnull(key)), key, frequency_threshold
    )
    if frequent_keys is None:
        return None
    left_counts = (
        prefiltered_semi_join(left.select(key), frequent_keys, key)
        .groupBy(key)
        .agg(count("*").alias("n"))
    )
    is_hot = (col("count") > limit) | (col("count") * col("n") > max_output_rows)
    return materialize_if_nonempty(
        frequent_keys.join(left_counts, key, "left").filter(is_hot).select(key)
    )


def _bitmap_join(df: DataFrame, keys_df: DataFrame, key: str, how: str) -> DataFrame:
    word_index = pmod(shiftright(xxhash64(key), 6), lit(_BITMAP_WORDS))
    mask = call_function("shiftleft", lit(1).cast("bigint"), pmod(xxhash64(key), 64))
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) != 0)
    return df.join(broadcast(bitmap), is_set, how)


def _tiled_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_tile: float
) -> DataFrame:
    """Inner-join with both sides salted, so each bucket pair yields about ``rows_per_tile`` rows."""
    # Salt by row position so that exact duplicates are distributed too. Materialize the salt
    # before use, because a retried task could read its rows in a different order.
    salt = xxhash64(monotonically_increasing_id())
    left, right = (materialize(df.withColumn("_salt", salt)) for df in (left, right))
    left_counts, right_counts = (df.groupBy(key).count() for df in (left, right))
    key_counts = left_counts.toDF(key, "_lefts").join(
        right_counts.toDF(key, "_rights"), key
    )
    right_buckets = ceil(col("_rights") / math.sqrt(rows_per_tile))
    left_buckets = ceil(col("_lefts") / rows_per_tile * col("_rights") / right_buckets)
    grid = key_counts.select(
        key, left_buckets.alias("_left"), right_buckets.alias("_right")
    )
    grid = materialize(grid.withColumn("_grid", monotonically_increasing_id()))
    [num_tiles] = grid.agg(zeroifnull(F.sum(col("_left") * col("_right")))).first()

    def assign_tiles(
        df: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        bucketed = lookup_join(df, grid, key, "inner").withColumn(
            bucket_col, pmod("_salt", bucket_col)
        )
        other_buckets = explode(sequence(lit(0), col(other_bucket_col) - 1))
        return bucketed.withColumn(other_bucket_col, other_buckets).drop("_salt")

    tile_key = ["_grid", "_left", "_right"]
    left, right = assign_tiles(left, "_left", "_right"), assign_tiles(
        right, "_right", "_left"
    )
    num_tasks = min(num_tiles // _TILES_PER_TASK, _MAX_TASKS)
    return repartitioned_join(left, right.drop(key), tile_key, num_tasks).drop(
        *tile_key
    )


def _make_shuffle_isolation_key(left_col: str, right_col: str) -> str:
    """Build an equality condition on a constant join key that is unique to this join.

    Spark does not split skewed keys in a shuffle shared with an adjacent join or aggregation, and
    this key prevents that sharing. The columns are referenced only to avoid constant folding.
    """
    join_id = next(_join_counter)
    return " = ".join(
        f"substr('{join_id}', hash({column}) & 0)" for column in (left_col, right_col)
    )


def _get_key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
