"""Mergeable sketches for computing estimates in a single scan, without shuffling the values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    spark_partition_id,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
_MERGE_GROUPS = 128


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    The values are hashed first, because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)


def distinct_estimate(sketch_col: Column | str) -> Column:
    """Aggregate the sketches into an estimate of their combined distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col, allowDifferentLgConfigK=True))


def partial_merge_key() -> Column:
    """Return a grouping key for a partial merge, so no task receives every partition's sketch."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
