"""Exact quantiles for groups of any size."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, percentile, when

from orderloom.operators.joins import semi_join, anti_join
from orderloom.operators.ranking import with_running_totals
from orderloom.operators.skew import find_skewed_keys

MAX_ROWS_IN_MEMORY = 100_000


class Quantile(NamedTuple):
    """A column's quantile, linearly interpolated at index ``p * (n - 1)`` of its sorted values."""

    column: str
    p: float


def exact_quantiles(
    df: DataFrame,
    key: str,
    quantiles: Mapping[str, Quantile],
    limit: int = MAX_ROWS_IN_MEMORY,
) -> DataFrame:
    """Compute the row ``count`` and the named quantiles per key. Values must not be null or NaN.

    Spark's ``percentile`` buffers all of a group's values in one task, so it is only used for
    groups of up to ``limit`` rows. Larger groups use distributed ranking.
    """
    skewed_keys = find_skewed_keys(df, key, limit)
    if skewed_keys is None:
        return _compute_quantiles_in_memory(df, key, quantiles)
    small_groups = _compute_quantiles_in_memory(
        anti_join(df, skewed_keys, key), key, quantiles
    )
    return small_groups.unionByName(
        _compute_quantiles_by_rank(semi_join(df, skewed_keys, key), key, quantiles)
    )


def _compute_quantiles_in_memory(
    df: DataFrame, key: str, quantiles: Mapping[str, Quantile]
) -> DataFrame:
    quantile_aggs = (
        percentile(*quantile).alias(name) for name, quantile in quantiles.items()
    )
    return df.groupBy(key).agg(count("*").alias("count"), *quantile_aggs)


def _compute_quantiles_by_rank(
    df: DataFrame, key: str, quantiles: Mapping[str, Quantile]
) -> DataFrame:
    columns = sorted({quantile.column for quantile in quantiles.values()})
    value_counts = (
        df.unpivot(key, columns, "column", "value")
        .groupBy(key, "column", "value")
        .count()
    )
    ranked = with_running_totals(
        value_counts, ["value"], ["count"], group_by=[key, "column"]
    )
    quantile_aggs = (
        _interpolate_quantile(quantile).alias(name)
        for name, quantile in quantiles.items()
    )
    return ranked.groupBy(key).agg(F.max("total_count").alias("count"), *quantile_aggs)


def _interpolate_quantile(quantile: Quantile) -> Column:
    position = quantile.p * (col("total_count") - 1)

    def value_at(index: Column) -> Column:
        is_at_or_after_index = (col("column") == quantile.column) & (
            col("running_count") > index
        )
        return F.min(when(is_at_or_after_index, col("value").cast("double")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
