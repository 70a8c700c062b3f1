"""Running totals over groups that are too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, zeroifnull

from orderloom.operators.joins import lookup_join
from orderloom.storage.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<col>`` and the group total ``total_<col>``.

    Rows are range-partitioned evenly. Each partition is summed independently, then offset by the
    sum of the preceding partitions. Only those per-partition sums are gathered in a single task.
    Values must not be null, and ``order_by`` must be unique within each group.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by)
    # Range boundaries are sampled, so materialize to keep them consistent across both uses.
    with_range_id = materialize(partitioned.withColumn("_range", spark_partition_id()))
    range_key = [*group_by, "_range"]

    group_window = Window.partitionBy(*group_by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_sums = with_range_id.groupBy(*range_key).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = range_sums.select(
        *range_key,
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in value_cols
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in value_cols),
    )

    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
        for name in value_cols
    }
    return (
        lookup_join(with_range_id, offsets, range_key)
        .withColumns(running_totals)
        .drop("_range")
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group, like ``row_number`` but for groups of any size."""
    numbered = with_running_totals(
        df.withColumn(output_col, lit(1)), order_by, [output_col], group_by
    )
    return numbered.select(*df.columns, col(f"running_{output_col}").alias(output_col))
