"""Column-level audits of landed tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from orderloom.functions.casts import safe_cast
from orderloom.operators.combine import create_literal_df, union_all
from orderloom.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    partial_merge_key,
)
from orderloom.schema import TableSpec


def count_cast_failures(landed: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Count cast failures per typed column and report the most frequent invalid value."""
    columns = [
        (spec, *column) for spec in landed for column in spec.typed_columns.items()
    ]

    def check_cast(column_id: int, name: str, data_type: str) -> Column:
        raw_value = col(name)
        bad_value = when(isnull(safe_cast(name, data_type)), raw_value).alias(
            "bad_value"
        )
        return struct(
            lit(column_id).alias("number"),
            raw_value.isNotNull().alias("filled"),
            bad_value,
        )

    def check_table_casts(spec: TableSpec) -> DataFrame:
        checks = [
            check_cast(i, *column)
            for i, (table, *column) in enumerate(columns)
            if table is spec
        ]
        return landed[spec].select(inline(array(*checks)))

    cast_results = union_all(
        check_table_casts(spec) for spec in landed if spec.typed_columns
    ).filter("filled")
    has_failed = isnotnull("bad_value")
    top_bad_value = F.min(when(has_failed, struct(-col("count"), "bad_value")))[
        "bad_value"
    ]
    failure_stats = (
        cast_results.groupBy("number", "bad_value")
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("filled_count"),
            F.sum(when(has_failed, col("count"))).alias("failed_count"),
            top_bad_value.alias("commonest_bad_value"),
        )
    )
    column_lookup = create_literal_df(
        cast_results.sparkSession,
        [
            (column_id, spec.name, *column)
            for column_id, (spec, *column) in enumerate(columns)
        ],
        "number int, table_name string, column_name string, target_type string",
    )
    return column_lookup.join(failure_stats, "number", "left").drop("number").fillna(0)


def profile_columns(landed: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Compute each column's row and null counts, maximum length and approximate distinct count."""
    columns = [(spec.name, name) for spec in landed for name in spec.columns]

    def unpivot_table(spec: TableSpec) -> DataFrame:
        offset = [table for table, _ in columns].index(spec.name)
        values = landed[spec].select(
            posexplode(array(*spec.columns)).alias("index", "value")
        )
        return values.select((col("index") + offset).alias("number"), "value")

    column_stats = (
        union_all(map(unpivot_table, landed))
        .groupBy("number", partial_merge_key())
        .agg(
            count("*").alias("rows"),
            count_if(isnull("value")).alias("nulls"),
            F.max(length("value")).alias("longest"),
            distinct_sketch("value").alias("sketch"),
        )
        .groupBy("number")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("nulls").alias("null_count"),
            F.max("longest").alias("max_length"),
            distinct_estimate("sketch").alias("approx_distinct"),
        )
    )
    column_lookup = create_literal_df(
        column_stats.sparkSession,
        [(column_id, *column) for column_id, column in enumerate(columns)],
        "number int, table_name string, column_name string",
    )
    count_columns = ["row_count", "null_count", "approx_distinct"]
    return (
        column_lookup.join(column_stats, "number", "left")
        .drop("number")
        .fillna(0, count_columns)
    )
