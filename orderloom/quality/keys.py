"""Audits for missing, duplicate and hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from orderloom.operators.combine import union_all
from orderloom.operators.conform import has_missing_key
from orderloom.operators.sketches import partial_merge_key
from orderloom.schema import CUSTOMERS, GEOLOCATION, ITEMS, SELLERS, TableSpec

SKEW_PRONE_COLUMNS = {
    ITEMS: ("order_id", "product_id", "seller_id"),
    CUSTOMERS: ("customer_zip_code_prefix",),
    SELLERS: ("seller_zip_code_prefix",),
    GEOLOCATION: ("geolocation_zip_code_prefix",),
}

# This sketch size keeps the estimation error below 0.1% of the non-null count. A 0.75% threshold
# therefore includes every value with a share of at least 1% and none with a share below 0.5%.
_SKETCH_COUNTERS = 3_000
_HOT_KEY_MIN_SHARE = 0.0075


def count_missing_keys(landed: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return the row count and share for each combination of missing required keys, per table."""

    def select_missing_keys(spec: TableSpec) -> DataFrame:
        key_names = concat_ws(
            ",", *(when(isnull(key), key) for key in spec.required_keys)
        )
        return (
            landed[spec]
            .select(lit(spec.name), key_names)
            .toDF("table_name", "missing_keys")
        )

    total_rows = F.sum("row_count").over(Window.partitionBy("table_name"))
    return (
        union_all(map(select_missing_keys, landed))
        .groupBy("table_name", "missing_keys")
        .agg(count("*").alias("row_count"))
        .withColumn("share", col("row_count") / total_rows)
        .filter(col("missing_keys") != "")
    )


def count_duplicates(landed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a one-row summary of duplicate rows and natural keys, compared as raw strings.

    A key is conflicting if its rows differ. Rows that would be quarantined are excluded.
    """
    row_counts = landed.filter(~has_missing_key(spec)).groupBy(*spec.columns).count()
    key_counts = row_counts.groupBy(*spec.natural_key).agg(
        F.sum("count").alias("rows"), count("*").alias("variants")
    )
    return key_counts.agg(
        lit(spec.name).alias("table_name"),
        zeroifnull(F.sum("rows")).alias("row_count"),
        zeroifnull(F.sum("variants")).alias("distinct_rows"),
        count("*").alias("distinct_keys"),
        count_if(col("rows") > 1).alias("repeated_keys"),
        count_if(col("variants") > 1).alias("conflicting_keys"),
        zeroifnull(F.max("rows")).alias("max_rows_per_key"),
    )


def find_hot_keys(df: DataFrame, spec: TableSpec, columns: Sequence[str]) -> DataFrame:
    """Find values in about 1% or more of a column's non-null rows with a frequent-items sketch."""
    values = df.unpivot([], list(columns), "column_name", "value").filter(
        isnotnull("value")
    )
    partial_sketches = values.groupBy("column_name", partial_merge_key()).agg(
        expr(f"approx_top_k_accumulate(value, {_SKETCH_COUNTERS})").alias("sketch"),
        count("*").alias("filled"),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        expr(f"approx_top_k_combine(sketch, {_SKETCH_COUNTERS})").alias("sketch"),
        F.sum("filled").alias("filled"),
    )
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {_SKETCH_COUNTERS})"))
    return (
        merged_sketches.select(
            "column_name", "filled", top_k.alias("key_value", "approx_rows")
        )
        .filter(col("approx_rows") >= _HOT_KEY_MIN_SHARE * col("filled"))
        .select(
            lit(spec.name).alias("table_name"),
            "column_name",
            "key_value",
            "approx_rows",
        )
    )
