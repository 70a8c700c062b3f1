"""Referential integrity audits of the conformed tables.

Key counts are used instead of running the joins. One scan of a table covers all its relationships.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    ltrim,
    struct,
    trim,
    when,
)

from orderloom.operators.combine import create_literal_df, union_all
from orderloom.operators.joins import lookup_join, semi_join
from orderloom.schema import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATIONS,
    TableSpec,
)
from orderloom.storage.scratch import materialize

ConformedReader = Callable[[TableSpec], DataFrame]


class ForeignKey(NamedTuple):
    """A child table column that references the parent table's natural key."""

    child: TableSpec
    column: str
    parent: TableSpec


FOREIGN_KEYS = (
    ForeignKey(ITEMS, "order_id", ORDERS),
    ForeignKey(PAYMENTS, "order_id", ORDERS),
    ForeignKey(REVIEWS, "order_id", ORDERS),
    ForeignKey(ITEMS, "product_id", PRODUCTS),
    ForeignKey(ITEMS, "seller_id", SELLERS),
    ForeignKey(ORDERS, "customer_id", CUSTOMERS),
    ForeignKey(CUSTOMERS, "customer_zip_code_prefix", GEOLOCATION),
    ForeignKey(SELLERS, "seller_zip_code_prefix", GEOLOCATION),
    ForeignKey(PRODUCTS, "product_category_name", TRANSLATIONS),
)


def measure_join_coverage(
    read_conformed: ConformedReader, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count the child rows that are orphaned or would fan out in a left join, per foreign key."""
    child_count = col("children")
    parent_count = col("parents")
    coverage = (
        _count_key_occurrences(_extract_join_keys(read_conformed, foreign_keys))
        .filter(child_count > 0)
        .groupBy("link")
        .agg(
            F.sum(child_count).alias("child_rows"),
            F.sum(when(isnull("key"), child_count)).alias("null_rows"),
            F.sum(when(isnotnull("key") & (parent_count == 0), child_count)).alias(
                "orphan_rows"
            ),
            F.sum(when(parent_count > 1, child_count)).alias("multiplied_rows"),
            F.max(parent_count).alias("max_matches"),
            F.sum(child_count * greatest(parent_count, lit(1))).alias("joined_rows"),
        )
    )
    table_names = _build_table_name_lookup(coverage.sparkSession, foreign_keys)
    return table_names.join(coverage, "link", "left").drop("link").fillna(0)


def find_key_repairs(
    read_conformed: ConformedReader, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Match orphaned keys to parent keys, ignoring case, surrounding whitespace and leading zeros.

    Orphans that match multiple parent keys are excluded because the repair would be ambiguous.
    """
    keys = _extract_join_keys(read_conformed, foreign_keys)
    join_columns = ["link", "core"]
    normalized_key = ltrim(trim(lower("key"), lit(" \t\r\n")), lit("0"))
    unmatched = (
        _count_key_occurrences(keys)
        .filter("parents = 0")
        .withColumn("core", normalized_key)
    )
    orphans = materialize(unmatched.filter("core != ''"))
    unique_matches = (
        semi_join(
            keys.filter(~keys.is_child).withColumn("core", normalized_key),
            orphans,
            join_columns,
        )
        .groupBy(*join_columns)
        .agg(F.min("key").alias("parent_key"), F.max("key").alias("last_key"))
        .filter("parent_key = last_key")
    )
    repairs = lookup_join(orphans, unique_matches, join_columns, "inner")
    return lookup_join(
        repairs, _build_table_name_lookup(keys.sparkSession, foreign_keys), "link"
    ).select(
        "child_table",
        "parent_table",
        col("key").alias("orphan_key"),
        "parent_key",
        col("children").alias("row_count"),
    )


def _extract_join_keys(
    read_conformed: ConformedReader, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return every child and parent row's join ``key``, with the foreign key index as ``link``."""
    specs = dict.fromkeys(spec for fk in foreign_keys for spec in (fk.child, fk.parent))
    return union_all(
        read_conformed(spec).select(_explode_join_keys(spec, foreign_keys))
        for spec in specs
    )


def _count_key_occurrences(keys: DataFrame) -> DataFrame:
    return keys.groupBy("link", "key").agg(
        count_if("is_child").alias("children"),
        count_if(~col("is_child")).alias("parents"),
    )


def _explode_join_keys(spec: TableSpec, foreign_keys: Sequence[ForeignKey]) -> Column:
    """Build a generator column that emits a row's join key for each of its table's relationships."""

    def build_key_struct(fk_index: int, column: str, is_child: bool) -> Column:
        key = col(column).alias("key")
        return struct(lit(fk_index).alias("link"), key, lit(is_child).alias("is_child"))

    child_keys = [
        build_key_struct(i, fk.column, True)
        for i, fk in enumerate(foreign_keys)
        if fk.child is spec
    ]
    natural_key = spec.natural_key[0]
    parent_keys = [
        build_key_struct(i, natural_key, False)
        for i, fk in enumerate(foreign_keys)
        if fk.parent is spec
    ]
    return inline(array(*child_keys, *parent_keys))


def _build_table_name_lookup(
    spark: SparkSession, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    rows = [(i, fk.child.name, fk.parent.name) for i, fk in enumerate(foreign_keys)]
    return create_literal_df(
        spark, rows, "link int, child_table string, parent_table string"
    )
