"""A second star schema with repaired foreign keys and deduplicated rows, so it is safe to join.

The conformed tables are not modified. All output is written to the clean layer: the five tables,
the applied key repairs, and the duplicate rows that were removed.
"""

from dataclasses import replace
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

from orderloom.concurrency import run_in_parallel
from orderloom.functions.ordering import nulls_last
from orderloom.operators.joins import (
    lookup_join,
    prefiltered_semi_join,
    sparse_lookup_join,
)
from orderloom.operators.skew import is_broadcastable
from orderloom.plans import star
from orderloom.plans.transform import register_star_table
from orderloom.quality import links
from orderloom.schema import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TABLES,
    TRANSLATIONS,
    TableSpec,
)
from orderloom.storage.catalog import warn_if_catalog_is_ephemeral
from orderloom.storage.scratch import materialize, scratch_scope
from orderloom.storage.table import Table
from orderloom.storage.warehouse import Layer, Warehouse

KEYED_TABLES = (ORDERS, CUSTOMERS, SELLERS, PRODUCTS, TRANSLATIONS)

_CLEAN_TABLES = (
    star.ITEM_FACTS,
    star.ORDER_FACTS,
    replace(star.CUSTOMER_DIMENSION, definition=star.dim_customer_at_mean),
    replace(star.SELLER_DIMENSION, definition=star.dim_seller_at_mean),
    star.PRODUCT_DIMENSION,
)


def get_key_repairs_table(warehouse: Warehouse) -> Table:
    """Return the table that maps each misspelled key to its replacement."""
    return warehouse.table(Layer.CLEAN, "key_repairs")


def get_duplicates_table(warehouse: Warehouse, spec: TableSpec) -> Table:
    """Return the table of rows removed by deduplication, each with its ``reason``."""
    return warehouse.table(Layer.CLEAN, f"{spec.name}_duplicates")


def run_clean_star(warehouse: Warehouse) -> list[str]:
    """Publish a star schema with repaired keys and one row per order and dimension key.

    Returns the catalog names, such as ``shop_clean_fact_orders``. There is one item fact for each
    conformed item, and customers and sellers use the mean coordinates of their zip prefix.
    """
    spark = warehouse.spark
    repairs_table = get_key_repairs_table(warehouse)

    def clean_table(spec: TableSpec) -> tuple[TableSpec, DataFrame]:
        df = apply_key_repairs(
            warehouse.conformed(spec).read(), spec, repairs_table.read()
        )
        if spec in KEYED_TABLES:
            df, duplicates = deduplicate_by_key(df, spec)
            get_duplicates_table(warehouse, spec).overwrite(duplicates)
        return spec, df

    def publish(table: star.StarTable) -> str:
        target = warehouse.clean(table.name)
        target.overwrite(table.build(inputs.get))
        return register_star_table(target)

    warn_if_catalog_is_ephemeral(spark, warehouse.root)
    with scratch_scope():
        repairs_table.overwrite(
            links.find_key_repairs(lambda spec: warehouse.conformed(spec).read())
        )
        inputs = dict(run_in_parallel(spark, clean_table, TABLES))
        return run_in_parallel(spark, publish, _CLEAN_TABLES)


def apply_key_repairs(df: DataFrame, spec: TableSpec, repairs: DataFrame) -> DataFrame:
    """Replace misspelled foreign keys with their parent keys, and return only the spec's columns."""
    for fk in (fk for fk in links.FOREIGN_KEYS if fk.child is spec):
        matches_fk = (col("child_table") == spec.name) & (
            col("parent_table") == fk.parent.name
        )
        fk_repairs = repairs.filter(matches_fk).select(
            col("orphan_key").alias(fk.column), "parent_key"
        )
        joined = sparse_lookup_join(
            df,
            fk_repairs if is_broadcastable(fk_repairs) else materialize(fk_repairs),
            fk.column,
        )
        repaired_key = coalesce("parent_key", fk.column)
        df = joined.withColumn(fk.column, repaired_key).drop("parent_key")
    return df.select(*spec.columns)


def deduplicate_by_key(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Return one row per natural key, and the removed duplicates with a ``reason``.

    Keeps the row with the fewest nulls, breaking ties by the smallest values in column order, nulls
    last. Only rows with a repeated key hash are compared; for the rest, only the hash is shuffled.
    """
    [key] = spec.natural_key
    null_count = reduce(add, (isnull(name).cast("int") for name in spec.columns))
    best_row = F.min(struct(null_count, nulls_last(*spec.columns).alias("row")))[
        "row"
    ].alias("best")
    hashed = df.withColumn("_hash", xxhash64(key))
    duplicate_hashes = materialize(hashed.groupBy("_hash").count().filter("count > 1"))
    unique_rows = sparse_lookup_join(hashed, duplicate_hashes, "_hash").filter(
        "count IS NULL"
    )

    candidates = materialize(
        prefiltered_semi_join(hashed, duplicate_hashes, "_hash").select(*spec.columns)
    )
    best_per_key = candidates.groupBy(key).agg(best_row)
    deduplicated = materialize(
        best_per_key.select(*(f"best.{name}" for name in spec.columns))
    )
    duplicates = candidates.exceptAll(deduplicated).withColumn(
        "reason", lit(f"{key} repeated")
    )
    return unique_rows.select(*spec.columns).unionByName(deduplicated), duplicates


def join_items_to_dimensions(warehouse: Warehouse) -> DataFrame:
    """Join the clean item facts to the other four clean tables without fan-out.

    A clean order has one customer, so customers are joined per order rather than per item. Orders
    are joined last to keep their columns out of the item shuffles.
    """

    def read_clean(table: star.StarTable, *columns: str) -> DataFrame:
        return warehouse.clean(table.name).read().select(*columns)

    def with_coordinates(df: DataFrame, role: str, table: star.StarTable) -> DataFrame:
        coordinates = read_clean(table, f"{role}_id", *star.COORDINATES)
        return lookup_join(
            df,
            coordinates.toDF(f"{role}_id", f"{role}_lat", f"{role}_lng"),
            f"{role}_id",
        )

    item_key = ("order_id", "order_item_id")
    sale_cols = ("seller_id", "product_id", "price", "product_weight_g")
    order_cols = ("order_status", "avg_review_score", "total_payment")
    category_col = "product_category_name_english"
    coordinate_cols = ("customer_lat", "customer_lng", "seller_lat", "seller_lng")

    categories = read_clean(star.PRODUCT_DIMENSION, "product_id", category_col)
    items = lookup_join(
        read_clean(star.ITEM_FACTS, *item_key, *sale_cols), categories, "product_id"
    )
    items = with_coordinates(items, "seller", star.SELLER_DIMENSION)
    orders = read_clean(star.ORDER_FACTS, "order_id", "customer_id", *order_cols)
    joined = lookup_join(
        items, with_coordinates(orders, "customer", star.CUSTOMER_DIMENSION), "order_id"
    )
    return joined.select(
        *item_key,
        "customer_id",
        *sale_cols,
        *order_cols,
        category_col,
        *coordinate_cols,
    )
