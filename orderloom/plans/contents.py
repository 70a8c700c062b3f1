"""Column profiles and row counts, computed by reading back the tables the jobs wrote."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    when,
)

from orderloom.functions.identifiers import quoted
from orderloom.operators.combine import create_literal_df, union_all
from orderloom.plans.star import STAR_TABLES
from orderloom.schema import TABLES
from orderloom.storage.files import escape_glob
from orderloom.storage.table import RANGE_COLUMN
from orderloom.storage.warehouse import Layer, Warehouse


def describe_landing_columns(warehouse: Warehouse) -> DataFrame:
    """Profile each landing table column, including its non-null count and total string length."""
    tables = warehouse.stored_tables(Layer.LANDING)
    columns = union_all(
        _describe_columns(name, table.read()) for name, table in tables.items()
    )
    return columns.drop("data_type")


def describe_star_columns(warehouse: Warehouse) -> DataFrame:
    """Profile each star schema column, reading the tables through the catalog."""
    names = [warehouse.catalog_name(table.name) for table in STAR_TABLES]
    columns = union_all(
        _describe_columns(name, warehouse.spark.table(name)) for name in names
    )
    return columns.drop("char_count")


def describe_star_by_name_and_path(
    warehouse: Warehouse, paths: Mapping[str, str]
) -> DataFrame:
    """Profile each star schema column both through the catalog and directly from a path."""
    spark = warehouse.spark

    def read_by_name_and_path(name: str) -> dict[str, DataFrame]:
        path_df = spark.read.format(warehouse.format).load(escape_glob(paths[name]))
        return {"name": spark.table(name), "path": path_df.drop(RANGE_COLUMN)}

    output_columns = ("table_name", "column_name", "row_count", "filled_count")
    return union_all(
        _describe_columns(name, df).select(lit(access).alias("access"), *output_columns)
        for name in paths
        for access, df in read_by_name_and_path(name).items()
    )


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every stored table, including empty tables."""
    return _sum_row_weights(_read_weighted_rows(warehouse), "layer", "table_name")


def count_table_rows_by_load(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every stored table per ``loading_date``."""
    counts = _sum_row_weights(
        _read_weighted_rows(warehouse), "layer", "table_name", "loading_date"
    )
    return counts.filter(col("row_count") > 0)


def reconcile_conform_counts(warehouse: Warehouse) -> DataFrame:
    """Return the landed, conformed and quarantined row counts for each source.

    After a single run, the conformed and quarantined counts add up to the landed count.
    """

    def count_layer_rows(layer: Layer) -> Column:
        return F.sum(when(col("layer") == layer.value, col("weight")))

    sources = _read_weighted_rows(warehouse).filter(
        col("table_name").isin([t.name for t in TABLES])
    )
    counts = sources.groupBy("layer", "table_name", "reason").agg(
        F.sum("weight").alias("weight")
    )
    return counts.groupBy("table_name").agg(
        count_layer_rows(Layer.LANDING).alias("landed_rows"),
        count_layer_rows(Layer.CONFORMED).alias("conformed_rows"),
        count_layer_rows(Layer.QUARANTINE).alias("quarantined_rows"),
        F.max("reason").alias("reason"),
    )


def summarize_landed_files(records: DataFrame) -> DataFrame:
    """Summarize delivered records as one row per file, with its header and record count."""
    file_columns = ["delivery_id", "table_name", "file_id", "column_names"]
    return (
        records.groupBy(*file_columns, "loading_date")
        .agg(count("record_number").alias("row_count"))
        .select(*file_columns, "row_count", "loading_date")
    )


def _describe_columns(table_name: str, df: DataFrame) -> DataFrame:
    def profile_column(position: int, name: str, data_type: str) -> Column:
        values = df[quoted(name)]
        char_count = F.sum(length(values)) if data_type == "string" else lit(None)
        return struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(values).alias("filled_count"),
            coalesce(char_count, lit(0)).cast("bigint").alias("char_count"),
        )

    profiles = [
        profile_column(position, *column)
        for position, column in enumerate(df.dtypes, 1)
    ]
    return df.agg(array(*profiles).alias("columns")).select(inline("columns"))


def _read_weighted_rows(warehouse: Warehouse) -> DataFrame:
    """Return every stored row with weight 1, plus a placeholder row with weight 0 per table."""
    tables: Mapping[tuple[str, str], DataFrame] = {
        (layer.value, name.removeprefix(f"{warehouse.prefix}_")): table.read()
        for layer in Layer
        for name, table in warehouse.stored_tables(layer).items()
    }
    placeholders = create_literal_df(
        warehouse.spark,
        [(layer, name, 0, None, None) for layer, name in tables],
        "layer string, table_name string, weight int, loading_date string, reason string",
    )
    weighted_dfs = (
        df.select(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            lit(1).alias("weight"),
            *(column for column in ("loading_date", "reason") if column in df.columns),
        )
        for (layer, name), df in tables.items()
    )
    return union_all([placeholders, *weighted_dfs])


def _sum_row_weights(weighted_df: DataFrame, *group_columns: str) -> DataFrame:
    return weighted_df.groupBy(*group_columns).agg(F.sum("weight").alias("row_count"))
