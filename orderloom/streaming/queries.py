"""Run the streaming jobs as queries over a directory of Parquet exports.

Each query processes all available input into a new scratch warehouse and returns the result.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.combine import union_all
from orderloom.plans.conform import replace_conformed
from orderloom.plans.shop import ExportedShop
from orderloom.plans.star import ITEM_FACTS, ORDER_FACTS
from orderloom.schema import ITEMS, ORDERS, PRODUCTS, TableSpec
from orderloom.sources.exports import (
    EXPORT_DATE,
    ORDER_UPDATES,
    SOURCE_FILES,
    get_raw_export,
)
from orderloom.storage.warehouse import Warehouse
from orderloom.streaming import files, orders
from orderloom.streaming.tables import start_conforming


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest source files as they arrive, and count files and records per table and date."""
    warehouse = Warehouse.scratch(spark)
    files.start_landing(
        warehouse, SOURCE_FILES.stream(spark, data_dir)
    ).awaitTermination()
    return files.daily_arrivals(files.get_arrived_records_table(warehouse).read())


def stream_conform_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of conformed and quarantined items. Only the latter have a ``reason``."""
    warehouse = Warehouse.scratch(spark)
    streams = _read_streams(spark, data_dir, ITEMS)
    start_conforming(warehouse, streams, loading_date=EXPORT_DATE).awaitTermination()
    return union_all(
        [warehouse.conformed(ITEMS).read(), warehouse.quarantine(ITEMS).read()]
    )


def stream_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item fact table from item and order streams and a static products table."""
    warehouse = Warehouse.scratch(spark)
    replace_conformed(
        warehouse, PRODUCTS, ExportedShop(spark, data_dir).landed(PRODUCTS)
    )
    streams = _read_streams(spark, data_dir, ITEMS, ORDERS)
    start_conforming(warehouse, streams, [ITEM_FACTS], EXPORT_DATE).awaitTermination()
    return warehouse.star(ITEM_FACTS.name).read()


def stream_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table from order, item, review and payment streams."""
    warehouse = Warehouse.scratch(spark)
    streams = _read_streams(spark, data_dir, *ORDER_FACTS.inputs)
    start_conforming(warehouse, streams, [ORDER_FACTS], EXPORT_DATE).awaitTermination()
    return warehouse.star(ORDER_FACTS.name).read()


def stream_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct orders per purchase date and status from an order stream."""
    warehouse = Warehouse.scratch(spark)
    orders.start_daily_counts(
        warehouse, get_raw_export(ORDERS).stream(spark, data_dir)
    ).awaitTermination()
    return orders.get_daily_counts_table(warehouse).read()


def stream_latest_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update for each order from a stream with late and duplicate updates."""
    warehouse = Warehouse.scratch(spark)
    orders.start_latest_state(
        warehouse, ORDER_UPDATES.stream(spark, data_dir)
    ).awaitTermination()
    return orders.get_current_orders_table(warehouse).read()


def _read_streams(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> dict[TableSpec, DataFrame]:
    return {spec: get_raw_export(spec).stream(spark, data_dir) for spec in specs}
