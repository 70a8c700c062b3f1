"""The data retention job: delete long-inactive buyers from every stored table.

A buyer's ids are their ``customer_unique_id``, the ``customer_id`` of each of their customer rows,
and the ``order_id`` of each associated order. Any row containing one of these ids is deleted.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, lit

from orderloom.concurrency import run_in_parallel
from orderloom.functions.dates import utc_date
from orderloom.operators.combine import union_all
from orderloom.operators.conform import cast_columns
from orderloom.operators.joins import lookup_join, semi_join, prefiltered_semi_join
from orderloom.operators.membership import KeySet
from orderloom.schema import CUSTOMERS, ORDERS, TableSpec
from orderloom.sources import archive
from orderloom.storage.logged_table import LOGGED_FORMATS
from orderloom.storage.scratch import materialize, scratch_scope
from orderloom.storage.table import Table
from orderloom.storage.warehouse import Layer, Warehouse

ID_COLUMNS = ("customer_unique_id", "customer_id", "order_id")

logger = logging.getLogger(__name__)


def run_erasure(warehouse: Warehouse, cutoff: date) -> list[str]:
    """Erase buyers whose last purchase was before ``cutoff`` (a UTC date) from all layers.

    Their ids are first saved to a worklist, which is cleared once all tables are processed. A rerun
    therefore completes an interrupted erasure, even if the ids' source rows are already deleted.
    Tables with no matching rows are not rewritten.

    Returns the folders of superseded files written by another process. They may still contain
    erased rows, so the erasure is complete only after they are removed.
    """
    worklist = warehouse.worklist("erasure")
    tables = [
        table for layer in Layer for table in warehouse.stored_tables(layer).values()
    ]
    with scratch_scope():
        customers, orders = (
            _read_all_layers(warehouse, spec) for spec in (CUSTOMERS, ORDERS)
        )
        worklist.append(find_lapsed_buyer_ids(customers, orders, cutoff))
    ids = worklist.read()
    _erase(tables, ids)
    worklist.overwrite(ids.limit(0))

    unused_folders = [
        folder for table in (*tables, worklist) for folder in table.unused_folders()
    ]
    if unused_folders:
        logger.warning(
            "Erased rows remain in %d unused folders; remove them", len(unused_folders)
        )
    if warehouse.format in LOGGED_FORMATS:
        logger.warning(
            "Erased rows remain in the tables' earlier versions; vacuum them"
        )
    return unused_folders


def find_lapsed_buyer_ids(
    customers: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Return lapsed buyers' ids as (``column``, ``id``) rows, excluding buyers with no purchase."""
    last_purchase = F.max("order_purchase_timestamp").alias("order_purchase_timestamp")
    customer_orders = orders.dropna(subset="customer_id")
    accounts = customers.select(*ID_COLUMNS[:2]).dropna(subset="customer_unique_id")
    lapsed_buyers = (
        lookup_join(
            accounts,
            customer_orders.groupBy("customer_id").agg(last_purchase),
            "customer_id",
        )
        .groupBy("customer_unique_id")
        .agg(last_purchase)
        .filter(utc_date("order_purchase_timestamp") < cutoff)
    )
    lapsed_accounts = materialize(
        semi_join(accounts, lapsed_buyers, "customer_unique_id").distinct()
    )
    lapsed_ids = union_all(
        [
            lapsed_accounts,
            prefiltered_semi_join(
                customer_orders, lapsed_accounts, "customer_id"
            ).select("order_id"),
        ]
    )
    return lapsed_ids.unpivot([], list(ID_COLUMNS), "column", "id").dropna().distinct()


def _read_all_layers(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Union the landing, quarantine and conformed rows, since updates and streams skip landing."""
    downstream_tables = warehouse.quarantine(spec), warehouse.conformed(spec)
    dfs = [table.read() for table in downstream_tables if table.exists()]
    if warehouse.landing(spec).exists() or not dfs:
        dfs.append(cast_columns(warehouse.landing(spec).read(), spec))
    return union_all(dfs)


def _erase(tables: list[Table], ids: DataFrame) -> None:
    """Search all tables for the ids at once, then delete from only the tables with matches."""

    def read_erasure_keys(table: Table) -> DataFrame | None:
        table.recover()
        keys = _erasure_keys(df := table.read())
        return df.select(explode(array(*keys))).dropna() if keys else None

    def delete_matching_rows(table: Table) -> None:
        table.delete(keys_to_erase, *_erasure_keys(table.read()))
        logger.info("Erased rows from %s", table.path)

    spark = ids.sparkSession
    table_keys = zip(
        tables, run_in_parallel(spark, read_erasure_keys, tables), strict=True
    )
    candidate_tables, key_dfs = zip(
        *((table, df) for table, df in table_keys if df is not None), strict=True
    )
    with scratch_scope():
        keys_to_erase = KeySet.find(
            ids.select(_erasure_key(col("column"), col("id"))), *key_dfs
        )
        run_in_parallel(
            spark,
            delete_matching_rows,
            [candidate_tables[index] for index in keys_to_erase.holders],
        )


def _erasure_keys(df: DataFrame) -> list[Column]:
    return [
        _erasure_key(lit(column), value) for column, value in _id_values(df).items()
    ]


def _erasure_key(column: Column, value: Column) -> Column:
    """Build a ``column=value`` key so an id matches only its own column. Null ids yield null."""
    return concat(column, lit("="), value.cast("string"))


def _id_values(df: DataFrame) -> dict[str, Column]:
    """Map each available id name to its column, or to its field in a delivered record."""
    if {"column_names", "fields"} <= set(df.columns):
        return {name: archive.get_field(name) for name in ID_COLUMNS}
    return {
        name: col(name) for name in ID_COLUMNS if name in map(str.lower, df.columns)
    }
