"""Apply order extracts incrementally, avoiding a full reload.

An update contains an order's full state as strings, its extract's ``loading_date`` and an
``update_id``. The latest update has the greatest date, with ties broken by the greatest ID. All
jobs here are idempotent and accept updates in any batching and any order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, max_by, row_number, struct

from orderloom.operators.conform import (
    get_conformed_rows,
    has_missing_key,
    get_quarantined_rows,
)
from orderloom.plans.star import ITEM_FACTS, ORDER_FACTS, StarTable
from orderloom.plans.transform import rebuild_orders
from orderloom.schema import ORDERS
from orderloom.storage.scratch import materialize, scratch_scope
from orderloom.storage.table import Table, WriteId
from orderloom.storage.warehouse import Layer, Warehouse


def get_latest_updates_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the latest update per order, with typed columns."""
    return warehouse.table(Layer.CONFORMED, "order_updates", range_key="order_id")


def get_quarantined_updates_table(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated updates that are missing a required key."""
    return warehouse.table(Layer.QUARANTINE, "order_updates", range_key="update_id")


def quarantine_updates(
    warehouse: Warehouse, updates: DataFrame, write_id: WriteId | None = None
) -> None:
    """Upsert updates that are missing a required key into the quarantine table."""
    rejected = get_quarantined_rows(updates, ORDERS).distinct()
    get_quarantined_updates_table(warehouse).upsert(rejected, ["update_id"], write_id)


def select_latest_updates(updates: DataFrame, *group_columns: Column) -> DataFrame:
    """Return the latest update per order and optional ``group_columns``. Supports streaming."""
    latest_record = F.max(struct("loading_date", "update_id", *ORDERS.columns)).alias(
        "winner"
    )
    latest_updates = (
        updates.groupBy("order_id", *group_columns)
        .agg(latest_record)
        .select("winner.*")
    )
    return latest_updates.select(*ORDERS.columns, "loading_date", "update_id")


def merge_orders(
    warehouse: Warehouse, updates: DataFrame, keep_newer: bool = True
) -> DataFrame:
    """Replace each updated order's conformed rows with one row and return the upserted order IDs.

    Incoming updates are compared with the stored one, so a late-arriving update never overwrites
    a newer one. New orders are inserted. With ``keep_newer``, an order is skipped if a refresh
    loaded it on a later date than its latest extract.
    """
    quarantine_updates(warehouse, updates)
    updates_table = get_latest_updates_table(warehouse)
    orders_table = warehouse.conformed(ORDERS)
    candidates = get_conformed_rows(updates, ORDERS)
    incoming_ids = candidates.select("order_id").distinct()
    if updates_table.exists():
        candidates = candidates.unionByName(
            updates_table.read_matching(incoming_ids, "order_id")
        )
    latest_updates = select_latest_updates(candidates)
    if keep_newer and orders_table.exists():
        existing_orders = orders_table.read_matching(incoming_ids, "order_id")
        load_dates = existing_orders.groupBy("order_id").agg(
            F.max("loading_date").alias("loaded")
        )
        is_current = isnull("loaded") | (col("loading_date") >= col("loaded"))
        latest_updates = (
            latest_updates.join(load_dates, "order_id", "left")
            .filter(is_current)
            .drop("loaded")
        )

    latest_updates = materialize(latest_updates)
    updates_table.upsert(latest_updates, ["order_id"])
    orders_table.upsert(latest_updates.drop("update_id"), ["order_id"])
    return latest_updates.select("order_id")


def update_facts(
    warehouse: Warehouse,
    updates: DataFrame,
    fact_tables: Sequence[StarTable] = (ITEM_FACTS, ORDER_FACTS),
    keep_newer: bool = True,
) -> None:
    """Merge updates into the conformed orders and rebuild facts for the affected orders only."""
    with scratch_scope():
        rebuild_orders(
            warehouse, fact_tables, merge_orders(warehouse, updates, keep_newer)
        )


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build the order status history as a Type 2 slowly changing dimension.

    Only an order's last update in each extract is used, so its window has one row per extract.
    """
    status_per_extract = (
        updates.filter(~has_missing_key(ORDERS))
        .groupBy("order_id", col("loading_date").alias("valid_from"))
        .agg(max_by("order_status", "update_id").alias("order_status"))
    )
    order_window = Window.partitionBy("order_id").orderBy("valid_from")
    is_first = row_number().over(order_window) == 1
    is_unchanged = (
        lag("order_status").over(order_window).eqNullSafe(col("order_status"))
    )
    changes = status_per_extract.withColumn(
        "is_change", is_first | ~is_unchanged
    ).filter("is_change")
    return changes.select(
        "order_id",
        row_number().over(order_window).alias("version"),
        "order_status",
        "valid_from",
        lead("valid_from").over(order_window).alias("valid_to"),
    ).withColumn("is_current", isnull("valid_to"))


def store_status_history(warehouse: Warehouse, updates: DataFrame) -> Table:
    """Rebuild and overwrite the status history. ``updates`` must contain all updates to date."""
    table = warehouse.table(Layer.STAR, "order_status_history")
    table.overwrite(build_status_history(updates))
    return table
