"""Maintain the latest state of each order and daily order counts from order streams.

Both jobs are streaming aggregations with one small state row per order, so the cost of a batch is
independent of history size and duplicates of an order are combined before the shuffle. There is no
watermark, because late data must always be included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import utc_date
from orderloom.operators.conform import get_conformed_rows, has_missing_key
from orderloom.plans.updates import select_latest_updates, quarantine_updates
from orderloom.schema import ORDERS
from orderloom.storage.table import Table, WriteId
from orderloom.storage.warehouse import Layer, Warehouse
from orderloom.streaming.runner import computed_once, start

_DAILY_GROUP_COLUMNS = ["purchase_date", "order_status"]
_ORDER_GROUP_COLUMNS = [*_DAILY_GROUP_COLUMNS, "order_id"]


def get_current_orders_table(warehouse: Warehouse) -> Table:
    """Return the conformed table holding the latest streamed update for each order."""
    return warehouse.table(Layer.CONFORMED, "current_orders", range_key="order_id")


def start_latest_state(
    warehouse: Warehouse, updates_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts ``current_orders`` and quarantines updates with missing keys."""

    def handle_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        with computed_once(batch_df):
            quarantine_updates(warehouse, batch_df, write_id)
            latest_df = get_conformed_rows(batch_df, ORDERS)
            get_current_orders_table(warehouse).upsert(
                latest_df, ["order_id"], write_id
            )

    # An update missing a required key is deduplicated only against copies of itself.
    rejected_id = when(has_missing_key(ORDERS), col("update_id")).alias("rejected_id")
    return start(
        warehouse,
        "latest-state",
        select_latest_updates(updates_df, rejected_id),
        handle_batch,
        interval,
    )


def get_daily_counts_table(warehouse: Warehouse) -> Table:
    """Return the table of row and distinct order counts per purchase date and status."""
    return warehouse.table(Layer.STAR, "daily_orders")


def start_daily_counts(
    warehouse: Warehouse, orders_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains exact daily counts from a stream of raw orders.

    Streaming aggregations do not support distinct counts. Instead, the state tracks when each order
    was first and last seen, and orders seen for the first time are added to the stored count.
    """
    table = get_daily_counts_table(warehouse)

    def handle_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        combined_df = batch_df.unionByName(table.read()) if table.exists() else batch_df
        counts_df = combined_df.groupBy(*_DAILY_GROUP_COLUMNS).agg(
            F.max("row_count").alias("row_count"),
            F.sum("order_count").alias("order_count"),
        )
        with computed_once(counts_df):
            table.overwrite(counts_df, write_id)

    purchase_date = utc_date("order_purchase_timestamp").alias("purchase_date")
    # In a streaming query this is the micro-batch timestamp, which is stable across replays.
    batch_time = current_timestamp().alias("batch_time")
    is_order_level = isnotnull("order_id")
    changes_df = (
        get_conformed_rows(orders_df, ORDERS)
        .select(purchase_date, "order_status", "order_id", batch_time)
        .dropna(subset="purchase_date")
        .groupingSets(
            [_DAILY_GROUP_COLUMNS, _ORDER_GROUP_COLUMNS], *_ORDER_GROUP_COLUMNS
        )
        .agg(
            count("*").alias("row_count"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter(~is_order_level | col("is_new"))
        .select(
            *_DAILY_GROUP_COLUMNS,
            "row_count",
            is_order_level.cast("bigint").alias("order_count")
        )
    )
    return start(warehouse, "daily-counts", changes_df, handle_batch, interval)
