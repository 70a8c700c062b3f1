"""Buyer address history as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnull,
    lit,
    ltrim,
    struct,
)

from orderloom.functions.ordering import nulls_last
from orderloom.operators.joins import many_to_many_join, lookup_join, semi_join
from orderloom.operators.ranking import with_row_number, with_running_totals
from orderloom.schema import CUSTOMERS, ORDERS
from orderloom.storage.scratch import materialize, scratch_scope
from orderloom.storage.table import Table
from orderloom.storage.warehouse import Layer, Warehouse

_BUYER_KEY = "customer_unique_id"
_ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def store_address_history(warehouse: Warehouse) -> Table:
    """Rebuild the buyers' address history from the conformed orders and customers."""
    table = warehouse.table(Layer.STAR, "buyer_address_history")
    orders, customers = (
        warehouse.conformed(spec).read() for spec in (ORDERS, CUSTOMERS)
    )
    with scratch_scope():
        table.overwrite(build_address_history(orders, customers))
    return table


def build_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per period in which a buyer ordered from one zip prefix, with an order count.

    Leading zeros in a prefix are ignored, and returning to an earlier prefix starts a new period.
    Timestamp ties are broken by the smallest address. A period uses the address of its first order
    and ends when the next begins. No step gathers all of a buyer's orders in a single task.
    """
    customer_addresses = (
        customers.dropna(subset=[_BUYER_KEY, "customer_zip_code_prefix"])
        .groupBy("customer_id", _BUYER_KEY)
        .agg(F.min(nulls_last(*_ADDRESS_COLUMNS)).alias("address"))
    )
    order_times = orders.selectExpr(
        "order_id", "customer_id", "order_purchase_timestamp AS time"
    )
    joined = many_to_many_join(
        order_times.dropna(), materialize(customer_addresses), "customer_id"
    )
    order_addresses = materialize(joined.dropna(subset=_BUYER_KEY).drop("customer_id"))

    first_order = F.min(struct("time", "address")).alias("first")
    periods = materialize(
        lookup_join(
            order_addresses,
            _assign_address_versions(order_addresses),
            [_BUYER_KEY, "time"],
        )
        .groupBy(_BUYER_KEY, coalesce("version", lit(1)).cast("int").alias("version"))
        .agg(first_order, count_distinct("order_id").alias("order_count"))
    )
    period_ends = periods.filter("version > 1").selectExpr(
        _BUYER_KEY, "version - 1 AS version", "first.time AS valid_to"
    )
    return periods.join(period_ends, [_BUYER_KEY, "version"], "left").select(
        _BUYER_KEY,
        "version",
        *(f"first.address.{name}" for name in _ADDRESS_COLUMNS),
        col("first.time").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
        "order_count",
    )


def _assign_address_versions(order_addresses: DataFrame) -> DataFrame:
    """Return the ``version`` at each ``time`` for buyers who have moved. Others default to 1."""
    has_moved = (
        F.min(_normalized_zip_prefix()) != F.max(_normalized_zip_prefix())
    ).alias("has_moved")
    moved_buyers = (
        order_addresses.groupBy(_BUYER_KEY).agg(has_moved).filter("has_moved")
    )
    by_buyer_time = semi_join(order_addresses, moved_buyers, _BUYER_KEY).groupBy(
        _BUYER_KEY, "time"
    )
    zip_prefixes = by_buyer_time.agg(F.min("address").alias("address")).select(
        _BUYER_KEY, "time", _normalized_zip_prefix()
    )
    numbered = with_row_number(
        materialize(zip_prefixes), "step", ["time"], [_BUYER_KEY]
    )
    lagged = numbered.selectExpr(_BUYER_KEY, "step + 1 AS step", "area AS last_area")
    change_flags = numbered.join(lagged, [_BUYER_KEY, "step"], "left").selectExpr(
        _BUYER_KEY, "time", "int(NOT area <=> last_area) AS moves"
    )
    versions = with_running_totals(
        materialize(change_flags), ["time"], ["moves"], [_BUYER_KEY]
    )
    return versions.select(_BUYER_KEY, "time", col("running_moves").alias("version"))


def _normalized_zip_prefix() -> Column:
    return ltrim("address.customer_zip_code_prefix", lit("0")).alias("area")
