"""Release quarantined items whose missing product or seller id can be inferred from other sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from orderloom.functions.amounts import finite_or_null
from orderloom.operators.combine import union_all
from orderloom.operators.joins import (
    lookup_join,
    semi_join,
    prefilter_by_keys,
    prefiltered_semi_join,
    anti_join,
)
from orderloom.schema import ITEMS
from orderloom.storage.table import Table, WriteId
from orderloom.storage.warehouse import Layer, Warehouse

_RELEASE_METADATA_COLUMNS = ("reason", "restored_column", "release")


def get_released_items_table(warehouse: Warehouse) -> Table:
    """Return the log of released rows, each with its ``restored_column`` and ``release`` number."""
    return warehouse.table(Layer.QUARANTINE, "released_order_items")


def run_release(warehouse: Warehouse) -> None:
    """Move the quarantined items whose missing id can be restored to the conformed table.

    Each release is logged before any row moves, and each run first completes the last logged one.
    An interrupted run therefore neither loses nor duplicates rows, and reruns are idempotent.
    """
    release_log = get_released_items_table(warehouse)
    last_release = (
        release_log.exists() and release_log.read().agg(F.max("release")).first()[0]
    )
    if last_release:
        _apply_release(warehouse, last_release)
    release_number = (last_release or 0) + 1
    restored = restore_missing_ids(
        warehouse.quarantine(ITEMS).read(), warehouse.conformed(ITEMS).read()
    )
    release_log.append(restored.withColumn("release", lit(release_number)))
    _apply_release(warehouse, release_number)


def restore_missing_ids(quarantined: DataFrame, conformed: DataFrame) -> DataFrame:
    """Return rows missing exactly one id, with that id filled in and named in ``restored_column``.

    A row must have an order id and a finite price. The missing id is inferred from conformed items
    that match on the known id and price, and only if all matches have the same value.
    """

    def restore_id(missing_column: str, known_column: str) -> DataFrame:
        join_keys = [known_column, "price"]
        candidates = quarantined.filter(
            isnull(missing_column) & isnotnull(finite_or_null("price"))
        )
        candidates = candidates.dropna(subset=["order_id", known_column])
        lookup_keys = candidates.select(join_keys).distinct()
        grouped_matches = semi_join(
            prefilter_by_keys(conformed, lookup_keys, known_column),
            lookup_keys,
            join_keys,
        ).groupBy(join_keys)
        id_bounds = grouped_matches.agg(
            F.min(missing_column).alias("least"),
            F.max(missing_column).alias("greatest"),
        )
        matched = lookup_join(
            candidates, id_bounds.filter("least = greatest"), join_keys, "inner"
        )
        filled = matched.withColumn(missing_column, col("least"))
        return filled.select(
            *quarantined.columns, lit(missing_column).alias("restored_column")
        )

    return restore_id("product_id", "seller_id").unionByName(
        restore_id("seller_id", "product_id")
    )


def read_all_items(warehouse: Warehouse) -> DataFrame:
    """Return conformed and quarantined items, with any ``reason`` and ``restored_column``."""
    conformed = warehouse.conformed(ITEMS).read()
    released = get_released_items_table(warehouse).read()
    originally_conformed = _except_all_by_order(
        conformed, released.select(conformed.columns)
    )
    quarantined = warehouse.quarantine(ITEMS).read()
    return union_all(
        [originally_conformed, quarantined, released.drop("reason", "release")]
    )


def _apply_release(warehouse: Warehouse, release_number: int) -> None:
    quarantine = warehouse.quarantine(ITEMS)
    write_id = WriteId("release", release_number)
    released = (
        get_released_items_table(warehouse)
        .read()
        .filter(col("release") == release_number)
    )
    if quarantine.has_taken(write_id) or released.isEmpty():
        return
    warehouse.conformed(ITEMS).append(
        released.drop(*_RELEASE_METADATA_COLUMNS), write_id
    )
    original_rows = released.withColumns(
        {
            name: when(col("restored_column") != name, col(name))
            for name in ("product_id", "seller_id")
        }
    )
    quarantined = quarantine.read()
    quarantine.rewrite(
        _except_all_by_order(quarantined, original_rows.select(quarantined.columns)),
        write_id,
    )


def _except_all_by_order(df: DataFrame, rows_to_remove: DataFrame) -> DataFrame:
    """Apply ``exceptAll``, comparing full rows only for orders in the small ``rows_to_remove``."""
    order_ids = rows_to_remove.select("order_id").distinct()
    remaining = prefiltered_semi_join(df, order_ids, "order_id").exceptAll(
        rows_to_remove
    )
    return anti_join(df, order_ids, "order_id").unionByName(remaining)
