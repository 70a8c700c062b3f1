"""Report changes between two published versions of the fact tables to downstream consumers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.concurrency import run_in_parallel
from orderloom.functions.amounts import finite_or_null
from orderloom.functions.ordering import nulls_last
from orderloom.functions.packing import pack_ids, unpack_ids
from orderloom.operators.combine import union_all
from orderloom.operators.joins import prefiltered_semi_join
from orderloom.operators.skew import SKEW_THRESHOLD
from orderloom.plans.star import ITEM_FACTS, ORDER_FACTS, StarTable
from orderloom.storage.scratch import materialize, scratch_scope
from orderloom.storage.table import Table
from orderloom.storage.warehouse import Layer, Warehouse

# Relative tolerance, well above the floating-point error from summing in a different order.
_ROUNDING_TOLERANCE = 1e-9
_COMPARED_ROWS_PER_TASK = 50_000


def report_changes(current: Warehouse, previous: Warehouse) -> Table:
    """Compare both fact tables of two warehouses, and write the changed orders to ``current``."""

    def compare(table: StarTable) -> DataFrame:
        changes = find_changed_orders(
            previous.star(table.name).read(), current.star(table.name).read()
        )
        return changes.select(lit(table.name).alias("table_name"), "*")

    report = current.table(Layer.STAR, "fact_changes")
    with scratch_scope():
        report.overwrite(
            union_all(
                run_in_parallel(current.spark, compare, (ORDER_FACTS, ITEM_FACTS))
            )
        )
    return report


def find_changed_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each changed order with ``rows_before``, ``rows_after`` and ``changed_columns``.

    Row order is ignored, but duplicates count. A column has changed if the order's set of values in
    it differs; no columns are listed for added or deleted orders. Double columns hold order totals
    and are compared within a rounding tolerance.

    For most orders, only a checksum of row hashes is shuffled. Column values are compared only for
    the orders found to differ.
    """
    total_cols = [name for name, dtype in before.dtypes if dtype == "double"]
    exact_cols = [
        name for name in before.columns if name not in ("order_id", *total_cols)
    ]
    snapshots = {False: before, True: after}
    combined = union_all(
        df.withColumn("is_later", lit(is_later)) for is_later, df in snapshots.items()
    )
    id_cols = ["order_id"] if ("order_id", "string") in combined.dtypes else []
    combined = pack_ids(combined, id_cols)

    signed_hash = _null_safe_hash(*exact_cols).cast("decimal(20, 0)") * expr(
        "if(is_later, 1, -1)"
    )
    changed_totals = array(
        *(when(_has_total_changed(name), name) for name in total_cols)
    ).cast("array<string>")
    order_diffs = combined.groupBy("order_id").agg(
        count_if(~col("is_later")).alias("rows_before"),
        count_if("is_later").alias("rows_after"),
        F.sum(signed_hash).alias("balance"),
        array_compact(changed_totals).alias("totals"),
    )
    changed_orders = materialize(order_diffs.filter("balance != 0 OR size(totals) > 0"))

    in_both_snapshots = expr("rows_before > 0 AND rows_after > 0")
    column_diffs = _find_changed_columns(
        _select_rows_to_compare(combined, changed_orders.filter(in_both_snapshots)),
        exact_cols,
    )
    changed_cols = sort_array(concat("totals", coalesce("columns", array())))
    return unpack_ids(
        changed_orders.join(column_diffs, "order_id", "left"), id_cols
    ).select(
        "order_id",
        "rows_before",
        "rows_after",
        when(in_both_snapshots, changed_cols)
        .otherwise(array())
        .alias("changed_columns"),
    )


def _select_rows_to_compare(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the rows of these orders, partitioned by order to avoid shuffling individual values.

    If any order is too large for one task, skip the repartition so the work is distributed by value.
    """
    matched = prefiltered_semi_join(df, orders, "order_id")
    row_count = col("rows_before") + col("rows_after")
    total_rows, max_order_rows = orders.agg(
        zeroifnull(F.sum(row_count)), zeroifnull(F.max(row_count))
    ).first()
    if max_order_rows > SKEW_THRESHOLD:
        return matched
    return matched.repartition(2 + total_rows // _COMPARED_ROWS_PER_TASK, "order_id")


def _find_changed_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return, for each order, the ``columns`` with a value that appears in only one snapshot."""
    column_hashes = (
        struct(lit(name).alias("name"), _null_safe_hash(name).alias("value"))
        for name in columns
    )
    return (
        df.select("order_id", "is_later", inline(array(*column_hashes)))
        .groupBy("order_id", "name", "value")
        .agg((F.min("is_later") == F.max("is_later")).alias("is_one_sided"))
        .filter("is_one_sided")
        .groupBy("order_id")
        .agg(collect_set("name").alias("columns"))
    )


def _has_total_changed(total_col: str) -> Column:
    """Return an aggregate that checks if an order's total changed beyond the rounding tolerance."""
    old, new = (
        F.max(when(col("is_later") == is_later, col(total_col)))
        for is_later in (False, True)
    )
    is_close = F.abs(
        finite_or_null(old) - finite_or_null(new)
    ) <= _ROUNDING_TOLERANCE * greatest(F.abs(old), lit(1))
    return ~(old.eqNullSafe(new) | is_close.eqNullSafe(True))


def _null_safe_hash(*columns: str) -> Column:
    """Hash the columns along with their null positions, because Spark's hash skips nulls."""
    return xxhash64(nulls_last(*columns))
