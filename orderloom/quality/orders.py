"""Consistency audits of order totals, timestamps and statuses."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    struct,
    try_to_date,
    when,
    zeroifnull,
)

from orderloom.functions.amounts import finite_or_null
from orderloom.functions.dates import seconds_between
from orderloom.operators.combine import union_all
from orderloom.operators.conform import has_missing_key, cast_columns
from orderloom.plans.rollups import sum_payments, aggregate_items
from orderloom.schema import ITEMS

# Order lifecycle steps, in expected chronological order.
STEP_TIMESTAMP_COLUMNS = {
    "purchased": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "shipped": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
}

# Expected status progression for an order that is not abandoned.
STATUS_SEQUENCE = (
    "created",
    "approved",
    "processing",
    "invoiced",
    "shipped",
    "delivered",
)

# Half a cent, to allow for rounding error in 32-bit float amounts.
PAYMENT_TOLERANCE = 0.005


def find_fact_mismatches(
    items: DataFrame, item_facts: DataFrame, order_facts: DataFrame
) -> DataFrame:
    """Find orders with conformed items whose item count differs in either fact table.

    Duplicate orders or products inflate the facts, and a missing order has no order fact row.
    """
    one = lit(1)
    counts = union_all(
        [
            items.select("order_id", one.alias("item_rows")),
            item_facts.select("order_id", one.alias("fact_item_rows")),
            order_facts.select(
                "order_id",
                one.alias("fact_order_rows"),
                col("qty_products").alias("fact_order_units"),
            ),
        ]
    )
    agg_exprs = (zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:])
    expected = col("item_rows")
    is_mismatch = (col("fact_item_rows") != expected) | (
        col("fact_order_units") != expected
    )
    return (
        counts.groupBy("order_id").agg(*agg_exprs).filter((expected > 0) & is_mismatch)
    )


def measure_quarantine_losses(landed_items: DataFrame) -> DataFrame:
    """Sum retained and lost units and finite prices for each order with quarantined items."""
    conditions = {"kept": ~has_missing_key(ITEMS), "lost": has_missing_key(ITEMS)}
    agg_exprs = []
    for label, condition in conditions.items():
        revenue = zeroifnull(F.sum(when(condition, finite_or_null("price"))))
        agg_exprs += [
            count_if(condition).alias(f"{label}_units"),
            revenue.alias(f"{label}_revenue"),
        ]
    items = cast_columns(landed_items.dropna(subset="order_id"), ITEMS)
    return items.groupBy("order_id").agg(*agg_exprs).filter(col("lost_units") > 0)


def find_payment_mismatches(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Find orders whose payments differ from prices plus freight, with the reason in ``finding``."""
    amounts_due = aggregate_items(items).select(
        "order_id",
        finite_or_null(col("order_total") + col("order_freight_total")).alias(
            "amount_due"
        ),
        lit(True).alias("has_items"),
    )
    amounts_paid = sum_payments(payments).select(
        "order_id",
        finite_or_null("total_payment").alias("amount_paid"),
        lit(True).alias("has_payments"),
    )
    difference = col("amount_paid") - col("amount_due")
    finding = (
        when(isnull("has_items"), "no_items")
        .when(isnull("has_payments"), "no_payments")
        .when(difference.isNull(), "unreadable")
        .when(difference > PAYMENT_TOLERANCE, "overpaid")
        .when(difference < -PAYMENT_TOLERANCE, "underpaid")
    )
    return (
        amounts_due.join(amounts_paid, "order_id", "full")
        .select("order_id", "amount_due", "amount_paid", finding.alias("finding"))
        .filter(isnotnull("finding"))
    )


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Find each order's pairs of lifecycle steps with out-of-order timestamps in the same row."""

    def build_gap_struct(earlier: str, later: str) -> Column:
        return struct(
            lit(earlier).alias("earlier_step"),
            lit(later).alias("later_step"),
            seconds_between(
                STEP_TIMESTAMP_COLUMNS[later], STEP_TIMESTAMP_COLUMNS[earlier]
            ).alias("gap"),
        )

    gaps = inline(
        array(
            *(
                build_gap_struct(*pair)
                for pair in combinations(STEP_TIMESTAMP_COLUMNS, 2)
            )
        )
    )
    return (
        orders.select("order_id", gaps)
        .filter(col("gap") > 0)
        .groupBy("order_id", "earlier_step", "later_step")
        .agg(count("*").alias("row_count"), F.max("gap").alias("max_gap_seconds"))
    )


def summarize_status_transitions(history: DataFrame) -> DataFrame:
    """Compute each status transition's count and average days spent in the previous status.

    A backward transition in ``STATUS_SEQUENCE`` suggests a stale extract.
    """
    previous_versions = history.select(
        "order_id",
        (col("version") + 1).alias("version"),
        col("order_status").alias("from_status"),
        datediff(try_to_date("valid_to"), try_to_date("valid_from")).alias("days"),
    )

    def get_rank(status_column: str) -> Column:
        return nullifzero(
            array_position(lit(list(STATUS_SEQUENCE)), col(status_column))
        )

    return (
        previous_versions.join(history, ["order_id", "version"])
        .groupBy("from_status", col("order_status").alias("to_status"))
        .agg(count("*").alias("change_count"), avg("days").alias("avg_days"))
        .withColumn(
            "is_backward",
            (get_rank("to_status") < get_rank("from_status")).eqNullSafe(True),
        )
    )
