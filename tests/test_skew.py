"""Test that a skewed key (a third of a table's rows) is spread across tasks without losing rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from orderloom.analytics import attributes, sales, sellers
from orderloom.operators.conform import get_conformed_rows
from orderloom.operators.joins import many_to_many_join, semi_join
from orderloom.plans import rollups, star
from orderloom.plans.queries import fact_orders
from orderloom.schema import CUSTOMERS, GEOLOCATION, ITEMS, ORDERS, PAYMENTS, PRODUCTS
from tests.compare import get_physical_plan, to_sorted_rows

NUM_ROWS = 45_000

SKEW_CASES = {
    "item facts": (star.ITEM_FACTS.build, ITEMS, "product_id"),
    "order facts": (star.ORDER_FACTS.build, ORDERS, "order_id"),
    "customers": (star.CUSTOMER_DIMENSION.build, CUSTOMERS, "customer_zip_code_prefix"),
    "buyers": (
        lambda read: attributes.get_purchases(read(ORDERS), read(CUSTOMERS)),
        ORDERS,
        "customer_id",
    ),
    "payments": (
        lambda read: sales.compute_payment_mix(read(PAYMENTS), read(ORDERS)),
        PAYMENTS,
        "order_id",
    ),
    "prices": (
        lambda read: sales.compute_price_quantiles(read(ITEMS), read(PRODUCTS)),
        ITEMS,
        "product_id",
    ),
    "sellers": (
        lambda read: sellers.compute_rolling_revenue(star.ITEM_FACTS.build(read)),
        ITEMS,
        "order_id",
    ),
}


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Scale Spark's size thresholds down to match the test tables."""
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


def make_skewed_tables(spark, skewed_spec, skewed_column):
    """Return a factory for tables that join 1:1, except one column is 0 in a third of its rows."""

    def build_table(spec):
        def build_column_expr(name):
            if spec.columns[name] == "timestamp":
                return f"string(timestamp_seconds(id * 1000)) AS {name}"
            is_skewed = spec is skewed_spec and name == skewed_column
            return f"string({'if(id % 3 = 0, 0, id)' if is_skewed else 'id'}) AS {name}"

        return get_conformed_rows(
            spark.range(0, NUM_ROWS, 1, 8).selectExpr(
                *map(build_column_expr, spec.columns)
            ),
            spec,
        )

    return build_table


@pytest.mark.parametrize("name", SKEW_CASES)
def test_skewed_left_join_key_is_split_by_aqe(spark, name):
    build_query, *skew_args = SKEW_CASES[name]
    result_df = build_query(make_skewed_tables(spark, *skew_args))
    assert len(result_df.toArrow())
    assert "skew=true" in get_physical_plan(result_df)


def test_skewed_key_is_split_in_each_chained_join(spark):
    build_table = make_skewed_tables(spark, ITEMS, "order_id")
    result_df = build_table(ITEMS)
    for spec in (ORDERS, PAYMENTS):
        result_df = semi_join(result_df, build_table(spec), "order_id")
    assert len(result_df.toArrow()) == NUM_ROWS
    assert (
        get_physical_plan(result_df).partition("Initial Plan")[0].count("skew=true")
        == 2
    )


def test_skewed_order_items_are_aggregated_without_collecting_arrays(spark):
    totals_df = rollups.aggregate_items(
        make_skewed_tables(spark, ITEMS, "order_id")(ITEMS)
    )
    assert "collect_" not in get_physical_plan(totals_df)
    assert totals_df.where("order_id = '0'").first()[1:4] == (NUM_ROWS // 3,) * 3


def test_skewed_right_join_key_is_salted(spark):
    build_table = make_skewed_tables(spark, GEOLOCATION, "geolocation_zip_code_prefix")
    customers_df = star.CUSTOMER_DIMENSION.build(build_table)
    customers_pdf = (
        customers_df.selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
    )
    assert len(customers_pdf) == NUM_ROWS - 1 + NUM_ROWS // 3
    assert customers_pdf[customers_pdf.customer_id == "0"].task.nunique() > 1


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
def test_duplicate_rows_skewed_on_both_sides_are_evenly_distributed(
    spark, configure, broadcast_up_to
):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": broadcast_up_to})
    left_df, right_df = (
        spark.range(size).selectExpr("sign(id + 1) AS key") for size in (5_000, 150)
    )
    joined_df = many_to_many_join(left_df, right_df, "key", limit=100)
    rows_per_task = dict(
        to_sorted_rows(
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    )
    assert sum(rows_per_task.values()) == 5_000 * 150
    assert max(rows_per_task.values()) < 0.1 * sum(rows_per_task.values())


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
def test_join_key_is_split_based_on_output_size(spark, configure, broadcast_up_to):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    left_df = spark.range(30_000).selectExpr("if(id < 20000, 0, id) AS key", "id AS a")
    right_df = spark.range(25_000).selectExpr("if(id < 5000, 0, id) AS key", "id AS b")
    agg_exprs = count("*").alias("rows"), F.sum(F.hash("a", "b")).alias("checksum")
    joined_df = many_to_many_join(left_df, right_df, "key").withColumn(
        "task", spark_partition_id()
    )
    _, rows_per_task, checksums = zip(
        *joined_df.groupBy("task").agg(*agg_exprs).collect(), strict=True
    )
    assert (sum(rows_per_task), sum(checksums)) == left_df.join(
        right_df, "key", "left"
    ).agg(*agg_exprs).first()
    assert max(rows_per_task) < 0.1 * sum(rows_per_task)
