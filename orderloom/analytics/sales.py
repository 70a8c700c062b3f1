"""Sales and payment reports. NaN and infinite amounts are treated as null."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    flatten,
    get,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    year,
)

from orderloom.analytics.attributes import get_addresses, get_product_categories
from orderloom.functions.amounts import finite_or_null
from orderloom.functions.dates import utc_date, utc_month
from orderloom.operators.joins import lookup_join

_SALES_BY_MONTH_SQL = """
WITH categories AS (
    SELECT product_id, min(product_category_name_english) AS category
    FROM IDENTIFIER(:products)
    GROUP BY product_id
),
sales AS (
    SELECT
        order_id,
        product_id,
        date_from_unix_date(int(floor(unix_seconds(order_purchase_timestamp) / 86400))) AS utc_date,
        if(abs(price) < double('Infinity'), price, NULL) AS price,
        if(abs(freight_value) < double('Infinity'), freight_value, NULL) AS freight
    FROM IDENTIFIER(:item_facts)
)
SELECT
    trunc(utc_date, 'month') AS purchase_month,
    category,
    count(*) AS units,
    count(DISTINCT order_id) AS order_count,
    sum(price) AS revenue,
    sum(freight) AS freight,
    avg(price) AS avg_price
FROM sales
LEFT JOIN categories ON sales.product_id <=> categories.product_id
GROUP BY ALL
"""


def aggregate_sales_by_month(
    spark: SparkSession, item_facts_table: str, products_table: str
) -> DataFrame:
    """Aggregate sales by month and English category name, using SQL on two registered star tables."""
    return spark.sql(
        _SALES_BY_MONTH_SQL,
        args={"item_facts": item_facts_table, "products": products_table},
    )


def build_sales_cube(
    item_facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a sales cube over year, customer state and product category.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (year = 4, state = 2, category = 1),
    which distinguishes subtotal nulls from missing values.

    Each order's cube cells are collected into one row and deduplicated there, so subtotals are
    additive and their shuffle does not include the order ID. That row holds at most one partial
    aggregate per (year, state, category), regardless of the number of items in the order.
    """
    joined_df = lookup_join(
        item_facts, get_addresses(customers, "customer"), "customer_id"
    )
    sales = lookup_join(joined_df, get_product_categories(products), "product_id")
    dimensions = ["purchase_year", "customer_state", "category"]
    partial_aggs = (
        sales.withColumn("purchase_year", year(utc_date("order_purchase_timestamp")))
        .groupBy("order_id", *dimensions)
        .agg(count("*").alias("units"), F.sum(finite_or_null("price")).alias("revenue"))
    )
    collected_aggs = collect_list(struct(*dimensions, "units", "revenue")).alias(
        "parts"
    )
    orders = partial_aggs.groupBy("order_id").agg(collected_aggs)

    def build_cube_cells(partial_agg: Column) -> Column:
        def build_cell(grouping_id: int, rollup_flags: tuple[bool, ...]) -> Column:
            dim_flags = zip(dimensions, rollup_flags, strict=True)
            dim_cols = (
                when(lit(not rolled_up), partial_agg[name]).alias(name)
                for name, rolled_up in dim_flags
            )
            return struct(lit(grouping_id).alias("rolled_up"), *dim_cols)

        grouping_sets = enumerate(product([False, True], repeat=len(dimensions)))
        return array(*(build_cell(*grouping_set) for grouping_set in grouping_sets))

    # Each partial aggregate contributes to eight cells; the order counts once per distinct cell.
    cells = flatten(transform("parts", build_cube_cells))
    order_cells = orders.select("parts", cells.alias("cells"))
    exploded_cells = posexplode(concat("cells", array_distinct("cells"))).alias(
        "place", "cell"
    )
    partial_agg = get("parts", shiftright("place", len(dimensions)))
    return (
        order_cells.select("parts", exploded_cells)
        .select("cell.*", partial_agg.alias("part"))
        .groupBy("rolled_up", *dimensions)
        .agg(
            F.sum("part.units").alias("units"),
            count_if(isnull("part")).alias("order_count"),
            F.sum("part.revenue").alias("revenue"),
        )
    )


def compute_price_quantiles(
    items: DataFrame, products: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate price quantiles per category, with a relative rank error of at most 1/``accuracy``."""
    percentiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    prices = items.select("product_id", finite_or_null("price").alias("price")).dropna()
    price_stats = (
        lookup_join(prices, get_product_categories(products), "product_id")
        .groupBy("category")
        .agg(
            count("*").alias("price_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            percentile_approx("price", list(percentiles.values()), accuracy).alias(
                "quantiles"
            ),
        )
    )
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(percentiles)
    }
    return price_stats.withColumns(quantile_cols).drop("quantiles")


def compute_payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate payments by payment type and the order's earliest purchase month."""
    purchase_month = utc_month(F.min("order_purchase_timestamp")).alias(
        "purchase_month"
    )
    payment_mix = (
        lookup_join(
            payments, orders.groupBy("order_id").agg(purchase_month), "order_id"
        )
        .groupBy("purchase_month", "payment_type")
        .agg(
            count("*").alias("payment_count"),
            count_distinct("order_id").alias("order_count"),
            F.sum(finite_or_null("payment_value")).alias("total_value"),
            avg("payment_installments").alias("avg_installments"),
        )
    )
    month_total = F.sum("total_value").over(Window.partitionBy("purchase_month"))
    return payment_mix.withColumn("value_share", try_divide("total_value", month_total))
