"""Product sales rankings and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    rint,
    row_number,
    try_divide,
)

from orderloom.analytics.attributes import get_product_categories
from orderloom.functions.amounts import finite_or_null
from orderloom.operators.baskets import Baskets
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import with_running_totals
from orderloom.storage.scratch import materialize


def get_top_products(
    items: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by units sold in each category, breaking ties by lowest ID.

    Spark applies the rank limit within each task before shuffling by category.
    """
    product_sales = items.groupBy("product_id").agg(
        count("*").alias("units"),
        count_distinct("seller_id").alias("seller_count"),
        F.sum(finite_or_null("price")).alias("revenue"),
    )
    rank_window = Window.partitionBy("category").orderBy(desc("units"), "product_id")
    return (
        product_sales.join(get_product_categories(products).dropna(), "product_id")
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top_n)
        .select("category", "sales_rank", *product_sales.columns)
    )


def compute_revenue_pareto(items: DataFrame) -> DataFrame:
    """Rank products by revenue from positive prices and add their cumulative revenue share.

    Revenue is accumulated in whole cents, so the share is non-decreasing and ends at exactly 1.
    """
    revenues = (
        items.filter(finite_or_null("price") > 0)
        .groupBy("product_id")
        .agg(F.round(F.sum("price"), 2).alias("revenue"))
        .withColumns({"products": lit(1), "cents": rint(col("revenue") * 100)})
    )
    ranked_df = with_running_totals(
        revenues, [desc("revenue"), "product_id"], ["products", "cents"]
    )
    return ranked_df.select(
        "product_id",
        "revenue",
        col("running_products").alias("revenue_rank"),
        try_divide("running_cents", "total_cents").alias("cumulative_share"),
    )


def find_copurchase_pairs(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence and lift."""
    baskets = Baskets.of(items, "order_id", "product_id")
    pairs = baskets.repeated_pairs()
    counts = baskets.item_counts()
    for side in "ab":
        pairs = lookup_join(pairs, counts.toDF(side, f"orders_{side}"), side)
    confidence_ab = col("shared") / col("orders_a")
    return pairs.select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("shared").alias("pair_orders"),
        confidence_ab.alias("confidence_ab"),
        (col("shared") / col("orders_b")).alias("confidence_ba"),
        (confidence_ab * baskets.count / col("orders_b")).alias("lift"),
    )


def find_copurchase_components(items: DataFrame) -> DataFrame:
    """Group products into connected components, linking pairs that share at least two orders.

    ``family_id`` is the component's lowest product ID. Isolated products form singleton components.
    """
    baskets = Baskets.of(items, "order_id", "product_id")
    labels = materialize(connected_components(baskets.spanning_pairs()))
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("family_id"), count("*").alias("family_size")
    )
    linked_products = lookup_join(
        labels, component_stats, "component"
    ).withColumnRenamed("node", "product_id")
    all_products = baskets.members.select(col("item").alias("product_id")).distinct()
    return all_products.join(linked_products, "product_id", "left").select(
        "product_id",
        coalesce("family_id", "product_id").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )
