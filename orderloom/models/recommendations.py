"""Recommend products based on co-purchases.

A buyer's anchor is the most popular product they have purchased. Each buyer contributes a
bidirectional link between their anchor and each of their other products, so the link count is
linear in the number of purchases rather than quadratic. A product's score for a buyer is its
overall popularity plus the strength of its link from the buyer's anchor.

The exact top k is computed without scoring every buyer-product pair. Each anchor has a candidate
list ranked by score. A buyer with n purchased products excludes at most n candidates, so their top
k are within the first k + n. Lists are split into fixed-size pages to keep row size bounded for
high-volume buyers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    zeroifnull,
)

from orderloom.functions.dates import utc_date
from orderloom.operators.combine import union_all
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import with_row_number
from orderloom.storage.scratch import materialize, materialize_with_count

# Minimum support and smoothing: one-off links are mostly noise, as are the links of rare products.
MIN_LINK_BUYERS = 2
PRIOR_LINKS = 100

_PAGE_SIZE = 32


def recommend(
    items: DataFrame, purchases: DataFrame, cutoff: date, top_k: int = 10
) -> DataFrame:
    """Return each buyer's ``top_k`` unpurchased products, based on purchases before ``cutoff``."""
    training_purchases = purchases.filter(utc_date("order_purchase_timestamp") < cutoff)
    order_buyers = training_purchases.select(
        "order_id", col("customer_unique_id").alias("buyer")
    ).distinct()
    purchased_items = lookup_join(items, order_buyers, "order_id", "inner").select(
        "buyer", "product_id"
    )
    interactions, num_interactions = materialize_with_count(purchased_items.distinct())

    popularity = interactions.groupBy("product_id").agg(
        (count("*") / num_interactions).alias("popularity")
    )
    popularity_ranks = materialize(
        with_row_number(popularity, "place", [desc("popularity"), "product_id"])
    )
    ranked_interactions = materialize(
        lookup_join(interactions, popularity_ranks, "product_id").drop("popularity")
    )
    buyer_aggs = F.min("place").alias("anchor"), (count("*") + top_k).alias("depth")
    buyers = materialize(ranked_interactions.groupBy("buyer").agg(*buyer_aggs))
    buyer_products = materialize(lookup_join(ranked_interactions, buyers, "buyer"))
    candidates = materialize(_rank_candidates(buyer_products, buyers, popularity_ranks))
    recommendations = _select_top_unpurchased(buyers, buyer_products, candidates, top_k)
    return recommendations.toDF("customer_unique_id", "pick_rank", "product_id")


def _rank_candidates(
    buyer_products: DataFrame, buyers: DataFrame, popularity_ranks: DataFrame
) -> DataFrame:
    """Rank candidate products for each ``anchor``, to the depth that its buyers may need.

    Anchors and products are identified by their popularity rank, ``place``.
    """
    both_directions = stack(lit(2), "anchor", "place", "place", "anchor").alias(
        "anchor", "place"
    )
    links = (
        buyer_products.filter("anchor != place")
        .select(both_directions)
        .groupBy("anchor", "place")
        .count()
    )
    link_totals = links.groupBy("anchor").agg(F.sum("count").alias("all_links"))
    frequent_links = lookup_join(
        links.filter(col("count") >= MIN_LINK_BUYERS), link_totals, "anchor"
    )
    linked_candidates = frequent_links.withColumn(
        "strength", col("count") / (col("all_links") + PRIOR_LINKS)
    )

    anchor_depths = buyers.groupBy("anchor").agg(F.max("depth").alias("depth"))
    popular_candidates = _explode_pages(anchor_depths).select(
        "anchor", explode(_ranks_on_page()).alias("place")
    )
    strength = zeroifnull(F.max("strength")).alias("strength")
    candidates = (
        union_all([linked_candidates, popular_candidates])
        .groupBy("anchor", "place")
        .agg(strength)
    )
    score = (col("popularity") + col("strength")).alias("score")
    scored = lookup_join(candidates, popularity_ranks, "place", "inner").select(
        "anchor", "product_id", score
    )
    return with_row_number(
        scored, "rank", [desc("score"), "product_id"], ["anchor"]
    ).drop("score")


def _select_top_unpurchased(
    buyers: DataFrame, buyer_products: DataFrame, candidates: DataFrame, top_k: int
) -> DataFrame:
    """Return the buyer, rank and product for each buyer's ``top_k`` unpurchased candidates."""
    candidates = candidates.withColumn("page", ceil(col("rank") / _PAGE_SIZE))
    sorted_products = sort_array(collect_list(struct("rank", "product_id")))[
        "product_id"
    ]
    candidate_pages = candidates.groupBy("anchor", "page").agg(
        sorted_products.alias("listed")
    )

    purchased = lookup_join(
        buyer_products, candidates, ["anchor", "product_id"], "inner"
    ).filter("rank <= depth")
    page_window = Window.partitionBy("buyer").orderBy("page")
    num_unpurchased = _PAGE_SIZE - size("owned")
    buyer_pages = (
        union_all([_explode_pages(buyers), purchased])
        .groupBy("buyer", "anchor", "page")
        .agg(collect_list("product_id").alias("owned"))
        .filter(num_unpurchased > 0)
        .withColumn("visit", row_number().over(page_window))
        .filter(col("visit") <= top_k)
        .withColumn(
            "picked", F.sum(num_unpurchased).over(page_window) - num_unpurchased
        )
    )
    unpurchased = posexplode(array_except("listed", "owned")).alias(
        "index", "product_id"
    )
    recommendations = lookup_join(
        buyer_pages, candidate_pages, ["anchor", "page"]
    ).select("buyer", "picked", unpurchased)
    rank = (col("picked") + col("index") + 1).cast("int")
    return recommendations.filter(rank <= top_k).select("buyer", rank, "product_id")


def _explode_pages(df: DataFrame) -> DataFrame:
    """Explode each row into one row per 1-based ``page`` needed to cover its ``depth``."""
    last_page = ceil(col("depth") / _PAGE_SIZE)
    return df.withColumn("page", explode(sequence(lit(1), last_page)))


def _ranks_on_page() -> Column:
    last_rank = col("page") * _PAGE_SIZE
    return sequence(last_rank - _PAGE_SIZE + 1, least(last_rank, "depth"))
