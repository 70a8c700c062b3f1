"""Entry points that run the analytics reports against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import (
    attributes,
    buyers,
    fulfilment,
    geography,
    products,
    sales,
    sellers,
)
from orderloom.concurrency import run_in_parallel
from orderloom.plans.shop import Shop, open_shop
from orderloom.plans.star import ITEM_FACTS, PRODUCT_DIMENSION
from orderloom.schema import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from orderloom.sources.exports import EXPORT_DATE

_EXPORT_DAY = date.fromisoformat(EXPORT_DATE)
_LOCATION_TABLES = (CUSTOMERS, SELLERS, GEOLOCATION)


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month and English category name, using SQL on the registered star tables."""
    table_names = run_in_parallel(
        spark, open_shop(spark, data_dir).published, (ITEM_FACTS, PRODUCT_DIMENSION)
    )
    return sales.aggregate_sales_by_month(spark, *table_names)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over year, customer state and product category."""
    shop = open_shop(spark, data_dir)
    return sales.build_sales_cube(
        shop.star(ITEM_FACTS), shop.conformed(CUSTOMERS), shop.conformed(PRODUCTS)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate selling price quantiles for each category."""
    shop = open_shop(spark, data_dir)
    return sales.compute_price_quantiles(
        shop.conformed(ITEMS), shop.conformed(PRODUCTS)
    )


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment value, share and installments by month and payment type."""
    shop = open_shop(spark, data_dir)
    return sales.compute_payment_mix(shop.conformed(PAYMENTS), shop.conformed(ORDERS))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each category."""
    shop = open_shop(spark, data_dir)
    return products.get_top_products(shop.conformed(ITEMS), shop.conformed(PRODUCTS))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and add their cumulative revenue share."""
    return products.compute_revenue_pareto(open_shop(spark, data_dir).conformed(ITEMS))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in multiple orders, with confidence and lift."""
    return products.find_copurchase_pairs(open_shop(spark, data_dir).conformed(ITEMS))


def copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the product co-purchase graph."""
    return products.find_copurchase_components(
        open_shop(spark, data_dir).conformed(ITEMS)
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's volume, revenue, late handover rate and review score."""
    shop = open_shop(spark, data_dir)
    return sellers.build_scorecards(shop.star(ITEM_FACTS), shop.conformed(REVIEWS))


def seller_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's daily sales and trailing 28-day totals."""
    return sellers.compute_rolling_revenue(open_shop(spark, data_dir).star(ITEM_FACTS))


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = _EXPORT_DAY
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer."""
    shop = open_shop(spark, data_dir)
    return buyers.compute_rfm_scores(
        _load_purchases(shop), shop.conformed(PAYMENTS), as_of
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by first purchase month."""
    return buyers.compute_retention(_load_purchases(open_shop(spark, data_dir)))


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month and over the trailing 12 months."""
    return buyers.estimate_active_buyers(_load_purchases(open_shop(spark, data_dir)))


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fulfilment funnel by order status, using SQL on a temporary view."""
    open_shop(spark, data_dir).create_views(ORDERS)
    return fulfilment.compute_status_funnel(spark)


def delivery_performance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery times and the late delivery rate by customer state."""
    shop = open_shop(spark, data_dir)
    return fulfilment.compute_delivery_times(
        shop.conformed(ORDERS), shop.conformed(CUSTOMERS)
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay in days."""
    shop = open_shop(spark, data_dir)
    return fulfilment.aggregate_scores_by_delay(
        shop.conformed(ORDERS), shop.conformed(REVIEWS)
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders placed but not yet delivered at the end of each day."""
    return fulfilment.compute_backlog(open_shop(spark, data_dir).conformed(ORDERS))


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, distance and freight for each state-to-state shipping lane."""
    shop = open_shop(spark, data_dir)
    return geography.aggregate_shipping_lanes(
        shop.star(ITEM_FACTS), *map(shop.conformed, _LOCATION_TABLES)
    )


def nearest_seller_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest seller to each customer zip prefix."""
    return geography.find_nearest_sellers(
        *map(open_shop(spark, data_dir).conformed, _LOCATION_TABLES)
    )


def depot_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer locations around eight candidate depot sites."""
    shop = open_shop(spark, data_dir)
    return geography.cluster_depot_sites(
        shop.conformed(CUSTOMERS), shop.conformed(GEOLOCATION)
    )


def _load_purchases(shop: Shop) -> DataFrame:
    return attributes.get_purchases(shop.conformed(ORDERS), shop.conformed(CUSTOMERS))
