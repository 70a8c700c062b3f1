"""Star schema definitions: two fact and three dimension tables built from conformed tables.

Rows are never deduplicated or dropped: duplicate keys in a joined table cause fan-out, and
unmatched keys produce nulls. The column lists define the tables' published schemas.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from orderloom.functions.geo import is_on_globe
from orderloom.functions.packing import pack_ids, unpack_ids
from orderloom.operators.joins import many_to_many_join, lookup_join
from orderloom.operators.skew import is_skewed
from orderloom.plans.rollups import (
    aggregate_items,
    aggregate_payments,
    aggregate_reviews,
)
from orderloom.schema import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATIONS,
    TableSpec,
)

MILESTONES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "shipping_limit_date",
    "order_estimated_delivery_date",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)
ITEM_FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "order_status",
    "customer_id",
    "seller_id",
    "product_id",
    "product_weight_g",
    "product_volume_cm3",
    "price",
    "freight_value",
    *MILESTONES,
)
ORDER_FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "qty_products",
    "qty_distinct_products",
    "qty_distinct_sellers",
    "ct_reviews",
    "avg_review_score",
    "ct_payment_types",
    "payment_types",
    "payment_installments",
    "order_total",
    "order_freight_total",
    "total_payment",
    *MILESTONES,
)
COORDINATES = ("geolocation_lat", "geolocation_lng")


def fact_order_items(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Join each order item to its order's status and timestamps and product weight and volume."""
    volume = (
        col("product_length_cm") * col("product_height_cm") * col("product_width_cm")
    )
    product_sizes = products.select(
        "product_id", "product_weight_g", volume.alias("product_volume_cm3")
    )
    # Join products first so the wide order columns are shuffled only once.
    enriched_items = many_to_many_join(
        items.select(*ITEMS.columns), product_sizes, "product_id"
    )
    return many_to_many_join(
        enriched_items, orders.select(*ORDERS.columns), "order_id"
    ).select(*ITEM_FACT_COLUMNS)


def fact_orders(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, payments: DataFrame
) -> DataFrame:
    """Join each order row to its aggregates, which are null (not 0) if no child rows exist."""
    aggregates = [
        aggregate_reviews(reviews),
        aggregate_payments(payments),
        aggregate_items(items),
    ]
    # Plain joins reuse the aggregation shuffles, but Spark cannot split their skewed partitions.
    if is_skewed(orders, "order_id"):
        facts = lookup_join(orders, _join_by_order(aggregates, "full"), "order_id")
    else:
        facts = _join_by_order([orders, *aggregates], "left")
    return facts.select(*ORDER_FACT_COLUMNS)


def dim_customer(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Join each customer to every geolocation point for its zip prefix."""
    addresses = customers.select(*CUSTOMERS.columns)
    return _join_geolocation_points(addresses, "customer_zip_code_prefix", geolocation)


def dim_seller(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Join each seller to every geolocation point for its zip prefix."""
    addresses = sellers.select(*SELLERS.columns)
    return _join_geolocation_points(addresses, "seller_zip_code_prefix", geolocation)


def dim_product(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Return each product and its measurements, once per English translation of its category."""
    translated = many_to_many_join(
        products, translations.select(*TRANSLATIONS.columns), "product_category_name"
    )
    return translated.select(
        "product_id", *TRANSLATIONS.columns, *PRODUCTS.typed_columns
    )


def compute_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Average the valid coordinates of each zip prefix. The centroid is null if there are none."""
    is_valid = is_on_globe(*COORDINATES)
    return geolocation.groupBy(
        col("geolocation_zip_code_prefix").alias("zip_code_prefix")
    ).agg(
        count("*").alias("point_count"),
        count_if(is_valid).alias("valid_count"),
        avg(when(is_valid, col("geolocation_lat"))).alias("lat"),
        avg(when(is_valid, col("geolocation_lng"))).alias("lng"),
    )


def with_mean_position(
    addresses: DataFrame, zip_column: str, geolocation: DataFrame
) -> DataFrame:
    """Add the zip prefix centroid to each address row, without fan-out."""
    centroids = compute_zip_centroids(geolocation).select(
        "zip_code_prefix", "lat", "lng"
    )
    return lookup_join(addresses, centroids.toDF(zip_column, *COORDINATES), zip_column)


def dim_customer_at_mean(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Build the customer dimension using zip prefix centroids, without fan-out."""
    addresses = customers.select(*CUSTOMERS.columns)
    return with_mean_position(addresses, "customer_zip_code_prefix", geolocation)


def dim_seller_at_mean(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Build the seller dimension using zip prefix centroids, without fan-out."""
    addresses = sellers.select(*SELLERS.columns)
    return with_mean_position(addresses, "seller_zip_code_prefix", geolocation)


def _join_by_order(dfs: list[DataFrame], how: str) -> DataFrame:
    return reduce(lambda left, right: left.join(right, "order_id", how), dfs)


def _join_geolocation_points(
    addresses: DataFrame, zip_column: str, geolocation: DataFrame
) -> DataFrame:
    zip_prefix = col("geolocation_zip_code_prefix").alias(zip_column)
    joined = many_to_many_join(
        addresses, geolocation.select(zip_prefix, *COORDINATES), zip_column
    )
    return joined.select(*addresses.columns, *COORDINATES)


@dataclass(frozen=True)
class StarTable:
    """A star table's name, transformation function and conformed input tables."""

    name: str
    definition: Callable[..., DataFrame]
    inputs: tuple[TableSpec, ...]

    def build(self, read_conformed: Callable[[TableSpec], DataFrame]) -> DataFrame:
        """Build the table, loading each input with ``read_conformed``."""
        return self.definition(*map(read_conformed, self.inputs))

    def build_to_store(
        self, read_conformed: Callable[[TableSpec], DataFrame]
    ) -> DataFrame:
        """Build with packed IDs for smaller shuffles, which later joins or aggregations cannot reuse."""
        df = self.build(lambda spec: pack_ids(read_conformed(spec), spec.id_columns))
        id_columns = {name for spec in self.inputs for name in spec.id_columns}
        return unpack_ids(df, id_columns.intersection(df.columns))


ITEM_FACTS = StarTable("fact_order_items", fact_order_items, (ITEMS, ORDERS, PRODUCTS))
ORDER_FACTS = StarTable("fact_orders", fact_orders, (ORDERS, ITEMS, REVIEWS, PAYMENTS))
CUSTOMER_DIMENSION = StarTable("dim_customer", dim_customer, (CUSTOMERS, GEOLOCATION))
SELLER_DIMENSION = StarTable("dim_seller", dim_seller, (SELLERS, GEOLOCATION))
PRODUCT_DIMENSION = StarTable("dim_product", dim_product, (PRODUCTS, TRANSLATIONS))

STAR_TABLES = (
    ITEM_FACTS,
    ORDER_FACTS,
    CUSTOMER_DIMENSION,
    SELLER_DIMENSION,
    PRODUCT_DIMENSION,
)
