"""Declarative schemas for the nine marketplace tables.

Column names, types, required keys and quarantine reasons are fixed by the source system and by
downstream consumers. That includes the spelling ``lenght`` and the order item quarantine reason,
which says "cust" although the product id is the column validated.
"""

from collections.abc import Mapping
from dataclasses import dataclass

DEFAULT_PREFIX = "shop"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Schema and validation rules for an exported table.

    Attributes:
        name: Table name in the conformed and quarantine layers.
        columns: Conformed type of each column, in export order. All columns arrive as strings.
        required_keys: A row with a null in any of these columns is quarantined.
        reason: Quarantine reason stored with rejected rows.
        natural_key: Columns intended to identify a row. Uniqueness is not enforced.
    """

    name: str
    columns: Mapping[str, str]
    required_keys: tuple[str, ...]
    reason: str
    natural_key: tuple[str, ...]

    @property
    def typed_columns(self) -> dict[str, str]:
        """The non-string columns, mapped to their data types."""
        return {
            name: dtype for name, dtype in self.columns.items() if dtype != "string"
        }

    @property
    def id_columns(self) -> list[str]:
        """The string columns whose names end in ``_id``, including foreign keys."""
        string_columns = (
            name for name, dtype in self.columns.items() if dtype == "string"
        )
        return [name for name in string_columns if name.endswith("_id")]

    def landing_name(self, prefix: str = DEFAULT_PREFIX) -> str:
        """Return the landing table name, which includes the dataset prefix."""
        return f"{prefix}_{self.name}"


CUSTOMERS = TableSpec(
    name="customers",
    columns={
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    required_keys=("customer_id",),
    reason="customer id null",
    natural_key=("customer_id",),
)

GEOLOCATION = TableSpec(
    name="geolocation",
    columns={
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    required_keys=("geolocation_zip_code_prefix",),
    reason="zip code null",
    natural_key=("geolocation_zip_code_prefix",),
)

ITEMS = TableSpec(
    name="order_items",
    columns={
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp",
        "price": "float",
        "freight_value": "float",
    },
    required_keys=("order_id", "product_id", "seller_id"),
    reason="order/cust/seller id null",
    natural_key=("order_id", "order_item_id"),
)

PAYMENTS = TableSpec(
    name="order_payments",
    columns={
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "float",
    },
    required_keys=("order_id",),
    reason="order id null",
    natural_key=("order_id", "payment_sequential"),
)

REVIEWS = TableSpec(
    name="order_reviews",
    columns={
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "timestamp",
        "review_answer_timestamp": "timestamp",
    },
    required_keys=("review_id", "order_id"),
    reason="review/order id null",
    natural_key=("review_id",),
)

ORDERS = TableSpec(
    name="orders",
    columns={
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp",
        "order_approved_at": "timestamp",
        "order_delivered_carrier_date": "timestamp",
        "order_delivered_customer_date": "timestamp",
        "order_estimated_delivery_date": "timestamp",
    },
    required_keys=("order_id", "customer_id"),
    reason="order or customer id null",
    natural_key=("order_id",),
)

TRANSLATIONS = TableSpec(
    name="product_category_name_translation",
    columns={
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    required_keys=("product_category_name",),
    reason="category null",
    natural_key=("product_category_name",),
)

PRODUCTS = TableSpec(
    name="products",
    columns={
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        "product_photos_qty": "int",
        "product_weight_g": "float",
        "product_length_cm": "float",
        "product_height_cm": "float",
        "product_width_cm": "float",
    },
    required_keys=("product_id",),
    reason="product id null",
    natural_key=("product_id",),
)

SELLERS = TableSpec(
    name="sellers",
    columns={
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    required_keys=("seller_id",),
    reason="seller id null",
    natural_key=("seller_id",),
)

TABLES = (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    PAYMENTS,
    REVIEWS,
    ORDERS,
    TRANSLATIONS,
    PRODUCTS,
    SELLERS,
)


def required_tables(prefix: str = DEFAULT_PREFIX) -> list[str]:
    """Return the sorted landing table names required for a complete export."""
    return sorted(spec.landing_name(prefix) for spec in TABLES)
