"""File naming rules that identify CSV sources and map them to landing tables."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, when


def is_source(file_name: Column) -> Column:
    """Check whether a relative path is a top-level, non-hidden ``*.csv`` file."""
    return (
        file_name.endswith(".csv")
        & ~file_name.contains("/")
        & ~file_name.startswith(".")
    )


def table_name(file_name: Column, prefix: str) -> Column:
    """Derive the landing table name from a source file name.

    ``shop_orders_dataset.csv`` maps to ``shop_orders``. The prefix is added if absent, so
    ``promo.csv`` and ``promo_dataset.csv`` both map to ``shop_promo``. If the name contains the
    prefix, only ``_dataset.csv`` is stripped, so ``shop_orders.csv`` is not treated as the orders
    export.
    """
    stem = replace(file_name, lit("_dataset.csv"))
    prefixed_name = concat(lit(f"{prefix}_"), replace(stem, lit(".csv")))
    return when(file_name.contains(prefix), stem).otherwise(prefixed_name)
