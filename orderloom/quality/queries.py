"""Query entry points that run the data quality audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.combine import union_all
from orderloom.plans.shop import open_shop
from orderloom.plans.star import ITEM_FACTS, ORDER_FACTS
from orderloom.plans.updates import build_status_history
from orderloom.quality import columns, csv_files, keys, links, orders, places
from orderloom.schema import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    SELLERS,
    TABLES,
    TableSpec,
)
from orderloom.sources.exports import ORDER_UPDATES, SOURCE_FILES


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns in each delivered file."""
    return csv_files.detect_header_drift(SOURCE_FILES.read(spark, data_dir))


def csv_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count short, long and multiline records in each delivered file."""
    return csv_files.audit_record_shapes(SOURCE_FILES.read(spark, data_dir))


def cast_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each typed column that fail to cast in the conform job."""
    return columns.count_cast_failures(_read_landed_tables(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each landed column's null count, maximum length and approximate distinct count."""
    return columns.profile_columns(_read_landed_tables(spark, data_dir))


def quarantine_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keys each table's quarantined rows are missing; the stored reason omits this."""
    return keys.count_missing_keys(_read_landed_tables(spark, data_dir))


def quarantine_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that the fact tables understate because of quarantined items."""
    return orders.measure_quarantine_losses(open_shop(spark, data_dir).landed(ITEMS))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and conflicting keys in each table."""
    shop = open_shop(spark, data_dir)
    return union_all(keys.count_duplicates(shop.landed(spec), spec) for spec in TABLES)


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned rows and join fan-out for each foreign key in the conformed tables."""
    return links.measure_join_coverage(open_shop(spark, data_dir).conformed)


def orphan_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map orphaned keys to the parent keys they match after normalization."""
    return links.find_key_repairs(open_shop(spark, data_dir).conformed)


def approx_hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that could skew the star schema's joins and aggregations."""
    shop = open_shop(spark, data_dir)
    return union_all(
        keys.find_hot_keys(shop.conformed(spec), spec, key_columns)
        for spec, key_columns in keys.SKEW_PRONE_COLUMNS.items()
    )


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose item counts differ between a fact table and the conformed items."""
    shop = open_shop(spark, data_dir)
    item_facts = shop.star(ITEM_FACTS)
    order_facts = shop.star(ORDER_FACTS)
    return orders.find_fact_mismatches(shop.conformed(ITEMS), item_facts, order_facts)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payments do not match their item prices plus freight."""
    shop = open_shop(spark, data_dir)
    return orders.find_payment_mismatches(
        shop.conformed(ITEMS), shop.conformed(PAYMENTS)
    )


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lifecycle timestamps are out of sequence."""
    return orders.find_timeline_violations(open_shop(spark, data_dir).conformed(ORDERS))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions between extracts and flag backward transitions."""
    return orders.summarize_status_transitions(
        build_status_history(ORDER_UPDATES.read(spark, data_dir))
    )


def geolocation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geolocation points far from the median position of their zip prefix."""
    return places.find_outlier_points(open_shop(spark, data_dir).conformed(GEOLOCATION))


def city_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city name variant to its standard spelling."""
    shop = open_shop(spark, data_dir)
    return places.standardize_city_spellings(
        *map(shop.conformed, (CUSTOMERS, SELLERS, GEOLOCATION))
    )


def _read_landed_tables(
    spark: SparkSession, data_dir: str
) -> dict[TableSpec, DataFrame]:
    shop = open_shop(spark, data_dir)
    return {spec: shop.landed(spec) for spec in TABLES}
