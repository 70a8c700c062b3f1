"""Queries over the delivery archive in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.csv_text import RFC_4180, SINGLE_LINE
from orderloom.schema import ITEMS, REVIEWS
from orderloom.sources import archive
from orderloom.sources.exports import SOURCE_FILES


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivery's CSV sources and their landing tables."""
    return archive.build_inventory(SOURCE_FILES.read(spark, data_dir))


def required_sources_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery for all nine required sources and report any that are missing."""
    return archive.check_completeness(SOURCE_FILES.read(spark, data_dir))


def landing_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered order items as the ingest job does: by header, one record per line."""
    return archive.scan_table(SOURCE_FILES.read(spark, data_dir), ITEMS, SINGLE_LINE)


def review_csv_single_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered reviews in single-line mode, the ingest job's default.

    A multiline comment is truncated at its first line break, and the remaining lines become
    separate rows. Compare with ``review_csv_multiline_scan`` to see the data quality impact.
    """
    return archive.scan_table(SOURCE_FILES.read(spark, data_dir), REVIEWS, SINGLE_LINE)


def review_csv_multiline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered reviews as RFC 4180 CSV, preserving multiline comments."""
    return archive.scan_table(SOURCE_FILES.read(spark, data_dir), REVIEWS, RFC_4180)
