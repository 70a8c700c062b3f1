"""Read a delivery archive: a table with one row per delivered file.

Its columns are ``file_id`` (unique, in listing order), ``delivery_id``, ``file_name`` and the
file's text in ``content``. All deliveries are processed together in a single query plan.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_position,
    col,
    collect_set,
    get,
    isnotnull,
    lit,
    nullif,
    posexplode_outer,
    size,
    sort_array,
    when,
)

from orderloom.functions import csv_text
from orderloom.functions.csv_text import SINGLE_LINE, Dialect
from orderloom.operators.joins import semi_join
from orderloom.schema import DEFAULT_PREFIX, TableSpec, required_tables
from orderloom.sources.naming import is_source, table_name


def filter_csv_sources(
    archive_df: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Filter the archive to CSV sources and add their landing ``table_name``."""
    file_name = col("file_name")
    return archive_df.filter(is_source(file_name)).withColumn(
        "table_name", table_name(file_name, prefix)
    )


def select_latest_file_ids(sources_df: DataFrame) -> DataFrame:
    """Return the ``file_id`` of the last listed source for each delivery and table."""
    latest_df = sources_df.groupBy("delivery_id", "table_name").agg(
        F.max("file_id").alias("file_id")
    )
    return latest_df.select("file_id")


def build_inventory(archive_df: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """List every source with its landing table, flagging those that would be ingested."""
    sources_df = filter_csv_sources(archive_df, prefix).select(
        "file_id", "delivery_id", "file_name", "table_name"
    )
    chosen_df = select_latest_file_ids(sources_df).withColumn("is_chosen", lit(True))
    return sources_df.join(chosen_df, "file_id", "left").fillna({"is_chosen": False})


def check_completeness(
    archive_df: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Report each delivery's missing and extra tables, and whether it is complete."""
    file_name = col("file_name")
    required = lit(required_tables(prefix))
    found = collect_set(
        when(is_source(file_name), table_name(file_name, prefix))
    ).alias("found")
    missing = array_except(required, "found")
    return (
        archive_df.groupBy("delivery_id")
        .agg(found)
        .select(
            "delivery_id",
            size(array_intersect(required, "found")).alias("found_count"),
            sort_array(missing).alias("missing_tables"),
            sort_array(array_except("found", required)).alias("extra_tables"),
            (size(missing) == 0).alias("is_complete"),
        )
    )


def select_accepted_sources(
    archive_df: DataFrame, checks_df: DataFrame, prefix: str
) -> DataFrame:
    """Return the latest source per table for each delivery marked complete in ``checks_df``."""
    sources_df = filter_csv_sources(archive_df, prefix)
    complete_df = semi_join(sources_df, checks_df.filter("is_complete"), "delivery_id")
    return sources_df.join(select_latest_file_ids(complete_df), "file_id", "semi")


def parse_records(files_df: DataFrame, dialect: Dialect = SINGLE_LINE) -> DataFrame:
    """Parse each file's ``content`` and explode it into one row per CSV record.

    Each row has its file's ``column_names``, a 1-based ``record_number`` and its ``fields``, so
    files with different headers share one schema. A file without records produces one row with
    null ``record_number`` and ``fields``.
    """
    passthrough_columns = [name for name in files_df.columns if name != "content"]
    records = csv_text.split_records(col("content"), dialect)
    header = csv_text.parse_header(get("records", 0), dialect)
    data_records = posexplode_outer(F.slice("records", 2, size("records"))).alias(
        "index", "record"
    )
    return (
        files_df.select(*passthrough_columns, records.alias("records"))
        .withColumn("column_names", header)
        .select(*passthrough_columns, "column_names", data_records)
        .select(
            *passthrough_columns,
            "column_names",
            (col("index") + 1).alias("record_number"),
            csv_text.split_fields(col("record"), dialect).alias("fields"),
        )
    )


def project_to_table(
    parsed_df: DataFrame, spec: TableSpec, keep: Iterable[str] = ()
) -> DataFrame:
    """Project parsed records onto a table's columns as strings, matching exact header names.

    Empty fields, missing trailing fields and columns absent from the header become null.
    """
    records_df = parsed_df.filter(isnotnull("record_number"))
    return records_df.select(*keep, *(get_field(name) for name in spec.columns))


def scan_table(
    archive_df: DataFrame,
    spec: TableSpec,
    dialect: Dialect,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Parse every ``<prefix>_<table>_dataset.csv`` into string columns plus ``file_id``."""
    files_df = archive_df.filter(
        col("file_name") == f"{spec.landing_name(prefix)}_dataset.csv"
    )
    return project_to_table(
        parse_records(files_df.select("file_id", "content"), dialect),
        spec,
        keep=["file_id"],
    )


def get_field(column_name: str) -> Column:
    """Look up a parsed record's field by header name, returning null if missing or empty."""
    index = array_position("column_names", column_name).cast("int") - 1
    return nullif(get("fields", index), lit("")).alias(column_name)
