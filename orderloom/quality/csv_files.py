"""Audits that validate delivered CSV files before their contents are used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    get,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
)

from orderloom.functions import csv_text
from orderloom.functions.csv_text import RFC_4180, SINGLE_LINE
from orderloom.schema import DEFAULT_PREFIX, TABLES, required_tables
from orderloom.sources import archive


def detect_header_drift(
    delivered_files: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Compare the headers of the required tables' latest files with the expected schemas."""
    is_required = col("table_name").isin(required_tables(prefix))
    candidates = archive.filter_csv_sources(delivered_files, prefix).filter(is_required)
    expected_columns = map_from_arrays(
        lit([spec.landing_name(prefix) for spec in TABLES]),
        lit([list(spec.columns) for spec in TABLES]),
    )
    actual_columns = csv_text.parse_header(
        csv_text.first_line(col("content")), SINGLE_LINE
    )
    id_columns = ["file_id", "delivery_id", "table_name"]
    headers = candidates.select(*id_columns, actual_columns.alias("found"))
    # array_intersect preserves the order of its first argument and keeps only first occurrences.
    is_reordered = array_intersect("found", "expected") != array_intersect(
        "expected", "found"
    )
    return (
        headers.join(archive.select_latest_file_ids(candidates), "file_id")
        .withColumn("expected", expected_columns[col("table_name")])
        .select(
            *id_columns,
            sort_array(array_except("expected", "found")).alias("missing_columns"),
            sort_array(array_except("found", "expected")).alias("extra_columns"),
            is_reordered.alias("is_reordered"),
        )
    )


def audit_record_shapes(
    delivered_files: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Count RFC 4180 records per file that single-line parsing would pad, truncate or split.

    Each file is processed within its input partition, so no shuffle is needed.
    """
    shapes = transform(
        csv_text.split_records(col("content"), RFC_4180),
        lambda record: struct(
            csv_text.field_count(record, RFC_4180).alias("width"),
            record.contains("\n").alias("is_multiline"),
        ),
    )
    files = archive.filter_csv_sources(delivered_files, prefix).withColumn(
        "shapes", shapes
    )
    header = get("shapes", 0)
    body = F.slice("shapes", 2, size("shapes"))
    return files.select(
        "file_id",
        "table_name",
        *(
            size(records).cast("bigint").alias(name)
            for name, records in {
                "record_count": body,
                "short_records": F.filter(
                    body, lambda shape: shape.width < header.width
                ),
                "long_records": F.filter(
                    body, lambda shape: shape.width > header.width
                ),
                "multiline_records": F.filter(body, lambda shape: shape.is_multiline),
            }.items()
        ),
    )
