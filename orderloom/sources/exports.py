"""Batch and streaming readers for a folder of Parquet exports.

The folder contains ``raw_<table>.parquet`` for each marketplace table, with all columns as strings,
and optionally ``order_updates.parquet``, ``survey_reviews.parquet`` and ``source_files.parquet``.
Each export can be a file or a folder.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import ORDERS, REVIEWS, TableSpec
from orderloom.storage.files import escape_glob

# Default export date, since the exports do not record when they were extracted.
EXPORT_DATE = "2023-01-01"

_BATCH_BYTES_PER_CORE = 1 << 30


class Export(NamedTuple):
    """The name and DDL schema of a Parquet export."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the export as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(
            f"{escape_glob(data_dir)}/{self.name}.parquet"
        )

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the export as a file stream, sizing micro-batches by the cluster's parallelism."""
        max_batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        # File streams require a folder or a glob. The braces form a glob, so a single file works.
        return reader.parquet(f"{escape_glob(data_dir)}/{{{self.name}.parquet}}")


def _build_string_schema(spec: TableSpec) -> str:
    return ", ".join(f"{name} string" for name in spec.columns)


def get_raw_export(spec: TableSpec) -> Export:
    """Return the raw export definition for a marketplace table."""
    return Export(f"raw_{spec.name}", _build_string_schema(spec))


ORDER_UPDATES = Export(
    "order_updates",
    f"update_id bigint, {_build_string_schema(ORDERS)}, loading_date string",
)

SURVEY_REVIEWS = Export(
    "survey_reviews", f"response_id bigint, {_build_string_schema(REVIEWS)}"
)

SOURCE_FILES = Export(
    "source_files",
    "file_id bigint, delivery_id bigint, file_name string, arrived_at timestamp, content string",
)
