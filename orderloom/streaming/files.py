"""Ingest CSV files as they arrive, without waiting for the rest of their delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import utc_date
from orderloom.sources import archive
from orderloom.storage.table import Table
from orderloom.storage.warehouse import Layer, Warehouse
from orderloom.streaming.runner import start


def get_arrived_records_table(warehouse: Warehouse) -> Table:
    """Return the landing table for ``archive.parse_records`` output, partitioned by table name."""
    return warehouse.table(
        Layer.LANDING, "arrived_records", partition_by=["table_name"]
    )


def start_landing(
    warehouse: Warehouse, files_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends each source file's records along with its UTC arrival date."""
    loading_date = utc_date("arrived_at").cast("string").alias("loading_date")
    sources_df = archive.filter_csv_sources(files_df, warehouse.prefix)
    records_df = archive.parse_records(
        sources_df.select(
            "delivery_id", "table_name", "file_id", loading_date, "content"
        )
    )
    return start(
        warehouse,
        "landing",
        records_df,
        get_arrived_records_table(warehouse).append,
        interval,
    )


def daily_arrivals(records_df: DataFrame) -> DataFrame:
    """Count files (including empty ones) and records per table and loading date."""
    is_first_in_file = coalesce("record_number", lit(1)) == 1
    return records_df.groupBy("table_name", "loading_date").agg(
        count_if(is_first_in_file).alias("file_count"),
        count("record_number").alias("row_count"),
    )
