"""Conform streaming rows and incrementally update the fact tables.

Related rows can arrive arbitrarily late, so no watermark could evict the state of a stream-stream
join, and one very large order would overload a single state partition. The conformed tables serve
as the state instead, and the facts are built from the batch definitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from orderloom.concurrency import run_in_parallel
from orderloom.operators.combine import union_all
from orderloom.operators.conform import get_conformed_rows, with_loading_date
from orderloom.plans.conform import quarantine
from orderloom.plans.ingest import resolve_loading_date
from orderloom.plans.star import StarTable
from orderloom.plans.transform import rebuild_orders
from orderloom.schema import TableSpec
from orderloom.storage.table import WriteId
from orderloom.storage.warehouse import Warehouse
from orderloom.streaming.runner import computed_once, start


def start_conforming(
    warehouse: Warehouse,
    streams: Mapping[TableSpec, DataFrame],
    fact_tables: Sequence[StarTable] = (),
    loading_date: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that casts raw rows and appends them to their conformed or quarantine table.

    Args:
        fact_tables: The fact tables in which each batch rebuilds the affected orders. Their
            non-streaming inputs, such as products, must already be stored.
        loading_date: Defaults to the date on which each batch is processed.

    Raises:
        ValueError: If ``fact_tables`` is given and a stream has no ``order_id`` column.
    """
    if fact_tables and not all("order_id" in spec.columns for spec in streams):
        raise ValueError(
            "Facts can only be kept current from streams that have an order_id"
        )
    spark = warehouse.spark

    def conform_source(
        spec: TableSpec, batch_df: DataFrame, batch_date: str, write_id: WriteId
    ) -> None:
        source_df = batch_df.filter(col("_source") == spec.name).select(
            streams[spec].columns
        )
        landed_df = with_loading_date(source_df, batch_date)
        quarantine(warehouse, spec, landed_df, write_id)
        warehouse.conformed(spec).append(get_conformed_rows(landed_df, spec), write_id)

    def handle_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        batch_date = resolve_loading_date(loading_date)
        with computed_once(batch_df):
            run_in_parallel(
                spark,
                lambda spec: conform_source(spec, batch_df, batch_date, write_id),
                streams,
            )
            if fact_tables:
                rebuild_orders(
                    warehouse,
                    fact_tables,
                    batch_df.select("order_id").distinct(),
                    write_id,
                )

    # Run all streams in one query so they share a checkpoint and fact tables have a single writer.
    combined_df = union_all(
        streams[spec].withColumn("_source", lit(spec.name)) for spec in streams
    )
    query_name = "-".join(["conform", *(spec.name for spec in streams)])
    return start(warehouse, query_name, combined_df, handle_batch, interval)
