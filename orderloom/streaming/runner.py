"""Run checkpointed streaming jobs that can be safely stopped and resumed at any time."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.storage.scratch import scratch_scope
from orderloom.storage.table import WriteId
from orderloom.storage.warehouse import Warehouse

# Per-order state outgrows the heap, so store it in RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, WriteId], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and write ID to a handler.

    After a failure, Spark replays the incomplete batch with the same ID and each table skips writes
    it has already committed. This gives exactly-once semantics across any number of tables. The
    checkpoint is stored in the warehouse, and scratch tables are cleaned up after each batch.

    Args:
        interval: The trigger interval, such as "1 minute". If omitted, the query processes all
            available input and then stops.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so scope them by the persistent query ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handle_batch(batch_df, WriteId(f"{name}-{query_id}", batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(run_batch)
    )
    with _use_state_store_defaults(stream_df.sparkSession):
        return writer.start(checkpointLocation=f"{warehouse.root}/_checkpoints/{name}")


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a batch for reuse across writes, and unpersist it on exit.

    Streaming state only advances when the batch is evaluated, so this is required even for a replay
    that skips every write. Partitions lost to an executor failure are recomputed.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. Queries copy them at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
