"""Helpers to read a corpus, filter its documents and materialize intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from orderloom.llm.batches import SLICE_BYTES
from orderloom.operators.skew import estimate_size_bytes
from orderloom.storage.files import escape_glob
from orderloom.storage.scratch import materialize

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 512 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def filter_by_ids(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``doc_ids`` (null-safe), regardless of other columns."""
    return _join_on_doc_id(documents, doc_ids, "semi")


def exclude_ids(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``doc_ids``; the complement of ``filter_by_ids``."""
    return _join_on_doc_id(documents, doc_ids, "anti")


def repartition_for_text(rows: DataFrame) -> DataFrame:
    """Prepare a DataFrame for CPU- and memory-intensive text processing.

    Repartitions input that is too small for Spark to split. Also sets the session's Arrow batch
    byte limit, if unset, to leave memory headroom for Python workers.
    """
    spark = rows.sparkSession
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, SLICE_BYTES)
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(parallelism, size_bytes // _MIN_TASK_BYTES)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < parallelism * _MIN_SPLIT_BYTES
        else rows
    )


def settled(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files.

    A multi-step job then needs only enough executor disk for its largest step, not for all steps.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _join_on_doc_id(documents: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    return documents.join(
        doc_ids, documents["doc_id"].eqNullSafe(doc_ids["doc_id"]), how
    )
