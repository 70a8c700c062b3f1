"""Scratch space on shared storage, so intermediate data survives executor loss."""

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from orderloom.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PREFIX = "orderloom"
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the temporary folders created within this context when it exits.

    Folders created outside any scope are kept until the application exits.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder that is deleted when the current ``scratch_scope`` exits."""
    folder = files.create_temporary_folder(spark, parent, _PREFIX)
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(files.remove, spark, folder)
    return folder


def is_scratch(path: str) -> bool:
    """Return whether a path is a temporary folder or is inside one."""
    return re.search(f"/{_PREFIX}-[0-9a-f]{{32}}(/|$)", path) is not None


def scratch_folder(spark: SparkSession) -> str:
    """A new ``temporary_folder`` under ``spark.checkpoint.dir``.

    Raises:
        RuntimeError: If a cluster names no shared folder. Only a local session may go without.
    """
    sc = spark.sparkContext
    scratch_root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not scratch_root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        scratch_root = f"file://{tempfile.gettempdir()}"
    return temporary_folder(spark, scratch_root)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage, keeps nondeterministic values stable across retries, and gives
    Spark accurate size statistics for choosing broadcast joins.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(files.escape_glob(path))


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]
