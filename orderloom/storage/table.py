"""Table storage with atomic writes at a stable path.

The path is a plain directory containing exactly the current rows, so any tool can read it. A large
table with a ``range_key`` has one subdirectory per hash bucket ("range") of that column, so lookups
and upserts of a few keys touch only their buckets. Concurrent writers are not supported.

Overwriting a large table does not shuffle: each task writes its rows to a small number of buckets.
If the table needs many more, it is rebucketed on the first append or upsert.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from orderloom.functions.identifiers import quoted
from orderloom.operators.combine import union_all
from orderloom.operators.joins import prefiltered_semi_join, anti_join
from orderloom.operators.membership import KeySet
from orderloom.operators.skew import estimate_input_bytes, is_broadcastable
from orderloom.storage import files
from orderloom.storage.commits import WHOLE_FOLDER, Commit, CommittedFolder
from orderloom.storage.scratch import materialize_with_count, scratch_scope

RANGE_COLUMN = "key_range"
RANGE_BYTES = 128 << 20
MAX_RANGES = 1 << 16
SMALL_FILE_BYTES = 8 << 20
MAX_SMALL_FILES = 32
# Maximum number of buckets a task writes to. Any more would produce too small files.
MAX_RANGES_PER_TASK = 16
# On-disk bytes a task can sort without spilling. Rows are about ten times larger in memory.
SORT_BYTES = 32 << 20

# Rebucket only after a table has grown by this factor, so each row is rewritten only a few times.
_RANGE_GROWTH_FACTOR = 4
_IS_REJECTED = "is_set_aside"
_IS_NEW = "_is_new"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


class SchemaMismatchError(ValueError):
    """Raised when incoming column names or types do not match the table schema."""


class WriteId(NamedTuple):
    """An idempotency key that makes a write safe to retry after a failure.

    A writer is a stream or a refresh run. Its batch numbers must be strictly increasing.
    """

    writer: str
    batch: int = 0


class StagedOverwrite(NamedTuple):
    """An uncommitted overwrite: its rejected rows (``set_aside``) and a callback to commit it."""

    set_aside: DataFrame
    commit: Callable[[], object]


@dataclass(frozen=True)
class _Layout:
    """A table's storage layout and the last committed batch of each writer."""

    format: str
    schema: dict
    partition_by: list[str]
    range_key: str | None
    ranges: int
    last_batches: dict[str, int]

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def range(self) -> Column:
        key = col(self.range_key).cast(self.columns[self.range_key].dataType)
        return pmod(xxhash64(key), lit(self.ranges))

    def sized_for(self, size_bytes: int) -> "_Layout":
        num_buckets = min(max(math.ceil(size_bytes / RANGE_BYTES), 1), MAX_RANGES)
        return replace(
            self, ranges=num_buckets if self.range_key in self.columns.names else 1
        )


@dataclass(frozen=True)
class Table:
    """A file-backed table.

    ``format``, ``partition_by`` and ``range_key`` apply when the table is created or overwritten.
    If ``catalog_name`` is registered in the session catalog, it is refreshed after every write.
    """

    spark: SparkSession
    path: str
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    range_key: str | None = None
    catalog_name: str | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._folder.latest() is not None

    def has_taken(self, write_id: WriteId | None) -> bool:
        """Return whether this write is already committed. Writer only, as it calls ``recover``."""
        commit = write_id and self.recover()
        last_batches = _layout(commit).last_batches if commit else {}
        return write_id is not None and write_id.batch <= last_batches.get(
            write_id.writer, -1
        )

    def stored_format(self) -> str:
        """Return the file format of the current data."""
        return _layout(self._latest()).format

    @property
    def read_options(self) -> dict[str, str]:
        """Reader options that let a catalog read all bucket directories as one table."""
        return {"recursiveFileLookup": "true"}

    def read(self) -> DataFrame:
        """Read the current rows. As with any file source, read again after a write."""
        return self._scan(self._latest(), [WHOLE_FOLDER])

    def read_matching(self, keys_df: DataFrame, key: str) -> DataFrame:
        """Read rows whose key is in ``keys_df``, pruning buckets if ``key`` is ``range_key``."""
        commit = self._latest()
        return prefiltered_semi_join(
            self._scan(commit, self._folders_of(commit, keys_df, [key])), keys_df, key
        )

    def overwrite(self, df: DataFrame, write_id: WriteId | None = None) -> bool:
        """Replace all rows. Return False if ``write_id`` is already committed."""
        if self.has_taken(write_id):
            return False
        layout = self._new_layout(df)
        self._write(
            df,
            layout,
            [WHOLE_FOLDER],
            write_id,
            gather=_would_write_small_files(df, layout),
        )
        return True

    def draft(
        self, df: DataFrame, is_rejected: Column, write_id: WriteId | None = None
    ) -> StagedOverwrite:
        """Stage an overwrite, separating valid from rejected rows in a single pass.

        Both staged outputs are available until the current ``scratch_scope`` exits.
        """
        layout = self._new_layout(df)
        staging_dir = self._folder.new_draft()
        flagged_df = df.withColumn(_IS_REJECTED, is_rejected)
        if _would_write_small_files(df, layout):
            flagged_df = _repartition_by_key_range(flagged_df, layout)
        _save(flagged_df, layout, staging_dir, [_IS_REJECTED])
        valid_path, rejected_path = (
            f"{staging_dir}/{_IS_REJECTED}={flag}" for flag in ("false", "true")
        )
        for path in (valid_path, rejected_path):
            if not files.exists(self.spark, path):
                _save(df.limit(0), layout, path)
        return StagedOverwrite(
            self._load(layout, rejected_path, [WHOLE_FOLDER]),
            lambda: self._commit(valid_path, layout, [WHOLE_FOLDER], write_id),
        )

    def rewrite(self, df: DataFrame, write_id: WriteId | None = None) -> bool:
        """Like ``overwrite``, but preserve the schema, format, partitioning and ``range_key``."""
        if self.has_taken(write_id):
            return False
        commit = self._latest()
        self._write(
            df, _layout(commit).sized_for(commit.bytes), [WHOLE_FOLDER], write_id
        )
        return True

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> bool:
        """Append rows, creating the table if needed. Return False if already committed.

        Compacts directories that have accumulated too many small files.

        Raises:
            SchemaMismatchError: If the schemas differ. The table is left unchanged.
        """
        commit = self._folder.recover()
        if commit is None or self.has_taken(write_id):
            return self.overwrite(df, write_id)
        with scratch_scope():
            staging_dir = self._drafted(df, _layout(commit))
            dirs = {
                name.rpartition("/")[0]
                for name, _ in files.walk_files(self.spark, staging_dir)
            }
            self._commit(staging_dir, _layout(commit), [], write_id)
        self._tidy(dirs)
        return True

    def upsert(
        self, df: DataFrame, key_columns: Sequence[str], write_id: WriteId | None = None
    ) -> bool:
        """Like ``append``, but replace all existing rows that have a matching key.

        If ``key_columns`` includes ``range_key``, only the affected buckets are rewritten.
        """
        commit = self._folder.recover()
        if commit is None or self.has_taken(write_id):
            return self.overwrite(df, write_id)
        with scratch_scope():
            df, row_count = materialize_with_count(
                self._checked(df, _layout(commit).columns)
            )
            if row_count:
                dirs = self._folders_of(commit, df, key_columns)
                merged_df = self._merged(commit, dirs, df, key_columns)
                self._write(merged_df, _layout(commit), dirs, write_id, gather=False)
                self._tidy([])
        return True

    def delete(self, keys_to_delete: KeySet, *key_columns: Column) -> None:
        """Delete rows with any key in ``keys_to_delete``. Remaining rows stay in their buckets."""
        self.recover()
        layout = _layout(self._latest())
        remaining_df = keys_to_delete.dropped_from(self.read(), *key_columns)
        self._write(
            remaining_df,
            layout,
            [WHOLE_FOLDER],
            gather=_spans_too_many_ranges(keys_to_delete, layout),
        )

    def compact(self) -> None:
        """Rewrite the table with a bucket count suited to its current size."""
        self.rewrite(self.read())

    def recover(self) -> Commit | None:
        """Return the latest commit, completing it first if its file moves were interrupted."""
        commit = self._folder.recover()
        self._refresh_name()
        return commit

    def unused_folders(self) -> list[str]:
        """List directories of superseded and failed writes, safe to delete while no job runs."""
        return self._folder.leftovers()

    @property
    def _folder(self) -> CommittedFolder:
        return CommittedFolder(self.spark, self.path)

    def _latest(self) -> Commit:
        commit = self._folder.latest()
        if commit is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return commit

    def _new_layout(self, df: DataFrame) -> _Layout:
        commit = self._folder.latest()
        schema = df.schema.jsonValue()
        last_batches = _layout(commit).last_batches if commit else {}
        layout = _Layout(
            self.format,
            schema,
            list(self.partition_by),
            self.range_key,
            1,
            last_batches,
        )
        if not self.range_key:
            return layout
        return layout.sized_for(
            min(estimate_input_bytes(df), MAX_RANGES_PER_TASK * RANGE_BYTES)
        )

    def _checked(self, df: DataFrame, table_schema: StructType) -> DataFrame:
        if _column_types(table_schema) != _column_types(df.schema):
            raise SchemaMismatchError(
                f"{self.path} holds {table_schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return (
            df
            if df.columns == table_schema.names
            else df.select(*map(quoted, table_schema.names))
        )

    def _merged(
        self,
        commit: Commit,
        dirs: list[str],
        updates_df: DataFrame,
        key_columns: Sequence[str],
    ) -> DataFrame:
        """Union the updates with the existing rows in ``dirs`` that they do not replace.

        Existing rows are already bucketed, so they are regrouped only if they span too many files.
        With the few buckets that an overwrite creates, even that needs no shuffle.
        """
        layout = _layout(commit)
        existing_df = self._scan(commit, dirs)
        num_buckets = layout.ranges if WHOLE_FOLDER in dirs else len(dirs)
        is_fragmented = len(existing_df.inputFiles()) > num_buckets * MAX_SMALL_FILES
        if is_fragmented and 1 < layout.ranges <= MAX_RANGES_PER_TASK:
            stale_keys_df = updates_df.withColumn(_IS_NEW, lit(False))
            combined_df = self._range_by_range(commit, dirs, updates_df)
            merged_df, _ = _exclude_keys(
                combined_df, stale_keys_df, [*key_columns, _IS_NEW], layout
            )
            return merged_df.drop(_IS_NEW)
        unchanged_df, needs_repartition = _exclude_keys(
            existing_df, updates_df, key_columns, layout
        )
        if is_fragmented or needs_repartition:
            return _repartition_by_key_range(
                unchanged_df.unionByName(updates_df), layout
            )
        return unchanged_df.unionByName(_repartition_by_key_range(updates_df, layout))

    def _range_by_range(
        self, commit: Commit, dirs: list[str], updates_df: DataFrame
    ) -> DataFrame:
        """Union existing and new rows, flagged by ``_IS_NEW``, with a few partitions per bucket."""
        layout = _layout(commit)

        def coalesce_bucket(bucket_id: int) -> DataFrame:
            bucket_dir = f"/{RANGE_COLUMN}={bucket_id}"
            is_selected = bucket_dir in dirs or WHOLE_FOLDER in dirs
            paths = (
                [bucket_dir]
                if is_selected and files.exists(self.spark, self.path + bucket_dir)
                else []
            )
            existing_df = self._scan(commit, paths).withColumn(_IS_NEW, lit(False))
            new_df = updates_df.filter(layout.range == bucket_id).withColumn(
                _IS_NEW, lit(True)
            )
            size_bytes = (
                estimate_input_bytes(existing_df)
                + update_counts.get(bucket_id, 0) * avg_row_bytes
            )
            return existing_df.unionByName(new_df).coalesce(
                1 + int(size_bytes // SORT_BYTES)
            )

        update_counts = dict(updates_df.groupBy(layout.range).count().collect())
        avg_row_bytes = estimate_input_bytes(updates_df) / sum(update_counts.values())
        # Spark runs a union of only single-partition inputs as one task. An empty scan avoids that.
        empty_df = self._scan(commit, []).withColumn(_IS_NEW, lit(False))
        return union_all([*map(coalesce_bucket, range(layout.ranges)), empty_df])

    def _drafted(self, df: DataFrame, layout: _Layout, gather: bool = True) -> str:
        staging_dir = self._folder.new_draft()
        df = self._checked(df, layout.columns)
        _save(
            _repartition_by_key_range(df, layout) if gather else df, layout, staging_dir
        )
        return staging_dir

    def _write(
        self,
        df: DataFrame,
        layout: _Layout,
        replaced_paths: list[str],
        write_id: WriteId | None = None,
        gather: bool = True,
    ) -> None:
        with scratch_scope():
            self._commit(
                self._drafted(df, layout, gather), layout, replaced_paths, write_id
            )

    def _commit(
        self,
        staging_dir: str,
        layout: _Layout,
        replaced_paths: list[str],
        write_id: WriteId | None,
    ) -> None:
        last_batches = layout.last_batches | dict([write_id] if write_id else [])
        self._folder.commit(
            staging_dir,
            replaced_paths,
            asdict(replace(layout, last_batches=last_batches)),
        )
        self._refresh_name()

    def _refresh_name(self) -> None:
        if self.catalog_name and self.spark.catalog.tableExists(self.catalog_name):
            self.spark.catalog.refreshTable(self.catalog_name)

    def _tidy(self, dirs: Iterable[str]) -> None:
        """Rebucket a table that has outgrown its layout, or compact small files in ``dirs``."""
        commit = self._latest()
        layout = _layout(commit)
        if (
            layout.sized_for(commit.bytes).ranges
            >= _RANGE_GROWTH_FACTOR * layout.ranges
        ):
            self.compact()
            return
        file_sizes = {}
        for directory in dirs:
            entries = files.walk_files(self.spark, self.path + directory)
            small_files = {
                directory + name: size
                for name, size in entries
                if size < SMALL_FILE_BYTES
            }
            if len(small_files) > MAX_SMALL_FILES:
                file_sizes |= small_files
        if file_sizes:
            num_partitions = 1 + sum(file_sizes.values()) // RANGE_BYTES
            self._write(
                self._scan(commit, list(file_sizes)).coalesce(num_partitions),
                layout,
                list(file_sizes),
            )

    def _folders_of(
        self, commit: Commit, df: DataFrame, key_columns: Sequence[str]
    ) -> list[str]:
        """Return the directories that may contain rows matching the keys in ``df``."""
        layout = _layout(commit)
        if layout.ranges == 1 or layout.range_key not in key_columns:
            return [WHOLE_FOLDER]
        bucket_dirs = {
            f"{RANGE_COLUMN}={n}"
            for (n,) in df.select(layout.range).distinct().collect()
        }
        return [
            f"/{name}"
            for name in bucket_dirs
            if files.exists(self.spark, f"{self.path}/{name}")
        ]

    def _scan(self, commit: Commit, paths: list[str]) -> DataFrame:
        """Read the rows under ``paths``, or all current rows while a commit is moving files."""
        paths_by_base = self._folder.files_in_transit(commit) or {self.path: paths}
        return union_all(
            self._load(_layout(commit), *location) for location in paths_by_base.items()
        )

    def _load(self, layout: _Layout, base_path: str, paths: list[str]) -> DataFrame:
        reader = self.spark.read.format(layout.format).schema(layout.columns)
        configured_reader = reader.option("basePath", base_path) if paths else reader
        df = configured_reader.load(
            [files.escape_glob(base_path + path) for path in paths]
        )
        column_names = layout.columns.names
        return (
            df if df.columns == column_names else df.select(*map(quoted, column_names))
        )


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size at ``SORT_BYTES``.

    A task in a partitioned write sorts all its rows first, so a larger split would spill.
    """
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= SORT_BYTES
    ):
        yield
        return
    original_value = spark.conf.get(_SPLIT_SETTING, None)
    spark.conf.set(_SPLIT_SETTING, SORT_BYTES)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(_SPLIT_SETTING)
        else:
            spark.conf.set(_SPLIT_SETTING, original_value)


def _layout(commit: Commit) -> _Layout:
    return _Layout(**commit.notes)


def _would_write_small_files(df: DataFrame, layout: _Layout) -> bool:
    """Return whether ``df`` would fill multiple buckets averaging under ``SMALL_FILE_BYTES``."""
    return (
        layout.ranges > 1
        and estimate_input_bytes(df) < layout.ranges * SMALL_FILE_BYTES
    )


def _spans_too_many_ranges(excluded_keys: KeySet, layout: _Layout) -> bool:
    """Return whether excluding these keys can leave a task writing to too many buckets."""
    return layout.ranges > MAX_RANGES_PER_TASK and excluded_keys.moves_rows


def _exclude_keys(
    df: DataFrame, exclusions_df: DataFrame, key_columns: Sequence[str], layout: _Layout
) -> tuple[DataFrame, bool]:
    """Anti-join with ``exclusions_df``. Return the result and whether it needs repartitioning."""
    if is_broadcastable(keys_df := exclusions_df.select(*key_columns).distinct()):
        return anti_join(df, keys_df, key_columns), False
    composite_key = struct(*key_columns)
    excluded_keys = KeySet.find(
        exclusions_df.select(composite_key), df.select(composite_key)
    )
    return excluded_keys.dropped_from(df, composite_key), _spans_too_many_ranges(
        excluded_keys, layout
    )


def _repartition_by_key_range(df: DataFrame, layout: _Layout) -> DataFrame:
    """Shuffle rows by bucket to reduce the number of output files."""
    if layout.ranges == 1:
        return df
    # Unlike repartition, the rebalance hint lets Spark split a skewed bucket across tasks.
    rebalanced_df = df.withColumn(RANGE_COLUMN, layout.range).hint(
        "rebalance", RANGE_COLUMN
    )
    return rebalanced_df.drop(RANGE_COLUMN)


def _save(
    df: DataFrame, layout: _Layout, path: str, split_by: Sequence[str] = ()
) -> None:
    partition_columns = [*split_by, *layout.partition_by]
    if layout.ranges > 1:
        partition_columns.insert(len(split_by), RANGE_COLUMN)
        bucketed_df = df.withColumn(RANGE_COLUMN, layout.range)
        df = bucketed_df.sortWithinPartitions(*partition_columns, layout.range_key)
    writer = df.write.format(layout.format).partitionBy(*partition_columns)
    if layout.format == "parquet":
        # Snappy, Spark's default, barely compresses IDs and other strings without long repeats.
        writer.option("compression", df.sparkSession.conf.get(_CODEC_SETTING, "zstd"))
        # Parquet files can only be split at row group boundaries.
        writer.option("parquet.block.size", SORT_BYTES)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).save(path)


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
