"""Compressed token id storage with random access to any document in one small read.

Each document is a separate zstandard frame. Short frames compress poorly on their own, so all
frames share a dictionary trained on token id arrays. A store has this directory layout::

    dictionary.bin
    shards/<number>-<attempt>.bin   MAGIC, the dictionary's SHA-256, then frames sorted by doc_id
    index/part-*.parquet            doc_id, start, n_tokens, shard, offset, length
    ranges/part-*.parquet           min and max doc_id and the index file for each shard
    manifest.json                   token id dtype, the dictionary's SHA-256 and total counts

A frame contains little-endian unsigned integers and a checksum. Each task attempt writes a uniquely
named shard, and only shards referenced by the index are read, so a lost executor leaves at most an
orphaned file. The manifest is written last. Tasks access the directory through ``pyarrow.fs``.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import chain, pairwise
from typing import Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.llm.batches import (
    SLICE_BYTES,
    get_data_and_offsets,
    sizes_to_offsets,
    slice_by_size,
)
from orderloom.llm.steps import settled
from orderloom.operators.joins import lookup_join, semi_join
from orderloom.storage import files

MAGIC = b"TOKZSTD1"

_COMPRESSION_LEVEL = 3
_MAX_SAMPLE_TOKENS = 4096


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store that a training job can read without a Spark session."""

    path: str
    id_type: str
    dictionary_sha256: str
    shards: int
    documents: int
    tokens: int

    @classmethod
    def open(cls, path: str) -> Self:
        """Open the store at an absolute path or URI. Fails if the write did not complete."""
        return cls(**json.loads(_read_file(f"{path}/manifest.json")) | {"path": path})

    def fetch(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with ``doc_id``, or raise KeyError.

        Only index files whose range covers the id are opened, regardless of the store's size.
        """
        fs, index_dir = _resolve_filesystem(f"{self.path}/index")
        in_range = (pc.field("first_id") <= doc_id) & (pc.field("last_id") >= doc_id)
        file_names = self._ranges.filter(in_range)["file"].unique().to_pylist()
        index_paths = [f"{index_dir}/{name}" for name in file_names]
        id_filter = pc.field("doc_id") == doc_id
        if not index_paths or not (
            entries := pq.read_table(index_paths, filesystem=fs, filters=id_filter)
        ):
            raise KeyError(doc_id)
        [entry] = entries.sort_by("start")[:1].to_batches()
        return self.read_run(entry, self.decompressor()).values.to_numpy()

    def decompressor(self) -> zstandard.ZstdDecompressor:
        """Load the dictionary, verify its hash and return a decompressor that uses it."""
        dictionary = _read_file(f"{self.path}/dictionary.bin")
        if hashlib.sha256(dictionary).hexdigest() != self.dictionary_sha256:
            raise ValueError(
                f"The dictionary of {self.path} is not the one that it was made with"
            )
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))

    def read_run(
        self, entries: pa.RecordBatch, decompressor: zstandard.ZstdDecompressor
    ) -> pa.ListArray:
        """Read the token ids for index entries that are contiguous within one shard."""
        frame_offsets = sizes_to_offsets(entries["length"].to_numpy()).tolist()
        header = MAGIC + bytes.fromhex(self.dictionary_sha256)
        fs, shard_path = _resolve_filesystem(
            f"{self.path}/shards/{entries['shard'][0].as_py()}"
        )
        with fs.open_input_file(shard_path) as shard:
            if shard.read(len(header)) != header:
                raise ValueError(
                    f"{shard_path} was not written with this store's dictionary"
                )
            data = shard.read_at(frame_offsets[-1], entries["offset"][0].as_py())
        payloads = [
            decompressor.decompress(data[start:stop])
            for start, stop in pairwise(frame_offsets)
        ]
        ids = np.frombuffer(b"".join(payloads), self.id_type)
        token_offsets = (
            sizes_to_offsets([len(payload) for payload in payloads]) // ids.itemsize
        )
        return pa.ListArray.from_arrays(token_offsets, ids.astype(np.int32))

    @cached_property
    def _ranges(self) -> pa.Table:
        fs, ranges_dir = _resolve_filesystem(f"{self.path}/ranges")
        return pq.read_table(ranges_dir, filesystem=fs)


def write_token_store(
    tokens: DataFrame,
    path: str,
    vocabulary_size: int,
    sample_size: int = 2000,
    max_dictionary_bytes: int = 110 << 10,
) -> TokenStore:
    """Write each row's ``ids`` to a new store, sorted by ``doc_id``.

    Null lists are stored as empty lists, and lists are never truncated. Rows with a null ``doc_id``
    sort first. Duplicate ids and rows are all stored, ordered deterministically by content. Other
    columns are ignored, and empty input produces an empty store.

    Args:
        tokens: DataFrame with ``doc_id`` and ``ids`` columns.
        path: Output directory accessible to all executors. Must not already exist.
        vocabulary_size: Token ids take two bytes if this is at most 65,536, and four otherwise. A
            token id that is null or outside ``[0, vocabulary_size)`` fails the job.
        sample_size: Number of documents to sample for dictionary training, of which only the short
            ones are used. Affects only the size of the store.
        max_dictionary_bytes: Maximum size of the compression dictionary.
    """
    spark = tokens.sparkSession
    path = files.qualify_path(spark, path)
    if files.exists(spark, path):
        raise FileExistsError(path)
    id_type = "<u2" if vocabulary_size <= 1 << 16 else "<u4"
    typed_tokens = tokens.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )

    def serialize_ids(id_lists: pa.Array) -> list[bytes]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary_size:
            raise ValueError(f"Token ids must be from 0 to {vocabulary_size - 1}")
        packed = ids.astype(id_type)
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return [
            packed[start:stop].tobytes()
            for start, stop in pairwise(sizes_to_offsets(lengths))
        ]

    dictionary = _train_dictionary(
        serialize_ids(_sample_token_lists(typed_tokens, sample_size)),
        max_dictionary_bytes,
    )
    digest = hashlib.sha256(dictionary)

    @arrow_udf("n_tokens long, frame binary")
    def compress_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        id_bytes = np.dtype(id_type).itemsize
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_checksum=True, write_dict_id=False
        )
        for payloads in map(serialize_ids, batches):
            counts = pa.array(
                [len(payload) // id_bytes for payload in payloads], pa.int64()
            )
            frames = pa.array(map(compressor.compress, payloads), pa.binary())
            yield pa.StructArray.from_arrays([counts, frames], ["n_tokens", "frame"])

    frames = settled(
        typed_tokens.withColumn("packed", compress_ids("ids")).select(
            "doc_id", "packed.*"
        )
    )
    fs, store_dir = _resolve_filesystem(path)
    fs.create_dir(f"{store_dir}/shards")
    with fs.open_output_stream(f"{store_dir}/dictionary.bin") as file:
        file.write(dictionary)
    totals = _write_index(_write_shards(frames, path, MAGIC + digest.digest()), path)
    _write_ranges(spark, path)
    store = TokenStore(path, id_type, digest.hexdigest(), *totals)
    files.create_text(spark, f"{path}/manifest.json", json.dumps(asdict(store)))
    return store


def read_token_store(
    spark: SparkSession, path: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` and ``ids``, optionally filtered by ``doc_ids``.

    ``start`` is the document's global token offset. A corrupt frame, or a shard written with a
    different dictionary, fails the job.
    """
    store = TokenStore.open(files.qualify_path(spark, path))
    index = _read_index(spark, store.path)
    entries = index if doc_ids is None else semi_join(index, doc_ids, "doc_id")

    @arrow_udf("array<int>")
    def fetch_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decompressor = store.decompressor()
        for batch in map(pa.RecordBatch.from_struct_array, batches):
            yield from (
                store.read_run(run, decompressor) for run in _coalesce_reads(batch)
            )

    location_cols = ["shard", "offset"]
    sorted_entries = entries.repartitionByRange(
        store.shards or 1, *location_cols
    ).sortWithinPartitions(*location_cols)
    ids = fetch_ids(struct(*location_cols, "length", "n_tokens"))
    return sorted_entries.select("doc_id", "start", ids.alias("ids"))


def _sample_token_lists(tokens: DataFrame, sample_size: int) -> pa.Array:
    """Sample about ``sample_size`` token lists by ``doc_id`` hash, replacing long ones with null."""
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(tokens.count(), 1)))
    sample = tokens.filter(hash_bucket < sample_size).select(
        "doc_id", when(size("ids") <= _MAX_SAMPLE_TOKENS, col("ids")).alias("ids")
    )
    # Materialize first, or Spark would push down the limit and run the work in a single task.
    return (
        settled(sample)
        .orderBy("doc_id")
        .limit(sample_size)
        .toArrow()["ids"]
        .combine_chunks()
    )


def _train_dictionary(samples: Sequence[bytes], max_bytes: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            max_bytes, list(samples), k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so compress without a dictionary.
        return b""


def _write_shards(frames: DataFrame, path: str, header: bytes) -> DataFrame:
    """Write one shard per ``doc_id`` range. Return index entries with a shard-relative ``start``."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_name = (
            f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.bin"
        )
        fs, shard_path = _resolve_filesystem(f"{path}/shards/{shard_name}")
        byte_offset, token_offset = len(header), 0
        with fs.open_output_stream(shard_path) as shard:
            shard.write(header)
            for batch in chain([first_batch], batches):
                data, frame_offsets = get_data_and_offsets(batch["frame"])
                token_offsets = token_offset + sizes_to_offsets(
                    batch["n_tokens"].to_numpy()
                )
                shard.write(data)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "start": token_offsets[:-1],
                        "n_tokens": batch["n_tokens"],
                        "shard": pa.repeat(shard_name, len(batch)),
                        "offset": byte_offset + frame_offsets[:-1],
                        "length": np.diff(frame_offsets),
                    }
                )
                byte_offset, token_offset = (
                    byte_offset + frame_offsets[-1],
                    token_offsets[-1],
                )

    sort_keys = ["doc_id", xxhash64("frame")]
    sorted_frames = frames.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    schema = (
        "doc_id long, start long, n_tokens long, shard string, offset long, length long"
    )
    return settled(sorted_frames.mapInArrow(write_partition, schema))


def _write_index(entries: DataFrame, path: str) -> tuple[int, int, int]:
    """Write the index with global token offsets. Return the shard, document and token counts."""
    aggregations = count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_offset = zeroifnull(F.sum("tokens").over(preceding_shards))
    shard_stats = settled(
        entries.groupBy("shard").agg(*aggregations).withColumn("before", shard_offset)
    )
    index = lookup_join(entries, shard_stats, "shard").withColumn(
        "start", col("start") + col("before")
    )
    index.select(entries.columns).sortWithinPartitions("doc_id").write.parquet(
        f"{path}/index"
    )
    totals = (zeroifnull(F.sum(name)) for name in ("documents", "tokens"))
    return tuple(shard_stats.agg(count("*"), *totals).first())


def _write_ranges(spark: SparkSession, path: str) -> None:
    grouped_index = _read_index(spark, path).groupBy(
        "shard", col("_metadata.file_name").alias("file")
    )
    ranges = grouped_index.agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    ranges.write.parquet(f"{path}/ranges")


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(files.escape_glob(f"{path}/index"))


def _coalesce_reads(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group sorted index entries into contiguous runs that each fit in one size-bounded read."""
    offsets = entries["offset"].to_numpy()
    lengths = entries["length"].to_numpy()
    shards = entries["shard"].dictionary_encode().indices.to_numpy()
    boundaries = (
        np.flatnonzero((np.diff(offsets) != lengths[:-1]) | (np.diff(shards) != 0)) + 1
    )
    for start, stop in pairwise([0, *boundaries.tolist(), len(entries)]):
        run = entries[start:stop]
        yield from (
            run[chunk]
            for chunk in slice_by_size(run["n_tokens"].to_numpy(), SLICE_BYTES // 4)
        )


def _read_file(path: str) -> bytes:
    fs, file_path = _resolve_filesystem(path)
    with fs.open_input_file(file_path) as file:
        return file.read()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop path (unescaped, with ``s3a`` for S3)."""
    if path.startswith("/"):
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(quote(path, safe="/:@").replace("s3a://", "s3://", 1))
