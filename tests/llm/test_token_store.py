"""Tests for token store round trips, file layout and corruption detection."""

import hashlib
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from orderloom.llm.token_store import (
    MAGIC,
    TokenStore,
    read_token_store,
    write_token_store,
)
from orderloom.operators.combine import create_literal_df
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def tokens(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, ids array<int>")
    )


@pytest.fixture(scope="module")
def lists():
    rng = random.Random(0)
    phrases = [rng.choices(range(50_000), k=6) for _ in range(200)]
    short_sequences = [
        sum(rng.choices(phrases, k=rng.randint(0, 12)), []) for _ in range(1500)
    ]
    return [*short_sequences, rng.choices(range(50_000), k=1_500_000), [1]]


@pytest.fixture
def store(spark, configure, tmp_path, lists):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shuffled = random.Random(1).sample(list(enumerate(lists)), len(lists))
    return write_token_store(
        tokens(spark, shuffled), str(tmp_path / "my store"), 50_000
    )


def test_round_trip_preserves_tokens_in_doc_id_order(spark, store, lists):
    Path(
        store.path.removeprefix("file:"), "shards", "00000001-lostattempt.bin"
    ).write_bytes(b"?")
    offsets = [0, *accumulate(map(len, lists))]
    expected = [
        (doc_id, offsets[doc_id], tuple(ids)) for doc_id, ids in enumerate(lists)
    ]
    assert_rows_equal(read_token_store(spark, store.path), expected)
    doc_ids_df = spark.range(3, 1500, 97).toDF("doc_id")
    assert_rows_equal(
        read_token_store(spark, store.path, doc_ids_df), expected[3:1500:97]
    )
    assert (store.shards, store.documents, store.tokens) == (4, len(lists), offsets[-1])
    assert TokenStore.open(store.path).fetch(700).tolist() == lists[700]
    with pytest.raises(KeyError):
        store.fetch(-1)


def test_frames_decompress_independently_and_dictionary_improves_compression(
    store, lists
):
    store_dir = Path(store.path.removeprefix("file:"))
    dictionary = (store_dir / "dictionary.bin").read_bytes()
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    shards = {file.name: file.read_bytes() for file in (store_dir / "shards").iterdir()}
    header = MAGIC + hashlib.sha256(dictionary).digest()
    assert all(content.startswith(header) for content in shards.values())

    entries = pq.read_table(store_dir / "index").to_pylist()
    entries.sort(key=lambda entry: (entry["shard"], entry["offset"]))
    frames = [
        shards[entry["shard"]][entry["offset"] :][: entry["length"]]
        for entry in entries[:1500]
    ]
    arrays = [np.array(ids, "<u2").tobytes() for ids in lists[:1500]]
    assert list(map(decompress, frames)) == arrays
    assert sum(map(len, frames)) < 0.6 * sum(
        len(zstandard.compress(data)) for data in arrays
    )


def test_fetch_reads_only_the_index_file_covering_the_doc_id(store, lists):
    index_files = Path(store.path.removeprefix("file:"), "index").glob("*.parquet")
    unrelated_files = [
        file
        for file in index_files
        if 700 not in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert unrelated_files
    for file in unrelated_files:
        # Deliberately corrupt these files so that reading any of them fails.
        file.write_bytes(b"not Parquet")
    assert TokenStore.open(store.path).fetch(700).tolist() == lists[700]


def test_detects_corruption(store):
    # The files are corrupted on purpose.
    store_dir = Path(store.path.removeprefix("file:"))
    first_shard, *_, last_shard = sorted((store_dir / "shards").iterdir())
    last_shard.write_bytes(last_shard.read_bytes()[:-5] + b"wrong")
    with pytest.raises(zstandard.ZstdError):
        store.fetch(store.documents - 1)
    first_shard.write_bytes(MAGIC + bytes(32) + first_shard.read_bytes()[40:])
    with pytest.raises(ValueError, match="not written with"):
        store.fetch(0)
    (store_dir / "dictionary.bin").write_bytes(b"another")
    with pytest.raises(ValueError, match="not the one"):
        store.fetch(700)


def test_edge_case_rows_and_token_ids_above_uint16(spark, tmp_path):
    rows = [(2, [70_000]), (2, [70_000]), (1, None), (None, [5, 6]), (3, [])]
    store = write_token_store(tokens(spark, rows), str(tmp_path / "odd"), 100_000)
    assert_rows_equal(
        read_token_store(spark, store.path),
        [
            (None, 0, (5, 6)),
            (1, 2, ()),
            (2, 2, (70_000,)),
            (2, 3, (70_000,)),
            (3, 4, ()),
        ],
    )
    assert [store.fetch(doc_id).tolist() for doc_id in (1, 2, 3)] == [[], [70_000], []]
    with pytest.raises(FileExistsError):
        write_token_store(tokens(spark, rows), store.path, 100_000)
    with pytest.raises((ValueError, PythonException), match="from 0 to 49999"):
        write_token_store(tokens(spark, rows), str(tmp_path / "narrow"), 50_000)

    empty_store = write_token_store(tokens(spark, []), str(tmp_path / "empty"), 50_000)
    assert to_sorted_rows(read_token_store(spark, empty_store.path)) == []
    with pytest.raises(KeyError):
        empty_store.fetch(1)
