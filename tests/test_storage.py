"""Tests for table storage, catalog registration and scratch space."""

from contextlib import suppress
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from orderloom.concurrency import run_in_parallel
from orderloom.operators.combine import create_literal_df
from orderloom.storage import files
from orderloom.storage.catalog import register_external, warn_if_catalog_is_ephemeral
from orderloom.storage.logged_table import LOGGED_FORMATS
from orderloom.storage.scratch import (
    materialize_with_count,
    scratch_folder,
    scratch_scope,
)
from orderloom.storage.table import MAX_SMALL_FILES, SchemaMismatchError, Table, WriteId
from orderloom.storage.warehouse import Layer, Warehouse
from tests.compare import assert_rows_equal, data_files, to_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, "id string, amount int")


@pytest.fixture
def name(spark):
    yield "storage_test"
    spark.sql("DROP TABLE IF EXISTS storage_test")


@pytest.fixture
def ranged(table, rows, monkeypatch):
    """Return a 400-row table with more than ten range partitions."""
    table = replace(table, range_key="id")
    with monkeypatch.context() as patch:
        patch.setattr("orderloom.storage.table.RANGE_BYTES", 1000)
        table.overwrite(rows(*((str(n), n) for n in range(400))))
    return table


def test_reading_nonexistent_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_self_overwrite_leaves_only_new_rows_at_table_path(table, rows):
    table.overwrite(rows(("a", 1)))
    table.overwrite(table.read().withColumn("amount", col("amount") + 1))
    assert_rows_equal(table.read(), [("a", 2)])
    assert_rows_equal(table.spark.read.parquet(table.path), [("a", 2)])
    assert to_sorted_rows(pq.read_table(table.path)) == [("a", 2)]


@pytest.mark.parametrize("write", [Table.overwrite, Table.append])
def test_failed_write_preserves_existing_rows(spark, table, rows, write):
    table.overwrite(rows(("a", 1)))
    failing_col = (
        when(col("id") < 99, 0).otherwise(raise_error("lost the disk")).alias("amount")
    )
    with pytest.raises(PySparkException, match="lost the disk"):
        write(
            table,
            spark.range(0, 100, 1, 8).select(col("id").cast("string"), failing_col),
        )
    assert_rows_equal(table.read(), [("a", 1)])
    table.append(rows(("b", 2)))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


def test_append_creates_table_even_from_empty_dataframe(table, rows):
    table.append(rows())
    assert table.read().dtypes == [("id", "string"), ("amount", "int")]
    table.append(rows(("a", 1)))
    table.append(rows(("a", 1)).select("amount", "id"))
    assert_rows_equal(table.read(), [("a", 1), ("a", 1)])


@pytest.mark.parametrize(
    "columns", [["id"], ["id", "string(amount) amount"], ["*", "1 extra"]]
)
def test_append_rejects_schema_mismatch(table, rows, columns):
    table.append(rows(("a", 1)))
    with pytest.raises(SchemaMismatchError):
        table.append(rows(("b", 2)).selectExpr(*columns))
    assert_rows_equal(table.read(), [("a", 1)])


def test_writes_with_same_write_id_are_idempotent(table, rows):
    write_ids = [
        WriteId("one", 0),
        WriteId("one", 0),
        WriteId("two", 0),
        WriteId("one", 1),
    ]
    assert [table.append(rows(("a", 1)), write_id) for write_id in write_ids] == [
        True,
        False,
        True,
        True,
    ]
    table.compact()
    assert not table.overwrite(rows(), WriteId("two", 0))
    assert table.read().count() == 3


def test_upsert_replaces_all_rows_with_matching_keys(table, rows):
    table.overwrite(rows(("a", 1), ("a", 1), ("b", 2), ("b", 2), (None, 3)))
    table.upsert(rows(("a", 4), ("c", 5)), ["id"])
    table.upsert(rows(("c", 6), ("c", 7), (None, 8)), ["id"])
    expected = [("a", 4), ("b", 2), ("b", 2), ("c", 6), ("c", 7), (None, 8)]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(table.spark.read.parquet(table.path), expected)


def test_small_upsert_reads_and_rewrites_only_affected_partitions(
    spark, ranged, rows, name
):
    register_external(ranged, name)
    assert spark.table(name).count() == 400
    files_before = data_files(ranged)
    updates_df = rows(("7", -1), ("new", -2))
    matched_df = ranged.read_matching(updates_df, "id")
    assert_rows_equal(matched_df, [("7", 7)])
    assert len(matched_df.inputFiles()) <= 2 and len(files_before) > 10

    replace(ranged, catalog_name=name).upsert(updates_df, ["id"])
    assert 1 <= len(files_before - data_files(ranged)) <= 2
    expected = [("7", -1), ("new", -2), *((str(n), n) for n in range(400) if n != 7)]
    assert_rows_equal(spark.table(name), expected)
    assert_rows_equal(spark.read.parquet(ranged.path).drop("key_range"), expected)


def test_range_partition_count_grows_with_table_size(table, rows, monkeypatch):
    monkeypatch.setattr("orderloom.storage.table.RANGE_BYTES", 10_000)
    table = replace(table, range_key="id")
    table.append(rows(("a", 1)))
    table.append(rows(*((str(hash((n, n))), n) for n in range(4000))))
    assert len({file.parent for file in data_files(table)}) >= 4
    assert_rows_equal(table.read_matching(rows(("a", 0)), "id"), [("a", 1)])
    assert table.read().count() == 4001


def test_repeated_appends_compact_small_files(table, rows, tmp_path):
    for amount in range(100):
        table.append(rows(("a", amount)), WriteId("stream", amount))
    assert_rows_equal(table.read(), [("a", amount) for amount in range(100)])
    assert len(list(tmp_path.rglob("[!.]*"))) <= MAX_SMALL_FILES + 6


@pytest.mark.parametrize("write", ["overwrite", "append", "upsert"])
def test_write_is_atomic_when_interrupted_at_any_file_move(
    ranged, rows, monkeypatch, write
):
    def move_or_fail(*args, original_move=files.move):
        if not next(remaining_moves, False):
            raise OSError("killed")
        original_move(*args)

    for max_moves in range(6):
        rows_before, new_rows = to_sorted_rows(ranged.read()), [
            ("1", -max_moves),
            ("2", -max_moves),
        ]
        unmatched_rows = [row for row in rows_before if row[0] not in ("1", "2")]
        rows_after = {"overwrite": [], "append": rows_before, "upsert": unmatched_rows}[
            write
        ] + new_rows
        key_args = [["id"]] if write == "upsert" else []
        attempt_write = partial(
            getattr(ranged, write),
            rows(*new_rows),
            *key_args,
            WriteId("job", max_moves),
        )
        remaining_moves = iter([True] * max_moves)
        with monkeypatch.context() as patch, suppress(OSError):
            patch.setattr(files, "move", move_or_fail)
            attempt_write()
        assert_rows_equal(ranged.read(), rows_after if max_moves else rows_before)
        attempt_write()
        assert_rows_equal(
            ranged.spark.read.parquet(ranged.path).drop("key_range"), rows_after
        )


def test_overwrite_retains_superseded_files_from_another_process(
    table, rows, new_process
):
    table.overwrite(rows(("a", 1)))
    table.overwrite(rows(("b", 2)))
    assert table.unused_folders() == []
    new_process()
    table.overwrite(rows(("c", 3)))
    [superseded_dir] = table.unused_folders()
    assert_rows_equal(table.spark.read.parquet(f"{superseded_dir}/rows"), [("b", 2)])


def test_overwrite_rejects_existing_non_table_directory(table, rows):
    rows(("theirs", 1)).write.parquet(table.path)
    with pytest.raises(FileExistsError):
        table.overwrite(rows(("ours", 2)))
    assert_rows_equal(table.spark.read.parquet(table.path), [("theirs", 1)])


@pytest.mark.parametrize("table_format", ["parquet", "orc", "json"])
def test_partitioned_table_round_trips_with_special_characters_in_path(
    spark, tmp_path, rows, table_format
):
    table = Table(
        spark, str(tmp_path / "a [b] {c}*"), table_format, partition_by=["id"]
    )
    table.append(rows(("007", 1), ("a/b=c", 2)))
    table.append(rows())
    assert_rows_equal(table.read(), [("007", 1), ("a/b=c", 2)])


def test_format_with_transaction_log_is_written_in_place(
    spark, warehouse, rows, monkeypatch
):
    # Use ORC to simulate a format with its own transaction log.
    monkeypatch.setitem(LOGGED_FORMATS, "orc", "_SUCCESS")
    warehouse = replace(warehouse, format="orc")
    table = warehouse.table(Layer.LANDING, "logged")
    assert not table.exists()
    table.append(rows(("old", 0)))
    table.overwrite(rows(("a", 1)))
    table.append(rows(("b", 2)), WriteId("stream", 3))
    with pytest.raises(SchemaMismatchError):
        table.append(rows(("c", 3)).drop("amount"))
    assert_rows_equal(spark.read.orc(table.path), [("a", 1), ("b", 2)])
    assert files.list_names(spark, f"{warehouse.root}/landing") == ["logged"]
    assert warehouse.stored_tables(Layer.LANDING) == {"logged": table}


def test_register_external_picks_up_data_and_schema_changes(spark, table, rows, name):
    table.overwrite(rows(("a", 1), ("b", 2)))
    register_external(table, name)
    assert spark.catalog.getTable(name).tableType == "EXTERNAL"
    assert_rows_equal(spark.table(name), [("a", 1), ("b", 2)])

    table.upsert(rows(("a", 3)), ["id"])
    register_external(table, name)
    assert_rows_equal(spark.table(name), [("a", 3), ("b", 2)])

    table.overwrite(rows(("c", 4)).drop("amount"))
    register_external(table, name)
    assert_rows_equal(spark.table(name), [("c",)])

    spark.sql(f"DROP TABLE {name}")
    assert_rows_equal(table.read(), [("c",)])


def test_register_external_does_not_replace_managed_table(spark, table, rows, name):
    rows(("theirs", 1)).write.saveAsTable(name)
    table.overwrite(rows(("ours", 2)))
    with pytest.raises(ValueError, match="not an external table"):
        register_external(table, name)
    assert_rows_equal(spark.table(name), [("theirs", 1)])


def test_persistent_catalog_entry_never_points_to_scratch_table(
    spark, table, rows, name, monkeypatch
):
    monkeypatch.setattr("orderloom.storage.catalog.catalog_lasts", lambda spark: True)
    scratch_table = Warehouse.scratch(spark).star("trial")
    scratch_table.overwrite(rows(("trial", 0)))
    for _ in range(2):
        register_external(scratch_table, name)
    assert spark.catalog.dropTempView(name)

    monkeypatch.undo()
    table.overwrite(rows(("real", 1)))
    register_external(table, name)
    with pytest.raises(ValueError, match="lasting table"):
        register_external(scratch_table, name)
    assert_rows_equal(spark.table(name), [("real", 1)])


def test_warns_when_persistent_tables_use_ephemeral_catalog(
    spark, warehouse, caplog, monkeypatch
):
    warn_if_catalog_is_ephemeral(spark, Warehouse.scratch(spark).root)
    with monkeypatch.context() as patch:
        patch.setattr("orderloom.storage.catalog.catalog_lasts", lambda spark: True)
        warn_if_catalog_is_ephemeral(spark, warehouse.root)
    assert "end with this process" not in caplog.text
    warn_if_catalog_is_ephemeral(spark, warehouse.root)
    assert "end with this process" in caplog.text


def test_scratch_scope_cleans_up_directories_created_in_other_threads(spark):
    unscoped_dir = scratch_folder(spark)
    with scratch_scope():
        scoped_dirs = run_in_parallel(spark, scratch_folder, [spark, spark])
    assert [files.exists(spark, path) for path in (unscoped_dir, *scoped_dirs)] == [
        True,
        False,
        False,
    ]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note")
    files.create_text(spark, path, "première")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "première"
    assert files.list_names(spark, str(tmp_path)) == ["note"]


def test_scratch_tables_are_stored_in_checkpoint_directory(spark):
    materialized_df, row_count = materialize_with_count(spark.range(5))
    assert row_count == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_warehouse_reads_settings_from_session_conf(spark, configure):
    with pytest.raises(ValueError, match="spark.orderloom.root"):
        Warehouse.from_conf(spark)
    configure({"spark.orderloom.root": "/lake", "spark.orderloom.format": "orc"})
    warehouse = Warehouse.from_conf(spark, prefix="mall", database="sales")
    assert (warehouse.root, warehouse.format) == ("/lake", "orc")
    assert warehouse.catalog_name("fact_orders") == "sales.mall_fact_orders"


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark,
            lambda divisor: row_counts.append(spark.range(6 // divisor).count()),
            [0, 1, 2],
        )
    assert sorted(row_counts) == [3, 6]
