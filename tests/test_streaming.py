"""Test that streaming jobs match batch results across micro-batches, restarts and failures."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from orderloom.plans.star import ITEM_FACTS, ORDER_FACTS
from orderloom.plans.updates import get_quarantined_updates_table
from orderloom.schema import ORDERS, PRODUCTS
from orderloom.sources.exports import ORDER_UPDATES, SOURCE_FILES, get_raw_export
from orderloom.statements import load_statement
from orderloom.storage import files as storage_files
from orderloom.streaming import files, orders
from orderloom.streaming.tables import start_conforming
from tests import samples
from tests.compare import assert_frames_equal, run_sql

NUM_PARTS = 3


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture(params=["before", "after"])
def feed(request, inbox, monkeypatch):
    """Return a runner that feeds a job random splits of the dirty exports, stopping after each.

    The first attempt at the second split fails just before or just after the target table commits.
    """

    def run_job(start_job, target_table):
        def create_text_or_fail(
            spark, path, text, original_create_text=storage_files.create_text
        ):
            should_fail = path.startswith(
                "/_".join(target_table.path.rsplit("/", 1)) + "/"
            )
            if not should_fail or request.param == "after":
                original_create_text(spark, path, text)
            if should_fail:
                raise OSError("connection lost")

        for part_index in range(NUM_PARTS):
            batch_tables = {
                name: _get_table_part(table, part_index)
                for name, table in samples.generate_dirty_tables().items()
            }
            samples.write_exports(inbox, batch_tables, part_index)
            if part_index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(storage_files, "create_text", create_text_or_fail)
                    with pytest.raises(
                        StreamingQueryException, match="connection lost"
                    ):
                        start_job().awaitTermination()
            start_job().awaitTermination()

    return run_job


def _get_table_part(table, part_index):
    return table.take(
        random.Random(0).sample(range(len(table)), len(table))[part_index::NUM_PARTS]
    )


def test_each_file_is_ingested_exactly_once(spark, warehouse, inbox, feed):
    records_table = files.get_arrived_records_table(warehouse)
    feed(
        lambda: files.start_landing(warehouse, SOURCE_FILES.stream(spark, inbox)),
        records_table,
    )
    assert_frames_equal(
        files.daily_arrivals(records_table.read()),
        run_sql(inbox, load_statement("daily_arrivals")),
    )


def test_micro_batches_clean_up_scratch_directories(spark, warehouse, inbox, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("orderloom-*"))
    for part_index in range(2):
        batch_tables = {
            name: _get_table_part(table, part_index)
            for name, table in samples.generate_dirty_tables().items()
        }
        samples.write_exports(inbox, batch_tables, part_index)
        streams = {
            spec: get_raw_export(spec).stream(spark, inbox)
            for spec in ORDER_FACTS.inputs
        }
        start_conforming(warehouse, streams, [ORDER_FACTS]).awaitTermination()
    assert set(checkpoint_dir.glob("orderloom-*")) == dirs_before


def test_fact_updates_reject_stream_without_order_id(spark, warehouse, odd_exports):
    streams = {PRODUCTS: get_raw_export(PRODUCTS).stream(spark, odd_exports)}
    with pytest.raises(ValueError, match="order_id"):
        start_conforming(warehouse, streams, [ITEM_FACTS])


def test_duplicate_order_is_counted_once(spark, warehouse, inbox, feed):
    counts_table = orders.get_daily_counts_table(warehouse)
    feed(
        lambda: orders.start_daily_counts(
            warehouse, get_raw_export(ORDERS).stream(spark, inbox)
        ),
        counts_table,
    )
    assert_frames_equal(
        counts_table.read(), run_sql(inbox, load_statement("daily_orders"))
    )


def test_late_update_does_not_overwrite_newer_state(spark, warehouse, inbox, feed):
    state_table = orders.get_current_orders_table(warehouse)
    feed(
        lambda: orders.start_latest_state(
            warehouse, ORDER_UPDATES.stream(spark, inbox)
        ),
        state_table,
    )
    assert_frames_equal(
        state_table.read(), run_sql(inbox, load_statement("newest_order_updates"))
    )
    null_keys_sql = """
        SELECT DISTINCT update_id, 'order or customer id null' AS reason
        FROM order_updates
        WHERE order_id IS NULL OR customer_id IS NULL
    """
    quarantined_df = (
        get_quarantined_updates_table(warehouse).read().select("update_id", "reason")
    )
    assert_frames_equal(quarantined_df, run_sql(inbox, null_keys_sql))


def test_job_with_trigger_interval_keeps_running(spark, warehouse, inbox):
    raw_orders = samples.generate_dirty_tables()["raw_orders"]
    samples.write_exports(inbox, {"raw_orders": _get_table_part(raw_orders, 0)})
    query = orders.start_daily_counts(
        warehouse, get_raw_export(ORDERS).stream(spark, inbox), "100 milliseconds"
    )
    try:
        for part_index in range(1, NUM_PARTS):
            samples.write_exports(
                inbox,
                {"raw_orders": _get_table_part(raw_orders, part_index)},
                part_index,
            )
            query.processAllAvailable()
            counts_df = orders.get_daily_counts_table(warehouse).read()
            assert_frames_equal(
                counts_df, run_sql(inbox, load_statement("daily_orders"))
            )
    finally:
        query.stop()
