"""Tests for merging incremental order extracts and landing delivery archives."""

from datetime import datetime

import pytest

from orderloom.operators.conform import with_loading_date
from orderloom.plans import contents, deliveries, updates
from orderloom.plans.conform import replace_conformed
from orderloom.plans.star import ITEM_FACTS, ORDER_FACTS
from orderloom.plans.transform import run_transform
from orderloom.schema import ITEMS, ORDERS, SELLERS
from orderloom.storage.table import Table
from tests import samples
from tests.compare import (
    assert_rows_equal,
    assert_frames_equal,
    data_files,
    to_sorted_rows,
)

UPDATES = [
    (1, "2023-01-05", "o1", "c1", "shipped"),
    (2, "2023-01-05", "o1", "c1", None),
    (3, "2023-01-02", "o1", "c1", "approved", "2021-09-13 08:00:00"),
    (4, "2023-01-09", "o1", None, "canceled"),
    (5, "2023-01-02", "o7", "c3", "created", "2022-12-31"),
]
EXPECTED_MERGED_ROWS = [
    ("o1", None, None, "2023-01-05"),
    ("o2", "canceled", None, "2023-01-01"),
    ("o2", "canceled", None, "2023-01-01"),
    ("o7", "created", datetime(2022, 12, 31), "2023-01-02"),
]


def make_updates_df(spark, rows):
    return spark.createDataFrame(samples.make_updates_table(rows))


def write_conformed(warehouse, spec, rows=None):
    landed_df = with_loading_date(
        samples.landed(warehouse.spark, spec, rows), "2023-01-01"
    )
    replace_conformed(warehouse, spec, landed_df)


def read_stored_orders(warehouse):
    orders_df = warehouse.conformed(ORDERS).read()
    return orders_df.select(
        "order_id", "order_status", "order_purchase_timestamp", "loading_date"
    )


@pytest.mark.parametrize(
    "batches",
    [[UPDATES * 2, UPDATES], [UPDATES[1:2], UPDATES[2:], UPDATES[:1]]],
    ids=["resent", "late"],
)
def test_merge_keeps_latest_update_with_duplicate_or_late_batches(
    spark, warehouse, batches
):
    write_conformed(warehouse, ORDERS, samples.SAMPLE_TABLES[ORDERS][:2] * 2)
    for batch in batches:
        updates.merge_orders(warehouse, make_updates_df(spark, batch))
    assert_rows_equal(read_stored_orders(warehouse), EXPECTED_MERGED_ROWS)
    rejected_df = updates.get_quarantined_updates_table(warehouse).read()
    assert_rows_equal(
        rejected_df.select("update_id", "reason"), [(4, "order or customer id null")]
    )


def test_merge_can_be_retried_after_partial_failure(spark, warehouse, monkeypatch):
    def failing_upsert(table, *args, original_upsert=Table.upsert):
        if table.path.endswith("conformed/orders"):
            raise OSError("no space left")
        return original_upsert(table, *args)

    write_conformed(warehouse, ORDERS, samples.SAMPLE_TABLES[ORDERS][:2] * 2)
    rows_before = to_sorted_rows(read_stored_orders(warehouse))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "upsert", failing_upsert)
        updates.merge_orders(warehouse, make_updates_df(spark, UPDATES))
    assert_rows_equal(read_stored_orders(warehouse), rows_before)
    updates.merge_orders(warehouse, make_updates_df(spark, UPDATES))
    assert_rows_equal(read_stored_orders(warehouse), EXPECTED_MERGED_ROWS)


def test_update_facts_rebuilds_only_updated_orders_and_matches_full_build(
    spark, warehouse, monkeypatch
):
    def spy_upsert(table, df, *args, original_upsert=Table.upsert):
        upserted_ids[table.path] = to_sorted_rows(df.select("order_id").distinct())
        return original_upsert(table, df, *args)

    upserted_ids = {}
    for spec in {*ORDER_FACTS.inputs, *ITEM_FACTS.inputs}:
        write_conformed(warehouse, spec)
    for name in run_transform(warehouse, [ITEM_FACTS, ORDER_FACTS]):
        spark.table(name).collect()
    monkeypatch.setattr(Table, "upsert", spy_upsert)
    for _ in range(2):
        updates.update_facts(warehouse, make_updates_df(spark, UPDATES))
    for facts in (ITEM_FACTS, ORDER_FACTS):
        fact_table = warehouse.star(facts.name)
        assert upserted_ids[fact_table.path] == [("o1",), ("o7",)]
        assert_frames_equal(
            fact_table.read(),
            facts.build(lambda spec: warehouse.conformed(spec).read()),
        )
        assert_frames_equal(spark.table(fact_table.catalog_name), fact_table.read())


def test_update_facts_skips_files_in_unaffected_key_ranges(
    spark, warehouse, monkeypatch
):
    order_ids = [f"o{number}" for number in range(200)]
    with monkeypatch.context() as patch:
        patch.setattr("orderloom.storage.table.RANGE_BYTES", 4000)
        for spec in ORDER_FACTS.inputs:
            write_conformed(
                warehouse, spec, [(order_id,) * 4 for order_id in order_ids]
            )
        run_transform(warehouse, [ORDER_FACTS])
    fact_table = warehouse.star(ORDER_FACTS.name)
    updates_df = make_updates_df(spark, UPDATES[:1])
    unaffected_files = {}
    for table in (fact_table, *map(warehouse.conformed, ORDER_FACTS.inputs)):
        [matching_file] = table.read_matching(updates_df, "order_id").inputFiles()
        assert len(data_files(table)) > 4
        unaffected_files |= {
            file: file.read_bytes()
            for file in data_files(table)
            if str(file) not in matching_file
        }

    # Corrupt the unaffected files so that any attempt to read them fails.
    for file in unaffected_files:
        file.write_bytes(b"?")
    updates.update_facts(warehouse, updates_df, [ORDER_FACTS])
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    expected = [
        (order_id, "shipped" if order_id == "o1" else order_id, 1)
        for order_id in order_ids
    ]
    assert_rows_equal(
        fact_table.read().select("order_id", "order_status", "qty_products"), expected
    )


def test_stale_extract_does_not_overwrite_newer_refresh(spark, warehouse):
    refreshed_df = with_loading_date(
        samples.landed(spark, ORDERS, samples.SAMPLE_TABLES[ORDERS][:1]), "2023-03-01"
    )
    updates.merge_orders(warehouse, make_updates_df(spark, UPDATES))
    replace_conformed(warehouse, ORDERS, refreshed_df)
    assert_rows_equal(
        updates.merge_orders(warehouse, make_updates_df(spark, UPDATES)), [("o7",)]
    )
    assert_rows_equal(
        read_stored_orders(warehouse).select("order_status", "loading_date"),
        [("delivered", "2023-03-01"), ("created", "2023-01-02")],
    )


def test_recurring_status_starts_new_history_period(spark):
    statuses = [
        (2, "created"),
        (2, None),
        (3, None),
        (4, "shipped"),
        (5, "shipped"),
        (6, None),
    ]
    rows = [
        (n, f"2023-01-0{day}", "o1", "c1", status)
        for n, (day, status) in enumerate(statuses)
    ]
    assert_rows_equal(
        updates.build_status_history(make_updates_df(spark, rows[::-1] + rows)),
        [
            ("o1", 1, None, "2023-01-02", "2023-01-04", False),
            ("o1", 2, "shipped", "2023-01-04", "2023-01-06", False),
            ("o1", 3, None, "2023-01-06", None, True),
        ],
    )


def test_delivery_lands_only_when_complete_and_is_replaced_on_reload(spark, warehouse):
    complete_files = samples.render_csv_files()
    incomplete_files = {
        name: text for name, text in complete_files.items() if "sellers" not in name
    }
    initial_df = samples.make_archive_df(
        spark,
        {
            1: complete_files | {"promo.csv": "a\n1"},
            2: complete_files,
            3: incomplete_files,
        },
    )
    deliveries.land_deliveries(warehouse, initial_df, "2023-02-01")
    reload_df = samples.make_archive_df(
        spark, {1: complete_files | samples.render_csv_files({SELLERS: []})}
    )
    deliveries.land_deliveries(warehouse, reload_df, "2023-02-02")

    summary_df = contents.summarize_landed_files(
        deliveries.get_delivered_records_table(warehouse).read()
    )
    assert summary_df.count() == 18
    assert_rows_equal(
        summary_df.filter("table_name = 'shop_sellers'").select(
            "row_count", "loading_date"
        ),
        [(0, "2023-02-02"), (2, "2023-02-01")],
    )
    rejected_df = (
        deliveries.get_delivery_checks_table(warehouse).read().filter("NOT is_complete")
    )
    assert_rows_equal(
        rejected_df.select("delivery_id", "missing_tables"), [(3, ("shop_sellers",))]
    )


def test_backfill_matches_full_build_and_quarantines_records_with_null_keys(
    spark, warehouse
):
    incomplete_files = samples.render_csv_files({ORDERS: [("o9", "c9")]})
    archive_df = samples.make_archive_df(
        spark, {1: samples.render_csv_files(), 2: incomplete_files}
    )
    deliveries.backfill_order_facts(warehouse, archive_df, "2023-02-01")
    expected_df = ORDER_FACTS.build(lambda spec: samples.conformed(spark, spec))
    assert_frames_equal(warehouse.star(ORDER_FACTS.name).read(), expected_df)
    rejected_df = warehouse.quarantine(ITEMS).read()
    assert_rows_equal(
        rejected_df.select("order_item_id", "reason"), [(3, ITEMS.reason)]
    )
