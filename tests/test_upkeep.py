"""Tests for the warehouse repair, merge, comparison and erasure jobs, using synthetic data."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom.operators.combine import create_literal_df
from orderloom.plans import clean_star, contents, deliveries, release
from orderloom.plans.addresses import build_address_history
from orderloom.plans.changes import find_changed_orders
from orderloom.plans.conform import run_conform
from orderloom.plans.erasure import run_erasure
from orderloom.plans.ingest import land_sources
from orderloom.plans.queries import reopen_star
from orderloom.plans.star import ITEM_FACTS, STAR_TABLES
from orderloom.plans.transform import run_transform
from orderloom.schema import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, SELLERS, TABLES
from tests import samples
from tests.compare import assert_rows_equal, data_files, to_sorted_rows


def load(warehouse, tables):
    spark = warehouse.spark
    raw_dfs = {
        spec.landing_name(): samples.landed(spark, spec, tables[spec])
        for spec in tables
    }
    land_sources(warehouse, raw_dfs, "2023-01-01")
    run_conform(warehouse, list(tables))


def dump_stored_values(root):
    tables = (pq.read_table(file) for file in Path(root).rglob("part-*.parquet"))
    return repr([table.to_pylist() for table in tables])


def test_clean_star_normalizes_keys_and_quarantines_duplicates(spark, warehouse):
    orders = [("o1", "c1", "shipped"), ("o1", "C1", "created"), ("o1", "c1", "created")]
    orders += [("o1", "a")]
    items = [(" O1", "1", "p1", "s1", None, "5")] * 2
    load(warehouse, samples.SAMPLE_TABLES | {ORDERS: orders, ITEMS: items})
    files_before = data_files(warehouse.conformed(ORDERS))
    assert clean_star.run_clean_star(warehouse) == [
        f"shop_clean_{t.name}" for t in STAR_TABLES
    ]

    expected_fact = (
        "o1",
        1,
        "c1",
        "s1",
        "p1",
        5.0,
        225.0,
        "created",
        4.5,
        83.5,
        "perfumery",
    )
    assert_rows_equal(
        clean_star.join_items_to_dimensions(warehouse),
        [(*expected_fact, *(-23.75, -46.75) * 2)] * 2,
    )
    assert_rows_equal(
        clean_star.get_duplicates_table(warehouse, ORDERS)
        .read()
        .select("order_status", "reason"),
        [(status, "order_id repeated") for status in ("shipped", "created", None)],
    )
    assert data_files(warehouse.conformed(ORDERS)) == files_before


@pytest.mark.parametrize(
    "batches", [[(1, 2, 3), (1, 2, 3)], [(2,), (3, 1)]], ids=["twice", "late"]
)
def test_merge_keeps_latest_delivery_with_duplicate_or_late_batches(
    spark, warehouse, batches
):
    def make_delivery(weight, items):
        product = ("p2", None, None, None, None, weight)
        return samples.render_csv_files(
            dict.fromkeys(TABLES, []) | {PRODUCTS: [product], ITEMS: items}
        )

    first_items = [("o7", "8", "p1", "s1"), ("o7", "9")]
    second_items = [("o7", "5", "p2", "s1")] * 2
    delivery_files = {
        1: make_delivery("1", first_items),
        2: make_delivery("2", second_items),
        3: make_delivery("3", []),
    }
    del delivery_files[3][samples.file_name(SELLERS)]
    archive_dfs = [
        samples.make_archive_df(spark, {n: delivery_files[n] for n in batch})
        for batch in batches
    ]

    initial_tables = {spec: samples.SAMPLE_TABLES[spec] for spec in ITEM_FACTS.inputs}
    load(
        warehouse,
        initial_tables | {ITEMS: [*initial_tables[ITEMS], ("o3", "2", "p1", "s1")]},
    )
    [table_name] = run_transform(warehouse, [ITEM_FACTS])
    with samples.failing_writes("conformed/products"):
        deliveries.merge_deliveries(warehouse, archive_dfs[0])
    for archive_df in archive_dfs:
        deliveries.merge_deliveries(warehouse, archive_df)
    assert_rows_equal(
        spark.table(table_name).select("order_id", "order_item_id", "product_weight_g"),
        [
            ("o1", 1, 225),
            ("o1", 2, 225),
            ("o3", 1, 2),
            ("o3", 2, 225),
            ("o7", 5, 2),
            ("o7", 5, 2),
        ],
    )
    rejected_df = deliveries.get_rejected_records_table(warehouse, ITEMS).read()
    assert_rows_equal(
        rejected_df.select("delivery_id", "order_item_id", "reason"),
        [(1, 9, ITEMS.reason)],
    )


def test_erasure_retry_after_partial_failure_removes_all_target_rows(spark, warehouse):
    load(warehouse, samples.SAMPLE_TABLES)
    run_transform(warehouse)
    deliveries.land_deliveries(
        warehouse, samples.make_archive_df(spark, {1: samples.render_csv_files()})
    )
    unaffected_tables = [warehouse.conformed(PRODUCTS), warehouse.quarantine(CUSTOMERS)]
    files_before = list(map(data_files, unaffected_tables))
    counts_before = to_sorted_rows(contents.count_table_rows(warehouse))
    assert run_erasure(warehouse, date(2021, 9, 13)) == []
    assert to_sorted_rows(contents.count_table_rows(warehouse)) == counts_before

    with samples.failing_writes("landing/shop_order_payments"):
        run_erasure(warehouse, date(2021, 9, 14))
    assert "'o1'" in dump_stored_values(warehouse.root)
    assert run_erasure(warehouse, date(2021, 9, 14)) == []
    remaining_values = dump_stored_values(warehouse.root)
    assert not any(
        f"'{erased_id}'" in remaining_values for erased_id in ("u1", "c1", "c3", "o1")
    )
    assert_rows_equal(
        spark.table("shop_fact_orders").select("order_id"), [("o2",), ("o3",)]
    )
    assert list(map(data_files, unaffected_tables)) == files_before


def test_erasure_reports_files_from_earlier_runs_that_need_deletion(
    warehouse, new_process, caplog
):
    load(warehouse, {spec: samples.SAMPLE_TABLES[spec] for spec in (CUSTOMERS, ORDERS)})
    new_process()
    stale_paths = tuple(
        path.removeprefix("file:") for path in run_erasure(warehouse, date.max)
    )
    files = Path(warehouse.root).rglob("part-*.parquet")
    files_with_erased_rows = [
        str(file) for file in files if "'c1'" in repr(pq.read_table(file).to_pylist())
    ]
    assert files_with_erased_rows and all(
        file.startswith(stale_paths) for file in files_with_erased_rows
    )
    assert "Erased rows remain" in caplog.text


@pytest.mark.parametrize(
    "unwritable", ["conformed/order_items", "quarantine/order_items"]
)
def test_release_retry_after_partial_failure_moves_each_row_exactly_once(
    warehouse, unwritable
):
    valid_sales = [
        ("p1", "s1", "5"),
        ("p1", "s1", "7"),
        ("p1", "s2", "7"),
        ("p1", "s1", "NaN"),
    ]
    null_key_sales = [
        ("p1", None, "5"),
        ("p1", None, "5.0"),
        (None, "s2", "7"),
        ("p1", None, "7"),
    ]
    null_key_sales += [("p1", None, "NaN"), (None, None, "5")]
    rows = [
        ("o1", "1", product, seller, None, price)
        for product, seller, price in valid_sales + null_key_sales
    ]
    load(warehouse, {ITEMS: [*rows, (None, "1", "p1", None, None, "5")]})
    with samples.failing_writes(unwritable):
        release.run_release(warehouse)
    for _ in range(2):
        release.run_release(warehouse)
        items_df = release.read_all_items(warehouse)
        assert_rows_equal(
            items_df.filter("restored_column IS NOT NULL").select(
                "product_id", "seller_id", "price"
            ),
            [("p1", "s1", 5.0), ("p1", "s1", 5.0), ("p1", "s2", 7.0)],
        )
        assert_rows_equal(
            items_df.groupBy("reason").count(), [(None, 7), (ITEMS.reason, 4)]
        )
        assert warehouse.conformed(ITEMS).read().count() == 7


def test_address_history_tracks_return_to_previous_address(spark):
    addresses = {
        "a": ("0100", "Alt"),
        "b": ("100", "Alt"),
        "c": ("200", None),
        "d": ("200", "Neu"),
    }
    purchases = [
        ("o1", "a", 1),
        ("o2", "b", 2),
        ("o2", "b", 3),
        ("o3", "c", 4),
        ("o4", "d", 4),
    ]
    purchases += [("o5", "b", 6), ("o6", "c", 6)]
    orders = [
        (order_id, customer_id, "", f"2022-01-0{day}")
        for order_id, customer_id, day in purchases
    ] * 2
    customers = [
        (customer_id, "u1", *address) for customer_id, address in addresses.items()
    ]
    jan_1, jan_4, jan_6 = (datetime(2022, 1, day) for day in (1, 4, 6))
    input_dfs = (
        samples.conformed(spark, *spec_and_rows)
        for spec_and_rows in ((ORDERS, orders), (CUSTOMERS, customers))
    )
    assert_rows_equal(
        build_address_history(*input_dfs).drop("customer_unique_id", "customer_state"),
        [
            (1, "0100", "Alt", jan_1, jan_4, False, 2),
            (2, "200", "Neu", jan_4, jan_6, False, 2),
            (3, "100", "Alt", jan_6, None, True, 2),
        ],
    )


def test_change_detection_counts_duplicates_and_nulls_but_ignores_row_order_and_rounding(
    spark,
):
    nan, infinity = float("nan"), float("inf")
    cases = {
        "same": (
            [("a", "b", nan), ("c", None, nan)],
            [("c", None, nan), ("a", "b", nan)],
        ),
        "rounded": ([("a", "b", 0.1 + 0.2)], [("a", "b", 0.3)]),
        "dearer": ([("a", "b", 0.3)], [("A", "b", 0.31)]),
        "finite": ([("a", "b", infinity)], [("a", "b", 1.0)]),
        "shifted": ([("a", None, None)], [(None, "a", None)]),
        "crossed": (
            [("a", "b", 1.0), ("c", "d", 1.0)],
            [("a", "d", 1.0), ("c", "b", 1.0)],
        ),
        "doubled": ([("a", "b", 1.0)], [("a", "b", 1.0)] * 2),
        "gone": ([("a", "b", 1.0)], []),
    }
    schema = "order_id string, x string, y string, total double"
    before_df, after_df = (
        create_literal_df(
            spark, [(name, *row) for name in cases for row in cases[name][side]], schema
        )
        for side in range(2)
    )
    assert_rows_equal(
        find_changed_orders(before_df, after_df),
        [
            ("dearer", 1, 1, ("total", "x")),
            ("finite", 1, 1, ("total",)),
            ("shifted", 1, 1, ("x", "y")),
            ("crossed", 2, 2, ()),
            ("doubled", 1, 2, ()),
            ("gone", 1, 0, ()),
        ],
    )
    assert_rows_equal(find_changed_orders(before_df, before_df), [])
