"""Tests for the ingest, conform and transform jobs, individually and as a full refresh."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from orderloom.functions.csv_text import RFC_4180
from orderloom.plans import contents
from orderloom.plans.conform import MissingColumnsError, run_conform
from orderloom.plans.ingest import resolve_loading_date, land_sources, run_ingest
from orderloom.plans.refresh import resume_refresh, run_refresh
from orderloom.plans.shop import open_shop
from orderloom.plans.star import STAR_TABLES
from orderloom.schema import ITEMS, ORDERS, REVIEWS, SELLERS
from orderloom.sources.csv_folder import MissingSourcesError, read_source
from orderloom.storage.table import SchemaMismatchError
from orderloom.storage.warehouse import Layer
from tests import samples
from tests.compare import assert_rows_equal, assert_frames_equal, to_sorted_rows

LOADING_DATE = "2023-01-01"


@pytest.fixture
def sources(tmp_path):
    return samples.write_text_files(tmp_path / "sources", samples.render_csv_files())


def assert_complete_star(warehouse):
    for table in STAR_TABLES:
        expected_df = table.build(lambda spec: samples.conformed(warehouse.spark, spec))
        assert_frames_equal(
            warehouse.spark.table(warehouse.catalog_name(table.name)), expected_df
        )


def test_ingest_lands_every_source_as_strings(warehouse, sources):
    extra_files = {
        "promo.csv": "a b.c,x,x,\n007, 1 ,,2",
        "void.csv": "",
        ".a.csv": "a",
        "old/b.csv": "",
    }
    paths = run_ingest(
        warehouse, samples.write_text_files(Path(sources), extra_files), LOADING_DATE
    )
    tables = warehouse.stored_tables(Layer.LANDING)
    assert sorted(paths) == [table.path for table in tables.values()]
    assert len(tables) == 11
    assert_rows_equal(
        tables["shop_promo"].read(), [("007", " 1 ", None, "2", LOADING_DATE)]
    )
    assert_rows_equal(tables["shop_void"].read(), [])
    assert ("shop_promo", "a b.c", 1, 1, 1, 3) in to_sorted_rows(
        contents.describe_landing_columns(warehouse)
    )


def test_ingest_output_paths_contain_only_latest_load(spark, warehouse, sources):
    samples.write_text_files(
        Path(sources), {"_promo.csv": "code\n7", "_parts.csv/1.csv": "code\n8"}
    )
    run_ingest(warehouse, sources, "2022-12-31")
    paths = {
        Path(path).name: path for path in run_ingest(warehouse, sources, LOADING_DATE)
    }
    assert_rows_equal(
        spark.read.parquet(paths["shop_orders"]).select("loading_date"),
        [(LOADING_DATE,)] * 5,
    )
    assert_rows_equal(spark.read.parquet(paths["shop__promo"]), [("7", LOADING_DATE)])
    assert_rows_equal(spark.read.parquet(paths["shop__parts"]), [("8", LOADING_DATE)])


def test_ingest_preserves_multiline_review_comments(warehouse, sources):
    review = ("r1", "o1", "5", "C:\\", 'first, "second"\nthird', None, None)
    samples.write_text_files(
        Path(sources), samples.render_csv_files({REVIEWS: [review]})
    )
    run_ingest(warehouse, sources, LOADING_DATE, RFC_4180)
    assert_rows_equal(warehouse.landing(REVIEWS).read(), [(*review, LOADING_DATE)])


def test_read_source_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    source = samples.write_text_files(
        tmp_path / "a.csv", {"1.csv": "x,y\n1,2", "2.csv": "y,x\n2,1"}
    )
    with pytest.raises(Py4JJavaError, match="header"):
        read_source(spark, source).collect()


def test_loading_date_defaults_to_today_and_rejects_invalid_dates():
    start_date = date.today().isoformat()
    assert start_date <= resolve_loading_date(None) <= date.today().isoformat()
    with pytest.raises(ValueError):
        resolve_loading_date("2023-02-30")


def test_missing_source_fails_refresh_before_any_write(warehouse, tmp_path):
    csv_files = samples.render_csv_files()
    csv_files["order_dataset.csv"] = csv_files.pop(samples.file_name(ORDERS))
    del csv_files[samples.file_name(SELLERS)]
    with pytest.raises(MissingSourcesError, match="shop_orders, shop_sellers"):
        run_refresh(
            warehouse,
            samples.write_text_files(tmp_path / "sources", csv_files),
            LOADING_DATE,
        )
    assert not any(warehouse.stored_tables(layer) for layer in Layer)


@pytest.mark.parametrize(
    ("columns", "error"),
    [
        (["* EXCEPT (price)"], MissingColumnsError),
        (["*", "'' AS coupon"], SchemaMismatchError),
    ],
)
def test_schema_drift_fails_conform_and_preserves_existing_data(
    spark, warehouse, columns, error
):
    items_df = samples.landed(spark, ITEMS)
    land_sources(warehouse, {ITEMS.landing_name(): items_df}, LOADING_DATE)
    run_conform(warehouse, [ITEMS])
    land_sources(
        warehouse, {ITEMS.landing_name(): items_df.selectExpr(*columns)}, "2023-01-02"
    )
    with pytest.raises(error):
        run_conform(warehouse, [ITEMS])
    assert_rows_equal(
        warehouse.quarantine(ITEMS).read().select("loading_date"), [(LOADING_DATE,)]
    )
    assert_rows_equal(
        warehouse.conformed(ITEMS).read().select("loading_date"), [(LOADING_DATE,)] * 4
    )


def test_conform_supports_custom_column_types(spark, warehouse):
    decimal_spec = replace(ITEMS, columns=ITEMS.columns | {"price": "decimal(18, 2)"})
    item = ("o1", "1", "p1", "s1", "0001-01-01", "58.9")
    land_sources(
        warehouse,
        {ITEMS.landing_name(): samples.landed(spark, ITEMS, [item])},
        LOADING_DATE,
    )
    run_conform(warehouse, [decimal_spec])
    conformed_df = (
        warehouse.conformed(ITEMS).read().select("price", "shipping_limit_date")
    )
    assert_rows_equal(conformed_df, [(Decimal("58.90"), datetime.min)])


def test_second_refresh_overwrites_all_layers_except_quarantine(
    spark, warehouse, sources
):
    for loading_date in (LOADING_DATE, "2023-01-02"):
        assert run_refresh(warehouse, sources, loading_date) == [
            "ingest",
            "conform",
            "transform",
        ]
    assert_complete_star(warehouse)
    assert_rows_equal(
        contents.count_table_rows_by_load(warehouse)
        .filter("table_name = 'orders'")
        .drop("table_name"),
        [
            ("landing", "2023-01-02", 5),
            ("quarantine", LOADING_DATE, 2),
            ("quarantine", "2023-01-02", 2),
            ("conformed", "2023-01-02", 3),
        ],
    )
    open_shop(spark, warehouse.root).create_views()
    assert_rows_equal(
        spark.sql("SELECT sum(price) FROM conformed_order_items"), [(75.0,)]
    )


@pytest.mark.parametrize(
    ("unwritable", "remaining"),
    [
        ("conformed/orders", ["conform", "transform"]),
        ("star/dim_seller", ["transform"]),
    ],
)
def test_failed_refresh_resumes_idempotently(warehouse, sources, unwritable, remaining):
    with samples.failing_writes(unwritable):
        run_refresh(warehouse, sources, LOADING_DATE)

    assert resume_refresh(warehouse) == remaining
    assert resume_refresh(warehouse) == []
    assert_complete_star(warehouse)
    assert ("orders", 5, 3, 2, ORDERS.reason) in to_sorted_rows(
        contents.reconcile_conform_counts(warehouse)
    )
    tables = [
        table for layer in Layer for table in warehouse.stored_tables(layer).values()
    ]
    assert len(tables) == 32
    assert not any(table.unused_folders() for table in tables)


def test_resume_fails_without_previous_refresh(warehouse):
    with pytest.raises(FileNotFoundError):
        resume_refresh(warehouse)


def test_format_prefix_and_database_are_configurable(spark, warehouse, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS sales")
    warehouse = replace(warehouse, format="orc", prefix="mall", database="sales")
    csv_files = {
        name.replace("shop", "mall"): text
        for name, text in samples.render_csv_files().items()
    }
    run_refresh(
        warehouse,
        samples.write_text_files(tmp_path / "sources", csv_files),
        LOADING_DATE,
    )
    assert_complete_star(warehouse)
    assert all(
        file.endswith(".orc")
        for file in spark.table("sales.mall_dim_seller").inputFiles()
    )
