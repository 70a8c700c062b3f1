"""Tests for parsing archived CSV deliveries. All files, including malformed ones, are synthetic."""

import csv

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.functions.csv_text import RFC_4180, SINGLE_LINE
from orderloom.quality.csv_files import detect_header_drift, audit_record_shapes
from orderloom.schema import REVIEWS, SELLERS
from orderloom.sources import archive
from orderloom.sources.csv_folder import read_source
from orderloom.sources.queries import review_csv_single_line_scan
from tests import samples
from tests.compare import (
    assert_rows_equal,
    assert_frames_equal,
    to_sorted_rows,
    run_sql,
)

HEADER = ",".join(SELLERS.columns)


def scan_csv_text(spark, text, dialect=SINGLE_LINE):
    files_df = samples.make_archive_df(spark, {1: {samples.file_name(SELLERS): text}})
    return archive.scan_table(files_df, SELLERS, dialect).drop("file_id")


def test_inventory_derives_table_names_and_selects_last_listed_source(spark):
    expected = [
        ("shop_orders_dataset.csv", "shop_orders", True),
        ("promo.csv", "shop_promo", False),
        ("promo_dataset.csv", "shop_promo", True),
        ("shop_gift_codes.csv", "shop_gift_codes.csv", True),
    ]
    file_names = [name for name, *_ in expected] + [
        "old/a.csv",
        ".a.csv",
        "a.CSV",
        "a.csv ",
        "a.txt",
    ]
    files_df = samples.make_archive_df(spark, {1: dict.fromkeys(file_names, "")})
    assert_rows_equal(
        archive.build_inventory(files_df).drop("file_id", "delivery_id"), expected
    )


def test_completeness_check_reports_misnamed_source_as_missing(spark):
    misnamed_files = samples.render_csv_files()
    misnamed_files["order_dataset.csv"] = misnamed_files.pop("shop_orders_dataset.csv")
    files_df = samples.make_archive_df(
        spark, {1: samples.render_csv_files(), 2: misnamed_files, 3: {"notes.txt": ""}}
    )
    complete, incomplete, no_sources = to_sorted_rows(
        archive.check_completeness(files_df)
    )
    assert complete == (1, 9, (), (), True)
    assert incomplete == (2, 8, ("shop_orders",), ("shop_order",), False)
    assert no_sources[1] == 0 and len(no_sources[2]) == 9


def test_columns_are_resolved_by_name_regardless_of_file_layout(spark):
    text = '\N{ZERO WIDTH NO-BREAK SPACE} \r\n"seller_city",note,seller_id\r'
    text += '"a, \\"b\\" \\\\",x, s1 \n\t\n"",,s2,surplus\r\nshort'
    assert_rows_equal(
        scan_csv_text(spark, text),
        [
            (" s1 ", None, 'a, "b" \\', None),
            ("s2", None, None, None),
            (None, None, "short", None),
        ],
    )


@pytest.mark.parametrize("text", ["", "\n \n", HEADER, HEADER + "\r\n"])
@pytest.mark.parametrize("dialect", [SINGLE_LINE, RFC_4180], ids=["single", "multi"])
def test_file_without_records_returns_no_rows(spark, text, dialect):
    assert_rows_equal(scan_csv_text(spark, text, dialect), [])


def test_single_line_scan_matches_spark_reader_on_malformed_records(spark, tmp_path):
    lines = [
        HEADER,
        's1,1,"hello, ""quoted"" x",SP',
        's2,2,"first line, cut',
        'second line",SP',
        's3,3,"a" ,b"c',
        's4,4,"back\\slash",C:\\new',
    ]
    folder = samples.write_text_files(tmp_path, {"sellers.csv": "\n".join(lines)})
    assert_frames_equal(
        scan_csv_text(spark, "\n".join(lines)),
        read_source(spark, f"{folder}/sellers.csv"),
    )


def test_single_line_review_scan_matches_ingest_job(spark, small_exports, tmp_path):
    file_name = samples.file_name(REVIEWS)
    files_sql = (
        f"SELECT file_id, content FROM source_files WHERE file_name = '{file_name}'"
    )
    expected = []
    for file_id, text in to_sorted_rows(run_sql(small_exports, files_sql)):
        folder = samples.write_text_files(tmp_path / str(file_id), {file_name: text})
        for row in read_source(spark, f"{folder}/{file_name}").collect():
            expected.append((file_id, *map(row.asDict().get, REVIEWS.columns)))
    assert_rows_equal(review_csv_single_line_scan(spark, small_exports), expected)


@settings(max_examples=25, deadline=None, derandomize=True)
@given(
    rows=st.lists(st.tuples(*[st.text(',"\\\n\t aé😀', max_size=6)] * 4), max_size=30),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_rfc_4180_round_trips_arbitrary_text(spark, rows, quoting, line_end):
    text = samples.render_csv(
        SELLERS.columns, rows, quoting=quoting, lineterminator=line_end
    )
    expected = [tuple(value or None for value in row) for row in rows]
    assert_rows_equal(scan_csv_text(spark, text, RFC_4180), expected)


def test_large_field_is_not_truncated(spark):
    row = ("s1", "1", 'word, "quoted"\n' * 100_000, "SP")
    assert_rows_equal(
        scan_csv_text(spark, samples.render_csv(SELLERS.columns, [row]), RFC_4180),
        [row],
    )


def test_header_drift_reports_missing_and_extra_columns(spark):
    text = '\n"seller_city",seller_id, seller_state,b,b\ns1'
    files_df = samples.make_archive_df(
        spark, {1: {samples.file_name(SELLERS): text, "promo.csv": "a"}}
    )
    missing = ("seller_state", "seller_zip_code_prefix")
    extra = (" seller_state", "b")
    assert_rows_equal(
        detect_header_drift(files_df), [(0, 1, "shop_sellers", missing, extra, True)]
    )


def test_audit_counts_ragged_and_multi_line_records(spark):
    files_df = samples.make_archive_df(
        spark, {1: {"a.csv": 'a,b\n1\n\n,\n1,2,\n"x,\r\n\ny",2', "b.csv": ""}}
    )
    assert_rows_equal(
        audit_record_shapes(files_df),
        [(0, "shop_a", 4, 1, 1, 1), (1, "shop_b", 0, 0, 0, 0)],
    )
