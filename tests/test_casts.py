"""Tests for casting strings to numbers and timestamps. The malformed values are synthetic."""

import math
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import when

from orderloom.functions.casts import safe_cast
from orderloom.functions.dates import utc_date, utc_month
from orderloom.operators.combine import create_literal_df
from tests.compare import assert_rows_equal, assert_frames_equal, to_sorted_rows

INTEGER_CASES = {
    " 12\t": 12,
    "+007": 7,
    "12.7": 12,
    "-7.9": -7,
    ".5": 0,
    "5.": 5,
    "-2147483648.9": -2147483648,
    "2147483648": None,
    ".": None,
    "-.": None,
    "+.": None,
    "1e1": None,
    "1.5e1": None,
    "1,5": None,
    "1.2.3": None,
    "NaN": None,
    "": None,
    None: None,
}
FLOAT_CASES = {
    " 12.5 ": 12.5,
    "1e3": 1000.0,
    "-Infinity": -math.inf,
    "5.": 5.0,
    "12f": None,
    "12D ": None,
    "0x1p3": None,
    "inf": None,
    "12,90": None,
    "$12.90": None,
    "n/a": None,
    " ": None,
}
TIMESTAMP_CASES = {
    "2021-10-02 10:56:33": datetime(2021, 10, 2, 10, 56, 33),
    "2021-10-02T10:56:33": datetime(2021, 10, 2, 10, 56, 33),
    "2021-10-02T10:56:33Z": datetime(2021, 10, 2, 10, 56, 33),
    "2021-10-02 07:56:33-03:00": datetime(2021, 10, 2, 10, 56, 33),
    "\t2021-10-02 10:56:33.25 ": datetime(2021, 10, 2, 10, 56, 33, 250_000),
    "2021-10-02": datetime(2021, 10, 2),
    "2021-10-02         ": datetime(2021, 10, 2),
    # DST transitions in New York: the first time does not exist and the second is ambiguous.
    "2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30),
    "2022-11-06 01:30:00": datetime(2022, 11, 6, 1, 30),
    "2021-02-30 10:00:00": None,
    "0000-00-00 00:00:00": None,
    "31/12/2021 10:00": None,
    "10:00:00": None,
    "now": None,
    "": None,
}


def make_text_df(spark, values):
    return create_literal_df(spark, zip(values), "text string")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("zone", ["UTC", "Etc/UTC", "America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        ("int", INTEGER_CASES),
        ("float", FLOAT_CASES),
        ("double", FLOAT_CASES),
        ("timestamp", TIMESTAMP_CASES),
    ],
)
def test_safe_cast_is_independent_of_ansi_mode_and_time_zone(
    spark, configure, ansi, zone, kind, cases
):
    configure({"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": zone})
    assert (
        dict(
            to_sorted_rows(
                make_text_df(spark, cases).select("text", safe_cast("text", kind))
            )
        )
        == cases
    )


def test_int_cast_matches_non_ansi_cast_for_strings_with_digits(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    tokens = ["", " ", "-", "+", ".", "0", "7", "e", "2147483647"]
    df = make_text_df(spark, {"".join(parts) for parts in product(tokens, repeat=4)})
    expected_df = df.withColumn(
        "value", when(df.text.rlike("[0-9]"), df.text.cast("int"))
    )
    assert_frames_equal(df.withColumn("value", safe_cast("text", "int")), expected_df)


def test_date_and_month_are_computed_in_utc(spark):
    timestamp = safe_cast("text", "timestamp")
    df = make_text_df(spark, ["2022-03-01 00:30:00", "1969-12-31 23:59:59.5"])
    assert_rows_equal(
        df.select(utc_date(timestamp), utc_month(timestamp)),
        [(date(2022, 3, 1), date(2022, 3, 1)), (date(1969, 12, 31), date(1969, 12, 1))],
    )
