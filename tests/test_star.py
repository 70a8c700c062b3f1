"""Tests for fact and dimension tables, using a dataset small enough to verify by hand."""

import math
from datetime import datetime

from orderloom.plans import rollups, star
from orderloom.plans.queries import fact_orders, publish_star_schema
from orderloom.schema import CUSTOMERS, GEOLOCATION, PAYMENTS
from tests import samples
from tests.compare import assert_rows_equal, get_physical_plan, to_sorted_rows


def build_star_table(spark, table):
    return table.build(lambda spec: samples.conformed(spark, spec))


def test_order_facts_have_null_aggregates_when_no_rows_match(spark):
    facts_df = build_star_table(spark, star.ORDER_FACTS)
    vouchers = ("voucher", "voucher")
    assert_rows_equal(
        facts_df.drop(*star.MILESTONES),
        [
            (
                "o1",
                "c1",
                "delivered",
                2,
                1,
                2,
                3,
                4.5,
                1,
                vouchers,
                3,
                69.0,
                14.5,
                83.5,
            ),
            ("o2", "c2", "canceled", *[None] * 11),
            (
                "o3",
                "c9",
                "shipped",
                1,
                1,
                1,
                None,
                None,
                1,
                ("bank_slip",),
                1,
                5.0,
                0.5,
                5.5,
            ),
        ],
    )
    assert_rows_equal(
        facts_df.select("order_id", "shipping_limit_date"),
        [
            ("o1", datetime(2021, 9, 20, 9, 45, 35)),
            ("o2", None),
            ("o3", datetime(2021, 9, 21)),
        ],
    )


def test_item_facts_keep_items_without_matching_order(spark):
    facts_df = build_star_table(spark, star.ITEM_FACTS)
    assert_rows_equal(
        facts_df.drop(*star.MILESTONES, "price", "freight_value"),
        [
            ("o1", 1, "delivered", "c1", "s1", "p1", 225.0, 2240.0),
            ("o1", 2, "delivered", "c1", "s2", "p1", 225.0, 2240.0),
            ("o3", 1, "shipped", "c9", "s1", "p2", None, 10800.0),
            ("o7", 1, None, None, "s1", "p1", 225.0, 2240.0),
        ],
    )


def test_dimensions_have_one_row_per_join_match(spark):
    assert_rows_equal(
        build_star_table(spark, star.CUSTOMER_DIMENSION).select(
            "customer_id", "geolocation_lat"
        ),
        [("c1", -23.5), ("c1", -24.0), ("c2", None), ("c3", None)],
    )
    assert_rows_equal(
        build_star_table(spark, star.SELLER_DIMENSION).select(
            "seller_id", "geolocation_lng"
        ),
        [("s1", -46.5), ("s1", -47.0), ("s2", None)],
    )
    assert_rows_equal(
        build_star_table(spark, star.PRODUCT_DIMENSION).select(
            "product_id", "product_category_name_english"
        ),
        [("p1", "perfumery"), ("p1", "scents"), ("p2", None)],
    )


def test_mean_position_ignores_invalid_coordinates_and_preserves_row_count(spark):
    geolocation_rows = [
        *samples.SAMPLE_TABLES[GEOLOCATION],
        ("0100100", "NaN", "0"),
        ("0100100", "0", "181"),
    ]
    geocoded_df = star.with_mean_position(
        samples.conformed(spark, CUSTOMERS),
        "customer_zip_code_prefix",
        samples.conformed(spark, GEOLOCATION, geolocation_rows),
    )
    assert_rows_equal(
        geocoded_df.select("customer_id", *star.COORDINATES),
        [("c1", -23.75, -46.75), ("c2", None, None), ("c3", None, None)],
    )


def test_aggregate_payments_returns_empty_list_for_null_types_and_propagates_nan(spark):
    rows = [(" ", "1", None, None, "NaN"), (" ", "2", None, None, "3")]
    [(*other_values, total)] = to_sorted_rows(
        rollups.aggregate_payments(samples.conformed(spark, PAYMENTS, rows))
    )
    assert other_values == [" ", 0, (), None]
    assert math.isnan(total)


def test_order_facts_prune_review_comment_columns(spark, tiny_exports):
    plan = get_physical_plan(fact_orders(spark, tiny_exports))
    assert "review_comment" not in plan
    assert "PushedFilters: [IsNotNull(review_id), IsNotNull(order_id)]" in plan
