"""Tests for reports on small synthetic inputs, with hand-calculated expected results."""

from functools import partial

import pytest

from orderloom.analytics import queries as analytics
from orderloom.quality import queries as quality
from orderloom.schema import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
)
from tests import samples
from tests.compare import assert_rows_equal


@pytest.fixture
def exports(tmp_path):
    return partial(samples.shop_exports, tmp_path)


def make_order_item(
    order_id, price, product="p1", seller="s1", deadline=None, freight="0"
):
    return order_id, "1", product, seller, deadline, price, freight


def test_orphan_key_repairs(spark, exports):
    tables = {
        ORDERS: [("ab", "c1"), ("cd", "c1"), ("CD", "c1")],
        PAYMENTS: [("ab",), ("AB",), ("AB",), (" ab",), ("Cd",), ("zz",), (" ",)],
        CUSTOMERS: [("c1", "u1", "123")],
        GEOLOCATION: [("00123",), ("00123",)],
    }
    assert_rows_equal(
        quality.orphan_key_repairs(spark, exports(tables)),
        [
            ("order_payments", "orders", "AB", "ab", 2),
            ("order_payments", "orders", " ab", "ab", 1),
            ("customers", "geolocation", "123", "00123", 1),
        ],
    )


def test_quarantine_impact(spark, exports):
    valid_items = [
        make_order_item("o1", "10"),
        make_order_item("o1", "NaN"),
        make_order_item("o2", "7"),
    ]
    quarantined_items = [make_order_item("o1", "2.5", product=None)] * 2 + [
        make_order_item("o3", "x", seller=None),
        make_order_item(None, "9"),
    ]
    assert_rows_equal(
        quality.quarantine_impact(
            spark, exports({ITEMS: valid_items + quarantined_items})
        ),
        [("o1", 2, 10.0, 2, 5.0), ("o3", 0, 0.0, 1, 0.0)],
    )


def test_cast_failure_audit(spark, exports):
    raw_values = [
        (".", "12f"),
        (".", "12d"),
        ("-.", "0x1p3"),
        ("2.7", "NaN"),
        (None, "1e2"),
    ]
    payments = [("o1", None, None, *pair) for pair in raw_values]
    audit_df = quality.cast_failure_audit(spark, exports({PAYMENTS: payments}))
    assert_rows_equal(
        audit_df.filter("filled_count > 0").drop("table_name"),
        [
            ("payment_installments", "int", 4, 3, "."),
            ("payment_value", "float", 5, 3, "0x1p3"),
        ],
    )


def test_order_status_transitions(spark, exports):
    updates = [
        (1, "2023-01-02", "o1", "c1", "approved"),
        (2, "2023-01-04", "o1", "c1", "approved"),
        (3, "2023-01-06", "o1", "c1", "shipped"),
        (4, "2023-01-09", "o1", "c1", "created"),
        (5, "2023-01-03", "o2", "c1", "shipped"),
        (6, "2023-01-02", "o2", "c1", "approved"),
        (7, "2023-01-05", "o2", "c1", "canceled"),
    ]
    assert_rows_equal(
        quality.order_status_transitions(spark, exports({}, updates)),
        [
            ("approved", "shipped", 2, 2.5, False),
            ("shipped", "created", 1, 3.0, True),
            ("shipped", "canceled", 1, 2.0, False),
        ],
    )


def test_order_status_funnel(spark, exports):
    day = "2022-01-01"
    orders = [
        ("o1", "c1", "delivered", day, day, day, day),
        ("o2", "c1", "delivered", day, "never", day),
        ("o3", "c1", None, day),
        ("o4", None, "delivered", day),
    ]
    assert_rows_equal(
        analytics.order_status_funnel(spark, exports({ORDERS: orders})),
        [("delivered", 2, 2, 1, 2, 1), (None, 1, 1, 0, 0, 0)],
    )


def test_customer_rfm(spark, exports):
    purchase_days = {
        "a": "12-31",
        "b": "12-22",
        "c": "12-22",
        "d": "12-02",
        "e": "11-02",
    }
    orders = [
        (f"o{buyer}", buyer, "", f"2022-{day}") for buyer, day in purchase_days.items()
    ]
    amounts = [
        ("oa", "10"),
        ("oa", "5"),
        ("ob", "NaN"),
        ("oc", "40"),
        ("oe", "1"),
        ("ox", "2"),
    ]
    tables = {
        CUSTOMERS: [(buyer, buyer) for buyer in purchase_days],
        ORDERS: [*orders, orders[2], ("ox", "e", "", "2021-01-01"), ("oy", "a", "")],
        PAYMENTS: [
            (order_id, "1", "voucher", "1", amount) for order_id, amount in amounts
        ],
    }
    assert_rows_equal(
        analytics.customer_rfm(spark, exports(tables)),
        [
            ("a", 1, 1, 15.0, 5, 1, 4),
            ("b", 10, 1, 0.0, 3, 1, 1),
            ("c", 10, 1, 40.0, 3, 1, 5),
            ("d", 30, 1, 0.0, 2, 1, 1),
            ("e", 60, 2, 3.0, 1, 5, 3),
        ],
    )


def test_sales_cube(spark, exports):
    tables = {
        ORDERS: [
            ("o1", "c1", "", "2022-12-31 23:00:00"),
            ("o2", "c1", "", "2022-01-01"),
        ],
        CUSTOMERS: [("c1", "u1", "1", "city", "SP")],
        PRODUCTS: [("p1", "toys")],
        ITEMS: [
            make_order_item("o1", "1"),
            make_order_item("o1", "2"),
            make_order_item("o1", "NaN", "p9"),
            make_order_item("o2", "4"),
        ],
    }
    assert_rows_equal(
        analytics.sales_cube(spark, exports(tables)),
        [
            (0, 2022, "SP", "toys", 3, 2, 7.0),
            (0, 2022, "SP", None, 1, 1, None),
            (1, 2022, "SP", None, 4, 2, 7.0),
            (2, 2022, None, "toys", 3, 2, 7.0),
            (2, 2022, None, None, 1, 1, None),
            (3, 2022, None, None, 4, 2, 7.0),
            (4, None, "SP", "toys", 3, 2, 7.0),
            (4, None, "SP", None, 1, 1, None),
            (5, None, "SP", None, 4, 2, 7.0),
            (6, None, None, "toys", 3, 2, 7.0),
            (6, None, None, None, 1, 1, None),
            (7, None, None, None, 4, 2, 7.0),
        ],
    )


def test_seller_scorecard(spark, exports):
    late = make_order_item("o1", "10", deadline="2022-01-04")
    on_time = make_order_item("o1", "5", deadline="2022-01-05")
    tables = {
        ORDERS: [("o1", "c1", "", None, None, "2022-01-05")],
        ITEMS: [
            late,
            late,
            late,
            on_time,
            make_order_item("o2", "1", "p2"),
            make_order_item("o3", "NaN", seller="s2"),
        ],
        REVIEWS: [
            ("r1", "o1", "1"),
            ("r2", "o1", "2"),
            ("r3", "o2", "5"),
            ("r4", "o3"),
        ],
    }
    assert_rows_equal(
        analytics.seller_scorecard(spark, exports(tables)),
        [("s1", 5, 2, 2, 36.0, 0.75, 3.25), ("s2", 1, 1, 1, None, None, None)],
    )


def test_payment_reconciliation(spark, exports):
    paid_amounts = {
        "even": "12",
        "over": "12.5",
        "under": "11.5",
        "odd": "NaN",
        "gift": "3",
    }
    tables = {
        ITEMS: [
            make_order_item(order_id, "10", freight="2")
            for order_id in ("even", "over", "under", "odd", "free")
        ],
        PAYMENTS: [
            (order_id, "1", "voucher", "1", amount)
            for order_id, amount in paid_amounts.items()
        ],
    }
    assert_rows_equal(
        quality.payment_reconciliation(spark, exports(tables)),
        [
            ("over", 12.0, 12.5, "overpaid"),
            ("under", 12.0, 11.5, "underpaid"),
            ("odd", 12.0, None, "unreadable"),
            ("free", 12.0, None, "no_payments"),
            ("gift", None, 3.0, "no_items"),
        ],
    )
