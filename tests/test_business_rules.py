"""Test retail business rules and reports against hand-calculated results."""

from datetime import date

import pytest

from smeltery.operators import scd
from smeltery.retail import changes, customers, events, orders, products, revenue
from tests.support import (
    assert_rows_equal,
    make_df,
    raw_orders,
    collect_tuples,
    parse_utc,
)


@pytest.fixture
def silver(spark):
    return lambda columns, *lines: orders.clean_orders(
        raw_orders(spark, columns, *lines)
    )


@pytest.fixture
def feed(spark):
    """Build flattened March 2026 CDC events from lines of order ID, operation, status, day and hour, and batch ID."""

    def make_changes(*lines):
        rows = [
            (
                order_id,
                op,
                None if status == "-" else status,
                parse_utc(f"2026-03-{day_hour}"),
                int(batch_id),
            )
            for order_id, op, status, day_hour, batch_id in map(str.split, lines)
        ]
        changes_df = make_df(
            spark,
            "order_id string, op string, status string, event_ts timestamp, delivery int",
            rows,
        )
        return changes_df.selectExpr(
            "*", "'C' AS customer_id", "1d AS total_amount", "event_ts AS updated_at"
        )

    return make_changes


def test_revenue_band_lower_bounds_are_inclusive(silver):
    bands = {99.99: "LOW", 100.0: "MEDIUM", 499.99: "MEDIUM", 500.0: "HIGH"}
    assert (
        dict(
            collect_tuples(
                silver("total_amount", *map(str, bands)).select(
                    "total_amount", "revenue_band"
                )
            )
        )
        == bands
    )


def test_channel_group_and_fulfillment_require_exact_matches(silver):
    orders_df = silver(
        "channel status",
        "web completed",
        "mobile_app shipped",
        "marketplace returned",
        "Web Shipped",
        "- -",
    )
    assert_rows_equal(
        orders_df.select("channel_group", "is_fulfilled"),
        [
            ("DIGITAL", True),
            ("DIGITAL", True),
            ("MARKETPLACE", False),
            ("RETAIL", False),
            ("RETAIL", None),
        ],
    )


def test_daily_and_channel_fulfillment_rates_handle_null_status_differently(silver):
    orders_df = silver(
        "total_amount status", "1.00 shipped", "1.01 pending", "1.00 -", "1.01 -"
    )
    daily_df = revenue.daily_revenue(orders_df).select(
        "total_revenue", "avg_order_value", "fulfillment_rate"
    )
    assert collect_tuples(daily_df) == [(4.02, 1.01, 0.25)]
    assert collect_tuples(
        revenue.daily_channel_revenue(orders_df).select("fulfillment_rate")
    ) == [(0.5,)]


@pytest.mark.parametrize(
    "segments",
    [
        {
            "111": "Lost",
            "222": "At Risk",
            "333": "Potential",
            "444": "Loyal",
            "555": "Champion",
        },
        {
            "112": "At Risk",
            "241": "Potential",
            "334": "Loyal",
            "425": "Loyal",
            "553": "Champion",
        },
    ],
)
def test_rfm_segment_lower_bounds_are_inclusive(silver, segments):
    """The digits of each customer ID encode the order day, the order count and total spend divided by 60."""
    lines = []
    for customer_id in segments:
        day, count, spend = map(int, customer_id)
        lines += [f"{customer_id} 2026-01-0{day} {60 * spend // count}"] * count
    scored_df = customers.customer_segments(
        silver("customer_id order_date total_amount", *lines)
    )
    assert (
        dict(
            collect_tuples(
                scored_df.selectExpr(
                    "concat(r_score, f_score, m_score)", "customer_segment"
                )
            )
        )
        == segments
    )


@pytest.mark.parametrize(
    ("as_of", "recency"),
    [(None, {"A": 9, "B": 0}), (date(2026, 1, 5), {"A": 4, "B": -5})],
)
def test_recency_uses_as_of_date_or_latest_fulfilled_order_date(silver, as_of, recency):
    lines = ["A 2026-01-01 shipped", "B 2026-01-10 shipped", "B 2026-02-01 pending"]
    orders_df = silver("customer_id order_date status", *lines)
    assert (
        dict(
            collect_tuples(
                customers.customer_segments(orders_df, as_of).select(
                    "customer_id", "recency_days"
                )
            )
        )
        == recency
    )


def test_cohorts(silver):
    orders_df = silver(
        "customer_id order_date status",
        *[
            "A 2025-12-31 shipped",
            "B 2025-12-01 shipped",
            "C 2025-12-05 shipped",
            "D 2025-12-05 cancelled",
        ],
        *["A 2026-02-01 shipped", "A 2026-02-09 shipped", "D 2026-02-01 shipped"],
    )
    december = date(2025, 12, 1)
    february = date(2026, 2, 1)
    expected = [
        (december, 0, 3, 3, 1.0),
        (december, 2, 1, 2, 0.3333),
        (february, 0, 1, 1, 1.0),
    ]
    assert_rows_equal(customers.customer_cohorts(orders_df), expected)


@pytest.fixture
def stock(spark):
    offers = [
        ("short", 4, 7),
        ("short", 2, 4),
        ("just", 5, 5),
        ("no_lead", 0, None),
        ("unsold", 9, 1),
    ]
    return make_df(
        spark, "product_id string, warehouse_qty long, min_lead_days long", offers
    )


def test_stock_cover_uses_thirty_day_window(silver, stock):
    orders_df = silver(
        "product_id quantity order_date status",
        *[
            "short 60 2026-03-02 shipped",
            "short 99 2026-03-01T23:59:59 shipped",
            "short 99 2026-03-31 pending",
        ],
        *[
            "just 30 2026-03-10 shipped",
            "no_lead 1 2026-03-10 shipped",
            "unknown 1 2026-03-10 shipped",
        ],
    )
    assert_rows_equal(
        products.stock_cover(orders_df, stock),
        [
            ("short", 60, 6, 4, 3.0, True),
            ("just", 30, 5, 5, 5.0, False),
            ("no_lead", 1, 0, None, 0.0, False),
            ("unknown", 1, None, None, None, True),
        ],
    )


def test_top_products_include_ties_and_use_full_category_for_share(silver, stock):
    orders_df = silver("product_id total_amount", "a 40", "b 25", "c 25", "d 10")
    top_df = products.product_performance(orders_df, stock, top=2).select(
        "product_id", "rank_in_category", "category_share"
    )
    assert_rows_equal(top_df, [("a", 1, 0.4), ("b", 2, 0.25), ("c", 2, 0.25)])


def test_session_funnel_counts_only_in_order_steps(spark):
    event_types = {"v": events.VIEW, "c": events.CART, "p": events.PURCHASE}
    sessions = ["v1 c2 p3", "v1 c1 p1", "v1 p2 c3", "c1 v2 p3", "v1 v2", "v1", "c1 p2"]
    rows = [
        (
            step,
            event_types[step[0]],
            parse_utc(f"2026-01-01 0{step[1]}:00"),
            "U",
            session,
            "mobile",
        )
        for session in sessions
        for step in session.split()
    ]
    schema = "event_id string, event_type string, event_time timestamp, user_id string, session_id string"
    funnel_df = events.session_funnel(
        make_df(spark, f"{schema}, device_type string", rows)
    )
    assert collect_tuples(funnel_df) == [
        ("mobile", date(2026, 1, 1), 6, 3, 2, 0.5, 0.6667)
    ]


def test_status_backlog_counts_orders_at_end_of_day(feed):
    changes_df = feed(
        *["a INSERT pending 01T10 1", "a UPDATE shipped 03T00 1"],
        *["b INSERT - 01T08 1", "b UPDATE pending 01T09 1", "b DELETE - 04T12 1"],
    )
    backlog_df = changes.compute_status_backlog(
        scd.build_timeline(changes_df, changes.ORDER_CHANGE_LAYOUT)
    )
    assert_rows_equal(
        backlog_df.selectExpr("day(status_date)", "status", "orders"),
        [
            (1, "pending", 2),
            (2, "pending", 2),
            (3, "pending", 1),
            (3, "shipped", 1),
            (4, "shipped", 1),
        ],
    )


def test_status_transition_counts_and_durations(feed):
    changes_df = feed(
        *[
            "a INSERT new 01T00 1",
            "a UPDATE sent 01T01 1",
            "a UPDATE new 01T02 1",
            "a UPDATE sent 01T04 1",
        ],
        *[
            "b INSERT new 01T00 1",
            "b UPDATE sent 01T06 1",
            "b DELETE - 02T06 1",
            "c INSERT new 01T00 1",
        ],
    )
    expected = [
        ("new", "sent", 3, 2, 3.0),
        ("sent", "new", 1, 1, 1.0),
        ("sent", "(deleted)", 1, 1, 24.0),
    ]
    assert_rows_equal(changes.status_transitions(changes_df), expected)


def test_change_is_late_unless_newer_than_prior_batches_for_its_key(feed):
    changes_df = feed(
        *["a INSERT - 01T05 1", "a UPDATE - 01T01 1", "b INSERT - 01T01 1"],
        *[
            "a INSERT - 01T05 2",
            "a UPDATE - 01T03 2",
            "b UPDATE - 01T02 2",
            "c INSERT - 01T00 2",
        ],
    )
    assert_rows_equal(
        scd.count_late_changes(changes_df, changes.ORDER_CHANGE_LAYOUT, "delivery"),
        [(1, 3, 0, 0, None), (2, 4, 2, 1, 7_200_000)],
    )
