"""Incremental layer updates: changed days are derived from the batch, and the tables match a full rebuild."""

import re

import pytest

from smeltery.jobs import corrections, end_to_end, gold, names, silver
from smeltery.operators.periods import changed_days, in_same_periods
from smeltery.retail import customers, orders, products, revenue
from smeltery.streaming.feeds import TableFeed
from tests.support import (
    assert_rows_equal,
    make_df,
    raw_orders,
    collect_tuples,
    parse_utc,
)

COLUMNS = "order_id order_date total_amount category loaded"
FIRST_BATCH = [f"O{i} 2026-01-{i % 20 + 1:02} 10 toys 2026-02-01" for i in range(200)]
# Synthetic sales across four quarters, some without a product or category.
SALE_COLUMNS = "order_id customer_id product_id category order_date total_amount loaded"
FIRST_SALES = [
    "a C1 P1 toys 2025-03-31T23:59:59 10.004 2026-02-01",
    "b C2 - - 2025-01-01 20 2026-02-01",
    "c C3 P1 toys 2025-04-01 30 2026-02-01",
    "d C4 P2 toys 2025-12-31 40 2026-02-01",
    "e C5 P1 toys 2026-01-01 50.004 2026-02-01",
]


@pytest.fixture
def update(spark, target, data_root, monkeypatch):
    """Return a function that appends orders to Bronze, then updates Silver and daily revenue."""
    monkeypatch.setattr(gold, "_build_rankings", lambda *_: None)

    def run_update(*lines):
        target[names.BRONZE_ORDERS].append(raw_orders(spark, COLUMNS, *lines))
        end_to_end.update_layers(
            str(data_root / "sf0.001" / "product_catalog.parquet"), target
        )

    return run_update


@pytest.fixture
def sell(spark, target):
    """Return a function that loads sales and one product's stock into Silver and returns the upsert's replacements."""

    def load_sales(*lines, stock=1):
        replacements = []
        product_schema = "product_id string, warehouse_qty bigint, min_lead_days int"
        target[names.SILVER_PRODUCTS].overwrite(
            make_df(spark, product_schema, [("P1", stock, 2)])
        )
        target[names.BRONZE_ORDERS].append(raw_orders(spark, SALE_COLUMNS, *lines))
        silver.upsert_orders(
            TableFeed(target[names.BRONZE_ORDERS]), target, replacements.append
        )
        return replacements

    return load_sales


def assert_quarterly_tables_match_rebuild(target):
    rebuilt_df = orders.clean_orders(target[names.BRONZE_ORDERS].read())
    performance_df = products.product_performance(
        rebuilt_df, target[names.SILVER_PRODUCTS].read()
    )
    assert_rows_equal(target[names.PRODUCT_PERFORMANCE].read(), performance_df)
    summary_df = revenue.executive_summary(
        rebuilt_df, customers.customer_segments(rebuilt_df)
    )
    assert_rows_equal(target[names.EXECUTIVE_SUMMARY].read(), summary_df)


def assert_matches_rebuild(target):
    rebuilt_df = orders.clean_orders(target[names.BRONZE_ORDERS].read())
    assert_rows_equal(
        target[names.SILVER_ORDERS].read().select(rebuilt_df.columns), rebuilt_df
    )
    assert_rows_equal(
        target[names.DAILY_REVENUE].read().drop(gold.PROCESSED_AT),
        revenue.daily_revenue(rebuilt_df),
    )


def test_detects_changed_days_without_full_silver_comparison(
    target, update, monkeypatch
):
    compared_row_counts, detected_days = [], []

    def record_changed_days(old_df, new_df, time_col):
        compared_row_counts.append(old_df.count() + new_df.count())
        detected_days.extend(
            day.day for (day,) in collect_tuples(changed_days(old_df, new_df, time_col))
        )
        return changed_days(old_df, new_df, time_col)

    monkeypatch.setattr(gold, "changed_days", record_changed_days)
    update(*FIRST_BATCH, "moves 2026-01-25 10 toys 2026-02-01")
    # Synthetic redeliveries and bad rows: changed date, duplicate with a null, stale, identical, tie-break winner, invalid.
    update(
        "moves 2026-01-26 10 toys 2026-02-02",
        *["new 2026-01-27 10 - 2026-02-02"] * 2,
        "O0 2026-01-28 99 toys 2026-01-31",
        FIRST_BATCH[1],
        "O2 2026-01-03 11 toys 2026-02-01",
        "- 2026-01-29 10 toys 2026-02-02",
        "O3 - 10 toys 2026-02-02",
    )
    update("O4 2026-01-30 junk toys 2026-02-03")
    update()
    assert_matches_rebuild(target)
    assert sorted(detected_days) == [3, 25, 26, 27]
    assert sum(compared_row_counts) < 20


def test_backfills_days_changed_by_run_interrupted_before_gold(spark, target, update):
    update(*FIRST_BATCH)
    target[names.BRONZE_ORDERS].append(
        raw_orders(spark, COLUMNS, "O0 2026-01-25 20 toys 2026-02-02")
    )
    silver.upsert_orders(TableFeed(target[names.BRONZE_ORDERS]), target)
    update("O1 2026-01-26 30 toys 2026-02-03")
    assert_matches_rebuild(target)


def test_recomputes_only_quarters_with_changed_orders(target, sell):
    recomputed_order_ids = []

    def spy_on(report_fn):
        def wrapper(df, *args, **kwargs):
            recomputed_order_ids.extend(
                order_id for (order_id,) in collect_tuples(df.select("order_id"))
            )
            return report_fn(df, *args, **kwargs)

        return wrapper

    gold.update_gold(target, sell(*FIRST_SALES))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            products, "product_performance", spy_on(products.product_performance)
        )
        patch.setattr(revenue, "executive_summary", spy_on(revenue.executive_summary))
        # Synthetic redeliveries and bad rows: date change that empties a quarter, changed product, duplicate with nulls, invalid.
        replacements = sell(
            "c C3 P1 toys 2026-01-02 30.004 2026-02-02",
            "d C4 P3 toys 2025-12-31 40 2026-02-02",
            *["f C6 - - 2026-01-03 60 2026-02-02"] * 2,
            "- C1 P1 toys 2025-01-05 10 2026-02-02",
            "a C1 P1 toys - 10 2026-02-02",
            stock=2,
        )
        gold.update_gold(target, replacements)
    assert sorted(recomputed_order_ids) == sorted("cdef" * 2)
    assert_quarterly_tables_match_rebuild(target)

    gold.update_gold(target, sell(stock=3))
    assert_quarterly_tables_match_rebuild(target)


def test_refreshes_stale_quarters_after_interruption_or_rollback(
    target, sell, stopping
):
    gold.update_gold(
        target, sell(*FIRST_SALES, "bad C1 P2 toys 2025-08-01 5 2026-01-15")
    )
    with stopping(target[names.PRODUCT_PERFORMANCE]):
        gold.update_gold(target, sell("late C1 P2 toys 2025-02-01 70 2026-02-02"))
    replacements = sell("new C2 P1 toys 2026-02-01 80 2026-02-03")
    corrections.roll_back_loads(
        target, parse_utc("2026-01-15"), parse_utc("2026-01-16")
    )
    gold.update_gold(target, replacements)
    assert_quarterly_tables_match_rebuild(target)


def test_rebuilds_externally_overwritten_quarterly_table(target, sell):
    gold.update_gold(target, sell(*FIRST_SALES))
    target.save_query(
        names.EXECUTIVE_SUMMARY,
        f"SELECT * FROM {names.EXECUTIVE_SUMMARY} WHERE order_year = 2026",
    )
    gold.update_gold(target)
    assert_quarterly_tables_match_rebuild(target)


@pytest.mark.parametrize(
    ("grain", "days"),
    [("day", 2), ("week", 14), ("month", 62), ("quarter", 182), ("year", 730)],
)
def test_pushes_down_month_filters_for_selected_periods(
    spark, target, capsys, grain, days
):
    dates_df = spark.range(1500).selectExpr("DATE '2024-01-01' + int(id) AS day")
    df = dates_df.selectExpr(
        "timestamp_seconds(unix_date(day) * 86400L) AS time",
        "year(day) AS y",
        "month(day) AS m",
    )
    target["days"].overwrite(df)
    filter_dates_df = spark.sql(
        "VALUES DATE '2025-12-31', DATE '2025-12-31', NULL, DATE '2026-03-31'"
    )
    selected_df = in_same_periods(
        target["days"].read(), filter_dates_df, "time", grain, ["y", "m"]
    )
    assert selected_df.count() == days
    selected_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*EqualTo\(y,2025\),GreaterThanOrEqual\(m,",
        capsys.readouterr().out,
    )
