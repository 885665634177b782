"""Tests for the data scanned by incremental Gold refreshes. All orders, including invalid ones, are synthetic."""

import re

import pytest

from smeltery.jobs import declared, names, silver
from smeltery.operators import periods
from smeltery.streaming import summaries
from smeltery.streaming.feeds import TableFeed
from tests.support import assert_rows_equal, land, raw_orders, collect_tuples

ORDER_SUMMARIES = (names.CHANNEL_REVENUE, names.PRODUCT_PERFORMANCE)


def assert_matches_rebuild(target, table_names):
    for table_name in table_names:
        source_name, summary = declared.GOLD_TABLES[table_name]
        assert_rows_equal(
            target[table_name].read(), summary.compute(target[source_name].read())
        )


def test_refresh_finds_affected_days_without_rescan_and_pushes_down_month_filter(
    target, tmp_path, monkeypatch, capsys
):
    affected_dfs = {}

    def land_and_refresh(file_name, orders, event_times):
        land(
            tmp_path / "orders",
            file_name,
            "order_id|customer_id|product_id|quantity|total_amount|order_date",
            *orders,
        )
        events = (
            f'{{"event_id": "e", "user": {{"user_id": "u"}}, "event_time": {time}}}'
            for time in event_times
        )
        land(tmp_path / "events", file_name, *events)
        land(tmp_path / "changes", file_name)
        declared.refresh_declared(names.Sources.under(str(tmp_path)), target)

    def spy_in_same_periods(df, days, time_col, grain, *month_args):
        affected_dfs[time_col, grain] = periods.in_same_periods(
            df, days, time_col, grain, *month_args
        )
        return affected_dfs[time_col, grain]

    def fail_on_rescan(_):
        raise AssertionError("The new rows were read again")

    land_and_refresh(
        "1",
        ["a|C|P|1|10|2025-03-31", "b|C||1|20|2025-12-31 23:59:59"],
        ['"2026-01-01"', '"2026-01-02"'],
    )
    monkeypatch.setattr(summaries, "in_same_periods", spy_in_same_periods)
    monkeypatch.setattr(periods, "day_numbers", fail_on_rescan)
    late_duplicates = ["c|D||1|5|2025-12-31"] * 2
    invalid_orders = ["|C|P|1|10|2025-03-31", "d|C|P|1|10|"]
    land_and_refresh(
        "2",
        [*late_duplicates, *invalid_orders],
        ['"2026-01-01"', '"2026-01-01"', "null"],
    )
    land_and_refresh("3", invalid_orders, ["null"])

    assert_matches_rebuild(target, declared.GOLD_TABLES)
    assert affected_dfs["event_time", "day"].count() == 3
    for grain in ("day", "quarter"):
        assert sorted(
            collect_tuples(affected_dfs["order_date", grain].select("order_id"))
        ) == [("b",), ("c",), ("c",)]
        affected_dfs["order_date", grain].explain("formatted")
        assert re.search(
            r"PushedFilters: .*LessThanOrEqual\(order_month,12\)",
            capsys.readouterr().out,
        )


def test_gold_includes_days_appended_by_interrupted_run(spark, target, stopping):
    def process_orders(*order_dates):
        target[names.BRONZE_ORDERS].append(
            raw_orders(spark, "order_date", *order_dates)
        )
        appended_days = silver.stream_orders(
            TableFeed(target[names.BRONZE_ORDERS]), target
        )
        for table_name in ORDER_SUMMARIES:
            declared.refresh_gold(table_name, target, appended_days)

    process_orders("2025-01-01")
    with stopping(target[names.SILVER_ORDERS]):
        process_orders("2025-01-01", "2025-06-01")
    process_orders("2026-01-01")
    assert target[names.SILVER_ORDERS].read().count() == 4
    assert_matches_rebuild(target, ORDER_SUMMARIES)
