"""Physical plan checks: scan pruning, shuffle counts and JVM-only execution."""

import re

import pytest

from smeltery.jobs import names, silver
from smeltery.operators import scd
from smeltery.operators.periods import in_same_periods
from smeltery.plans.catalog import discover_queries
from smeltery.plans.extract import Extract
from smeltery.retail import revenue
from smeltery.retail.changes import ORDER_CHANGE_LAYOUT

# Expected shuffle count for each of these single-plan queries.
EXPECTED_SHUFFLES = {
    "typed_orders": 0,
    "flat_events": 0,
    "flat_changes": 0,
    "recent_lineage": 0,
    "silver_orders": 1,
    "silver_events": 1,
    "change_log": 1,
    "latest_change": 1,
    "orders_as_of": 1,
    "rows_per_file": 1,
    "pii_columns": 1,
    "silver_products": 2,
    "event_device_counts": 2,
    "daily_revenue": 3,
    "current_status_counts": 3,
}


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query):
        df = (
            discover_queries()[query](spark, str(data_root / "sf0.001"))
            if isinstance(query, str)
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scan_property(plan, name):
    return re.search(rf"{name}: (.*)", plan)[1]


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_expected_shuffles_and_no_expensive_operators(plan_of, name):
    plan = plan_of(name)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        == EXPECTED_SHUFFLES[name]
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_scd_timeline_uses_one_shuffle_and_one_sort_for_unskewed_keys(
    plan_of, spark, data_root
):
    plan = plan_of(
        scd.build_timeline(
            Extract(spark, str(data_root / "sf0.001")).changes(), ORDER_CHANGE_LAYOUT
        )
    )
    assert re.findall(r"^\(\d+\) (Exchange|Sort)$", plan, re.MULTILINE) == [
        "Exchange",
        "Sort",
    ]


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    assert "partial_max" in plan_of("silver_orders")


def test_validation_does_not_repeat_casts(plan_of):
    assert (
        plan_of("silver_orders").count("try_cast")
        == plan_of("typed_orders").count("try_cast")
        > 0
    )


def test_reports_do_not_read_contact_details(plan_of):
    assert "customer_email" not in get_scan_property(
        plan_of("daily_revenue"), "ReadSchema"
    )


def test_unused_nested_fields_are_pruned(plan_of):
    expected = (
        "struct<event_type:string,user:struct<user_id:string,device_type:string>>"
    )
    assert get_scan_property(plan_of("event_device_counts"), "ReadSchema") == expected


def test_filters_are_pushed_down(plan_of):
    assert "StringStartsWith" in get_scan_property(
        plan_of("recent_lineage"), "PushedFilters"
    )


def test_month_refresh_reads_one_silver_partition(plan_of, spark, data_root, target):
    extract = Extract(spark, str(data_root / "sf0.001"))
    silver.store_orders(extract.silver_orders(), target)
    for orders_df in (
        target[names.SILVER_ORDERS].read(),
        extract.stored_sales(*revenue.ORDER_COLUMNS),
    ):
        filters = get_scan_property(
            plan_of(revenue.filter_by_month(orders_df, (2026, 3))), "PartitionFilters"
        )
        assert re.search(r"order_year#\d+ = 2026.*order_month#\d+ = 3", filters)


def test_late_arriving_row_does_not_trigger_scan_of_intervening_days(
    plan_of, spark, target
):
    target["hours"].overwrite(
        spark.range(24 * 400).selectExpr("timestamp_seconds(id * 3600) AS time")
    )
    affected_df = in_same_periods(
        target["hours"].read(),
        spark.sql("VALUES DATE '1970-01-02', DATE '1971-01-01'"),
        "time",
    )
    assert affected_df.count() == 48
    assert "Or(And(GreaterThanOrEqual(time" in get_scan_property(
        plan_of(affected_df), "PushedFilters"
    )
    every_third_day_df = spark.range(0, 400, 3).selectExpr(
        "date_from_unix_date(int(id))"
    )
    assert (
        in_same_periods(target["hours"].read(), every_third_day_df, "time").count()
        == 134 * 24
    )
