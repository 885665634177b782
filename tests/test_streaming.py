"""Tests that incremental jobs read only new data and recover from a failure just before or after a commit."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from smeltery.functions.dates import utc_day
from smeltery.jobs import change_feed, declared, names, silver
from smeltery.operators import scd
from smeltery.operators.quality import Rule, positive, rule_totals
from smeltery.sinks.dimensions import AppendedHistory, SoftDeleteState
from smeltery.sinks.maintenance import compact
from smeltery.sources.delimited import EvolvingDelimitedFormat, FixedDelimitedFormat
from smeltery.sources.provenance import INGESTED_AT
from smeltery.streaming.changes import follow_changes
from smeltery.streaming.feeds import TableFeed, create_parquet_feed
from smeltery.streaming.ingest import append_valid_rows, ingest_files
from smeltery.streaming.summaries import (
    Summary,
    upsert_streaming_aggregate,
    refresh_summary,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    land,
    raw_orders,
    second,
    collect_tuples,
    parse_utc,
)


def test_files_are_ingested_exactly_once_and_in_order_after_restart(
    target, tmp_path, stopping
):
    table = target["bronze"]
    landing_dir = tmp_path / "landing"
    land(landing_dir, "b.csv", "n", 1, 1)
    with stopping(table):
        ingest_files(table, str(landing_dir), EvolvingDelimitedFormat())
    land(landing_dir, "a.csv", "extra,n", "x,2")
    for _ in range(2):
        ingest_files(table, str(landing_dir), EvolvingDelimitedFormat())
    assert_rows_equal(
        table.read().select("n", "extra"), [(1, None), (1, None), (2, "x")]
    )
    ingested_at = dict(collect_tuples(table.read().select("n", INGESTED_AT)))
    assert ingested_at[1] < ingested_at[2]


def test_files_with_old_modification_times_are_ingested(target, tmp_path):
    table = target["bronze"]
    landing_dir = tmp_path / "landing"
    land(landing_dir, "new.csv", "n", 1)
    ingest_files(table, str(landing_dir), EvolvingDelimitedFormat())
    for file_name in ("restored.csv", "restored too.csv"):
        os.utime(land(landing_dir, file_name, "n", 2), (0, 0))
    ingest_files(
        table, str(landing_dir), EvolvingDelimitedFormat(), max_files_per_batch=1
    )
    assert_rows_equal(table.history().select("rows_written"), [(0,), (1,), (1,), (1,)])


def test_strict_mode_rejects_malformed_batch_and_permissive_retry_ingests_it(
    target, tmp_path
):
    table = target["typed"]
    landing_dir = tmp_path / "landing"
    schema = DataType.fromDDL("n int")
    land(landing_dir, "f.csv", "n,unwanted", "1,x", "many,y")
    with pytest.raises(Exception, match="n is not a valid int: many"):
        ingest_files(
            table, str(landing_dir), FixedDelimitedFormat(",", schema, strict=True)
        )
    assert table.read().isEmpty()
    ingest_files(table, str(landing_dir), FixedDelimitedFormat(",", schema))
    assert "unwanted" not in table.read().columns
    assert_rows_equal(table.read().select("n"), [(1,), (None,)])


def test_quality_metrics_do_not_double_count_batches(spark, target, stopping):
    bronze = target["bronze"]
    silver = target["silver"]
    rules = [Rule("positive", "id", positive)]
    bronze.append(spark.range(-1, 3))
    with stopping(silver):
        append_valid_rows(TableFeed(bronze), silver, rules)
    compact(bronze, [F.col("id")], ["id"])
    bronze.append(spark.range(2, 4))
    append_valid_rows(TableFeed(bronze), silver, rules)
    assert_rows_equal(silver.read(), [(1,), (2,), (2,), (3,)])
    assert_rows_equal(
        rule_totals(silver.history(), rules), [("positive", "drop", 4, 2)]
    )


def test_stream_rejects_overwritten_source_table(spark, target):
    target["bronze"].append(spark.range(1))
    target["bronze"].overwrite(spark.range(1))
    with pytest.raises(Exception, match="not an append"):
        append_valid_rows(TableFeed(target["bronze"]), target["silver"], [])


def test_cdc_tables_apply_each_batch_exactly_once_after_partial_failure(
    spark, target, stopping
):
    layout = scd.ChangeLayout(("key",), ("value",))
    schema = "key string, op string, event_ts timestamp, value int"
    bronze = target["bronze"]
    state = target["state"]
    history = target["history"]

    def run_stream():
        feed = TableFeed(bronze, one_by_one=True)
        follow_changes(
            feed, SoftDeleteState(state, layout), AppendedHistory(history, layout)
        )

    bronze.append(make_df(spark, schema, [("a", "INSERT", second(1), 1)]))
    with stopping(history):
        run_stream()
    bronze.append(make_df(spark, schema, [("b", "INSERT", second(2), 2)]))
    bronze.append(make_df(spark, schema, [("b", "DELETE", second(3), None)]))
    run_stream()
    assert_rows_equal(
        state.read().select("key", "value", scd.IS_DELETED),
        [("a", 1, False), ("b", 2, True)],
    )
    assert_rows_equal(
        history.read().select("key", scd.END), [("a", None), ("b", second(3))]
    )


def test_summary_recomputes_only_periods_with_new_rows(spark, target):
    def count_daily_visitors(df):
        return df.groupBy(utc_day("time").alias("day")).agg(
            F.count_distinct("user").alias("users")
        )

    def make_visits(*rows):
        return make_df(
            spark,
            "time timestamp, user string",
            [(parse_utc(f"2026-01-{day} 23:00"), user) for day, user in rows],
        )

    summary = Summary(count_daily_visitors, ["day"], "time", "day")
    source = target["visits"]
    daily = target["daily"]
    source.append(make_visits((10, "a"), (11, "a"), (12, "a")))
    refresh_summary(summary, source, daily)
    source.append(make_visits((10, "a"), (10, "late"), (13, "a")))
    for _ in range(2):
        refresh_summary(summary, source, daily)
    assert (
        daily.latest().version,
        daily.latest().metrics["updated"],
        daily.latest().metrics["inserted"],
    ) == (1, 1, 1)
    assert_rows_equal(daily.read(), count_daily_visitors(source.read()))

    source.overwrite(make_visits((20, "b")))
    refresh_summary(summary, source, daily)
    assert_rows_equal(daily.read(), count_daily_visitors(source.read()))


def test_late_order_updates_earlier_daily_revenue_and_quarterly_rank(spark, target):
    def process_orders(*lines):
        target[names.BRONZE_ORDERS].append(
            raw_orders(spark, "product_id total_amount order_date", *lines)
        )
        silver.stream_orders(TableFeed(target[names.BRONZE_ORDERS]), target)
        for table_name in (names.CHANNEL_REVENUE, names.PRODUCT_PERFORMANCE):
            declared.refresh_gold(table_name, target)

    process_orders(
        "A 30 2025-01-05", "B 20 2025-03-31", "A 1 2025-04-01", "B 5 2025-12-01"
    )
    process_orders("B 15 2025-01-05", "A 9 2025-12-02")
    product_ranks = target[names.PRODUCT_PERFORMANCE]
    daily_revenue = target[names.CHANNEL_REVENUE]
    assert_rows_equal(
        product_ranks.read().select("order_quarter", "product_id", "rank_in_category"),
        [(1, "B", 1), (1, "A", 2), (2, "A", 1), (4, "A", 1), (4, "B", 2)],
    )
    assert collect_tuples(
        daily_revenue.read()
        .filter("order_date = '2025-01-05'")
        .select("orders", "revenue")
    ) == [(2, 45.0)]
    assert [
        table.latest().metrics["updated"] for table in (product_ranks, daily_revenue)
    ] == [3, 1]


def test_cdc_backlog_is_applied_sequentially_in_delivery_order(
    target, tmp_path, stopping
):
    row_image = {"order_id": "a", "status": "pending"}
    land(
        tmp_path / "changes" / "d2",
        "z.json",
        json.dumps({"op": "INSERT", "ts_ms": 1, "after": row_image}),
    )
    land(
        tmp_path / "changes" / "d10",
        "a.json",
        json.dumps({"op": "DELETE", "ts_ms": 2, "before": row_image}),
    )
    with stopping(target[names.BRONZE_CHANGES]):
        change_feed.apply_change_feed(str(tmp_path / "changes"), target)
    change_feed.apply_change_feed(str(tmp_path / "changes"), target)
    assert target[names.BRONZE_CHANGES].read().count() == 2
    assert collect_tuples(
        target[names.ORDER_STATE].read().select("status", scd.IS_DELETED)
    ) == [("pending", True)]


def test_streaming_aggregate_resumes_from_checkpointed_state(
    spark, target, tmp_path, stopping
):
    landing_dir = str(tmp_path / "landing")
    table = target["counts"]

    def run_stream():
        upsert_streaming_aggregate(
            create_parquet_feed(spark, landing_dir).stream.groupBy("id").count(),
            table,
            ["id"],
        )

    spark.range(0, 2).write.parquet(landing_dir)
    with stopping(table):
        run_stream()
    spark.range(1, 3).write.parquet(landing_dir, mode="append")
    run_stream()
    assert_rows_equal(table.read(), [(0, 1), (1, 2), (2, 1)])
