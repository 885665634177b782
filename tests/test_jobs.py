"""Test jobs end to end on batches of synthetic retail data, invoking them as a scheduler would."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from smeltery import cli
from smeltery.governance import tags
from smeltery.jobs import (
    declared,
    end_to_end,
    gold,
    governance,
    names,
    silver,
    table_checks,
)
from smeltery.retail import orders, revenue
from smeltery.retail.access import EAST_ANALYSTS, EASTERN_STATES, ENGINEERS
from smeltery.sinks.namespaces import Namespace
from smeltery.sources.provenance import RESCUED_DATA
from smeltery.streaming.feeds import TableFeed
from tests.sample_shop import SampleShop, write_delivery
from tests.support import assert_rows_equal, make_df, land, raw_orders, collect_tuples

ROWS_PER_DELIVERY = 200


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return a namespace loaded with two batches, the second of which adds a column."""
    root = tmp_path_factory.mktemp("shop")
    source_args = ["--sources", str(root / "landing")]
    target_args = ["--target", str(root / "tables")]
    sample_shop = SampleShop(
        spark,
        0,
        products=ROWS_PER_DELIVERY // 25 + 1,
        customers=ROWS_PER_DELIVERY // 3 + 1,
    )
    for batch_id, job in [(1, "bronze"), (3, "run")]:
        write_delivery(
            sample_shop,
            names.Sources.under(source_args[1]),
            batch_id,
            ROWS_PER_DELIVERY,
        )
        assert cli.main([job, *source_args, *target_args]) == 0
    return Namespace(spark, str(root / "tables"))


def get_landing_path(namespace):
    return str(Path(namespace.folder).with_name("landing"))


def test_bronze_ingests_each_record_once_without_rescued_data(shop):
    for name in (names.BRONZE_ORDERS, names.BRONZE_EVENTS, names.BRONZE_CHANGES):
        assert collect_tuples(
            shop[name].read().agg(F.count("*"), F.count(RESCUED_DATA))
        ) == [(2 * ROWS_PER_DELIVERY, 0)]
    assert (
        shop[names.BRONZE_ORDERS].read().filter("discount_pct IS NULL").count()
        == ROWS_PER_DELIVERY
    )


def test_batch_and_incremental_pipelines_match_on_clean_input(shop):
    batch_df = shop.sql(
        "SELECT order_date, channel_group, sum(order_count) FROM gold_daily_revenue GROUP BY ALL"
    )
    incremental_df = shop.sibling("_declared")[names.CHANNEL_REVENUE].read()
    assert_rows_equal(
        batch_df, incremental_df.select("order_date", "channel_group", "orders")
    )


def test_gold_overwrite_merge_and_compaction_preserve_results(shop):
    daily_table = shop[names.DAILY_REVENUE]
    operations_df = (
        daily_table.history().selectExpr("version % 3", "operation").distinct()
    )
    assert_rows_equal(operations_df, [(0, "overwrite"), (1, "merge"), (2, "compact")])
    assert_rows_equal(
        daily_table.read().drop(gold.PROCESSED_AT),
        daily_table.read(0).drop(gold.PROCESSED_AT),
    )


def test_incremental_tables_are_tagged_with_quality_tier(shop):
    tags_df = tags.table_tags(
        shop.sibling("_declared")[names.CLASSIFICATION].read(), "retail_declared"
    )
    assert_rows_equal(
        tags_df.groupBy("tag_value").count(),
        [("bronze", 3), ("silver", 4), ("gold", 3)],
    )


def test_quality_log_retains_previous_runs(shop):
    run_count = silver.log_order_quality(shop).version + 1
    status_counts_df = (
        shop[names.QUALITY_LOG].read().groupBy("run_ts", "status").count()
    )
    assert run_count > 1
    assert_rows_equal(status_counts_df.drop("run_ts"), [("PASS", 10)] * run_count)


def test_removing_policies_restores_unrestricted_view(spark, shop):
    governance.publish_orders(shop, [EAST_ANALYSTS])
    visible_rows = collect_tuples(
        spark.table(governance.GOVERNED_VIEW).select("customer_state", "customer_email")
    )
    assert visible_rows and all(
        state in EASTERN_STATES and "***@" in email for state, email in visible_rows
    )
    assert_rows_equal(
        shop[names.CLASSIFICATION]
        .read()
        .select("table_name", "column_name", "tag_name", "tag_value"),
        [
            ("bronze_sales_orders", None, "quality_tier", "bronze"),
            ("silver_sales_orders", None, "quality_tier", "silver"),
            ("gold_daily_revenue", None, "quality_tier", "gold"),
            ("bronze_sales_orders", None, "pii_level", "high"),
            ("silver_sales_orders", None, "pii_level", "medium"),
            ("gold_daily_revenue", None, "pii_level", "none"),
            ("silver_sales_orders", "customer_email", "pii", "email"),
            ("silver_sales_orders", "customer_city", "pii", "location"),
        ],
    )
    assert_rows_equal(
        governance.publish_orders(shop, [EAST_ANALYSTS], policies=()),
        shop[names.SILVER_ORDERS].read(),
    )


def test_attached_policies_apply_to_sql_in_new_sessions_and_mask_rescued_emails(
    spark, target, capsys
):
    # Synthetic emails; one also appears in the rescued data as a malformed unit_price.
    rows = [
        ("NY", "jane@x.org", '{"unit_price":"jane@x.org"}'),
        ("NY", "jack@x.org", None),
        ("CA", "jo@y.org", None),
    ]
    schema = f"customer_state string, customer_email string, {RESCUED_DATA} string"
    target["orders"].overwrite(make_df(spark, schema, rows))
    policy_args = ["--policy", "eastern_states", "--policy", "masked_emails"]
    assert cli.main(["attach", "--target", target.folder, "orders", *policy_args]) == 0

    def run_query(query, *groups):
        return collect_tuples(
            governance.run_query_as_reader(
                Namespace(spark.newSession(), target.folder), query, groups
            )
        )

    assert (
        run_query("SELECT * FROM `orders@0`", EAST_ANALYSTS)
        == [("NY", "ja***@x.org", None)] * 2
    )
    assert run_query(
        "SELECT count(*) FROM orders a JOIN orders b USING (customer_email)"
    ) == [(5,)]
    email_lookup_sql = (
        "SELECT (SELECT count(*) FROM orders WHERE customer_email = 'jane@x.org')"
    )
    assert (
        run_query(email_lookup_sql),
        run_query(email_lookup_sql, ENGINEERS, EAST_ANALYSTS),
    ) == ([(0,)], [(1,)])
    assert (
        cli.main(
            [
                "sql",
                "--target",
                target.folder,
                "--group",
                EAST_ANALYSTS,
                "SELECT * FROM orders",
            ]
        )
        == 0
    )
    assert (
        "ja***@x.org" in (stdout := capsys.readouterr().out)
        and "jane" not in stdout
        and "CA" not in stdout
    )

    governance.attach_policies(target["orders"], [])
    assert_rows_equal(run_query("SELECT * FROM orders", EAST_ANALYSTS), rows)


def test_cli_prints_results_or_writes_parquet(spark, shop, tmp_path, capsys):
    assert cli.main(["history", "--target", shop.folder, names.DAILY_REVENUE]) == 0
    assert cli.main(["queries"]) == 0
    stdout = capsys.readouterr().out
    assert "compact" in stdout and "session_funnel" in stdout

    output_path = str(tmp_path / "result")
    query = "SELECT sum(orders) AS orders FROM gold_executive_summary"
    assert (
        cli.main(["--output", output_path, "sql", "--target", shop.folder, query]) == 0
    )
    assert collect_tuples(spark.read.parquet(output_path)) == [(2 * ROWS_PER_DELIVERY,)]
    assert (
        cli.main(
            ["show", "--target", shop.folder, names.DAILY_REVENUE, "--version", "9"]
        )
        == 1
    )


@pytest.mark.parametrize(
    "job, table",
    [
        ("typed --strict", names.TYPED_ORDERS),
        ("load", names.LOADED_ORDERS),
        ("snapshot", names.EVENT_SNAPSHOT),
    ],
)
def test_rerunning_load_does_not_duplicate_rows(shop, job, table):
    for _ in range(2):
        assert (
            cli.main(
                [
                    *job.split(),
                    "--sources",
                    get_landing_path(shop),
                    "--target",
                    shop.folder,
                ]
            )
            == 0
        )
    assert shop[table].read().count() == 2 * ROWS_PER_DELIVERY


def test_cli_reports_rules_quarantine_and_lineage(shop, capsys):
    assert cli.main(["rules", "--target", shop.sibling("_declared").folder]) == 0
    assert cli.main(["quarantine", "--target", shop.folder]) == 0
    assert cli.main(["lineage", "--target", shop.folder]) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert f"|known_channel|warn|{2 * ROWS_PER_DELIVERY}|0|" in stdout
    assert (
        "|shop.retail.bronze_sales_orders|shop.retail.quarantined_orders|1|0|" in stdout
    )


def test_rerun_after_compaction_preserves_row_counts(shop):
    def get_row_counts():
        namespaces = shop, shop.sibling("_declared")
        return {
            namespace[name].name: namespace[name].read().count()
            for namespace in namespaces
            for name in namespace.table_names()
        }

    counts_before = get_row_counts()
    assert (
        cli.main(["compact", "--target", shop.folder, names.BRONZE_CHANGES, "ts_ms"])
        == 0
    )
    assert (
        cli.main(["run", "--sources", get_landing_path(shop), "--target", shop.folder])
        == 0
    )
    quality_log_name = shop[names.QUALITY_LOG].name
    assert get_row_counts() == counts_before | {
        quality_log_name: counts_before[quality_log_name] + 10
    }


def test_incremental_update_matches_full_refresh_and_skips_unaffected_dates(
    shop, target, tmp_path
):
    sources = replace(
        names.Sources.under(get_landing_path(shop)), orders=str(tmp_path / "orders")
    )
    batches = [
        [
            "stays|C1|1|10|2026-01-01",
            "moves|C1|1|20|2026-01-02",
            "shares a day|C2|1|5|2026-01-03",
        ],
        ["new|C3|1|30|2026-02-01"],
        ["moves|C1|1|25|2026-01-03"],
        ["stays|C1|0|10|2026-01-01"],
    ]
    for batch_id, lines in enumerate(batches):
        land(
            tmp_path / "orders",
            f"{batch_id}.csv",
            "order_id|customer_id|quantity|total_amount|order_date",
            *lines,
        )
        end_to_end.update_orders(sources, target)

    daily_table = target[names.DAILY_REVENUE]
    full_refresh_df = revenue.daily_revenue(
        orders.clean_orders(target[names.BRONZE_ORDERS].read())
    )
    assert_rows_equal(daily_table.read().drop(gold.PROCESSED_AT), full_refresh_df)
    unchanged_df = daily_table.read().intersect(daily_table.read(1))
    assert_rows_equal(
        unchanged_df.selectExpr("string(order_date)"),
        [("2026-01-01",), ("2026-02-01",)],
    )


def test_rows_with_equal_or_older_ingest_times_reach_gold_after_interruption(
    spark, shop, target, stopping
):
    def append_and_update(*lines):
        target[names.BRONZE_ORDERS].append(
            raw_orders(spark, "order_id order_date loaded", *lines)
        )
        end_to_end.update_layers(f"{get_landing_path(shop)}/catalog", target)

    append_and_update("first 2026-01-01 2026-03-01")
    with stopping(target[names.DAILY_REVENUE]):
        append_and_update("equal 2026-01-02 2026-03-01")
    append_and_update("older 2026-01-01 2026-02-01")
    assert_rows_equal(gold.control_totals(target).select("revenue"), [(30.0,)] * 4)


def test_refresh_latest_month_returns_month_and_row_count(spark, target):
    dates = ["2025-12-31", "2026-02-01", "2026-02-01", "2026-02-28"]
    cleaned_df = orders.clean_orders(raw_orders(spark, "order_date", *dates))
    daily_table = target[names.DAILY_REVENUE]
    assert gold.refresh_latest_month(cleaned_df, daily_table) == gold.MonthRefresh(
        (2026, 2), 2
    )
    assert gold.refresh_latest_month(
        cleaned_df.limit(0), daily_table
    ) == gold.MonthRefresh(None, 0)


def test_gold_tables_handle_order_date_in_year_10000(spark, shop, target):
    bronze_table = target[names.BRONZE_ORDERS]
    for line in ("near A 2026-01-01", "far B 9999-12-31T23:59:59-05:00"):
        bronze_table.append(raw_orders(spark, "order_id customer_id order_date", line))
        end_to_end.update_layers(f"{get_landing_path(shop)}/catalog", target)
        silver.stream_orders(TableFeed(bronze_table), target.sibling("_declared"))
        declared.refresh_gold(names.PRODUCT_PERFORMANCE, target.sibling("_declared"))
    assert_rows_equal(
        target[names.DAILY_REVENUE].read().select("order_year"), [(2026,), (10000,)]
    )
    assert_rows_equal(
        target.sibling("_declared")[names.PRODUCT_PERFORMANCE].read()[["order_year"]],
        [(2026,), (10000,)],
    )
    gold.build_gold(target)
    assert_rows_equal(
        gold.control_totals(target).select("row_count", "revenue"), [(2, 20.0)] * 4
    )


@pytest.mark.parametrize(
    ("gold_revenues", "passes"),
    [([5.0], False), ([2e18], True), ([5.0, 2e18, 1e6], False)],
)
def test_revenue_check_includes_very_large_amounts(
    spark, target, gold_revenues, passes
):
    silver_rows = [("a", 5.0), ("b", 2e18)]
    gold_rows = [(1, amount) for amount in gold_revenues]
    target[names.SILVER_ORDERS].overwrite(
        make_df(spark, "order_id string, total_amount double", silver_rows)
    )
    target[names.DAILY_REVENUE].overwrite(
        make_df(spark, "order_count bigint, total_revenue double", gold_rows)
    )
    assert (
        table_checks.check_tables(target)
        .filter("check_name = 'gold_revenue'")
        .first()
        .passed
        == passes
    )


def test_enforce_checks_runs_all_checks_before_raising_and_skips_missing_tables(
    spark, target
):
    tables = {
        names.SILVER_ORDERS: (
            "order_id string, total_amount double",
            [("a", 5.0), ("a", 0.0), (None, 1.0)],
        ),
        names.DAILY_REVENUE: ("order_count bigint, total_revenue double", [(1, 6.01)]),
        names.ORDER_HISTORY: (
            "order_id string, is_current boolean",
            [("a", True), ("a", True), ("b", False)] * 2,
        ),
    }
    for name, (schema, rows) in tables.items():
        target[name].overwrite(make_df(spark, schema, rows))
    with pytest.raises(table_checks.TableChecksError) as exc_info:
        table_checks.enforce_checks(target)
    assert_rows_equal(
        exc_info.value.report,
        [
            ("silver_not_empty", 3, 0, True),
            ("silver_valid_rows", 3, 2, False),
            ("silver_unique_key", 3, 1, False),
            ("gold_order_count", 1, 2, False),
            ("gold_revenue", 1, 1, False),
            ("scd1_unique_key", None, None, None),
            ("scd2_single_current", 6, 1, False),
        ],
    )
    assert cli.main(["check", "--target", target.folder]) == 1
