"""Test load rollback and PII erasure. All email addresses are synthetic."""

import pytest

from smeltery import cli
from smeltery.jobs import corrections, end_to_end, gold, names, silver
from smeltery.retail.orders import clean_orders
from smeltery.storage import escape_glob_paths
from tests.support import assert_rows_equal, raw_orders, collect_tuples, parse_utc

COLUMNS = "order_id customer_id order_date customer_email loaded"
ORDERS = [
    "moved gone 2026-01-01 gone@x.org 2026-01-02",
    "moved gone 2026-01-05 gone@x.org 2026-02-01",
    "only back 2026-01-05 back@x.org 2026-02-01",
    "later back 2026-01-05 back@x.org 2026-02-02",
    "guest - 2026-01-05 old@x.org 2026-02-01",
    "guest - 2026-01-05 new@x.org 2026-02-02",
]


@pytest.fixture
def shop(spark, target):
    target[names.BRONZE_ORDERS].append(raw_orders(spark, COLUMNS, *ORDERS))
    silver.store_orders(clean_orders(target[names.BRONZE_ORDERS].read()), target)
    gold.update_daily_revenue(target)
    return target


def versions(namespace):
    return [namespace[name].latest().version for name in namespace.table_names()]


def test_rollback_restores_superseded_orders_after_interruption_and_is_idempotent(
    shop, stopping
):
    period = parse_utc("2026-02-01"), parse_utc("2026-02-02")
    with stopping(shop[names.SILVER_ORDERS]):
        corrections.roll_back_loads(shop, *period)
    corrections.roll_back_loads(shop, *period)
    assert_rows_equal(
        shop[names.BRONZE_ORDERS].read().select("order_id"),
        [("moved",), ("later",), ("guest",)],
    )
    daily_df = (
        shop[names.DAILY_REVENUE].read().selectExpr("string(order_date)", "order_count")
    )
    assert_rows_equal(daily_df, [("2026-01-01", 1), ("2026-01-05", 1)])

    versions_before = versions(shop)
    assert (
        cli.main(["withdraw", "--target", shop.folder, "2026-02-01", "2026-02-02"]) == 0
    )
    assert versions(shop) == versions_before


def test_erasure_purges_expired_emails_from_all_files_after_interruption(
    spark, shop, stopping
):
    with stopping(shop[names.BRONZE_ORDERS]):
        corrections.erase_expired(shop, parse_utc("2026-02-02"))
    assert corrections.erase_expired(shop, parse_utc("2026-02-02")) == []
    tables = shop[names.BRONZE_ORDERS], shop[names.SILVER_ORDERS]
    assert [
        (table.read().count(), table.latest().metrics["erased"]) for table in tables
    ] == [(6, 3), (3, 1)]
    all_files_df = spark.read.schema("customer_email string").parquet(
        *escape_glob_paths(table.data_folder for table in tables),
        recursiveFileLookup=True
    )
    assert set(collect_tuples(all_files_df)) == {
        (None,),
        ("back@x.org",),
        ("new@x.org",),
    }

    versions_before = versions(shop)
    corrections.erase_expired(shop, parse_utc("2026-02-02"))
    assert versions(shop) == versions_before


def test_erasure_reports_files_from_previous_runs_without_deleting_them(shop, capsys):
    previous_commit = shop[names.BRONZE_ORDERS].latest()
    assert cli.main(["erase", "--target", shop.folder, "2026-02-02"]) == 0
    assert previous_commit.folder in capsys.readouterr().out
    assert shop[names.BRONZE_ORDERS].read(previous_commit.version).count() == len(
        ORDERS
    )


def test_update_does_not_restore_rolled_back_rows_or_erased_values(
    spark, shop, data_root
):
    corrections.roll_back_loads(shop, parse_utc("2026-02-01"), parse_utc("2026-02-02"))
    corrections.erase_expired(shop, parse_utc("2026-02-02"))
    shop[names.BRONZE_ORDERS].append(
        raw_orders(spark, COLUMNS, "new back 2026-01-06 back@x.org 2026-02-03")
    )
    end_to_end.update_layers(
        str(data_root / "sf0.001" / "product_catalog.parquet"), shop
    )
    silver_df = shop[names.SILVER_ORDERS].read().select("order_id", "customer_email")
    assert_rows_equal(
        silver_df, [("moved", None), ("later", "back@x.org"), ("new", "back@x.org")]
    )
    assert_rows_equal(
        shop[names.DAILY_REVENUE].read().selectExpr("day(order_date)", "order_count"),
        [(1, 1), (5, 1), (6, 1)],
    )
