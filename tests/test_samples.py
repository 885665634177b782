"""Tests for the `SampleShop` synthetic data generator."""

import pytest
from pyspark.sql import functions as F

from smeltery.operators.quality import is_valid
from smeltery.retail.formats import ORDER_WITH_DISCOUNT_SCHEMA
from smeltery.retail.orders import ORDER_RULES
from smeltery.retail.products import PRODUCT
from tests.sample_shop import SampleShop
from tests.support import collect_tuples, parse_utc

START = parse_utc("2025-01-01")


@pytest.fixture
def shop(spark):
    return SampleShop(spark, seed=7, products=30)


def test_row_depends_only_on_index_and_seed(spark, shop):
    tail = collect_tuples(shop.orders(range(15, 20), START))
    assert tail == collect_tuples(shop.orders(range(20), START))[15:]
    assert tail != collect_tuples(
        SampleShop(spark, seed=8, products=30).orders(range(15, 20), START)
    )


def test_orders_are_valid_and_reference_catalog_products(shop):
    orders_df = shop.orders(range(500), START, days=10, with_discount=True)
    assert orders_df.schema.toNullable() == ORDER_WITH_DISCOUNT_SCHEMA
    is_valid_order = is_valid(ORDER_RULES) & F.col("order_date").between(
        START, parse_utc("2025-01-11")
    )
    has_correct_total = F.expr("round(quantity * unit_price, 2) = total_amount")
    matched_df = orders_df.filter(is_valid_order & has_correct_total).join(
        shop.catalog(START), list(PRODUCT), "left_semi"
    )
    assert matched_df.select("order_id").distinct().count() == 500


def test_every_product_has_one_to_three_distinct_suppliers(shop):
    supplier_counts_df = (
        shop.catalog(START)
        .groupBy("product_id")
        .agg(F.count("*"), F.count_distinct("supplier_id"))
    )
    assert supplier_counts_df.count() == 30
    assert {row[1:] for row in collect_tuples(supplier_counts_df)} == {
        (1, 1),
        (2, 2),
        (3, 3),
    }


def test_each_session_belongs_to_one_user(shop):
    events_df = shop.events(range(80), START)
    assert (
        events_df.select("user").distinct().count()
        == events_df.select("user.session_id").distinct().count()
        == 10
    )


def test_cdc_timestamps_increase_and_row_images_match_operation(shop):
    changes = collect_tuples(
        shop.changes(range(2000), START).selectExpr(
            "ts_ms", "op", "isnull(before)", "isnull(after)"
        )
    )
    timestamps = [change[0] for change in changes]
    assert timestamps == sorted(set(timestamps))
    change_types = [change[1:] for change in changes]
    proportions = {
        change_type: change_types.count(change_type) / len(change_types)
        for change_type in set(change_types)
    }
    expected = {
        ("INSERT", True, False): 0.5,
        ("UPDATE", False, False): 0.35,
        ("DELETE", False, True): 0.15,
    }
    assert proportions == pytest.approx(expected, abs=0.04)
