"""Corrections to stored orders: rolling back bad loads and erasing expired PII."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.execution import run_in_parallel
from smeltery.functions.exact import total
from smeltery.jobs import corrections, gold, names, silver
from smeltery.operators.shaping import union_by_name, union_with_label
from smeltery.plans.extract import Extract
from smeltery.retail.revenue import truncate_order_date
from smeltery.sinks.namespaces import Namespace
from smeltery.sources.provenance import INGESTED_AT

BAD_LOADS = (
    datetime(2026, 3, 4, tzinfo=timezone.utc),
    datetime(2026, 3, 11, tzinfo=timezone.utc),
)
RETENTION_CUTOFF = datetime(2025, 10, 1, tzinfo=timezone.utc)


def withdraw_order_loads(
    spark: SparkSession, data_dir: str, period: Sequence[datetime] = BAD_LOADS
) -> DataFrame:
    """Roll back the loads in `period` from Bronze, Silver and Gold, and report the impact per affected order date."""
    target = _write_order_tables(Extract(spark, data_dir))
    gold.update_daily_revenue(target)
    silver_table = target[names.SILVER_ORDERS]
    revenue_table = target[names.DAILY_REVENUE]
    withdrawn_df = silver_table.read().filter(corrections.ingested_between(*period))
    old_revenue_df = revenue_table.read()
    corrections.roll_back_loads(target, *period)

    metric_dfs = [
        truncate_order_date(withdrawn_df).selectExpr(
            "order_date", "1 AS orders_withdrawn"
        ),
        truncate_order_date(
            silver_table.read().join(withdrawn_df, "order_id", "semi")
        ).selectExpr("order_date", "1 AS orders_restored"),
        old_revenue_df.selectExpr(
            "order_date", "order_count AS old_orders", "total_revenue AS old_revenue"
        ),
        revenue_table.read().selectExpr(
            "order_date", "order_count AS new_orders", "total_revenue AS new_revenue"
        ),
    ]
    agg_exprs = {
        name: F.sum(name)
        for name in ("orders_withdrawn", "orders_restored", "old_orders", "new_orders")
    }
    agg_exprs |= {name: total(name) for name in ("old_revenue", "new_revenue")}
    daily_df = (
        union_by_name(metric_dfs)
        .groupBy("order_date")
        .agg(*(F.zeroifnull(expr).alias(name) for name, expr in agg_exprs.items()))
    )
    return daily_df.filter("orders_withdrawn + orders_restored > 0")


def erase_expired_pii(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = RETENTION_CUTOFF,
    personal: Sequence[str] = corrections.PII_COLUMNS,
) -> DataFrame:
    """Erase the contact details of customers inactive since `cutoff` and return the Bronze and Silver orders."""
    target = _write_order_tables(Extract(spark, data_dir))
    corrections.erase_expired(target, cutoff, personal)
    output_columns = [
        "order_id",
        "customer_id",
        "customer_email",
        "customer_city",
        "customer_state",
        INGESTED_AT,
    ]
    orders_by_table = {
        name: target[name].read().select(output_columns)
        for name in (names.BRONZE_ORDERS, names.SILVER_ORDERS)
    }
    return union_with_label(orders_by_table, "table_name")


def _write_order_tables(extract: Extract) -> Namespace:
    target = extract.workspace()
    run_in_parallel(
        extract.spark,
        lambda: target[names.BRONZE_ORDERS].overwrite(extract.read("raw_orders")),
        lambda: silver.store_orders(extract.silver_orders(), target),
    )
    return target
