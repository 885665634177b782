"""Remove bad loads and expired PII from stored orders.

Each step first checks whether any work remains, so the jobs are idempotent: rerunning completes an interrupted
job, and rerunning a completed job writes nothing.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.execution import WriteMetricsSpec
from smeltery.functions.columns import any_of, quoted
from smeltery.jobs import gold, names, silver
from smeltery.operators.joins import Lookup
from smeltery.operators.shaping import union_by_name
from smeltery.retail import orders
from smeltery.sinks.namespaces import Namespace
from smeltery.sinks.tables import origin_from_tables
from smeltery.sinks.updates import rewrite
from smeltery.sources.provenance import INGESTED_AT, RESCUED_DATA

PII_COLUMNS = ("customer_email", "customer_city")


def ingested_between(start: datetime, end: datetime) -> Column:
    """Return a predicate for rows ingested between `start` (inclusive) and `end` (exclusive)."""
    return (F.col(INGESTED_AT) >= start) & (F.col(INGESTED_AT) < end)


def roll_back_loads(target: Namespace, start: datetime, end: datetime) -> None:
    """Roll back the rows ingested in `[start, end)` from Bronze, Silver and daily revenue.

    An order whose Silver row is rolled back is restored from its best remaining Bronze row, or deleted if it has none.
    """
    bronze_table = target[names.BRONZE_ORDERS]
    silver_table = target[names.SILVER_ORDERS]
    in_window = ingested_between(start, end)
    if not bronze_table.read().filter(in_window).isEmpty():
        rewrite(bronze_table, lambda df: df.filter(~in_window), operation="withdraw")

    affected_keys = Lookup(
        silver_table.read().filter(in_window).select(*orders.ORDER_KEY),
        orders.ORDER_KEY,
    )
    if not affected_keys.facts.isEmpty():
        restored_df = silver.stamped(
            orders.clean_orders(affected_keys.attach(bronze_table.read()))
        )
        rewrite(
            silver_table,
            lambda df: union_by_name([df.filter(~in_window), restored_df]),
            origin_from_tables(bronze_table),
        )
    gold.update_daily_revenue(target)


def erase_expired(
    target: Namespace, cutoff: datetime, pii_columns: Sequence[str] = PII_COLUMNS
) -> list[str]:
    """Set `pii_columns` to null in Bronze and Silver orders for customers with no row ingested since `cutoff`.

    Rows without a customer ID expire based on their own ingestion time. Rescued data is also cleared because it may
    contain the value of any column. The number of affected rows is recorded as `erased` in each table's history.

    Earlier table versions still contain the values. Versions written by `target` itself are deleted. The library
    deletes no other files, so folders from earlier runs are returned. Erasure is complete only once their owner has
    removed them.
    """
    last_seen_df = (
        target[names.BRONZE_ORDERS]
        .read()
        .groupBy("customer_id")
        .agg(F.max(INGESTED_AT).alias("_last_seen"))
    )
    expired_customers = Lookup(
        last_seen_df.filter(F.col("_last_seen") < cutoff), ["customer_id"]
    )
    has_expired = F.isnotnull("_last_seen") | F.isnull("customer_id") & (
        F.col(INGESTED_AT) < cutoff
    )
    is_erased = F.col("_is_erased")

    def erase_pii(df: DataFrame) -> DataFrame:
        columns = {
            name: F.col(quoted(name))
            for name in (*pii_columns, *{RESCUED_DATA}.intersection(df.columns))
        }
        flagged_df = expired_customers.attach(df, "left").withColumn(
            "_is_erased",
            has_expired & any_of(column.isNotNull() for column in columns.values()),
        )
        return flagged_df.withColumns(
            {name: F.when(~is_erased, column) for name, column in columns.items()}
        )

    metrics_spec = WriteMetricsSpec(
        {"erased": is_erased}, helpers=["_last_seen", "_is_erased"]
    )
    remaining_folders = []
    for table in (target[names.BRONZE_ORDERS], target[names.SILVER_ORDERS]):
        if not erase_pii(table.read()).filter(is_erased).isEmpty():
            rewrite(table, erase_pii, tally=metrics_spec, operation="erase")
        remaining_folders += table.discard_earlier_versions()
    return remaining_folders
