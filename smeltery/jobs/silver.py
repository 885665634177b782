"""Build Silver from Bronze, either as a full rebuild or incrementally from streams."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.execution import run_in_parallel
from smeltery.jobs import names
from smeltery.retail import events, orders, products
from smeltery.retail.revenue import MONTH
from smeltery.sinks.namespaces import Namespace
from smeltery.sinks.tables import WriteOrigin, WriteRecord, origin_from_tables
from smeltery.sinks.updates import Replacement, upsert_latest
from smeltery.sources.provenance import INGESTED_AT
from smeltery.streaming.feeds import Feed
from smeltery.streaming.ingest import AppendedDays, append_valid_rows

PROCESSED_AT = "_silver_timestamp"


def build_silver(catalog_path: str, target: Namespace) -> None:
    """Log data quality metrics for Bronze orders, and overwrite the order, event and product tables.

    Orders are partitioned by month, and events are sorted by time within each file. Neither requires a
    shuffle, and both let time-range queries skip most of the unrelated data.
    """
    bronze_orders = target[names.BRONZE_ORDERS]
    bronze_events = target[names.BRONZE_EVENTS]

    def rebuild_events() -> None:
        events_df = events.clean_events(bronze_events.read()).sortWithinPartitions(
            "event_time"
        )
        target[names.SILVER_EVENTS].overwrite(
            stamped(events_df), origin_from_tables(bronze_events)
        )

    run_in_parallel(
        target.spark,
        lambda: log_order_quality(target),
        lambda: store_orders(
            orders.clean_orders(bronze_orders.read()),
            target,
            origin_from_tables(bronze_orders),
        ),
        rebuild_events,
        lambda: rebuild_products(catalog_path, target),
    )


def store_orders(
    cleaned_df: DataFrame, target: Namespace, origin: WriteOrigin = WriteOrigin()
) -> WriteRecord:
    """Overwrite Silver orders with `cleaned_df`, partitioned by month."""
    return target[names.SILVER_ORDERS].overwrite(
        stamped(cleaned_df), origin, partition_by=MONTH
    )


def rebuild_products(catalog_path: str, target: Namespace) -> WriteRecord:
    """Rebuild the product dimension from the catalog."""
    products_df = products.build_product_dimension(
        target.spark.read.parquet(catalog_path)
    )
    return target[names.SILVER_PRODUCTS].overwrite(
        stamped(products_df), WriteOrigin(files=[catalog_path])
    )


def log_order_quality(target: Namespace) -> WriteRecord:
    """Append this run's quality metrics for Bronze orders to the quality log. Warnings do not fail the job."""
    bronze = target[names.BRONZE_ORDERS]
    metrics_df = orders.compute_quality_metrics(bronze.read())
    log_df = metrics_df.select(
        F.lit(names.BRONZE_ORDERS).alias("table_name"),
        "*",
        F.current_timestamp().alias("run_ts"),
    )
    return target[names.QUALITY_LOG].append(log_df, origin_from_tables(bronze))


def quarantine_orders(target: Namespace) -> WriteRecord:
    """Overwrite the quarantine table with the Bronze orders that fail validation and their rejection reasons."""
    bronze = target[names.BRONZE_ORDERS]
    return target[names.QUARANTINE].overwrite(
        orders.get_rejected_orders(bronze.read()), origin_from_tables(bronze)
    )


def stream_orders(bronze: Feed, target: Namespace) -> list[AppendedDays]:
    """Append new valid orders to Silver without deduplicating, and record per-rule counts in the table history."""
    enriched_feed = bronze.transform(orders.typed_orders).transform(
        orders.with_business_columns
    )
    return append_valid_rows(
        enriched_feed, target[names.SILVER_ORDERS], orders.ORDER_RULES, "order_date"
    )


def stream_events(bronze: Feed, target: Namespace) -> list[AppendedDays]:
    """Append new valid events to Silver without deduplicating, and record per-rule counts in the table history."""
    flattened_feed = bronze.transform(events.flat_events)
    return append_valid_rows(
        flattened_feed, target[names.SILVER_EVENTS], events.EVENT_RULES, "event_time"
    )


def upsert_orders(
    bronze: Feed,
    target: Namespace,
    on_replace: Callable[[Replacement], object] | None = None,
) -> None:
    """Upsert each new batch into Silver, keeping one row per order. The result matches a full rebuild.

    `on_replace` is called with the rows that a batch replaced, as in `upsert_latest`.
    """
    silver = target[names.SILVER_ORDERS]
    updates_feed = (
        bronze.transform(orders.valid_orders)
        .transform(orders.with_business_columns)
        .transform(stamped)
    )
    silver.create(updates_feed.blank().schema)
    updates_feed.drain(
        silver.checkpoint("upserts"),
        lambda rows, origin: upsert_latest(
            silver, rows, orders.ORDER_KEY, [INGESTED_AT], origin, on_replace
        ),
    )


def stamped(rows: DataFrame) -> DataFrame:
    """Add the processing timestamp column to `rows`."""
    return rows.withColumn(PROCESSED_AT, F.current_timestamp())
