"""Silver and Gold tables updated incrementally from Bronze streams.

Input is split into `batches` by ingestion time. After each batch, the job resumes from its checkpoint,
processes the new rows and stops.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.execution import run_in_parallel
from smeltery.jobs import declared, names, silver
from smeltery.operators.ranking import approximate_tiles
from smeltery.plans.extract import Extract
from smeltery.retail import events
from smeltery.sinks.namespaces import Namespace
from smeltery.sources.provenance import INGESTED_AT
from smeltery.streaming.feeds import StreamFeed
from smeltery.streaming.replay import replay_deliveries
from smeltery.streaming.summaries import upsert_streaming_aggregate

BATCHES = 2
# Maps each streaming Silver table to its raw source table and the job that writes it.
_STREAMS = {
    names.SILVER_ORDERS: ("raw_orders", silver.stream_orders),
    names.SILVER_EVENTS: ("raw_events", silver.stream_events),
}


def stream_silver_orders(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream valid orders into Silver without deduplication and return the table."""
    return _run_in_batches(
        Extract(spark, data_dir), *_STREAMS[names.SILVER_ORDERS], batches
    )[names.SILVER_ORDERS].read()


def stream_silver_events(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream valid events into Silver without deduplication and return the table."""
    return _run_in_batches(
        Extract(spark, data_dir), *_STREAMS[names.SILVER_EVENTS], batches
    )[names.SILVER_EVENTS].read()


def stream_expectation_metrics(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Run both Silver streams and return passed and failed row counts for each expectation."""
    extract = Extract(spark, data_dir)
    target = extract.workspace()
    run_in_parallel(
        spark,
        *(
            partial(_run_in_batches, extract, *stream, batches, target)
            for stream in _STREAMS.values()
        )
    )
    return declared.rule_report(target)


def daily_channel_revenue(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Refresh daily revenue by channel group from the order stream and return the table."""
    return _refresh_and_read(Extract(spark, data_dir), names.CHANNEL_REVENUE, batches)


def product_rank(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Refresh the quarterly product ranking from the order stream and return the table."""
    return _refresh_and_read(
        Extract(spark, data_dir), names.PRODUCT_PERFORMANCE, batches
    )


def event_funnel(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Refresh the funnel by device and day from the event stream and return the table."""
    return _refresh_and_read(Extract(spark, data_dir), names.EVENT_FUNNEL, batches)


def stream_upsert_orders(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert each batch of raw orders into Silver and return the table.

    The result matches `silver_orders` regardless of batch boundaries.
    """
    target = _run_in_batches(
        Extract(spark, data_dir), "raw_orders", silver.upsert_orders, batches
    )
    return target[names.SILVER_ORDERS].read().drop(silver.PROCESSED_AT)


def stream_approx_users(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Maintain and return streaming event counts and approximate distinct users by day, event type and device."""

    def upsert_daily_activity(feed: StreamFeed, target: Namespace) -> None:
        activity_df = events.aggregate_daily_activity(
            events.get_valid_events(feed.stream)
        )
        upsert_streaming_aggregate(
            activity_df, target[names.DAILY_ACTIVITY], events.ACTIVITY_KEY
        )

    return _run_in_batches(
        Extract(spark, data_dir), "raw_events", upsert_daily_activity, batches
    )[names.DAILY_ACTIVITY].read()


def _run_in_batches(
    extract: Extract,
    table: str,
    job: Callable[[StreamFeed, Namespace], object],
    batches: int,
    target: Namespace | None = None,
) -> Namespace:
    """Replay `table` in batches, run `job` after each one and return `target`, which defaults to a new namespace."""
    (batch_no,) = approximate_tiles(
        extract.read(table), [F.unix_micros(INGESTED_AT)], batches
    )
    target, replay = target or extract.workspace(), extract.replay_table(
        table, batch_no
    )
    replay_deliveries(lambda: job(replay.feed(), target), replay)
    return target


def _refresh_and_read(extract: Extract, name: str, batches: int) -> DataFrame:
    source_table, silver_job = _STREAMS[declared.GOLD_TABLES[name][0]]

    def refresh(feed: StreamFeed, target: Namespace) -> None:
        new_data = silver_job(feed, target)
        declared.refresh_gold(name, target, new_data)

    return _run_in_batches(extract, source_table, refresh, batches)[name].read()
