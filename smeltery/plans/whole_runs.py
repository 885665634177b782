"""End-to-end job runs that replay archived files and rows in delivery order."""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.execution import run_in_parallel
from smeltery.jobs import change_feed, declared, end_to_end, gold, names
from smeltery.operators.shaping import union_with_label
from smeltery.plans.extract import Extract
from smeltery.retail.changes import build_order_overview
from smeltery.sources.provenance import INGESTED_AT
from smeltery.streaming.replay import FileReplay, replay_deliveries

NIGHTLY_CUTS = tuple(
    datetime(2026, month, day, tzinfo=timezone.utc)
    for month, day in [(3, 1), (3, 16), (4, 1)]
)


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivery as it arrives, run the full pipeline, and return the executive summary table."""
    extract = Extract(spark, data_dir)
    (sources, replays), target = _build_sources(extract), extract.workspace()
    replay_deliveries(lambda: end_to_end.load_sources(sources, target), *replays)
    end_to_end.run_all(sources, target)
    return target[names.EXECUTIVE_SUMMARY].read()


def refresh_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the incremental pipeline after each delivery and return row counts for its ten tables."""
    extract = Extract(spark, data_dir)
    (sources, replays), target = _build_sources(extract), extract.workspace()
    replay_deliveries(lambda: declared.refresh_declared(sources, target), *replays)
    return target.row_counts(declared.TABLES, recount=False)


def apply_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC files after each delivery and return each order's current state and history summary."""
    extract = Extract(spark, data_dir)
    replay = extract.replay_files("change_file_lines")
    target = extract.workspace()
    replay_deliveries(
        lambda: change_feed.apply_change_feed(replay.folder, target), replay
    )
    return build_order_overview(
        target[names.ORDER_STATE].read(), target[names.ORDER_HISTORY].read()
    )


def run_incremental_layers(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = NIGHTLY_CUTS
) -> DataFrame:
    """Append raw orders to Bronze in batches, update Silver and Gold after each, and return their control totals.

    Each ingestion timestamp in `cuts` starts a new batch.
    """
    extract = Extract(spark, data_dir)
    raw_orders = extract.read("raw_orders")
    target = extract.workspace()
    totals = {}
    batch_no_col = sum(
        ((F.col(INGESTED_AT) >= cutoff).cast("int") for cutoff in cuts), F.lit(1)
    )
    for batch_no in range(1, len(cuts) + 2):
        target[names.BRONZE_ORDERS].append(raw_orders.filter(batch_no_col == batch_no))
        end_to_end.update_layers(extract.path("product_catalog"), target)
        totals[batch_no] = gold.control_totals(
            target, [names.SILVER_ORDERS, *gold.TABLES]
        )
    return union_with_label(totals, "batch_no")


def _build_sources(extract: Extract) -> tuple[names.Sources, list[FileReplay]]:
    archives = ("order_file_lines", "event_file_lines", "change_file_lines")
    replays = run_in_parallel(
        extract.spark, *(partial(extract.replay_files, archive) for archive in archives)
    )
    return (
        names.Sources(
            *(replay.folder for replay in replays), extract.path("product_catalog")
        ),
        replays,
    )
