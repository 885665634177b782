"""The end-to-end scheduled job, from landing files to validated Gold tables."""

from threading import Event

from pyspark.sql import DataFrame

from smeltery.execution import run_in_parallel
from smeltery.jobs import bronze, change_feed, declared, gold, silver, table_checks
from smeltery.jobs.names import BRONZE_ORDERS, Sources
from smeltery.sinks.namespaces import Namespace
from smeltery.streaming.feeds import TableFeed


def load_sources(sources: Sources, target: Namespace) -> None:
    """Run only the ingestion steps of `run_all`, to load files on arrival when reports are rebuilt less often."""
    run_in_parallel(
        target.spark,
        lambda: bronze.ingest_orders_and_events(sources, target),
        lambda: change_feed.apply_change_feed(sources.changes, target),
    )


def update_layers(catalog_path: str, target: Namespace) -> None:
    """Propagate newly appended Bronze orders through Silver to the four Gold tables.

    The result matches a full rebuild, regardless of how the rows were batched or where an earlier run stopped.
    """
    replacements = []
    run_in_parallel(
        target.spark,
        lambda: silver.upsert_orders(
            TableFeed(target[BRONZE_ORDERS], rereads=True), target, replacements.append
        ),
        lambda: silver.rebuild_products(catalog_path, target),
    )
    gold.update_gold(target, replacements)


def update_orders(sources: Sources, target: Namespace) -> None:
    """Ingest new order files, then run `update_layers`."""
    bronze.ingest_orders(sources.orders, target)
    update_layers(sources.catalog, target)


def run_all(
    sources: Sources, target: Namespace, declared_target: Namespace | None = None
) -> DataFrame:
    """Run every task and return the report of the final checks. A failed task or check fails the run.

    The batch, CDC and incremental pipelines are independent and run in parallel. The incremental pipeline writes to
    `declared_target`, which defaults to `target` with `_declared` appended to its folder and name. It waits for the
    other loads to finish, successfully or not, so that it can copy the rows they have already parsed.
    An interrupted job is safe to rerun: loads resume from their checkpoints and rebuilds are atomic.
    """
    declared_target = declared_target or target.sibling("_declared")
    if declared_target.folder == target.folder:
        raise ValueError("The two flows share table names and need different folders")

    ingestion_done, cdc_done = Event(), Event()

    def run_batch_pipeline() -> None:
        try:
            bronze.ingest_orders_and_events(sources, target)
        finally:
            ingestion_done.set()
        silver.build_silver(sources.catalog, target)
        gold.build_gold(target)

    def run_cdc_pipeline() -> None:
        try:
            change_feed.apply_change_feed(sources.changes, target)
        finally:
            cdc_done.set()

    def run_incremental_pipeline() -> None:
        ingestion_done.wait()
        cdc_done.wait()
        declared.refresh_declared(sources, declared_target, loaded=target)

    run_in_parallel(
        target.spark, run_batch_pipeline, run_cdc_pipeline, run_incremental_pipeline
    )
    return table_checks.enforce_checks(target)
