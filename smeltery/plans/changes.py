"""Queries on the order CDC feed: current state, version history and related reports.

Queries that maintain a stored table process the feed incrementally, one delivery at a time. Reports need only
the final table and compute it in a single pass.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.execution import settle, materialize_as_parquet
from smeltery.jobs import names
from smeltery.operators import merge, scd
from smeltery.plans.extract import DELIVERY, Extract
from smeltery.retail import changes
from smeltery.retail.changes import FLAT_CHANGE_SCHEMA, ORDER_CHANGE_LAYOUT
from smeltery.sinks.dimensions import (
    AppendedHistory,
    Dimension,
    SequencedHistory,
    SequencedState,
    SoftDeleteState,
)
from smeltery.sinks.tables import WriteOrigin, Table
from smeltery.streaming.changes import follow_changes
from smeltery.streaming.replay import replay_deliveries

START_OF_MARCH = datetime(2026, 3, 1, tzinfo=timezone.utc)


def flat_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each CDC envelope into a row.

    Invalid and duplicate changes are kept; `change_log` filters and deduplicates them.
    """
    return Extract(spark, data_dir).changes()


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid changes, deduplicated by order and commit time.

    Deletes take precedence in a tie. `copies` is the number of feed rows before deduplication.
    """
    return scd.change_log(
        _read_flat_changes(spark, data_dir), ORDER_CHANGE_LAYOUT
    ).drop(scd.IS_DELETED)


def change_op_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw changes per operation.

    Only `DELETE` is recognized as a delete, so deletes with any other spelling are treated as updates.
    """
    return changes.count_by_operation(Extract(spark, data_dir).read("order_changes"))


def latest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest change and the time of its first change.

    A merge needs both: one source row per key, and the timestamp at which to close the open version.
    """
    return scd.get_latest_changes(
        _read_flat_changes(spark, data_dir), ORDER_CHANGE_LAYOUT
    ).drop(scd.IS_DELETED)


def scd1_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivery into a current-state table with soft deletes, and return the table."""
    table, _ = _apply_deliveries(
        Extract(spark, data_dir), SoftDeleteState, names.ORDER_STATE
    )
    return table.read().drop(scd.PROCESSED_AT)


def scd1_merge_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics that each merge of `scd1_soft_delete` records in the table's history."""
    table, delivery_ids = _apply_deliveries(
        Extract(spark, data_dir), SoftDeleteState, names.ORDER_STATE
    )
    metric_by_column = {
        "inserted": "inserted",
        "unknown_deletes": merge.NEW_IGNORED,
        "updated": "updated",
        "soft_deleted": "soft_deleted",
        "stale": merge.MATCH_IGNORED,
    }
    return (
        table.history()
        .filter("operation = 'merge'")
        .withColumns(
            {
                name: F.col("metrics")[metric]
                for name, metric in metric_by_column.items()
            }
        )
        .select(
            F.element_at(
                F.lit(delivery_ids).cast("array<int>"), F.col("version").cast("int")
            ).alias(DELIVERY),
            *metric_by_column,
            F.expr(
                "row_count - inserted - updated - soft_deleted - stale AS untouched"
            ),
            F.col("row_count").alias("table_rows"),
        )
    )


def scd2_close_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close and append versions for each delivery, and return the history table."""
    table, _ = _apply_deliveries(
        Extract(spark, data_dir), AppendedHistory, names.ORDER_HISTORY
    )
    return table.read()


def scd1_sequenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the changes into a current-state table that tolerates late-arriving and duplicate changes."""
    state_df = _stream_deliveries(
        Extract(spark, data_dir), SequencedState, names.ORDER_STATE
    )
    return state_df.select(
        *ORDER_CHANGE_LAYOUT.keys,
        ORDER_CHANGE_LAYOUT.sequence,
        *ORDER_CHANGE_LAYOUT.values,
    )


def scd2_sequenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the changes into a history table, inserting late-arriving changes in commit order."""
    return _stream_deliveries(
        Extract(spark, data_dir), SequencedHistory, names.ORDER_HISTORY
    )


def supplier_offer_history(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Stream the catalog's offers, in arbitrary order, into state and history tables, and return the history.

    Versions are ordered by the offer's `last_updated` date, and an inactive offer is treated as a delete.
    """
    extract = Extract(spark, data_dir)
    workspace = extract.workspace()
    columns = extract.read("product_catalog").columns
    layout = scd.ChangeLayout.of(
        columns,
        ["product_id", "supplier_id"],
        "last_updated",
        delete_if="NOT is_active",
    )
    dimensions = SequencedState(workspace[names.OFFER_STATE], layout), SequencedHistory(
        workspace[names.OFFER_HISTORY], layout
    )
    replay_source = extract.replay_table(
        "product_catalog", F.pmod(F.hash(*columns), F.lit(batches))
    )
    replay_deliveries(
        lambda: follow_changes(replay_source.feed(), *dimensions), replay_source
    )
    history_df = (
        workspace[names.OFFER_HISTORY]
        .read()
        .withColumnsRenamed({scd.START: "valid_from", scd.END: "valid_to"})
    )
    offer_cols = ["base_price", "warehouse_qty", "lead_days"]
    return history_df.select(
        *layout.keys, *offer_cols, "valid_from", "valid_to", scd.CURRENT
    )


def current_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in `scd1_soft_delete` by deletion flag and status."""
    return changes.count_by_status(
        scd.replay_state(flat_changes(spark, data_dir), ORDER_CHANGE_LAYOUT, DELIVERY)
    )


def busiest_order_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all `scd2_close_append` versions of the three most frequently changed orders.

    Useful for spotting a writer stuck in a loop or a monitoring probe.
    """
    history_df = scd.replay_history(
        flat_changes(spark, data_dir), ORDER_CHANGE_LAYOUT, DELIVERY
    )
    return changes.get_most_changed_histories(
        settle(history_df.drop("customer_id", "updated_at"))
    )


def audit_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose `scd2_close_append` history is inconsistent due to late or replayed changes."""
    history_df = scd.replay_history(
        flat_changes(spark, data_dir), ORDER_CHANGE_LAYOUT, DELIVERY
    )
    intervals_df = settle(
        history_df.select(*ORDER_CHANGE_LAYOUT.keys, scd.START, scd.END, scd.CURRENT)
    )
    return scd.audit_history(intervals_df, ORDER_CHANGE_LAYOUT.keys)


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late or replayed changes per delivery, to show whether batch-order processing is safe."""
    return scd.count_late_changes(
        flat_changes(spark, data_dir), ORDER_CHANGE_LAYOUT, DELIVERY
    )


def orders_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = START_OF_MARCH
) -> DataFrame:
    """Return a snapshot of the order table as of `instant`, by commit time.

    Changes committed by then are included even if they were delivered later.
    """
    return scd.get_state_as_of(
        _read_flat_changes(spark, data_dir), ORDER_CHANGE_LAYOUT, instant
    )


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each status at the end of each day."""
    return changes.compute_status_backlog(
        scd.build_timeline(_read_flat_changes(spark, data_dir), ORDER_CHANGE_LAYOUT)
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and their durations."""
    return changes.status_transitions(_read_flat_changes(spark, data_dir))


def reconcile_orders_with_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the orders loaded from files with the order database's latest state.

    The two are ingested independently, so a mismatch indicates a missing file or a missed change.
    """
    return changes.reconcile_with_orders(
        _read_flat_changes(spark, data_dir), Extract(spark, data_dir).sales()
    )


def _read_flat_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_changes(spark, data_dir).select(FLAT_CHANGE_SCHEMA.names)


def _apply_deliveries(
    extract: Extract, kind: type[Dimension], name: str
) -> tuple[Table, list[int]]:
    dimension = kind(extract.workspace()[name], ORDER_CHANGE_LAYOUT)
    changes_df = materialize_as_parquet(extract.changes(), DELIVERY)
    dimension.create(changes_df.schema)
    delivery_ids = sorted(
        delivery_id
        for (delivery_id,) in changes_df.select(DELIVERY).distinct().collect()
    )
    for delivery_id in delivery_ids:
        dimension.apply(
            changes_df.filter(F.col(DELIVERY) == delivery_id),
            WriteOrigin(stream="deliveries", batch=delivery_id),
        )
    return dimension.table, delivery_ids


def _stream_deliveries(extract: Extract, kind: type[Dimension], name: str) -> DataFrame:
    table = extract.workspace()[name]
    replay_source = extract.replay_table("order_changes", F.col(DELIVERY))
    feed = replay_source.feed().transform(changes.flat_changes)
    replay_deliveries(
        lambda: follow_changes(feed, kind(table, ORDER_CHANGE_LAYOUT)), replay_source
    )
    return table.read().drop(scd.OPERATION)
