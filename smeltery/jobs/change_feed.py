"""Maintain the current-state and version history tables for orders from change data capture (CDC) files."""

from smeltery.jobs import bronze, names
from smeltery.retail.changes import ORDER_CHANGE_LAYOUT, flat_changes
from smeltery.sinks.dimensions import AppendedHistory, SoftDeleteState
from smeltery.sinks.namespaces import Namespace
from smeltery.streaming.changes import follow_changes
from smeltery.streaming.feeds import TableFeed


def apply_change_feed(folder: str, target: Namespace) -> None:
    """Ingest new CDC files into Bronze, then apply them exactly once to the order state and history tables.

    The result depends on batch boundaries, so each Bronze load is processed as its own batch,
    even when interrupted runs have left a backlog.
    """
    bronze.ingest_changes(folder, target)
    follow_changes(
        TableFeed(target[names.BRONZE_CHANGES], one_by_one=True).transform(
            flat_changes
        ),
        SoftDeleteState(target[names.ORDER_STATE], ORDER_CHANGE_LAYOUT),
        AppendedHistory(target[names.ORDER_HISTORY], ORDER_CHANGE_LAYOUT),
    )
