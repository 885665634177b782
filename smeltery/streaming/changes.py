"""Apply a change data capture (CDC) stream to current-state and history tables."""

from functools import partial

from pyspark.sql import DataFrame

from smeltery.execution import run_in_parallel
from smeltery.sinks.dimensions import Dimension
from smeltery.sinks.tables import WriteOrigin
from smeltery.streaming.feeds import Feed


def follow_changes(change_feed: Feed, *dimensions: Dimension) -> None:
    """Apply each new batch of flattened change records to all `dimensions` in parallel, then stop.

    If a run stops after only some tables have committed a batch, the next run applies it to the rest.
    """
    first_table = dimensions[0].table
    schema = change_feed.blank().schema
    for dimension in dimensions:
        dimension.create(schema)

    def apply_batch(batch_df: DataFrame, origin: WriteOrigin) -> None:
        batch_df.persist()
        try:
            run_in_parallel(
                first_table.spark,
                *(
                    partial(dimension.apply, batch_df, origin)
                    for dimension in dimensions
                )
            )
        finally:
            batch_df.unpersist()

    change_feed.drain(first_table.checkpoint("changes"), apply_batch)
