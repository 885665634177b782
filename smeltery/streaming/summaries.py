"""Incrementally maintained aggregate tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from smeltery.execution import settle
from smeltery.functions.dates import utc_day
from smeltery.operators.periods import in_same_periods
from smeltery.sinks.tables import Table, origin_from_current_version
from smeltery.sinks.updates import merge_into
from smeltery.streaming.feeds import StreamFeed, read_appended_rows
from smeltery.streaming.ingest import AppendedDays


@dataclass(frozen=True)
class Summary:
    """A batch aggregation whose output rows are unique by `keys` and each depend on a single input period.

    Periods are defined by the `grain` (day, month, quarter) of the timestamp column `time`. Exact distinct
    counts and ranks, which streaming aggregations cannot maintain, are supported within a period.
    `month` names the input columns holding the year and month of `time`, as in `in_same_periods`.
    """

    compute: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    time: str
    grain: str
    month: Sequence[str] = ()


def refresh_summary(
    summary: Summary, source: Table, target: Table, appends: Sequence[AppendedDays] = ()
) -> None:
    """Incrementally refresh `target` by recomputing the periods that have new rows in `source`.

    Late-arriving rows refresh the period they belong to. A full refresh runs the first time and after any
    non-append change to the source. New rows are scanned for affected periods only if `appends` does not
    cover every unprocessed source version, for example after a restart.
    """
    origin = origin_from_current_version(source)
    if target.has_taken(origin):
        return
    source_df = source.read(origin.batch)
    last_version = target.latest().last_batches.get(origin.stream)
    if last_version is None or source.record(origin.batch).since > last_version:
        target.overwrite(summary.compute(source_df), origin)
    elif (
        appended_df := read_appended_rows(
            source, new_versions := range(last_version + 1, origin.batch + 1)
        )
    ) is not None:
        days_by_version = {
            append.version: append.days
            for append in appends
            if append.time == summary.time
        }
        if all(version in days_by_version for version in new_versions):
            days = {day for version in new_versions for day in days_by_version[version]}
        else:
            days = appended_df.select(utc_day(summary.time))
        affected_df = in_same_periods(
            source_df, days, summary.time, summary.grain, summary.month
        )
        merge_into(
            target,
            summary.compute(affected_df),
            summary.keys,
            unique=True,
            origin=origin,
        )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, table: Table, keys: Sequence[str]
) -> None:
    """Run a streaming aggregation over the available data, upserting the groups updated by each micro-batch.

    Evaluating a micro-batch updates the streaming state, so each is materialized first and replays are not skipped.
    """
    table.create(aggregate_df.schema)
    StreamFeed(aggregate_df).drain(
        table.checkpoint("aggregate"),
        lambda batch_df, origin: merge_into(table, settle(batch_df), keys, unique=True),
        output_mode="update",
    )
