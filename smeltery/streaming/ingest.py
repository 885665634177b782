"""Streaming ingestion from files to tables, and from one table to the next."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from smeltery.functions.dates import utc_day
from smeltery.operators.quality import Rule, quality_metrics_spec, is_valid
from smeltery.sinks.tables import WriteOrigin, Table
from smeltery.sources.loading import FileFormat, append_files
from smeltery.streaming.feeds import Feed, process_new_files


@dataclass(frozen=True)
class AppendedDays:
    """The distinct UTC dates, as epoch `days`, of timestamp column `time` in the rows appended by a table `version`."""

    version: int
    time: str
    days: Sequence[int]


def ingest_files(
    table: Table,
    folder: str,
    file_format: FileFormat,
    max_files_per_batch: int | None = None,
) -> None:
    """Append the files that have landed under `folder` since the last run, then stop.

    Each delivery (see `deliveries`) is one atomic load, so the result is the same whether deliveries are loaded on
    arrival or as a backlog. `max_files_per_batch` splits a large backlog further, so an interruption loses less work.
    """

    def load_batch(files: list[str], origin: WriteOrigin) -> None:
        for index, delivery in enumerate(
            deliveries(files, table.storage.qualified(folder))
        ):
            append_files(
                table,
                delivery,
                file_format,
                replace(origin, batch=origin.batch << 32 | index),
            )

    table.create(file_format.initial_schema())
    process_new_files(
        table.spark, folder, table.checkpoint("files"), load_batch, max_files_per_batch
    )


def deliveries(files: Sequence[str], folder: str) -> list[list[str]]:
    """Group `files` by delivery: those directly in `folder`, then each subfolder in natural sort order (d2, d10)."""

    def get_sort_key(path: str) -> list[str | int]:
        subfolder, in_subfolder, _ = path.removeprefix(f"{folder}/").partition("/")
        parts = re.split("([0-9]+)", subfolder) if in_subfolder else []
        return [
            int(part) if position % 2 else part for position, part in enumerate(parts)
        ]

    return [
        list(group)
        for _, group in groupby(sorted(files, key=get_sort_key), get_sort_key)
    ]


def append_valid_rows(
    feed: Feed, table: Table, rules: Sequence[Rule], timestamp_col: str | None = None
) -> list[AppendedDays]:
    """Append the new rows of `feed` that pass the drop rules.

    Pass and fail counts for each rule are computed during the write and logged in the same record as the
    batch itself, so no batch is missed or double-counted. `rule_totals` aggregates these counts.

    If `timestamp_col` is given, each write also collects the distinct UTC dates of its valid rows, which are
    returned as one `AppendedDays` per write.
    """
    appended_days = []

    def append_batch(batch_df: DataFrame, origin: WriteOrigin) -> None:
        if table.has_taken(origin):
            return
        observation = Observation()
        if timestamp_col:
            valid_day = F.when(is_valid(rules), F.unix_date(utc_day(timestamp_col)))
            batch_df = batch_df.observe(
                observation, F.collect_set(valid_day).alias("days")
            )
        write = table.append(batch_df, origin, quality_metrics_spec(rules))
        if timestamp_col:
            appended_days.append(
                AppendedDays(write.version, timestamp_col, observation.get["days"])
            )

    table.create(feed.blank().schema)
    feed.drain(table.checkpoint("rows"), append_batch)
    return appended_days
