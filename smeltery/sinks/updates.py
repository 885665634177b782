"""Table updates: upserts, conditional merges and group replacement.

Each operation reads the current version, combines it with the batch, and rewrites the full table as a new version.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from smeltery.execution import WriteMetricsSpec, settle, materialize_as_parquet
from smeltery.operators import merge
from smeltery.operators.dedup import keep_latest
from smeltery.operators.joins import join_null_safe
from smeltery.operators.key_filter import split_by_keys
from smeltery.operators.shaping import union_by_name
from smeltery.sinks.tables import WriteOrigin, Table, WriteRecord


@dataclass(frozen=True)
class Replacement:
    """The change set of a table `version`: `new` replaces `old` from the previous version. A row may be in both."""

    version: int
    old: DataFrame
    new: DataFrame


def rewrite(
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    origin: WriteOrigin = WriteOrigin(),
    tally: WriteMetricsSpec = WriteMetricsSpec(),
    operation: str = "merge",
    unique_by: Sequence[str] = (),
) -> WriteRecord:
    """Overwrite the table with `transform` applied to its rows, including tombstones. Partitioning is preserved."""
    current = table.latest()
    if table.has_taken(origin):
        return current
    rows = transform(table.read(current.version, tombstones=True))
    return table.overwrite(
        rows,
        origin,
        tally,
        operation=operation,
        partition_by=current.partition_by,
        unique_by=unique_by,
    )


def merge_into(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    clauses: Sequence[merge.MergeClause] = merge.UPSERT,
    *,
    unique: bool = False,
    origin: WriteOrigin = WriteOrigin(),
) -> WriteRecord:
    """Merge `source` into the table (see `merge.classify_merge_actions`). The write metrics count rows per action."""
    table.create(source.schema)
    metrics_spec = merge.merge_metrics_spec(clauses)
    return rewrite(
        table,
        lambda target: merge.classify_merge_actions(
            target, source, keys, clauses, unique=unique
        ),
        origin,
        metrics_spec,
    )


def upsert_latest(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    origin: WriteOrigin = WriteOrigin(),
    on_replace: Callable[[Replacement], object] | None = None,
) -> WriteRecord:
    """Upsert `rows`, using `keep_latest` to retain the latest record per key regardless of arrival order.

    If the last write left one row per key, only existing rows that `rows` may replace are sorted and shuffled;
    the rest are copied. In that case `rows` is read twice, so its keys must be deterministic. After such a write
    commits, `on_replace` is called with its `Replacement`, whose rows are materialized in scratch space for it.
    """
    replacement = None

    def apply_upsert(target: DataFrame) -> DataFrame:
        nonlocal replacement
        if not keys or list(table.latest().unique_by) != list(keys):
            return keep_latest(union_by_name([target, rows]), keys, order_by)
        affected, unaffected = split_by_keys(
            target, union_by_name([target.limit(0), rows]), keys
        )
        if on_replace is None:
            return union_by_name(
                [
                    unaffected,
                    keep_latest(union_by_name([affected, rows]), keys, order_by),
                ]
            )
        affected = settle(affected)
        latest_rows = materialize_as_parquet(
            keep_latest(union_by_name([affected, rows]), keys, order_by)
        )
        replacement = Replacement(table.latest().version + 1, affected, latest_rows)
        return union_by_name([unaffected, latest_rows])

    table.create(rows.schema)
    record = rewrite(table, apply_upsert, origin, unique_by=keys)
    if replacement:
        on_replace(replacement)
    return record


def get_rows_to_compare(
    table: Table,
    from_version: int,
    to_version: int,
    replacements: Sequence[Replacement],
) -> tuple[DataFrame, DataFrame]:
    """Return old and new rows whose diff equals the diff between `from_version` and `to_version`.

    Use the rows from `replacements` if they cover every write in that range; otherwise read both full snapshots.
    """
    if replacements and [change.version for change in replacements] == list(
        range(from_version + 1, to_version + 1)
    ):
        return union_by_name(change.old for change in replacements), union_by_name(
            change.new for change in replacements
        )
    return table.read(from_version), table.read(to_version)


def replace_groups(
    table: Table,
    rows: DataFrame,
    groups: DataFrame,
    origin: WriteOrigin = WriteOrigin(),
) -> WriteRecord:
    """Delete existing rows that match a row of `groups` on all of its columns, and insert `rows`."""
    table.create(rows.schema)
    return rewrite(
        table,
        lambda target: union_by_name(
            [join_null_safe(target, groups, groups.columns, "anti"), rows]
        ),
        origin,
    )
