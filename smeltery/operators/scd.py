"""Slowly changing dimensions: build current state (SCD type 1) and history (SCD type 2) from a CDC feed.

There are two ordering strategies:

* **Batch order** (`build_soft_delete_clauses`, `close_and_append_versions`) assumes that batches arrive in
  commit order. It never updates closed versions, and its results depend on the batch boundaries.
  `replay_state` and `replay_history` compute the result of many batches in a single pass.
* **Commit order** (`build_sequenced_state`, `merge_into_history`) gives the same result regardless of batching,
  arrival order or replay. This requires retaining deletes as tombstones.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.columns import all_of
from smeltery.operators.dedup import keep_latest
from smeltery.operators.joins import Lookup
from smeltery.operators.merge import MergeClause, source_col, target_col
from smeltery.operators.shaping import union_by_name
from smeltery.operators.skew import apply_with_skew_split
from smeltery.operators.timelines import count_overlaps, with_lead

IS_DELETED = "_is_deleted"
APPLIED_AT = "_event_ts"
PROCESSED_AT = "_last_updated"
OPERATION = "_cdc_operation"
START = "effective_start"
END = "effective_end"
CURRENT = "is_current"
FIRST_CHANGE = "first_change_ts"


@dataclass(frozen=True)
class ChangeLayout:
    """The column roles of a flattened CDC feed. Unlisted columns are not written to target tables.

    `sequence` orders the changes of a key: a commit time, a log position, or any other ordered type.
    A change is a delete if it matches the SQL condition `delete_if`, and otherwise an upsert.
    `operation` is the column that holds the operation type, if the feed has one.
    """

    keys: tuple[str, ...]
    values: tuple[str, ...]
    sequence: str = "event_ts"
    operation: str | None = "op"
    delete_if: str = "op = 'DELETE'"

    @staticmethod
    def of(
        columns: Sequence[str],
        keys: Sequence[str],
        sequence: str,
        delete_if: str,
        left_out: Sequence[str] = (),
    ) -> "ChangeLayout":
        """Build the layout of a full-row feed, where all `columns` but `keys`, `sequence` and `left_out` are values."""
        value_cols = tuple(
            name for name in columns if name not in (*keys, sequence, *left_out)
        )
        return ChangeLayout(tuple(keys), value_cols, sequence, None, delete_if)

    @property
    def operations(self) -> list[str]:
        """The `operation` column as a list, empty if the feed has none."""
        return [self.operation] if self.operation else []

    @property
    def precedence(self) -> list[str]:
        """Tiebreaker columns for changes with the same sequence value: deletes take priority, then greater values."""
        return [IS_DELETED, *self.operations, *self.values]

    @property
    def flagged(self) -> "ChangeLayout":
        """The layout of rows flagged by `filter_valid_changes`, which may no longer have the `delete_if` columns."""
        return replace(self, delete_if=IS_DELETED)


def filter_valid_changes(changes_df: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Keep changes with a non-null key, operation and sequence value, and add the `_is_deleted` flag."""
    has_required_fields = all_of(
        F.col(name).isNotNull()
        for name in (*layout.keys, *layout.operations, layout.sequence)
    )
    return changes_df.filter(has_required_fields).withColumn(
        IS_DELETED, F.expr(layout.delete_if).eqNullSafe(True)
    )


def change_log(
    changes_df: DataFrame, layout: ChangeLayout, batch_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate valid changes by key, `batch_cols` and sequence value, with the original row count as `copies`."""
    dedup_keys = [*layout.keys, *batch_cols, layout.sequence]
    return keep_latest(
        filter_valid_changes(changes_df, layout),
        dedup_keys,
        layout.precedence,
        copies=F.count("*"),
    )


def get_latest_changes(
    changes_df: DataFrame, layout: ChangeLayout, batch_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change per key and `batch_cols`, with the earliest change time as `first_change_ts`."""
    order_cols = [layout.sequence, *layout.precedence]
    return keep_latest(
        filter_valid_changes(changes_df, layout),
        [*layout.keys, *batch_cols],
        order_cols,
        **{FIRST_CHANGE: F.min(layout.sequence)},
    )


def get_first_change_times(changes_df: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Return the time of the earliest valid change for each key."""
    return (
        filter_valid_changes(changes_df, layout)
        .groupBy(*layout.keys)
        .agg(F.min(layout.sequence).alias(FIRST_CHANGE))
    )


def build_soft_delete_clauses(layout: ChangeLayout) -> list[MergeClause]:
    """Build the clauses that merge the output of `get_latest_changes` into a current-state table.

    Only strictly newer changes are applied. A delete flags the row and keeps its values; a delete for
    an unknown key is ignored.
    """
    is_newer = source_col(layout.sequence) > target_col(APPLIED_AT)
    is_delete = source_col(IS_DELETED)
    metadata_assignments = {
        IS_DELETED: is_delete,
        APPLIED_AT: source_col(layout.sequence),
        PROCESSED_AT: F.current_timestamp(),
    }
    upsert_assignments = metadata_assignments | {
        name: source_col(name) for name in (*layout.keys, *layout.values)
    }
    return [
        MergeClause("insert", "inserted", ~is_delete, upsert_assignments),
        MergeClause("update", "updated", is_newer & ~is_delete, upsert_assignments),
        MergeClause("update", "soft_deleted", is_newer, metadata_assignments),
    ]


def replay_state(
    changes_df: DataFrame, layout: ChangeLayout, batch_col: str
) -> DataFrame:
    """Compute the current state that results from merging all batches in ascending `batch_col` order.

    The windows process one row per key and batch, regardless of how many changes a key has.
    """
    running_window = (
        Window.partitionBy(*layout.keys)
        .orderBy(batch_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sequence = F.col(layout.sequence)
    is_delete = F.col(IS_DELETED)
    max_prior_sequence = F.max(sequence).over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_values = F.max(F.when(~is_delete, F.struct(sequence, *layout.values)))
    return (
        get_latest_changes(
            _select_ordering_columns(changes_df, layout, batch_col),
            layout.flagged,
            [batch_col],
        )
        .withColumn("_has_row", F.bool_or(~is_delete).over(running_window))
        .filter("_has_row")
        .withColumn("_applies", F.coalesce(sequence > max_prior_sequence, F.lit(True)))
        .filter("_applies")
        .groupBy(*layout.keys)
        .agg(
            latest_values.alias("_last"),
            F.max_by(is_delete, sequence).alias(IS_DELETED),
            F.max(sequence).alias(APPLIED_AT),
        )
        .select(
            *layout.keys,
            *(f"_last.{name}" for name in layout.values),
            IS_DELETED,
            APPLIED_AT,
        )
        .withColumn(PROCESSED_AT, F.current_timestamp())
    )


def build_change_log_with_lead(
    changes_df: DataFrame,
    layout: ChangeLayout,
    value: Column,
    output_col: str,
    batch_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the `change_log`, adding `value` from the key's next change as `output_col`. `value` must not be null."""

    def deduplicate_and_add_lead(subset_df: DataFrame, is_hot: bool) -> DataFrame:
        log_df = change_log(subset_df, layout.flagged, batch_cols)
        return with_lead(
            log_df,
            layout.keys,
            layout.sequence,
            value,
            output_col,
            batch=batch_cols,
            split=is_hot,
        )

    return apply_with_skew_split(
        _select_ordering_columns(changes_df, layout, *batch_cols),
        layout.keys,
        deduplicate_and_add_lead,
    )


def build_timeline(
    changes_df: DataFrame, layout: ChangeLayout, batch_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert each change to a version effective until the key's next change. Deletes are kept as tombstones."""
    return build_change_log_with_lead(
        changes_df, layout, F.col(layout.sequence), END, batch_cols
    ).select(
        *layout.keys,
        *layout.values,
        F.col(layout.sequence).alias(START),
        END,
        F.isnull(END).alias(CURRENT),
        *(F.col(name).alias(OPERATION) for name in layout.operations),
        IS_DELETED,
    )


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Remove tombstones and the `_is_deleted` column from a state or timeline."""
    return df.filter(~F.col(IS_DELETED)).drop(IS_DELETED)


def close_and_append_versions(
    open_versions_df: DataFrame, changes_df: DataFrame, layout: ChangeLayout
) -> DataFrame:
    """Close each open version at its key's first change in the batch, if any, and append the new versions.

    There is at most one open version per key, so the join cannot be skewed.
    """
    existing_versions_df = (
        open_versions_df.join(
            get_first_change_times(changes_df, layout), list(layout.keys), "left"
        )
        .withColumns({END: F.col(FIRST_CHANGE), CURRENT: F.isnull(FIRST_CHANGE)})
        .drop(FIRST_CHANGE)
    )
    return union_by_name(
        [existing_versions_df, drop_tombstones(build_timeline(changes_df, layout))]
    )


def replay_history(
    changes_df: DataFrame, layout: ChangeLayout, batch_col: str
) -> DataFrame:
    """Compute the history that `close_and_append_versions` produces over all batches in ascending `batch_col` order.

    A version ends at the next change in its batch, or else at the first change in the key's next
    batch. In both cases this is the next change when ordered by batch, then time.
    """
    return drop_tombstones(build_timeline(changes_df, layout, [batch_col]))


def build_sequenced_state(
    changes_df: DataFrame, layout: ChangeLayout, state_df: DataFrame | None = None
) -> DataFrame:
    """Return the latest change per key across `changes_df` and the existing `state_df`, including tombstones."""
    existing_dfs = (
        []
        if state_df is None
        else [_stored_rows_to_changes(state_df, layout, layout.sequence)]
    )
    latest_df = get_latest_changes(
        union_by_name([_select_ordering_columns(changes_df, layout), *existing_dfs]),
        layout.flagged,
    )
    operation_exprs = (F.col(name).alias(OPERATION) for name in layout.operations)
    return latest_df.select(
        *layout.keys, *layout.values, layout.sequence, *operation_exprs, IS_DELETED
    )


def merge_into_history(
    history_df: DataFrame, changes_df: DataFrame, layout: ChangeLayout
) -> DataFrame:
    """Merge changes into a stored `build_timeline` result in sequence order, however late they arrive.

    Only versions that extend past their key's first incoming change are recomputed.
    """
    joined_df = Lookup(get_first_change_times(changes_df, layout), layout.keys).attach(
        history_df, "left"
    )
    is_affected = F.isnotnull(FIRST_CHANGE) & (
        F.col(CURRENT) | (F.col(END) > F.col(FIRST_CHANGE))
    )
    combined_df = union_by_name(
        [
            _stored_rows_to_changes(joined_df.filter(is_affected), layout, START),
            _select_ordering_columns(changes_df, layout),
        ]
    )
    return union_by_name(
        [
            joined_df.filter(~is_affected).drop(FIRST_CHANGE),
            build_timeline(combined_df, layout.flagged),
        ]
    )


def as_of(history_df: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions effective at `timestamp`."""
    return history_df.filter(
        (F.col(START) <= timestamp) & (F.col(END).isNull() | (F.col(END) > timestamp))
    )


def get_state_as_of(
    changes_df: DataFrame, layout: ChangeLayout, timestamp: datetime
) -> DataFrame:
    """Return the state at `timestamp`, equivalent to `as_of` on the commit-order history but without building it."""
    latest_df = build_sequenced_state(
        changes_df.filter(F.col(layout.sequence) <= timestamp), layout
    )
    return drop_tombstones(latest_df).select(
        *layout.keys, *layout.values, F.col(layout.sequence).alias(START)
    )


def count_late_changes(
    changes_df: DataFrame, layout: ChangeLayout, batch_col: str
) -> DataFrame:
    """Count the valid changes per batch that are no newer than a change to the same key in an earlier batch.

    Batch order is only safe when `late_changes` is zero. `late_keys` counts the affected keys, and `max_lag_ms`
    is the largest lag among the late changes.
    """
    batch_keys = [*layout.keys, batch_col]
    change_counts_df = (
        filter_valid_changes(changes_df, layout)
        .groupBy(*batch_keys, layout.sequence)
        .agg(F.count("*").alias("copies"))
    )
    prior_batches_window = (
        Window.partitionBy(*layout.keys)
        .orderBy(batch_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_watermarks_df = (
        change_counts_df.groupBy(*batch_keys)
        .agg(F.max(layout.sequence).alias("_newest"))
        .withColumn("_newest", F.max("_newest").over(prior_batches_window))
    )
    lag_ms = F.unix_millis("_newest") - F.unix_millis(layout.sequence)
    return (
        Lookup(high_watermarks_df, batch_keys)
        .attach(change_counts_df)
        .groupBy(batch_col)
        .agg(
            F.sum("copies").alias("changes"),
            F.sum(F.when(lag_ms >= 0, F.col("copies")).otherwise(0)).alias(
                "late_changes"
            ),
            F.count_distinct(F.when(lag_ms >= 0, F.struct(*layout.keys))).alias(
                "late_keys"
            ),
            F.max(F.when(lag_ms >= 0, lag_ms)).alias("max_lag_ms"),
        )
    )


def audit_history(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with an inconsistent version history, with a count for each type of violation."""

    def count_violations(subset_df: DataFrame, is_hot: bool) -> DataFrame:
        extra_aggs = {
            "open": F.count_if(CURRENT),
            "inverted": F.count_if(F.col(END) < F.col(START)),
        }
        counts_df = count_overlaps(
            subset_df, keys, START, END, split=is_hot, **extra_aggs
        )
        return counts_df.groupBy(*keys).agg(
            F.sum("intervals").alias("versions"),
            F.sum("open").alias("current_versions"),
            F.sum("inverted").alias("inverted_versions"),
            F.sum(F.col("intervals") - 1).alias("repeated_starts"),
            F.sum("overlapping").alias("overlapping_versions"),
        )

    has_violations = "current_versions > 1 OR inverted_versions + repeated_starts + overlapping_versions > 0"
    return apply_with_skew_split(history_df, keys, count_violations).filter(
        has_violations
    )


def _select_ordering_columns(
    changes_df: DataFrame, layout: ChangeLayout, *batch_cols: str
) -> DataFrame:
    return filter_valid_changes(changes_df, layout).select(
        *layout.keys, *batch_cols, layout.sequence, *layout.precedence
    )


def _stored_rows_to_changes(
    stored_df: DataFrame, layout: ChangeLayout, sequence_col: str
) -> DataFrame:
    """Convert state or timeline rows back to changes, in the schema returned by `_select_ordering_columns`."""
    operation_exprs = (F.col(OPERATION).alias(name) for name in layout.operations)
    return stored_df.select(
        *layout.keys,
        F.col(sequence_col).alias(layout.sequence),
        IS_DELETED,
        *operation_exprs,
        *layout.values,
    )
