"""Merge a keyed source into a target with a single join, using ordered conditional clauses."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.execution import WriteMetricsSpec
from smeltery.functions.columns import quoted

ACTION = "_action"
# Action labels for rows that no clause applies to.
UNTOUCHED = "untouched"
MATCH_IGNORED = "match_ignored"
NEW_IGNORED = "new_ignored"


def target_col(name: str) -> Column:
    """Reference a target column in a merge clause."""
    return F.col(f"_stored.{quoted(name)}")


def source_col(name: str) -> Column:
    """Reference a source column in a merge clause."""
    return F.col(f"_incoming.{quoted(name)}")


@dataclass(frozen=True)
class MergeClause:
    """A WHEN clause of a merge. `update` and `delete` apply to matched rows, `insert` to unmatched source rows.

    `label` identifies the clause in the metrics. `values` holds column assignments; unassigned columns keep their
    target value, which is null for inserted rows. If `values` is omitted, every column comes from the source.
    """

    kind: Literal["update", "delete", "insert"]
    label: str
    condition: Column | None = None
    values: Mapping[str, Column] | None = None


UPSERT = (MergeClause("update", "updated"), MergeClause("insert", "inserted"))


def classify_merge_actions(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    clauses: Sequence[MergeClause],
    *,
    unique: bool = False,
) -> DataFrame:
    """Return the merged target columns and an `_action` label for every key in the source or target.

    The first matching clause is applied, and keys are compared null-safely. Duplicate source keys
    fail the job; set `unique` to skip that check when the keys are known to be unique.
    """
    join_key = F.struct(*keys).alias("_key")
    row_struct = F.struct("*")
    keyed_source_df = source.select(join_key, row_struct.alias("_incoming"))
    joined_df = target.select(join_key, row_struct.alias("_stored")).join(
        keyed_source_df if unique else _fail_on_duplicate_keys(keyed_source_df),
        "_key",
        "full",
    )

    is_new = F.col("_stored").isNull()
    action = F.when(F.col("_incoming").isNull(), UNTOUCHED)
    for clause in clauses:
        is_eligible = is_new if clause.kind == "insert" else ~is_new
        action = action.when(
            is_eligible if clause.condition is None else is_eligible & clause.condition,
            clause.label,
        )
    action = action.when(is_new, NEW_IGNORED).otherwise(MATCH_IGNORED)

    assignments = [
        (F.col(ACTION) == clause.label, clause.values)
        for clause in clauses
        if clause.kind != "delete"
    ]
    output_cols = []
    for field in target.schema:
        value = target_col(field.name)
        for is_selected, values in assignments:
            if values is None or field.name in values:
                value = F.when(
                    is_selected,
                    values[field.name] if values else source_col(field.name),
                ).otherwise(value)
        output_cols.append(value.cast(field.dataType).alias(field.name))
    return joined_df.withColumn(ACTION, action).select(*output_cols, ACTION)


def merge_metrics_spec(clauses: Sequence[MergeClause]) -> WriteMetricsSpec:
    """Build a write spec for `classify_merge_actions` that counts actions and drops deleted and ignored new rows."""
    action = F.col(ACTION)
    labels = [*(clause.label for clause in clauses), MATCH_IGNORED, NEW_IGNORED]
    dropped_labels = [
        NEW_IGNORED,
        *(clause.label for clause in clauses if clause.kind == "delete"),
    ]
    is_retained = ~action.isin(*dropped_labels).eqNullSafe(True)
    return WriteMetricsSpec(
        {label: action == label for label in labels}, keep=is_retained, helpers=[ACTION]
    )


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    clauses: Sequence[MergeClause] = UPSERT,
) -> DataFrame:
    """Return `target` merged with `source`. Defaults to an upsert: replace matched rows and insert new ones."""
    return (
        classify_merge_actions(target, source, keys, clauses)
        .filter(merge_metrics_spec(clauses).keep)
        .drop(ACTION)
    )


def _fail_on_duplicate_keys(keyed_source_df: DataFrame) -> DataFrame:
    """Fail the job on duplicate source keys. The check groups by the join key, so the join reuses its shuffle."""
    error_message = F.concat(
        F.lit("Several source rows for merge key "), F.col("_key").cast("string")
    )
    unique_row = F.when(F.count("*") > 1, F.raise_error(error_message)).otherwise(
        F.first("_incoming")
    )
    return keyed_source_df.groupBy("_key").agg(unique_row.alias("_incoming"))
