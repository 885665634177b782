"""Data quality rules for filtering rows, counting failures and reporting rejection reasons."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.execution import WriteMetricsSpec, settle
from smeltery.functions.columns import all_of

Test = Callable[[Column], Column]


def present(value: Column) -> Column:
    """Check that the value is not null."""
    return value.isNotNull()


def positive(value: Column) -> Column:
    """Check that the value is greater than zero."""
    return value > 0


def one_of(allowed_values: Sequence[str]) -> Test:
    """Return a predicate that checks for an exact match with one of `allowed_values`."""
    return lambda value: value.isin(*allowed_values)


@dataclass(frozen=True)
class Rule:
    """A named check on one column. Rows that fail are removed (`drop`) or only counted (`warn`)."""

    name: str
    column: str
    test: Test
    action: Literal["drop", "warn"] = "drop"

    @property
    def outcome(self) -> Column:
        """The result of the check: true, false, or null if unknown."""
        return self.test(F.col(self.column))

    @property
    def failed(self) -> Column:
        """True if the row fails the check. A null outcome counts as a failure."""
        return ~self.outcome.eqNullSafe(True)


def is_valid(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true if all drop rules pass, else false or null. Supports predicate pushdown."""
    return all_of(rule.outcome for rule in rules if rule.action == "drop")


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the failed drop rules, or an empty string for a valid row."""
    return F.concat_ws(
        ",",
        *(F.when(rule.failed, rule.name) for rule in rules if rule.action == "drop"),
    )


def quality_metrics_spec(rules: Sequence[Rule]) -> WriteMetricsSpec:
    """Build a write spec that keeps valid rows and counts all rows as `checked` and failures as `failed:<rule>`."""
    failure_metrics = {f"failed:{rule.name}": rule.failed for rule in rules}
    return WriteMetricsSpec(
        {"checked": F.lit(True)} | failure_metrics, keep=is_valid(rules)
    )


def rule_totals(history_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Sum the passed and failed row counts per rule across all writes in a table's history."""

    def sum_metric(metric: str) -> Column:
        return F.coalesce(F.sum(F.col("metrics")[metric]), F.lit(0))

    totals = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.action).alias("action"),
            (sum_metric("checked") - sum_metric(f"failed:{rule.name}")).alias(
                "passed_rows"
            ),
            sum_metric(f"failed:{rule.name}").alias("failed_rows"),
        )
        for rule in rules
    ]
    return history_df.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def count_violations(df: DataFrame, checks: Sequence[Rule]) -> DataFrame:
    """Count violations in a single pass, returning `check`, `bad_rows`, `total_rows` and `status` for each check.

    Only a false outcome is a violation, so a null value is counted only by its `present` check.
    """
    violation_counts = [
        F.struct(
            F.lit(check.name).alias("check"),
            F.count_if(~check.outcome).alias("bad_rows"),
        )
        for check in checks
    ]
    return (
        df.agg(
            F.array(*violation_counts).alias("counts"), F.count("*").alias("total_rows")
        )
        .select(F.inline("counts"), "total_rows")
        .withColumn("status", F.expr("if(bad_rows > 0, 'WARN', 'PASS')"))
    )


def detect_null_spikes(
    df: DataFrame, batch_col: str, columns: Sequence[str], margin: float, min_rows: int
) -> DataFrame:
    """Find batches where a column's null rate is well above its overall rate, e.g. when a producer drops a field.

    Returns one row per `batch_col` and `column_name` where `null_rows` is at least `min_rows` and `null_share`
    exceeds `usual_share` by more than `margin`.
    """
    null_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("null_rows"),
        )
        for name in columns
    ]
    batch_stats_df = df.groupBy(batch_col).agg(
        F.array(*null_counts).alias("nulls"), F.count("*").alias("total_rows")
    )
    counts_df = settle(batch_stats_df).select(
        batch_col, F.inline("nulls"), "total_rows"
    )
    # Safe to broadcast: the baseline has only one row per checked column.
    baseline_df = counts_df.groupBy("column_name").agg(
        F.expr("sum(null_rows) / sum(total_rows) AS usual_share")
    )
    return (
        counts_df.withColumn("null_share", F.expr("null_rows / total_rows"))
        .join(F.broadcast(baseline_df), "column_name")
        .filter(
            (F.col("null_rows") >= min_rows)
            & (F.col("null_share") > F.col("usual_share") + margin)
        )
        .select(*counts_df.columns, "null_share", "usual_share")
    )
