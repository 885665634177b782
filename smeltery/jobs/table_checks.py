"""Post-write data quality checks for the invariants that downstream consumers rely on."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.execution import settle
from smeltery.functions.exact import decimal_sum, overflow_sum
from smeltery.jobs import names
from smeltery.operators import scd
from smeltery.operators.dedup import find_duplicate_keys
from smeltery.retail.orders import ORDER_KEY
from smeltery.sinks.namespaces import Namespace

_TABLES = {
    "silver": names.SILVER_ORDERS,
    "gold": names.DAILY_REVENUE,
    "scd1": names.ORDER_STATE,
    "scd2": names.ORDER_HISTORY,
}


@dataclass(frozen=True)
class _Check:
    """A check on the first of `tables`. `violations` is a SQL expression over their `_compute_table_stats` results."""

    name: str
    tables: tuple[str, ...]
    violations: str


_CHECKS = (
    _Check("silver_not_empty", ("silver",), "silver.rows = 0"),
    _Check("silver_valid_rows", ("silver",), "silver.invalid"),
    _Check("silver_unique_key", ("silver",), "silver.repeated"),
    _Check("gold_order_count", ("gold", "silver"), "abs(gold.orders - silver.rows)"),
    # Each Gold row is rounded to cents and then to a double, so it may be off by half a cent and in its 16th digit.
    _Check(
        "gold_revenue",
        ("gold", "silver"),
        """abs(gold.revenue - silver.revenue + (gold.outsized - silver.outsized))
        > 0.005 * gold.rows + 1e-15 * abs(gold.revenue + gold.outsized)""",
    ),
    _Check("scd1_unique_key", ("scd1",), "scd1.repeated"),
    _Check("scd2_single_current", ("scd2",), "scd2.repeated"),
)


class TableChecksError(RuntimeError):
    """Raised when at least one check finds violations. `report` holds the results of all checks."""

    def __init__(self, failures: dict[str, int], report: DataFrame):
        super().__init__(f"Failed checks, with their violations: {failures}")
        self.report = report


def check_tables(target: Namespace) -> DataFrame:
    """Run all checks and return `check_name`, `rows_checked`, `violations` and `passed` for each.

    A check that depends on a missing table is skipped and reported with nulls.
    """
    stats = {
        alias: _compute_table_stats(alias, target[name].read())
        for alias, name in _TABLES.items()
        if target[name].exists()
    }
    result_exprs = []
    for check in _CHECKS:
        can_run = set(check.tables) <= set(stats)
        count_expr, violations_expr = (
            (f"{check.tables[0]}.rows", check.violations)
            if can_run
            else ("NULL", "NULL")
        )
        result_exprs.append(
            f"struct('{check.name}' AS check_name, bigint({count_expr}) AS rows_checked, bigint({violations_expr}) AS violations)"
        )
    return settle(
        target.spark.range(1, numPartitions=1)
        .withColumns(
            {
                alias: stats_df.select(F.struct("*")).scalar()
                for alias, stats_df in stats.items()
            }
        )
        .selectExpr(f"inline(array({', '.join(result_exprs)}))")
        .withColumn("passed", F.col("violations") == 0)
    )


def enforce_checks(target: Namespace) -> DataFrame:
    """Run all checks with `check_tables`, then return the report or raise `TableChecksError` if any failed."""
    report = check_tables(target)
    failures = {
        row.check_name: row.violations for row in report.filter("NOT passed").collect()
    }
    if failures:
        raise TableChecksError(failures, report)
    return report


def _compute_table_stats(alias: str, rows: DataFrame) -> DataFrame:
    """Return a single-row DataFrame of the table statistics used by the checks."""
    agg_exprs = {"rows": F.count("*")}
    if alias == "silver":
        agg_exprs["invalid"] = F.expr("count_if(order_id IS NULL OR total_amount <= 0)")
    if alias == "gold":
        agg_exprs["orders"] = F.zeroifnull(F.sum("order_count"))
    if amount_col := {"silver": "total_amount", "gold": "total_revenue"}.get(alias):
        agg_exprs |= {
            "revenue": F.zeroifnull(decimal_sum(amount_col)),
            "outsized": F.zeroifnull(overflow_sum(amount_col)),
        }
    stats_df = rows.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    if alias == "gold":
        return stats_df
    current_df = rows.filter(scd.CURRENT) if alias == "scd2" else rows
    return stats_df.withColumn(
        "repeated",
        find_duplicate_keys(current_df, ORDER_KEY).agg(F.count("*")).scalar(),
    )
