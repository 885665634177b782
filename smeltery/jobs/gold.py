"""Build Gold from Silver, with two strategies for refreshing daily revenue incrementally."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.execution import run_in_parallel, settle
from smeltery.functions.exact import total
from smeltery.jobs import names
from smeltery.operators.periods import (
    days_to_dataframe,
    changed_days,
    day_numbers,
    in_same_periods,
    period_starts,
)
from smeltery.operators.shaping import union_by_name, union_with_label
from smeltery.retail import customers, products, revenue
from smeltery.sinks.maintenance import TARGET_FILE_BYTES, compact
from smeltery.sinks.namespaces import Namespace
from smeltery.sinks.tables import (
    WriteOrigin,
    Table,
    WriteRecord,
    origin_from_tables,
    origin_from_current_version,
)
from smeltery.sinks.updates import (
    Replacement,
    merge_into,
    replace_groups,
    get_rows_to_compare,
)

PROCESSED_AT = "_gold_timestamp"
TABLES = (
    names.DAILY_REVENUE,
    names.PRODUCT_PERFORMANCE,
    names.CUSTOMER_SEGMENTS,
    names.EXECUTIVE_SUMMARY,
)
_REVENUE_COLUMNS = {
    names.SILVER_ORDERS: "total_amount",
    names.DAILY_REVENUE: "total_revenue",
    names.PRODUCT_PERFORMANCE: "revenue",
    names.CUSTOMER_SEGMENTS: "monetary",
    names.EXECUTIVE_SUMMARY: "revenue",
}
# The Silver order columns that the daily and quarterly aggregates depend on.
_REPORTED_COLUMNS = tuple(dict.fromkeys([*revenue.ORDER_COLUMNS, *products.PRODUCT]))
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonthRefresh:
    """The result of `refresh_latest_month`. `month` is a (year, month) tuple, or None if there were no orders."""

    month: tuple[int, int] | None
    rows_merged: int


class OrderChanges:
    """Diffs Silver orders at `origin` against earlier versions. Diffs are cached per version and shared across tables.

    Comparing the rows themselves also detects deletes, and works regardless of when or how the rows arrived.
    If `replacements` cover all Silver writes between two versions, their rows are compared instead of full snapshots.
    """

    def __init__(self, silver: Table, replacements: Sequence[Replacement] = ()):
        self.origin = origin_from_current_version(silver)
        self._silver = silver
        self._replacements = replacements
        self._days_since = {self.origin.batch: []}
        self._lock = Lock()

    def days_unseen_by(self, table: Table) -> list[int] | None:
        """Return the `day_numbers` that changed since the Silver version that `table` last processed.

        Return None if `table` has never processed Silver or that version is no longer available.
        """
        last_version = table.latest().last_batches.get(self.origin.stream)
        if (
            last_version is None
            or last_version > self.origin.batch
            or not self._silver.is_readable(last_version)
        ):
            return None
        with self._lock:
            if last_version not in self._days_since:
                comparison_dfs = get_rows_to_compare(
                    self._silver, last_version, self.origin.batch, self._replacements
                )
                old_df, new_df = (
                    df.select(*_REPORTED_COLUMNS) for df in comparison_dfs
                )
                self._days_since[last_version] = day_numbers(
                    changed_days(old_df, new_df, "order_date")
                )
            return self._days_since[last_version]


def build_gold(target: Namespace) -> None:
    """Overwrite the four Gold tables, then upsert the latest month of daily revenue and compact that table."""
    silver = target[names.SILVER_ORDERS]
    daily_table = target[names.DAILY_REVENUE]
    orders = silver.read()
    origin = origin_from_current_version(silver)

    def build_revenue() -> None:
        # Force a rebuild even if the table already reflects this version of Silver.
        store_daily_revenue(
            orders,
            daily_table,
            origin_from_tables(silver) if daily_table.has_taken(origin) else origin,
        )
        refresh_latest_month(orders, daily_table, origin_from_tables(silver))
        compact_daily_revenue(daily_table)

    run_in_parallel(
        target.spark, build_revenue, lambda: _build_rankings(target, origin)
    )


def update_gold(target: Namespace, replacements: Sequence[Replacement] = ()) -> None:
    """Refresh the four Gold tables, recomputing only the days and quarters in which orders have changed.

    Customer segments and stock are always fully recomputed: one new order can affect every customer's recency, and
    stock changes independently of orders.
    """
    changes = OrderChanges(target[names.SILVER_ORDERS], replacements)
    run_in_parallel(
        target.spark,
        lambda: update_daily_revenue(target, changes),
        lambda: _build_rankings(target, changes.origin, changes),
    )


def control_totals(target: Namespace, tables: Sequence[str] = TABLES) -> DataFrame:
    """Return the current `row_count` and total `revenue` for each of `tables` (Gold tables or Silver orders)."""

    def compute_totals(name: str) -> DataFrame:
        total_revenue = F.zeroifnull(total(_REVENUE_COLUMNS[name]))
        return (
            target[name]
            .read()
            .agg(F.count("*").alias("row_count"), total_revenue.alias("revenue"))
        )

    return union_with_label(
        {name: compute_totals(name) for name in tables}, "table_name"
    )


def store_daily_revenue(
    orders: DataFrame, daily_table: Table, origin: WriteOrigin = WriteOrigin()
) -> WriteRecord:
    """Overwrite `daily_table` with the daily revenue of Silver `orders`."""
    return daily_table.overwrite(_daily_revenue_with_timestamp(orders), origin)


def compact_daily_revenue(
    daily_table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> WriteRecord:
    """Compact and Z-order `daily_table` on the two columns that dashboards filter by."""
    zorder_columns = [F.col(name) for name in revenue.CHANNEL_DAY_KEY]
    return compact(
        daily_table,
        zorder_columns,
        revenue.DAILY_KEY,
        target_file_bytes,
        interleave=True,
    )


def refresh_latest_month(
    orders: DataFrame, daily_table: Table, origin: WriteOrigin = WriteOrigin()
) -> MonthRefresh:
    """Recompute the latest month of Silver `orders` and upsert it into `daily_table`.

    This is cheap but incomplete: it misses late-arriving rows in earlier months and never deletes a group.
    `refresh_changed_days` handles both cases.
    """
    month = revenue.get_latest_month(orders)
    recomputed_df = _daily_revenue_with_timestamp(
        revenue.filter_by_month(orders, month)
    )
    merge_metrics = merge_into(
        daily_table, recomputed_df, revenue.DAILY_KEY, origin=origin
    ).metrics
    result = MonthRefresh(month, merge_metrics["inserted"] + merge_metrics["updated"])
    _log.info(
        "%s took %d rows for the year and month %s",
        daily_table.name,
        result.rows_merged,
        month,
    )
    return result


def refresh_changed_days(
    previous_df: DataFrame,
    updates_df: DataFrame,
    daily_table: Table,
    origin: WriteOrigin = WriteOrigin(),
) -> DataFrame:
    """Replace the days in `daily_table` affected by new or corrected orders, and return those days.

    `previous_df` is the Silver snapshot that `daily_table` last processed; `updates_df` holds the Silver rows
    ingested since. A correction affects both the old and the new date of its order.
    """
    superseded_df = previous_df.join(updates_df, "order_id", "left_semi")
    days_df = settle(
        revenue.truncate_order_date(union_by_name([superseded_df, updates_df]))
        .select("order_date")
        .distinct()
    )
    unchanged_df = in_same_periods(previous_df, days_df, "order_date").join(
        updates_df, "order_id", "left_anti"
    )
    replace_groups(
        daily_table,
        _daily_revenue_with_timestamp(union_by_name([unchanged_df, updates_df])),
        days_df,
        origin,
    )
    return days_df


def update_daily_revenue(
    target: Namespace, changes: OrderChanges | None = None
) -> None:
    """Recompute daily revenue for the days that changed since the last processed Silver version.

    Falls back to a full rebuild on the first run, or if that version has been removed.
    """
    silver = target[names.SILVER_ORDERS]
    daily_table = target[names.DAILY_REVENUE]
    changes = changes or OrderChanges(silver)
    if daily_table.has_taken(changes.origin):
        return
    orders = silver.read(changes.origin.batch)
    days = changes.days_unseen_by(daily_table)
    if days is None:
        store_daily_revenue(orders, daily_table, changes.origin)
        return
    recomputed_df = _daily_revenue_with_timestamp(
        in_same_periods(orders, days, "order_date", month=revenue.MONTH)
    )
    replace_groups(
        daily_table,
        recomputed_df,
        F.broadcast(days_to_dataframe(target.spark, days, "order_date")),
        changes.origin,
    )


def _build_rankings(
    target: Namespace, origin: WriteOrigin, changes: OrderChanges | None = None
) -> None:
    """Overwrite the product, customer and executive summary Gold tables from the Silver version in `origin`.

    If `changes` is given, stored sales aggregates are reused for quarters with no changed orders.
    """
    silver = target[names.SILVER_ORDERS]
    segments_table = target[names.CUSTOMER_SEGMENTS]
    orders = silver.read(origin.batch)

    def build_quarterly(
        table: Table, build_report: Callable[..., DataFrame], lookup_table: Table
    ) -> None:
        lineage = origin_from_tables(silver, lookup_table)
        # If another job overwrote the table, its rows did not come from this report and cannot be reused.
        is_reusable = (
            changes is not None and table.latest().input_tables == lineage.tables
        )
        days = changes.days_unseen_by(table) if is_reusable else None
        if days is None:
            report_df = build_report(orders, lookup_table.read())
        else:
            affected_df = in_same_periods(
                orders, days, "order_date", "quarter", revenue.MONTH
            )
            report_df = build_report(
                affected_df,
                lookup_table.read(),
                other_quarters=_exclude_affected_quarters(table.read(), days),
            )
        # Force the write even if the table already reflects this version of Silver.
        table.overwrite(
            report_df,
            (
                lineage
                if table.has_taken(origin)
                else replace(origin, tables=lineage.tables)
            ),
        )

    def build_products() -> None:
        build_quarterly(
            target[names.PRODUCT_PERFORMANCE],
            products.product_performance,
            target[names.SILVER_PRODUCTS],
        )

    def build_customers() -> None:
        segments_table.overwrite(
            customers.customer_segments(orders), origin_from_tables(silver)
        )
        build_quarterly(
            target[names.EXECUTIVE_SUMMARY], revenue.executive_summary, segments_table
        )

    run_in_parallel(target.spark, build_products, build_customers)


def _exclude_affected_quarters(report_df: DataFrame, days: Sequence[int]) -> DataFrame:
    """Filter a quarterly report to the quarters that contain none of the day numbers in `days`."""
    quarter_start = F.expr("unix_date(make_date(order_year, 3 * order_quarter - 2, 1))")
    return report_df.filter(
        ~quarter_start.isin(period_starts(report_df.sparkSession, days, "quarter"))
    )


def _daily_revenue_with_timestamp(orders: DataFrame) -> DataFrame:
    return revenue.daily_revenue(orders).withColumn(PROCESSED_AT, F.current_timestamp())
