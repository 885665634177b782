"""Revenue reports built from Silver orders. Orders are included regardless of status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import period_start, utc_day
from smeltery.functions.exact import mean, ratio, total, true_ratio
from smeltery.functions.sketches import distinct_sketch

MONTH = ("order_year", "order_month")
QUARTER = ("order_year", "order_quarter")
DAILY_KEY = ("order_date", "channel_group", "category", "revenue_band")
CHANNEL_DAY_KEY = ("order_date", "channel_group")
# The columns of Silver orders that this module reads.
ORDER_COLUMNS = (
    *DAILY_KEY,
    *MONTH,
    "order_quarter",
    "customer_id",
    "quantity",
    "total_amount",
    "is_fulfilled",
)

# Shared measure definitions. Each report selects and aliases the ones it needs.
_MEASURES = {
    "orders": lambda: F.count("*"),
    "revenue": lambda: total("total_amount"),
    "mean_amount": lambda: mean("total_amount"),
    "units": lambda: F.sum("quantity"),
    "customers": lambda: F.count_distinct("customer_id"),
    "fulfilled": lambda: F.when(
        F.count("is_fulfilled") > 0, F.count_if("is_fulfilled")
    ),
}


def build_aggregates(**columns: str) -> list[Column]:
    """Build aggregate expressions over orders. Each keyword maps an output column name to a measure name."""
    return [_MEASURES[measure]().alias(name) for name, measure in columns.items()]


def truncate_order_date(orders: DataFrame) -> DataFrame:
    """Truncate `order_date` to its UTC date."""
    return orders.withColumn("order_date", utc_day("order_date"))


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate order metrics by day, channel group, category and revenue band.

    Unlike the other reports, this includes orders with no status in the fulfillment rate denominator.
    """
    date_col, *segment_cols = DAILY_KEY
    aggregates = build_aggregates(
        order_count="orders",
        total_revenue="revenue",
        avg_order_value="mean_amount",
        total_units_sold="units",
        unique_customers="customers",
        fulfilled_orders="fulfilled",
    )
    daily_metrics = (
        truncate_order_date(orders)
        .groupBy(date_col, *MONTH, "order_quarter", *segment_cols)
        .agg(*aggregates)
    )
    return daily_metrics.withColumn(
        "fulfillment_rate", ratio("fulfilled_orders", "order_count", 4)
    )


def daily_channel_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, customers and fulfillment rate by day and channel group."""
    aggregates = build_aggregates(
        orders="orders", revenue="revenue", customers="customers"
    )
    fulfillment_rate = true_ratio("is_fulfilled", 4).alias("fulfillment_rate")
    return (
        truncate_order_date(orders)
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(*aggregates, fulfillment_rate)
    )


def quarterly_channel_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate by quarter and channel group, numbering rows in report order. Sorts only three rows per quarter."""
    report_order = Window.orderBy(*QUARTER, F.desc("revenue"), "channel_group")
    return (
        orders.groupBy("channel_group", *QUARTER)
        .agg(
            *build_aggregates(orders="orders", revenue="revenue"),
            true_ratio("is_fulfilled", 3).alias("fulfilled_share"),
        )
        .withColumn("row_no", F.row_number().over(report_order))
    )


def executive_summary(
    orders: DataFrame, segments: DataFrame, other_quarters: DataFrame | None = None
) -> DataFrame:
    """Return quarterly metrics with counts of champion and at-risk customers who last ordered in each quarter.

    Both sides are aggregated by quarter before the join to prevent fan-out.

    `other_quarters` holds previous results for quarters not covered by `orders`. Only their champion and
    at-risk customer counts are recomputed.
    """
    tracked_segments = {
        "champions_last_active": "Champion",
        "at_risk_last_active": "At Risk",
    }
    sales = orders.groupBy(*QUARTER).agg(
        *build_aggregates(
            revenue="revenue", orders="orders", active_customers="customers"
        ),
        true_ratio("is_fulfilled", 4).alias("fulfillment_rate"),
    )
    if other_quarters is not None:
        sales = sales.union(other_quarters.select(sales.columns))
    segment_counts = segments.groupBy(
        F.year("last_order_date").alias("order_year"),
        F.quarter("last_order_date").alias("order_quarter"),
    ).agg(
        *(
            F.count_if(F.col("customer_segment") == segment).alias(name)
            for name, segment in tracked_segments.items()
        )
    )
    return sales.join(segment_counts, list(QUARTER), "left").fillna(
        0, list(tracked_segments)
    )


def get_latest_month(orders: DataFrame) -> tuple[int, int] | None:
    """Return the (year, month) of the latest order, or None if there are no orders."""
    (month,) = orders.agg(F.max(F.struct(*MONTH))).first()
    return month and tuple(month)


def filter_by_month(orders: DataFrame, month: tuple[int, int] | None) -> DataFrame:
    """Filter orders to `month`; None matches no rows. Allows partition pruning if partitioned by `MONTH`."""
    year, month_number = month or (None, None)
    return orders.filter(
        (F.col("order_year") == year) & (F.col("order_month") == month_number)
    )


def reconcile_months(orders: DataFrame, daily: DataFrame) -> DataFrame:
    """Reconcile the monthly totals of Silver `orders` against the stored `daily` revenue table."""
    silver = orders.groupBy(*MONTH).agg(
        *build_aggregates(silver_count="orders", silver_revenue="revenue")
    )
    gold = daily.groupBy(*MONTH).agg(
        F.sum("order_count").alias("gold_count"),
        total("total_revenue").alias("gold_revenue"),
    )
    joined = silver.join(gold, list(MONTH), "full").fillna(0)
    return joined.withColumn(
        "is_equal",
        F.expr("silver_count = gold_count AND silver_revenue = gold_revenue"),
    )


def compare_flows(with_duplicates: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Measure how much duplicates inflate the streaming flow's orders and revenue, by month and channel group."""
    group_keys = [*MONTH, "channel_group"]
    stream_totals = with_duplicates.groupBy(*group_keys).agg(
        *build_aggregates(stream_orders="orders", stream_revenue="revenue")
    )
    batch_totals = deduplicated.groupBy(*group_keys).agg(
        *build_aggregates(batch_orders="orders", batch_revenue="revenue")
    )
    return (
        stream_totals.join(batch_totals, group_keys, "left")
        .fillna(0)
        .withColumn("extra_orders", F.expr("stream_orders - batch_orders"))
        .withColumn("extra_revenue", F.expr("round(stream_revenue - batch_revenue, 2)"))
    )


def build_customer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the `orders` count and a mergeable HLL `sketch` of customers per day and channel group."""
    sketch = distinct_sketch("customer_id").alias("sketch")
    return (
        truncate_order_date(orders)
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(*build_aggregates(orders="orders"), sketch)
    )


def active_customers(
    sketches: DataFrame, grains: Sequence[str] = ("day", "month", "quarter")
) -> DataFrame:
    """Roll up `build_customer_sketches` to orders and estimated customers per period and channel group, plus `ALL`."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(F.col("order_date"), grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .withColumn("channel_group", F.explode(F.array("channel_group", F.lit("ALL"))))
        .groupBy("grain", "period_start", "channel_group")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )
