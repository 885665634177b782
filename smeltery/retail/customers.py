"""Customer segmentation by recency, frequency and monetary value (RFM) of fulfilled orders."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.execution import run_in_parallel, materialize_with_metric
from smeltery.functions.dates import period_start, utc_day
from smeltery.functions.exact import ratio
from smeltery.functions.labels import label_by_threshold
from smeltery.operators.ranking import approximate_tiles, with_tiles
from smeltery.retail.revenue import build_aggregates

# Minimum RFM score for each segment above Lost.
SEGMENT_THRESHOLDS = {"Champion": 13, "Loyal": 10, "Potential": 7, "At Risk": 4}
# The columns of Silver orders that this module reads.
ORDER_COLUMNS = ("customer_id", "order_date", "total_amount", "is_fulfilled")
_SCORES_PER_MEASURE = 5


def compute_rfm_metrics(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute `last_order_date`, `frequency`, `monetary` and `recency_days` per customer from fulfilled orders.

    Recency is measured relative to `as_of`, which does not filter orders. It defaults to the latest fulfilled
    order date so that reruns on historical data are reproducible. The result is materialized.
    """
    customers, last_day = materialize_with_metric(
        orders.filter(F.col("is_fulfilled"))
        .groupBy("customer_id")
        .agg(
            utc_day(F.max("order_date")).alias("last_order_date"),
            *build_aggregates(frequency="orders", monetary="revenue")
        ),
        F.unix_date(F.max("last_order_date")),
    )
    reference_date = F.lit(as_of) if as_of else F.date_from_unix_date(F.lit(last_day))
    return customers.withColumn(
        "recency_days", F.datediff(reference_date, "last_order_date")
    )


def customer_segments(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Extend `compute_rfm_metrics` with exact quintile scores (5 is best) and a segment based on their sum.

    Ties are broken by customer ID, so equal values may fall into different quintiles.
    """
    return _with_segment(
        with_tiles(
            compute_rfm_metrics(orders, as_of),
            _rfm_score_inputs(),
            "customer_id",
            _SCORES_PER_MEASURE,
        )
    )


def compute_approximate_segments(
    orders: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Segment customers like `customer_segments`, but with approximate quantiles. Equal values get equal scores."""
    customers = compute_rfm_metrics(orders, as_of)
    score_inputs = _rfm_score_inputs()
    scores = approximate_tiles(customers, score_inputs.values(), _SCORES_PER_MEASURE)
    return _with_segment(customers.withColumns(dict(zip(score_inputs, scores))))


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Count the customers in each segment."""
    return segments.groupBy("customer_segment").agg(F.count("*").alias("customers"))


def segment_migration(orders: DataFrame, since: datetime) -> DataFrame:
    """Count customers by their segment at `since` (`New` if they had none) and their current segment."""
    previous_segments, current_segments = run_in_parallel(
        orders.sparkSession,
        lambda: customer_segments(orders.filter(F.col("order_date") < since)),
        lambda: customer_segments(orders),
    )
    return (
        current_segments.selectExpr("customer_id", "customer_segment AS to_segment")
        .join(
            previous_segments.selectExpr(
                "customer_id", "customer_segment AS from_segment"
            ),
            "customer_id",
            "left",
        )
        .fillna({"from_segment": "New"})
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
    )


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of each customer's first fulfilled order.

    Orders are pre-aggregated by customer and month, so the number of months bounds both windows' partition sizes.
    """
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (
        orders.filter(F.col("is_fulfilled"))
        .groupBy(
            "customer_id", period_start(utc_day("order_date"), "month").alias("month")
        )
        .agg(*build_aggregates(orders="orders"))
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("customers"), F.sum("orders").alias("orders"))
        .withColumn("retention_rate", ratio("customers", cohort_size, 4))
    )


def _rfm_score_inputs() -> dict[str, Column]:
    """Map each RFM score to its ranking expression, where higher is better."""
    return {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }


def _with_segment(scored_df: DataFrame) -> DataFrame:
    score = F.expr("r_score + f_score + m_score")
    return scored_df.withColumns(
        {
            "rfm_score": score,
            "customer_segment": label_by_threshold(
                score, SEGMENT_THRESHOLDS, otherwise="Lost"
            ),
        }
    )
