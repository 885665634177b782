"""Customer segments and models."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.extract import Extract
from smeltery.retail import customer_models, customers

NEW_YEAR = datetime(2026, 1, 1, tzinfo=timezone.utc)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute each customer's exact recency, frequency and monetary (RFM) quintiles and segment.

    Only fulfilled orders count. Recency is measured at `as_of`, which defaults to the latest fulfilled order date.
    """
    return customers.customer_segments(Extract(spark, data_dir).sales(), as_of)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `customer_segments` using approximate quintile boundaries; tied values get the same score.

    This avoids a sort, but the five buckets are uneven when many customers share a value.
    """
    return customers.compute_approximate_segments(Extract(spark, data_dir).sales())


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each segment."""
    return customers.segment_sizes(customer_segments(spark, data_dir))


def segment_migration(
    spark: SparkSession, data_dir: str, since: datetime = NEW_YEAR
) -> DataFrame:
    """Count customer transitions between segments.

    Baseline segments use only orders before `since`. Customers acquired later have the baseline segment `New`.
    """
    return customers.segment_migration(
        Extract(spark, data_dir).stored_sales(*customers.ORDER_COLUMNS), since
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for each acquisition-month cohort."""
    return customers.customer_cohorts(Extract(spark, data_dir).sales())


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five groups by recency, frequency and spend.

    The clusters are fitted to the data, whereas the fixed thresholds of `customer_segments` can split natural groups.
    """
    return customer_models.customer_clusters(Extract(spark, data_dir).sales())


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEW_YEAR
) -> DataFrame:
    """Return each customer's probability of a repeat purchase within 90 days of `cutoff`, and the actual outcome."""
    return customer_models.repeat_purchase_model(
        Extract(spark, data_dir).sales(), cutoff
    )
