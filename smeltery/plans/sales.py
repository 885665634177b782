"""Reports on revenue, products and site traffic."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.execution import settle
from smeltery.jobs import names
from smeltery.plans.extract import Extract
from smeltery.retail import customers, events, orders, products, revenue


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue metrics by day, channel group, category and revenue band.

    This is the finest grain that dashboards read. Its order counts add up to the number of Silver orders.
    """
    return revenue.daily_revenue(Extract(spark, data_dir).sales())


def quarterly_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by quarter and channel group, with row numbers."""
    return revenue.quarterly_channel_revenue(Extract(spark, data_dir).sales())


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, customers and fulfillment by quarter.

    Customers in the Champion and At Risk segments are also counted by the quarter of their last order.
    """
    sales_df = Extract(spark, data_dir).stored_sales(
        *customers.ORDER_COLUMNS, *revenue.QUARTER
    )
    return revenue.executive_summary(sales_df, customers.customer_segments(sales_df))


def compare_flow_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare totals from the streaming pipeline, which keeps duplicate orders, with the batch pipeline."""
    extract = Extract(spark, data_dir)
    with_duplicates_df = orders.with_business_columns(
        orders.valid_orders(extract.read("raw_orders"))
    )
    return revenue.compare_flows(with_duplicates_df, extract.sales())


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a customer sketch per day and channel group, then merge them to estimate active customers per period.

    Exact distinct counts are not additive across days or channels, but sketches can be merged.
    """
    extract = Extract(spark, data_dir)
    sketch_table = extract.workspace()[names.CUSTOMER_SKETCHES]
    sketch_table.overwrite(revenue.build_customer_sketches(extract.sales()))
    return revenue.active_customers(sketch_table.read())


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly sales per product with its stock, category rank and category revenue share."""
    extract = Extract(spark, data_dir)
    return products.product_performance(extract.sales(), extract.silver_products())


def top_products(spark: SparkSession, data_dir: str, ranks: int = 3) -> DataFrame:
    """Return the top-ranked rows of `product_performance` per category and quarter, including ties.

    Revenue shares are still relative to the whole category.
    """
    extract = Extract(spark, data_dir)
    return products.product_performance(
        extract.sales(), extract.silver_products(), top=ranks
    )


def stock_cover(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Compute days of stock cover and a reorder flag for each recently sold product."""
    extract = Extract(spark, data_dir)
    sales_df = extract.stored_sales(
        "product_id", "order_date", "quantity", "is_fulfilled"
    )
    return products.stock_cover(sales_df, extract.silver_products(), days)


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly page views, cart additions, orders and revenue per product.

    Visitor and customer IDs are unrelated, so events and sales can only be joined at the product level.
    """
    extract = Extract(spark, data_dir)
    return products.product_conversion(
        extract.sales(), events.clean_events(extract.read("raw_events"), "product_id")
    )


def event_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events and distinct users by event type and device.

    Reads from Bronze, so unknown types and devices are visible before data quality rules can drop them.
    """
    return events.count_by_device(
        events.flat_events(Extract(spark, data_dir).read("raw_events"))
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each stage of the view, add-to-cart and purchase funnel, by device and day.

    Unlike `event_funnel`, stages must occur in order within a session, so no count can exceed the previous stage's.
    """
    silver_df = events.clean_events(
        Extract(spark, data_dir).read("raw_events"), "device_type"
    )
    funnel_events_df = silver_df.select(
        "event_id", "event_type", "event_time", "user_id", "session_id", "device_type"
    )
    return events.session_funnel(settle(funnel_events_df))
