"""Table maintenance: builds, refreshes, compaction and validation."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.execution import run_in_parallel, materialize_as_parquet
from smeltery.functions.columns import file_name
from smeltery.functions.dates import utc_day
from smeltery.functions.exact import total_sql
from smeltery.jobs import gold, names, silver, table_checks
from smeltery.operators import scd
from smeltery.operators.joins import diff_snapshots
from smeltery.plans.extract import DELIVERY, Extract
from smeltery.retail import customers, orders, revenue
from smeltery.retail.changes import ORDER_CHANGE_LAYOUT
from smeltery.sinks import maintenance
from smeltery.sinks.tables import Table, origin_from_tables
from smeltery.sources.provenance import INGESTED_AT

PREVIOUS_RUN = datetime(2026, 3, 16, tzinfo=timezone.utc)
# Quarterly revenue by customer segment. The share uses decimal division, falling back to doubles on overflow.
SEGMENT_REVENUE = f"""
WITH segments AS (
    SELECT order_year, order_quarter, customer_segment, count(*) AS orders, count(DISTINCT customer_id) AS customers,
        {total_sql("total_amount")} AS revenue
    FROM {names.SILVER_ORDERS} LEFT JOIN {names.CUSTOMER_SEGMENTS} USING (customer_id) GROUP BY ALL),
quarters AS (SELECT *, {total_sql("revenue", "OVER (PARTITION BY order_year, order_quarter)")} AS whole FROM segments)
SELECT * EXCEPT (whole), coalesce(
    double(round(try_divide(try_cast(revenue AS decimal(18, 2)), try_cast(whole AS decimal(18, 2))), 4)),
    round(try_divide(revenue, whole), 4)) AS quarter_share
FROM quarters"""


def build_gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Silver tables, run the Gold job and return the row count and revenue of each Gold table."""
    extract = Extract(spark, data_dir)
    target = extract.workspace()
    sales_df = extract.sales().select(
        *revenue.ORDER_COLUMNS, "product_id", "product_name"
    )
    run_in_parallel(
        spark,
        lambda: silver.store_orders(sales_df, target),
        lambda: target[names.SILVER_PRODUCTS].overwrite(extract.silver_products()),
    )
    gold.build_gold(target)
    return gold.control_totals(target)


def create_table_from_sql(
    spark: SparkSession, data_dir: str, query: str = SEGMENT_REVENUE
) -> DataFrame:
    """Create and return a Gold table from a SQL `query` over Silver orders and customer segments."""
    extract = Extract(spark, data_dir)
    target = extract.workspace()
    orders_table = target[names.SILVER_ORDERS]
    orders_table.overwrite(extract.silver_orders())
    target[names.CUSTOMER_SEGMENTS].overwrite(
        customers.customer_segments(orders_table.read()),
        origin_from_tables(orders_table),
    )
    target.save_query(names.SEGMENT_REVENUE, query)
    return target[names.SEGMENT_REVENUE].read()


def refresh_latest_month(
    spark: SparkSession, data_dir: str, previous_run: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Build daily revenue as of `previous_run`, upsert only the latest month and return the table.

    This is cheap, but misses late-arriving orders for earlier months and does not delete stale groups.
    """
    revenue_table, _ = _run_latest_month_refresh(Extract(spark, data_dir), previous_run)
    return revenue_table.read().drop(gold.PROCESSED_AT)


def reconcile_gold_with_silver(
    spark: SparkSession, data_dir: str, previous_run: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Report, for each month, whether the output of `refresh_latest_month` matches Silver."""
    revenue_table, sales_df = _run_latest_month_refresh(
        Extract(spark, data_dir), previous_run
    )
    return revenue.reconcile_months(sales_df, revenue_table.read())


def refresh_changed_days(
    spark: SparkSession, data_dir: str, previous_run: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Build daily revenue as of `previous_run`, overwrite the days changed since then and return the table.

    `is_refreshed` flags the overwritten days. The metrics match a full rebuild.
    """
    extract = Extract(spark, data_dir)
    raw_df = extract.read("raw_orders")
    revenue_table = extract.workspace()[names.DAILY_REVENUE]
    is_new = F.col(INGESTED_AT) >= previous_run

    def materialize_sales(condition: Column) -> DataFrame:
        return materialize_as_parquet(
            orders.clean_sales(raw_df.filter(condition)).select(
                "order_id", *revenue.ORDER_COLUMNS
            )
        )

    existing_df, new_df = run_in_parallel(
        spark, lambda: materialize_sales(~is_new), lambda: materialize_sales(is_new)
    )
    gold.store_daily_revenue(existing_df, revenue_table)
    changed_days_df = gold.refresh_changed_days(
        existing_df, new_df, revenue_table
    ).withColumn("is_refreshed", F.lit(True))
    return (
        revenue_table.read()
        .drop(gold.PROCESSED_AT)
        .join(changed_days_df, "order_date", "left")
        .fillna({"is_refreshed": False})
    )


def table_write_history(
    spark: SparkSession, data_dir: str, previous_run: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Overwrite, merge and compact daily revenue, then return its history with row and order counts per version."""
    revenue_table, _ = _run_latest_month_refresh(Extract(spark, data_dir), previous_run)
    last_commit = gold.compact_daily_revenue(revenue_table)
    version_stats_df = maintenance.aggregate_versions(
        revenue_table,
        range(last_commit.version + 1),
        row_count=F.count("*"),
        orders=F.zeroifnull(F.sum("order_count")),
    )
    return maintenance.get_row_change_counts(revenue_table).join(
        version_stats_df, "version"
    )


def diff_table_versions(
    spark: SparkSession, data_dir: str, previous_run: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Build daily revenue as of `previous_run`, overwrite it with current data and diff the two versions."""
    extract = Extract(spark, data_dir)
    revenue_table = _write_daily_revenue_as_of(extract, previous_run)
    latest_version = gold.store_daily_revenue(extract.sales(), revenue_table).version
    old_df = revenue_table.read(latest_version - 1)
    new_df = revenue_table.read(latest_version)
    return diff_snapshots(
        old_df, new_df, revenue.DAILY_KEY, ["order_count", "total_revenue"]
    ).selectExpr(
        *revenue.DAILY_KEY,
        "change_type",
        "old.order_count AS old_order_count",
        "new.order_count AS new_order_count",
        "old.total_revenue AS old_revenue",
        "new.total_revenue AS new_revenue",
    )


def cluster_orders_table(
    spark: SparkSession, data_dir: str, target_file_bytes: int | None = None
) -> DataFrame:
    """Write Silver orders as many small files, compact them and return each order with its data file.

    Compaction clusters by channel group and day. The file size defaults to `maintenance.TARGET_FILE_BYTES`,
    reduced if necessary so that every core has a file to read.
    """
    extract = Extract(spark, data_dir)
    table = extract.workspace()[names.SILVER_ORDERS]
    num_cores = spark.sparkContext.defaultParallelism
    estimated_file_count = (
        table.storage.size(extract.path("raw_orders")) // maintenance.TARGET_FILE_BYTES
    )
    table.overwrite(
        extract.silver_orders().repartition(
            4 * max(num_cores, estimated_file_count), *orders.ORDER_KEY
        )
    )

    bytes_per_core = maintenance.get_table_size_bytes(table) // num_cores + 1
    file_size_bytes = target_file_bytes or min(
        maintenance.TARGET_FILE_BYTES, bytes_per_core
    )
    maintenance.compact(
        table,
        [F.col("channel_group"), utc_day("order_date")],
        orders.ORDER_KEY,
        file_size_bytes,
    )
    data_file = file_name(F.input_file_name()).alias("data_file")
    return table.read().select(
        "order_id", "order_date", "channel_group", "total_amount", data_file
    )


def check_table_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Silver orders, daily revenue, order state and order history tables, then run all table checks."""
    extract = Extract(spark, data_dir)
    target = extract.workspace()
    changes_df = extract.changes()

    def write_orders_and_revenue() -> None:
        target[names.SILVER_ORDERS].overwrite(extract.silver_orders())
        gold.store_daily_revenue(
            target[names.SILVER_ORDERS].read(), target[names.DAILY_REVENUE]
        )

    run_in_parallel(
        spark,
        write_orders_and_revenue,
        lambda: target[names.ORDER_STATE].overwrite(
            scd.replay_state(changes_df, ORDER_CHANGE_LAYOUT, DELIVERY)
        ),
        lambda: target[names.ORDER_HISTORY].overwrite(
            scd.replay_history(changes_df, ORDER_CHANGE_LAYOUT, DELIVERY)
        ),
    )
    return table_checks.check_tables(target)


def _write_daily_revenue_as_of(extract: Extract, run_time: datetime) -> Table:
    """Write and return a daily revenue table built from the orders ingested before `run_time`."""
    revenue_table = extract.workspace()[names.DAILY_REVENUE]
    gold.store_daily_revenue(
        orders.clean_sales(
            extract.read("raw_orders").filter(F.col(INGESTED_AT) < run_time)
        ),
        revenue_table,
    )
    return revenue_table


def _run_latest_month_refresh(
    extract: Extract, previous_run: datetime
) -> tuple[Table, DataFrame]:
    revenue_table, sales_df = run_in_parallel(
        extract.spark,
        lambda: _write_daily_revenue_as_of(extract, previous_run),
        lambda: extract.stored_sales(*revenue.ORDER_COLUMNS),
    )
    gold.refresh_latest_month(sales_df, revenue_table)
    return revenue_table, sales_df
