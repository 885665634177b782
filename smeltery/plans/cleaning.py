"""Bronze-to-Silver transformations and data quality reports on Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.jobs import names, silver
from smeltery.operators.dedup import find_duplicate_keys
from smeltery.operators.shaping import union_with_label
from smeltery.plans.extract import Extract
from smeltery.retail import events, orders, products
from smeltery.sources.provenance import SOURCE_FILE


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric and timestamp columns of the raw orders; malformed values become null.

    No rows are dropped, so downstream validation rules can count and explain the failures.
    """
    return orders.typed_orders(Extract(spark, data_dir).read("raw_orders"))


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each order, with derived business columns.

    Orders can be resent, with or without corrections. Reports use this result to avoid double counting.
    """
    return Extract(spark, data_dir).silver_orders()


def flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested structs of every raw event into typed columns."""
    return events.flat_events(Extract(spark, data_dir).read("raw_events"))


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each event.

    Clients retry, so an event may arrive several times with different timestamps.
    """
    return events.clean_events(Extract(spark, data_dir).read("raw_events"))


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with their total stock, supplier count and minimum lead time.

    The catalog has a row per supplier, so joining it directly to orders would fan out and inflate revenue.
    """
    return Extract(spark, data_dir).silver_products()


def latest_supplier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest offer for each product and supplier.

    Suppliers update their offers, and the catalog retains the earlier versions.
    """
    return products.get_latest_offers(Extract(spark, data_dir).read("product_catalog"))


def build_silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job and return row counts for its input and output tables."""
    extract = Extract(spark, data_dir)
    target = extract.workspace("raw_orders", "raw_events")
    silver.build_silver(extract.path("product_catalog"), target)
    return target.row_counts(target.table_names())


def order_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log data quality checks on the raw orders and return the log without the run timestamp.

    The checks run on Bronze because cleaning would hide a decline in source data quality.
    """
    target = Extract(spark, data_dir).workspace("raw_orders")
    silver.log_order_quality(target)
    return target[names.QUALITY_LOG].read().drop("run_ts")


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw orders and return them with the rules they failed.

    Raw values are preserved so that the data producer can find and correct them.
    """
    target = Extract(spark, data_dir).workspace("raw_orders")
    silver.quarantine_orders(target)
    return target[names.QUARANTINE].read()


def order_load_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each nightly load by outcome.

    Every row is invalid, kept or superseded, which helps identify bad, duplicate or late loads.
    """
    return orders.count_load_outcomes(Extract(spark, data_dir).read("raw_orders"))


def order_load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nightly loads in which a column had an unusually high null rate."""
    return orders.detect_null_rate_spikes(Extract(spark, data_dir).read("raw_orders"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw orders, the raw events and the product dimension.

    A join on one of these keys would fan out.
    """
    extract = Extract(spark, data_dir)
    keys_by_dataset = {
        "raw_orders": extract.read("raw_orders").selectExpr("order_id AS key_value"),
        "raw_events": extract.read("raw_events").selectExpr("event_id AS key_value"),
        "silver_products": extract.silver_products().selectExpr(
            "product_id AS key_value"
        ),
    }
    return find_duplicate_keys(
        union_with_label(keys_by_dataset, "dataset"), ["dataset", "key_value"]
    )


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze rows per source file.

    The counts can be reconciled with the producer's to detect a file that was truncated or loaded twice.
    """
    extract = Extract(spark, data_dir)
    files_by_table = {
        name: extract.read(name).select(SOURCE_FILE)
        for name in ("raw_orders", "raw_events", "order_changes")
    }
    return (
        union_with_label(files_by_table, "table_name")
        .groupBy("table_name", SOURCE_FILE)
        .agg(F.count("*").alias("row_count"))
    )
