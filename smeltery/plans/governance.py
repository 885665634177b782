"""Column masks, row filters, tags and lineage."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from smeltery.execution import new_scratch_path
from smeltery.functions.exact import total_sql
from smeltery.governance import lineage, tags
from smeltery.jobs import gold, governance, names, silver
from smeltery.operators.shaping import union_with_label
from smeltery.plans.extract import Extract
from smeltery.retail import access
from smeltery.sinks.namespaces import DEFAULT_NAME as SHOP

SALES_BY_ADDRESS = f"""
SELECT customer_state, customer_email, count(*) AS orders, count(DISTINCT customer_id) AS customers,
    {total_sql("total_amount")} AS revenue
FROM {names.SILVER_ORDERS} GROUP BY customer_state, customer_email"""
_SHOWN = [
    "order_id",
    "customer_id",
    "order_date",
    "total_amount",
    "customer_email",
    "customer_city",
    "customer_state",
]


def publish_governed_orders(
    spark: SparkSession,
    data_dir: str,
    groups: Collection[str] = (access.EAST_ANALYSTS,),
) -> DataFrame:
    """Store and classify Silver orders, publish them to a reader in `groups`, and return that reader's view."""
    extract = Extract(spark, data_dir)
    target = extract.workspace()
    target[names.SILVER_ORDERS].overwrite(extract.silver_orders())
    return governance.publish_orders(target, groups).select(_SHOWN)


def governed_sql(
    spark: SparkSession, data_dir: str, query: str = SALES_BY_ADDRESS
) -> DataFrame:
    """Attach the column mask and row filter to stored Silver orders, and run `query` as three reader roles."""
    extract = Extract(spark, data_dir)
    target = extract.workspace()
    target[names.SILVER_ORDERS].overwrite(extract.silver_orders())
    governance.attach_policies(target[names.SILVER_ORDERS], access.POLICIES)
    groups_by_reader = {
        access.ENGINEERS: [access.ENGINEERS],
        access.EAST_ANALYSTS: [access.EAST_ANALYSTS],
        "none": [],
    }
    results = {
        reader: governance.run_query_as_reader(target, query, groups)
        for reader, groups in groups_by_reader.items()
    }
    return union_with_label(results, "reader_group")


def reader_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders and distinct emails visible to each reader.

    This previews the effect of group memberships before any data is shared.
    """
    extract = Extract(spark, data_dir)
    return access.reader_visibility(
        _get_orders_with_contact_details(extract), extract.read("reader_groups")
    )


def top_visible_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader's top ten states by visible order count."""
    extract = Extract(spark, data_dir)
    return access.top_visible_states(
        _get_orders_with_contact_details(extract), extract.read("reader_groups")
    )


def current_table_tags(
    spark: SparkSession, data_dir: str, schema_name: str | None = None
) -> DataFrame:
    """Upsert the current value of every tag and return the table-level tags, optionally filtered by schema."""
    extract = Extract(spark, data_dir)
    target = extract.workspace()
    governance.upsert_tag_settings(extract.read("tag_settings"), target)
    return tags.table_tags(target[names.CLASSIFICATION].read(), schema_name)


def pii_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns tagged as PII, with their current PII type."""
    return tags.pii_columns(Extract(spark, data_dir).read("tag_settings"))


def mask_tagged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Silver orders with their tagged columns redacted, and return the export.

    Redaction is tag-driven, so classifying another column protects it without a code change.
    """
    extract = Extract(spark, data_dir)
    export_path = new_scratch_path(spark)
    governance.export_redacted_orders(
        extract.silver_orders(), extract.read("tag_settings"), SHOP, export_path
    )
    return spark.read.parquet(export_path).select(_SHOWN)


def recent_lineage(
    spark: SparkSession, data_dir: str, namespace: str = SHOP
) -> DataFrame:
    """Return the 50 latest lineage records whose target table is in `namespace`."""
    return lineage.recent_writes(
        Extract(spark, data_dir).read("table_lineage"), namespace
    )


def downstream_tables(
    spark: SparkSession, data_dir: str, table: str = f"{SHOP}.{names.BRONZE_ORDERS}"
) -> DataFrame:
    """Return all tables downstream of `table`, for impact analysis."""
    return lineage.downstream_tables(
        Extract(spark, data_dir).read("table_lineage"), table
    )


def upstream_tables(
    spark: SparkSession, data_dir: str, table: str = f"{SHOP}.{names.EXECUTIVE_SUMMARY}"
) -> DataFrame:
    """Return all tables upstream of `table`, for root cause analysis."""
    return lineage.upstream_tables(
        Extract(spark, data_dir).read("table_lineage"), table
    )


def job_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver and Gold jobs and return the table dependencies recorded in their run logs."""
    extract = Extract(spark, data_dir)
    target = extract.workspace("raw_orders", "raw_events")
    silver.build_silver(extract.path("product_catalog"), target)
    gold.build_gold(target)
    return lineage.dependencies(target.lineage())


def pii_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every table that may contain PII, and whether its classification reflects that.

    Any table downstream of one with a `pii` column may have copied that column, at any lineage depth.
    """
    extract = Extract(spark, data_dir)
    return lineage.pii_exposure(
        extract.read("table_lineage"), extract.read("tag_settings")
    )


def _get_orders_with_contact_details(extract: Extract) -> DataFrame:
    return extract.silver_orders(through="customer_state")
