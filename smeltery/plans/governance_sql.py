"""DuckDB SQL equivalents of the plans in `governance`."""

from smeltery.plans.cleaning_sql import (
    ORDER_QUALITY_METRICS,
    SILVER_EVENTS,
    SILVER_ORDERS,
    SILVER_PRODUCTS,
    in_utc,
)
from smeltery.plans.customers_sql import CUSTOMER_SEGMENTS
from smeltery.plans.sales_sql import (
    DAILY_REVENUE,
    EXECUTIVE_SUMMARY,
    PRODUCT_PERFORMANCE,
    money_sum_sql,
)

_IS_EASTERN_STATE = "customer_state IN ('NY', 'NJ', 'CT', 'MA', 'PA', 'MD', 'VA', 'NC', 'SC', 'GA', 'FL')"


def _mask_email_sql(column: str) -> str:
    return f"{column}[1:2] || '***@' || coalesce(string_split({column}, '@')[2], '')"


PUBLISH_GOVERNED_ORDERS = f"""
SELECT order_id, customer_id, order_date, total_amount, {_mask_email_sql("customer_email")} AS customer_email,
    customer_city, customer_state
FROM ({SILVER_ORDERS}) WHERE {_IS_EASTERN_STATE}"""

GOVERNED_SQL = " UNION ALL ".join(
    f"""SELECT '{reader_group}' AS reader_group, customer_state, {email_expr} AS customer_email, count(*) AS orders,
        count(DISTINCT customer_id) AS customers, {money_sum_sql()} AS revenue
    FROM ({SILVER_ORDERS}) WHERE {row_filter} GROUP BY 2, 3"""
    for reader_group, email_expr, row_filter in [
        ("data_engineers", "customer_email", "true"),
        ("us_east_analysts", _mask_email_sql("customer_email"), _IS_EASTERN_STATE),
        ("none", _mask_email_sql("customer_email"), "true"),
    ]
)

_VISIBLE_ORDERS_BY_READER = f"""
WITH readers AS (
    SELECT reader_name, count(*) FILTER (group_name = 'data_engineers') > 0 AS is_engineer,
        count(*) FILTER (group_name = 'us_east_analysts') > 0 AND NOT is_engineer AS is_regional
    FROM reader_groups GROUP BY 1)
SELECT * FROM readers LEFT JOIN ({SILVER_ORDERS}) ON NOT is_regional OR {_IS_EASTERN_STATE}"""

READER_VISIBILITY = f"""
SELECT reader_name, is_engineer AS sees_clear_email, count(order_id) AS visible_orders,
    count(DISTINCT if(is_engineer, customer_email, {_mask_email_sql("customer_email")})) AS distinct_emails
FROM ({_VISIBLE_ORDERS_BY_READER}) GROUP BY 1, 2"""

TOP_VISIBLE_STATES = f"""
SELECT reader_name,
    row_number() OVER (PARTITION BY reader_name ORDER BY count(*) DESC, customer_state NULLS LAST)::INTEGER AS row_no,
    customer_state, count(*) AS orders
FROM ({_VISIBLE_ORDERS_BY_READER}) WHERE order_id IS NOT NULL GROUP BY reader_name, customer_state QUALIFY row_no <= 10"""

_CURRENT_TAG_SETTINGS = """
SELECT * FROM tag_settings QUALIFY row_number() OVER (
    PARTITION BY catalog_name, schema_name, table_name, column_name, tag_name
    ORDER BY set_at DESC, setting_id DESC) = 1"""

CURRENT_TABLE_TAGS = f"""
SELECT catalog_name, schema_name, table_name, tag_name, tag_value, {in_utc("set_at")} AS set_at
FROM ({_CURRENT_TAG_SETTINGS}) WHERE column_name IS NULL"""

PII_COLUMNS = f"""
SELECT catalog_name, schema_name, table_name, column_name, tag_value AS pii_type
FROM ({_CURRENT_TAG_SETTINGS}) WHERE column_name IS NOT NULL AND tag_name = 'pii'"""


def _redact_column_sql(column: str, is_string: bool = True) -> str:
    return f"""CASE WHEN '{column}' NOT IN (SELECT column_name FROM tagged) THEN {column}
        WHEN '{column}' IN (SELECT column_name FROM tagged WHERE pii_type = 'email')
        THEN {_mask_email_sql(column) if is_string else "NULL"} END AS {column}"""


MASK_TAGGED_COLUMNS = f"""
WITH tagged AS (
    SELECT * FROM ({PII_COLUMNS})
    WHERE catalog_name = 'shop' AND schema_name = 'retail' AND table_name = 'silver_sales_orders')
SELECT order_id, {_redact_column_sql("customer_id")}, {_redact_column_sql("order_date", False)}, {_redact_column_sql("total_amount", False)},
    {_redact_column_sql("customer_email")}, {_redact_column_sql("customer_city")}, {_redact_column_sql("customer_state")}
FROM ({SILVER_ORDERS})"""

RECENT_LINEAGE = f"""
SELECT row_number() OVER (ORDER BY event_time DESC, source_table_full_name NULLS FIRST,
        target_table_full_name NULLS FIRST, entity_type NULLS FIRST)::INTEGER AS row_no,
    source_table_full_name, target_table_full_name, entity_type, {in_utc("event_time")} AS event_time
FROM table_lineage WHERE starts_with(target_table_full_name, 'shop.retail.') QUALIFY row_no <= 50"""


def _traverse_lineage_sql(
    origins_query: str,
    from_column: str = "source_table_full_name",
    to_column: str = "target_table_full_name",
) -> str:
    return f"""
WITH RECURSIVE reached (node, hops, origin, via) USING KEY (node) AS (
    SELECT DISTINCT node, 0, node, NULL::VARCHAR FROM ({origins_query}) origins (node)
    UNION ALL
    SELECT {to_column}, min(hops) + 1, min(origin), min(node)
    FROM reached JOIN table_lineage ON node = {from_column}
    WHERE {to_column} NOT IN (SELECT node FROM recurring.reached) GROUP BY 1)
SELECT * FROM reached"""


DOWNSTREAM_TABLES = f"""
SELECT node AS table_full_name, hops, via AS via_table
FROM ({_traverse_lineage_sql("SELECT 'shop.retail.bronze_sales_orders'")}) WHERE hops > 0"""

UPSTREAM_TABLES = f"""
SELECT node AS table_full_name, hops, via AS via_table
FROM ({_traverse_lineage_sql("SELECT 'shop.retail.gold_executive_summary'", "target_table_full_name", "source_table_full_name")})
WHERE hops > 0"""

# Maps each table in the batch pipeline to (query, source tables, write count).
_JOB_OUTPUT_TABLES = {
    "bronze_sales_orders": ("FROM raw_orders", "NULL", 1),
    "bronze_customer_events": ("FROM raw_events", "NULL", 1),
    "silver_sales_orders": (SILVER_ORDERS, "'bronze_sales_orders'", 1),
    "silver_dq_log": (ORDER_QUALITY_METRICS, "'bronze_sales_orders'", 1),
    "silver_customer_events": (SILVER_EVENTS, "'bronze_customer_events'", 1),
    "silver_products": (SILVER_PRODUCTS, "NULL", 1),
    "gold_daily_revenue": (DAILY_REVENUE, "'silver_sales_orders'", 2),
    "gold_product_performance": (
        PRODUCT_PERFORMANCE,
        "'silver_sales_orders', 'silver_products'",
        1,
    ),
    "gold_customer_segments": (CUSTOMER_SEGMENTS, "'silver_sales_orders'", 1),
    "gold_executive_summary": (
        EXECUTIVE_SUMMARY,
        "'silver_sales_orders', 'gold_customer_segments'",
        1,
    ),
}

JOB_LINEAGE = " UNION ALL ".join(
    f"""SELECT 'shop.retail.' || unnest([{source_tables}]::VARCHAR[]) AS source_table_full_name,
        'shop.retail.{table}' AS target_table_full_name, {write_count}::BIGINT AS writes, count(*) AS target_rows
    FROM ({query})"""
    for table, (query, source_tables, write_count) in _JOB_OUTPUT_TABLES.items()
)

_FULL_NAME = "catalog_name || '.' || schema_name || '.' || table_name"

PII_EXPOSURE = f"""
SELECT node AS table_full_name, hops, origin AS nearest_origin, tag_value AS pii_level,
    tag_value IS NULL OR tag_value = 'none' AS needs_review
FROM ({_traverse_lineage_sql(f"SELECT {_FULL_NAME} FROM ({PII_COLUMNS})")})
LEFT JOIN ({CURRENT_TABLE_TAGS}) ON node = {_FULL_NAME} AND tag_name = 'pii_level'"""
