"""DuckDB reference queries for the `streams` plans with exact results."""

from smeltery.plans import cleaning_sql
from smeltery.plans.sales_sql import fulfilled_share, money_sum_sql, rounded_divide_sql

STREAM_SILVER_ORDERS = cleaning_sql.VALID_ORDERS
STREAM_SILVER_EVENTS = cleaning_sql.VALID_EVENTS
STREAM_UPSERT_ORDERS = cleaning_sql.SILVER_ORDERS

_RULES = [
    ("silver_sales_orders", "valid_order_id", "drop", "order_id IS NOT NULL"),
    ("silver_sales_orders", "valid_customer", "drop", "customer_id IS NOT NULL"),
    ("silver_sales_orders", "valid_order_date", "drop", "order_date IS NOT NULL"),
    ("silver_sales_orders", "positive_amount", "drop", "total_amount > 0"),
    ("silver_sales_orders", "positive_quantity", "drop", "quantity > 0"),
    ("silver_sales_orders", "known_status", "warn", cleaning_sql.KNOWN_STATUS),
    ("silver_sales_orders", "known_channel", "warn", cleaning_sql.KNOWN_CHANNEL),
    ("silver_customer_events", "valid_event_id", "drop", "event_id IS NOT NULL"),
    ("silver_customer_events", "valid_user", "drop", "user_id IS NOT NULL"),
    ("silver_customer_events", "valid_event_time", "drop", "event_time IS NOT NULL"),
    (
        "silver_customer_events",
        "known_event_type",
        "warn",
        cleaning_sql.KNOWN_EVENT_TYPE,
    ),
]

STREAM_EXPECTATION_METRICS = f"""
WITH silver_sales_orders AS ({cleaning_sql.TYPED_ORDERS}), silver_customer_events AS ({cleaning_sql.FLAT_EVENTS})
""" + " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{rule_name}' AS rule_name, '{action}' AS action,
        count(*) FILTER ({condition}) AS passed_rows, count(*) - passed_rows AS failed_rows FROM {dataset}"""
    for dataset, rule_name, action, condition in _RULES
)

DAILY_CHANNEL_REVENUE = f"""
SELECT order_date::DATE AS order_date, channel_group, count(*) AS orders, {money_sum_sql()} AS revenue,
    count(DISTINCT customer_id) AS customers, {fulfilled_share(4)} AS fulfillment_rate
FROM ({STREAM_SILVER_ORDERS}) GROUP BY 1, 2"""

PRODUCT_RANK = f"""
SELECT product_id, product_name, category, order_year, order_quarter, sum(quantity)::BIGINT AS units,
    {money_sum_sql()} AS revenue, rank() OVER (peers ORDER BY revenue DESC)::INTEGER AS rank_in_category
FROM ({STREAM_SILVER_ORDERS}) GROUP BY 1, 2, 3, 4, 5
WINDOW peers AS (PARTITION BY category, order_year, order_quarter)"""

EVENT_FUNNEL = f"""
SELECT device_type, event_time::DATE AS event_date, count(*) FILTER (event_type = 'page_view') AS page_view,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart, count(*) FILTER (event_type = 'purchase') AS purchase,
    {rounded_divide_sql("add_to_cart", "page_view", 4)} AS cart_rate, {rounded_divide_sql("purchase", "add_to_cart", 4)} AS purchase_rate
FROM ({STREAM_SILVER_EVENTS}) GROUP BY 1, 2"""
