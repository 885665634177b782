"""DuckDB SQL equivalents of the plans in `corrections`."""

from smeltery.plans.cleaning_sql import (
    SILVER_ORDERS,
    TYPED_ORDERS,
    with_raw_orders_filter,
)
from smeltery.plans.sales_sql import DAILY_REVENUE, money_sum_sql

_IS_WITHDRAWN_LOAD = (
    "_ingest_timestamp::DATE BETWEEN DATE '2026-03-04' AND DATE '2026-03-10'"
)


def _daily_totals_sql(revenue_query: str) -> str:
    return f"""
SELECT order_date, sum(order_count) AS orders, {money_sum_sql("total_revenue")} AS revenue FROM ({revenue_query}) GROUP BY 1"""


WITHDRAW_ORDER_LOADS = f"""
WITH withdrawn AS (SELECT * FROM ({SILVER_ORDERS}) WHERE {_IS_WITHDRAWN_LOAD}),
restored AS (SELECT * FROM ({with_raw_orders_filter(f"NOT {_IS_WITHDRAWN_LOAD}", SILVER_ORDERS)}) SEMI JOIN withdrawn USING (order_id)),
days AS (
    SELECT order_date::DATE AS order_date, count(*) FILTER (went) AS orders_withdrawn,
        count(*) FILTER (NOT went) AS orders_restored
    FROM (SELECT order_date, true AS went FROM withdrawn UNION ALL SELECT order_date, false FROM restored) GROUP BY 1)
SELECT days.*, coalesce(a.orders, 0)::BIGINT AS old_orders, coalesce(b.orders, 0)::BIGINT AS new_orders,
    coalesce(a.revenue, 0) AS old_revenue, coalesce(b.revenue, 0) AS new_revenue
FROM days LEFT JOIN ({_daily_totals_sql(DAILY_REVENUE)}) a USING (order_date)
    LEFT JOIN ({_daily_totals_sql(with_raw_orders_filter(f"NOT {_IS_WITHDRAWN_LOAD}", DAILY_REVENUE))}) b USING (order_date)"""

ERASE_EXPIRED_PII = f"""
WITH orders AS (
    SELECT 'bronze_sales_orders' AS table_name, * FROM ({TYPED_ORDERS})
    UNION ALL BY NAME SELECT 'silver_sales_orders' AS table_name, * FROM ({SILVER_ORDERS})),
judged AS (
    SELECT *, if(customer_id IS NULL, _ingest_timestamp, max(_ingest_timestamp) OVER (PARTITION BY customer_id))
        >= TIMESTAMP '2025-10-01' AS stays
    FROM orders)
SELECT table_name, order_id, customer_id, if(stays, customer_email, NULL) AS customer_email,
    if(stays, customer_city, NULL) AS customer_city, customer_state, _ingest_timestamp
FROM judged"""
