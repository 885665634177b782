"""DuckDB SQL equivalents of the plans in `customers` that produce exact results."""

from smeltery.plans.cleaning_sql import SILVER_ORDERS


def _segments_sql(orders_query: str) -> str:
    return f"""
WITH measured AS (
    SELECT customer_id, max(order_date)::DATE AS last_order_date, count(*) AS frequency,
        round(sum(total_amount::VARCHAR::DECIMAL(30, 10)), 2)::DOUBLE AS monetary
    FROM ({orders_query}) WHERE is_fulfilled GROUP BY 1),
aged AS (SELECT *, (max(last_order_date) OVER () - last_order_date)::INTEGER AS recency_days FROM measured),
scored AS (
    SELECT *, ntile(5) OVER (ORDER BY recency_days DESC, customer_id)::INTEGER AS r_score,
        ntile(5) OVER (ORDER BY frequency, customer_id)::INTEGER AS f_score,
        ntile(5) OVER (ORDER BY monetary, customer_id)::INTEGER AS m_score
    FROM aged)
SELECT *, r_score + f_score + m_score AS rfm_score,
    ['Lost', 'At Risk', 'Potential', 'Loyal', 'Champion'][(rfm_score + 2) // 3] AS customer_segment
FROM scored"""


CUSTOMER_SEGMENTS = _segments_sql(SILVER_ORDERS)

SEGMENT_SIZES = f"SELECT customer_segment, count(*) AS customers FROM ({CUSTOMER_SEGMENTS}) GROUP BY 1"

_EARLIER_SEGMENTS = _segments_sql(
    f"SELECT * FROM ({SILVER_ORDERS}) WHERE order_date < TIMESTAMP '2026-01-01'"
)

SEGMENT_MIGRATION = f"""
SELECT coalesce(earlier.customer_segment, 'New') AS from_segment, today.customer_segment AS to_segment,
    count(*) AS customers
FROM ({CUSTOMER_SEGMENTS}) today LEFT JOIN ({_EARLIER_SEGMENTS}) earlier USING (customer_id) GROUP BY 1, 2"""

CUSTOMER_COHORTS = f"""
WITH placed AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM ({SILVER_ORDERS}) WHERE is_fulfilled),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS members FROM placed GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS customers, count(*) AS orders,
    (20000 * customers + members) // (2 * members) / 1e4 AS retention_rate
FROM placed JOIN sizes USING (cohort_month) GROUP BY 1, 2, members"""
