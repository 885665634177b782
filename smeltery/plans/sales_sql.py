"""DuckDB reference queries for the `sales` plans with exact results."""

from smeltery.plans.cleaning_sql import (
    SILVER_EVENTS,
    SILVER_ORDERS,
    SILVER_PRODUCTS,
    VALID_ORDERS,
)
from smeltery.plans.customers_sql import CUSTOMER_SEGMENTS


def exact_sum_sql(amount: str) -> str:
    """Build SQL that sums doubles as decimals, casting via strings to avoid floating-point error."""
    return f"sum({amount}::VARCHAR::DECIMAL(30, 10))"


def money_sum_sql(amount: str = "total_amount") -> str:
    """Build SQL for the exact sum, rounded to 2 decimal places and cast to double."""
    return f"round({exact_sum_sql(amount)}, 2)::DOUBLE"


def rounded_divide_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that divides two integers, rounding half up to `scale` places. Division by zero yields null."""
    numerator = f"({numerator})::HUGEINT"
    denominator = f"({denominator})::HUGEINT"
    return f"(2 * {10**scale} * {numerator} + {denominator}) // nullif(2 * {denominator}, 0) / 1e{scale}"


def fulfilled_share(scale: int) -> str:
    """Build SQL for the fulfillment rate, ignoring rows where `is_fulfilled` is null."""
    return rounded_divide_sql(
        "count(*) FILTER (is_fulfilled)", "count(is_fulfilled)", scale
    )


def daily_revenue_sql(orders_query: str) -> str:
    """Build SQL that aggregates daily revenue from the Silver rows returned by `orders_query`."""
    return f"""
SELECT order_date::DATE AS order_date, order_year, order_month, order_quarter, channel_group, category, revenue_band,
    count(*) AS order_count, {money_sum_sql()} AS total_revenue,
    {rounded_divide_sql(exact_sum_sql("total_amount") + " * 10000000000", "count(*) * 10000000000", 2)} AS avg_order_value,
    sum(quantity)::BIGINT AS total_units_sold, count(DISTINCT customer_id) AS unique_customers,
    sum(is_fulfilled::INTEGER)::BIGINT AS fulfilled_orders,
    {rounded_divide_sql("fulfilled_orders", "order_count", 4)} AS fulfillment_rate
FROM ({orders_query}) GROUP BY 1, 2, 3, 4, 5, 6, 7"""


DAILY_REVENUE = daily_revenue_sql(SILVER_ORDERS)

QUARTERLY_CHANNEL_REVENUE = f"""
SELECT *, row_number() OVER (ORDER BY order_year, order_quarter, revenue DESC, channel_group)::INTEGER AS row_no
FROM (SELECT channel_group, order_year, order_quarter, count(*) AS orders, {money_sum_sql()} AS revenue,
        {fulfilled_share(3)} AS fulfilled_share
    FROM ({SILVER_ORDERS}) GROUP BY 1, 2, 3)"""

EXECUTIVE_SUMMARY = f"""
WITH silver AS ({SILVER_ORDERS}),
labelled AS (
    SELECT silver.*, CASE WHEN date_trunc('quarter', last_order_date) = date_trunc('quarter', order_date)
        THEN customer_segment END AS parting_as
    FROM silver LEFT JOIN ({CUSTOMER_SEGMENTS}) USING (customer_id))
SELECT order_year, order_quarter, {money_sum_sql()} AS revenue, count(*) AS orders,
    count(DISTINCT customer_id) AS active_customers, {fulfilled_share(4)} AS fulfillment_rate,
    count(DISTINCT customer_id) FILTER (parting_as = 'Champion') AS champions_last_active,
    count(DISTINCT customer_id) FILTER (parting_as = 'At Risk') AS at_risk_last_active
FROM labelled GROUP BY 1, 2"""

COMPARE_FLOW_VARIANTS = f"""
SELECT order_year, order_month, channel_group,
    count(streamed) AS stream_orders, {money_sum_sql("streamed")} AS stream_revenue,
    count(batched) AS batch_orders, coalesce({money_sum_sql("batched")}, 0) AS batch_revenue,
    stream_orders - batch_orders AS extra_orders,
    (round({exact_sum_sql("streamed")}, 2) - coalesce(round({exact_sum_sql("batched")}, 2), 0))::DOUBLE AS extra_revenue
FROM (SELECT *, total_amount AS streamed, NULL AS batched FROM ({VALID_ORDERS})
    UNION ALL SELECT *, NULL, total_amount FROM ({SILVER_ORDERS}))
GROUP BY 1, 2, 3"""

_STOCK = f"""
SELECT product_id, sum(warehouse_qty)::BIGINT AS current_stock, min(min_lead_days) AS min_lead_days
FROM ({SILVER_PRODUCTS}) GROUP BY 1"""

PRODUCT_PERFORMANCE = f"""
SELECT * EXCLUDE (cents, min_lead_days), rank() OVER (peers ORDER BY cents DESC)::INTEGER AS rank_in_category,
    {rounded_divide_sql("cents", "sum(cents) OVER peers", 4)} AS category_share
FROM (SELECT product_id, product_name, category, order_year, order_quarter, count(*) AS orders,
        sum(quantity)::BIGINT AS units, {money_sum_sql()} AS revenue, round({exact_sum_sql("total_amount")} * 100) AS cents
    FROM ({SILVER_ORDERS}) GROUP BY 1, 2, 3, 4, 5)
LEFT JOIN ({_STOCK}) USING (product_id)
WINDOW peers AS (PARTITION BY category, order_year, order_quarter)"""

TOP_PRODUCTS = f"SELECT * FROM ({PRODUCT_PERFORMANCE}) WHERE rank_in_category <= 3"

STOCK_COVER = f"""
WITH silver AS ({SILVER_ORDERS}),
demand AS (
    SELECT product_id, sum(quantity)::BIGINT AS units_sold FROM silver
    WHERE is_fulfilled AND product_id IS NOT NULL AND (SELECT max(order_date)::DATE FROM silver) - order_date::DATE < 30
    GROUP BY 1)
SELECT *, current_stock * 30 / units_sold AS days_of_cover,
    coalesce(current_stock IS NULL OR current_stock * 30 < min_lead_days * units_sold, false) AS needs_reorder
FROM demand LEFT JOIN ({_STOCK}) USING (product_id)"""

PRODUCT_CONVERSION = f"""
WITH seen AS (
    SELECT product_id, date_trunc('month', event_time)::DATE AS month_start,
        count(*) FILTER (event_type = 'page_view') AS views, count(*) FILTER (event_type = 'add_to_cart') AS carts
    FROM ({SILVER_EVENTS}) WHERE product_id IS NOT NULL GROUP BY 1, 2),
sold AS (
    SELECT product_id, date_trunc('month', order_date)::DATE AS month_start, count(*) AS sales, {money_sum_sql()} AS takings
    FROM ({SILVER_ORDERS}) WHERE product_id IS NOT NULL GROUP BY 1, 2)
SELECT product_id, month_start, coalesce(views, 0) AS page_views, coalesce(carts, 0) AS cart_adds,
    coalesce(sales, 0) AS orders, coalesce(takings, 0) AS revenue,
    {rounded_divide_sql("coalesce(sales, 0)", "views", 4)} AS orders_per_view
FROM seen FULL JOIN sold USING (product_id, month_start)"""

EVENT_DEVICE_COUNTS = """
SELECT event_type, e.user.device_type, count(*) AS events, count(DISTINCT e.user.user_id) AS users
FROM raw_events e GROUP BY 1, 2"""

SESSION_FUNNEL = f"""
WITH silver AS ({SILVER_EVENTS}),
viewed AS (
    SELECT * FROM silver WHERE event_type = 'page_view' AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY event_time, event_id) = 1),
carted AS (
    SELECT *, (SELECT min(s.event_time) FROM silver s WHERE s.user_id = v.user_id AND s.session_id = v.session_id
        AND s.event_type = 'add_to_cart' AND s.event_time >= v.event_time) AS cart_time
    FROM viewed v),
bought AS (
    SELECT *, EXISTS (SELECT 1 FROM silver s WHERE s.user_id = c.user_id AND s.session_id = c.session_id
        AND s.event_type = 'purchase' AND s.event_time >= c.cart_time) AS has_purchase
    FROM carted c)
SELECT device_type, event_time::DATE AS event_date, count(*) AS sessions, count(cart_time) AS cart_sessions,
    count(*) FILTER (has_purchase) AS purchase_sessions, {rounded_divide_sql("cart_sessions", "sessions", 4)} AS cart_rate,
    {rounded_divide_sql("purchase_sessions", "cart_sessions", 4)} AS purchase_rate
FROM bought GROUP BY 1, 2"""
