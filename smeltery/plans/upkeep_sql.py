"""DuckDB reference queries for the `upkeep` plans that have exact results."""

from smeltery.plans.changes_sql import SCD1_SOFT_DELETE, SCD2_CLOSE_APPEND
from smeltery.plans.cleaning_sql import SILVER_ORDERS, with_raw_orders_filter
from smeltery.plans.customers_sql import CUSTOMER_SEGMENTS
from smeltery.plans.sales_sql import (
    DAILY_REVENUE,
    EXECUTIVE_SUMMARY,
    PRODUCT_PERFORMANCE,
    daily_revenue_sql,
    exact_sum_sql,
    money_sum_sql,
    rounded_divide_sql,
)

BUILD_GOLD_LAYER = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, coalesce({money_sum_sql("t." + column)}, 0) AS revenue
    FROM ({query}) t"""
    for name, column, query in [
        ("gold_daily_revenue", "total_revenue", DAILY_REVENUE),
        ("gold_product_performance", "revenue", PRODUCT_PERFORMANCE),
        ("gold_customer_segments", "monetary", CUSTOMER_SEGMENTS),
        ("gold_executive_summary", "revenue", EXECUTIVE_SUMMARY),
    ]
)

CREATE_TABLE_FROM_SQL = f"""
SELECT *, {rounded_divide_sql("round(revenue * 100)", "sum(round(revenue * 100)) OVER quarter", 4)} AS quarter_share
FROM (SELECT order_year, order_quarter, customer_segment, count(*) AS orders, count(DISTINCT customer_id) AS customers,
        {money_sum_sql()} AS revenue
    FROM ({SILVER_ORDERS}) LEFT JOIN ({CUSTOMER_SEGMENTS}) USING (customer_id) GROUP BY 1, 2, 3)
WINDOW quarter AS (PARTITION BY order_year, order_quarter)"""

_EARLIER_ORDERS = with_raw_orders_filter(
    "_ingest_timestamp < TIMESTAMPTZ '2026-03-16 00:00:00+00'", SILVER_ORDERS
)

_REVENUE_SNAPSHOT_CTES = f"""
WITH stale AS ({daily_revenue_sql(_EARLIER_ORDERS)}), fresh AS ({DAILY_REVENUE}),
recomputed AS (SELECT * FROM fresh QUALIFY rank() OVER (ORDER BY order_year DESC, order_month DESC) = 1)"""

_GROUP_JOIN_CONDITION = """a.order_date = b.order_date AND a.channel_group = b.channel_group
    AND a.category IS NOT DISTINCT FROM b.category AND a.revenue_band = b.revenue_band"""

_MERGED = f"SELECT a.* FROM stale a ANTI JOIN recomputed b ON {_GROUP_JOIN_CONDITION} UNION ALL SELECT * FROM recomputed"

REFRESH_LATEST_MONTH = f"{_REVENUE_SNAPSHOT_CTES} {_MERGED}"

RECONCILE_GOLD_WITH_SILVER = f"""
SELECT order_year, order_month, sum(in_silver)::BIGINT AS silver_count, {money_sum_sql("silver_amount")} AS silver_revenue,
    sum(in_gold)::BIGINT AS gold_count, {money_sum_sql("gold_amount")} AS gold_revenue,
    silver_count = gold_count AND silver_revenue = gold_revenue AS is_equal
FROM (SELECT order_year, order_month, 1 AS in_silver, total_amount AS silver_amount, 0 AS in_gold, 0 AS gold_amount
    FROM ({SILVER_ORDERS})
    UNION ALL SELECT order_year, order_month, 0, 0, order_count, total_revenue FROM ({REFRESH_LATEST_MONTH}))
GROUP BY 1, 2"""

REFRESH_CHANGED_DAYS = f"""
WITH changed AS (SELECT * FROM ({SILVER_ORDERS}) WHERE _ingest_timestamp >= TIMESTAMP '2026-03-16'),
touched AS (
    SELECT order_date::DATE FROM changed
    UNION SELECT order_date::DATE FROM ({_EARLIER_ORDERS}) WHERE order_id IN (SELECT order_id FROM changed))
SELECT *, order_date IN (SELECT * FROM touched) AS is_refreshed FROM ({DAILY_REVENUE})"""

TABLE_WRITE_HISTORY = f"""{_REVENUE_SNAPSHOT_CTES},
merged AS (SELECT count(*) AS row_count, coalesce(sum(order_count), 0)::BIGINT AS orders FROM ({_MERGED}))
SELECT 0::BIGINT AS version, 'overwrite' AS operation, count(*) AS rows_inserted, 0::BIGINT AS rows_updated,
    count(*) AS row_count, coalesce(sum(order_count), 0)::BIGINT AS orders FROM stale
UNION ALL SELECT 1, 'merge', (SELECT count(*) FROM recomputed a ANTI JOIN stale b ON {_GROUP_JOIN_CONDITION}),
    (SELECT count(*) FROM recomputed a SEMI JOIN stale b ON {_GROUP_JOIN_CONDITION}), * FROM merged
UNION ALL SELECT 2, 'compact', 0, 0, * FROM merged"""

DIFF_TABLE_VERSIONS = f"""{_REVENUE_SNAPSHOT_CTES}
SELECT coalesce(a.order_date, b.order_date) AS order_date, coalesce(a.channel_group, b.channel_group) AS channel_group,
    coalesce(a.category, b.category) AS category, coalesce(a.revenue_band, b.revenue_band) AS revenue_band,
    CASE WHEN a.order_count IS NULL THEN 'added' WHEN b.order_count IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    a.order_count AS old_order_count, b.order_count AS new_order_count,
    a.total_revenue AS old_revenue, b.total_revenue AS new_revenue
FROM stale a FULL JOIN fresh b ON {_GROUP_JOIN_CONDITION}
WHERE a.order_count IS DISTINCT FROM b.order_count OR a.total_revenue IS DISTINCT FROM b.total_revenue"""


def _count_duplicate_keys_sql(relation: str) -> str:
    return f"(SELECT count(*) FILTER (copies > 1) FROM (SELECT count(*) AS copies FROM {relation} GROUP BY order_id))"


CHECK_TABLE_CONTRACTS = f"""
WITH silver AS ({SILVER_ORDERS}), gold AS ({DAILY_REVENUE}), scd1 AS ({SCD1_SOFT_DELETE}), scd2 AS ({SCD2_CLOSE_APPEND})
SELECT *, violations = 0 AS passed FROM (
    SELECT 'silver_not_empty' AS check_name, count(*) AS rows_checked, (count(*) = 0)::BIGINT AS violations FROM silver
    UNION ALL SELECT 'silver_valid_rows', count(*), count(*) FILTER (order_id IS NULL OR total_amount <= 0) FROM silver
    UNION ALL SELECT 'silver_unique_key', count(*), {_count_duplicate_keys_sql("silver")} FROM silver
    UNION ALL SELECT 'gold_order_count', count(*),
        abs(coalesce(sum(order_count), 0) - (SELECT count(*) FROM silver))::BIGINT FROM gold
    UNION ALL SELECT 'gold_revenue', count(*), coalesce(abs({exact_sum_sql("total_revenue")}
        - (SELECT {exact_sum_sql("total_amount")} FROM silver)) > 0.005 * count(*), false)::BIGINT FROM gold
    UNION ALL SELECT 'scd1_unique_key', count(*), {_count_duplicate_keys_sql("scd1")} FROM scd1
    UNION ALL SELECT 'scd2_single_current', count(*), {_count_duplicate_keys_sql("scd2 WHERE is_current")} FROM scd2)"""
