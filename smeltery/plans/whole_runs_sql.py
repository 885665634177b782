"""DuckDB reference queries for `whole_runs`, using the parsed files in place of the Bronze tables."""

from smeltery.plans import changes_sql, streams_sql
from smeltery.plans.cleaning_sql import SILVER_ORDERS, integer, with_raw_orders_filter
from smeltery.plans.ingestion_sql import CHANGE_VALUES, EVENT_VALUES, ORDER_CELLS
from smeltery.plans.sales_sql import EXECUTIVE_SUMMARY, money_sum_sql
from smeltery.plans.upkeep_sql import BUILD_GOLD_LAYER

_LOADED_ORDERS = f"""raw_orders AS (
    SELECT * REPLACE ({integer("discount_pct")} AS discount_pct), to_timestamp(delivery_no) AS _ingest_timestamp
    FROM ({ORDER_CELLS}))"""

_LOADED_EVENTS = f"""raw_events AS (
    SELECT event_id, event_type, event_time::VARCHAR AS event_time, platform, search_query, referrer,
        struct_pack(user_id, session_id, device_type, browser, country, city) AS "user",
        struct_pack(product_id, product_name, category, price := unit_price, in_stock := in_stock) AS product,
        _source_file, to_timestamp(delivery_no) AS _ingest_timestamp
    FROM ({EVENT_VALUES}))"""

_LOADED_CHANGES = f"""order_changes AS (
    SELECT op, ts_ms, struct_pack(order_id := before_order_id) AS before,
        struct_pack(order_id := after_order_id, customer_id := after_customer_id, status := after_status,
            total_amount := after_total_amount, updated_at := after_updated_at) AS after, delivery_no
    FROM ({CHANGE_VALUES}))"""

RUN_END_TO_END = f"WITH {_LOADED_ORDERS} SELECT * FROM ({EXECUTIVE_SUMMARY})"

_DECLARED_TABLES = {
    "bronze_sales_orders": "SELECT * FROM raw_orders",
    "bronze_customer_events": "SELECT * FROM raw_events",
    "bronze_orders_cdc": "SELECT * FROM order_changes",
    "silver_sales_orders": streams_sql.STREAM_SILVER_ORDERS,
    "silver_customer_events": streams_sql.STREAM_SILVER_EVENTS,
    "silver_orders_scd1": changes_sql.SCD1_SEQUENCED,
    "silver_orders_scd2": changes_sql.SCD2_SEQUENCED,
    "gold_daily_revenue_by_channel": streams_sql.DAILY_CHANNEL_REVENUE,
    "gold_product_performance": streams_sql.PRODUCT_RANK,
    "gold_event_funnel": streams_sql.EVENT_FUNNEL,
}

REFRESH_DECLARED_TABLES = (
    f"WITH {_LOADED_ORDERS}, {_LOADED_EVENTS}, {_LOADED_CHANGES} "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
        for name, query in _DECLARED_TABLES.items()
    )
)

APPLY_CHANGE_FEED = f"""
WITH {_LOADED_CHANGES}
SELECT * REPLACE (coalesce(versions, 0) AS versions)
FROM ({changes_sql.SCD1_SOFT_DELETE})
FULL JOIN (
    SELECT order_id, count(*) AS versions, any_value(effective_start) FILTER (is_current) AS open_since
    FROM ({changes_sql.SCD2_CLOSE_APPEND}) GROUP BY 1) USING (order_id)"""

_LAYER_TOTALS = f"""{BUILD_GOLD_LAYER}
UNION ALL SELECT 'silver_sales_orders', count(*), coalesce({money_sum_sql()}, 0) FROM ({SILVER_ORDERS})"""

RUN_INCREMENTAL_LAYERS = " UNION ALL ".join(
    f"SELECT {batch_no} AS batch_no, * FROM ({with_raw_orders_filter(f"_ingest_timestamp < '{cutoff}'", _LAYER_TOTALS)})"
    for batch_no, cutoff in enumerate(
        ["2026-03-01", "2026-03-16", "2026-04-01", "infinity"], 1
    )
)
