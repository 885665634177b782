"""DuckDB SQL equivalents of the plans in `cleaning`, querying views named after the extract's tables."""


def integer(text: str, kind: str = "INTEGER") -> str:
    """Return SQL that parses `text` as an integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({text}) AS {kind}) END"


def double(text: str) -> str:
    """Return SQL that parses `text` as a finite double, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(trim({text}) AS DOUBLE)) THEN try_cast(trim({text}) AS DOUBLE) END"""


def timestamp(text: str) -> str:
    """Return SQL that parses `text` as a UTC timestamp, or null if invalid."""
    date_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    time_pattern = "[ T]([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}([.][0-9]+)?"
    return f"""CASE WHEN regexp_full_match({text}, ' *{date_pattern}({time_pattern})? *') THEN try_cast(trim({text}) AS TIMESTAMP)
        WHEN regexp_full_match({text}, ' *{date_pattern}{time_pattern}(Z|[+-][0-9:]+) *')
        THEN {in_utc(f"try_cast(trim({text}) AS TIMESTAMPTZ)")} END"""


def in_utc(timestamp_expr: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def order_by_desc(columns: str) -> str:
    """Return an ORDER BY list that sorts by the space-separated `columns` in descending order, nulls last."""
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns.split())


def with_raw_orders_filter(condition: str, query: str) -> str:
    """Wrap `query` so that it reads only the `raw_orders` rows matching `condition`."""
    return f"""
WITH chosen_loads AS (SELECT * FROM raw_orders WHERE {condition})
SELECT * FROM (WITH raw_orders AS (SELECT * FROM chosen_loads) SELECT * FROM ({query}))"""


TYPED_ORDERS = f"""
SELECT * REPLACE ({integer("quantity")} AS quantity, {double("unit_price")} AS unit_price,
    {double("total_amount")} AS total_amount, {timestamp("order_date")} AS order_date,
    {in_utc("_ingest_timestamp")} AS _ingest_timestamp)
FROM raw_orders"""

IS_VALID_ORDER = """coalesce(order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
    AND total_amount > 0 AND quantity > 0, false)"""

VALID_ORDERS = f"""
SELECT *,
    CASE WHEN total_amount < 100 THEN 'LOW' WHEN total_amount < 500 THEN 'MEDIUM' ELSE 'HIGH' END AS revenue_band,
    status IN ('completed', 'shipped') AS is_fulfilled,
    CASE WHEN channel IN ('web', 'mobile_app') THEN 'DIGITAL' WHEN channel = 'marketplace' THEN 'MARKETPLACE'
        ELSE 'RETAIL' END AS channel_group,
    year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
    quarter(order_date)::INTEGER AS order_quarter
FROM ({TYPED_ORDERS}) WHERE {IS_VALID_ORDER}"""

_ORDER_PRECEDENCE = """_ingest_timestamp customer_id product_id product_name category quantity unit_price total_amount
    order_date status payment_type channel customer_email customer_city customer_state discount_pct _source_file"""

SILVER_ORDERS = f"""
SELECT * FROM ({VALID_ORDERS})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {order_by_desc(_ORDER_PRECEDENCE)}) = 1"""

FLAT_EVENTS = f"""
SELECT event_id, event_type, {timestamp("event_time")} AS event_time, platform, search_query, referrer,
    e.user.user_id, e.user.session_id, e.user.device_type, e.user.browser, e.user.country, e.user.city,
    product.product_id, product.product_name, product.category, product.price AS unit_price, product.in_stock,
    _source_file, {in_utc("_ingest_timestamp")} AS _ingest_timestamp
FROM raw_events e"""

VALID_EVENTS = f"""
SELECT * FROM ({FLAT_EVENTS}) WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL"""

_EVENT_PRECEDENCE = """_ingest_timestamp event_time event_type platform search_query referrer user_id session_id
    device_type browser country city product_id product_name category unit_price in_stock _source_file"""

SILVER_EVENTS = f"""
SELECT * FROM ({VALID_EVENTS})
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {order_by_desc(_EVENT_PRECEDENCE)}) = 1"""

SILVER_PRODUCTS = """
SELECT product_id, product_name, category, base_price, sum(warehouse_qty)::BIGINT AS warehouse_qty,
    count(DISTINCT supplier_id) AS active_suppliers, min(lead_days) AS min_lead_days
FROM product_catalog WHERE is_active GROUP BY 1, 2, 3, 4"""

_OFFER_PRECEDENCE = """last_updated product_name category base_price supplier_name warehouse_qty reorder_point
    lead_days is_active weight_kg country_origin"""

LATEST_SUPPLIER_ROWS = f"""
SELECT * FROM product_catalog
QUALIFY row_number() OVER (PARTITION BY product_id, supplier_id ORDER BY {order_by_desc(_OFFER_PRECEDENCE)}) = 1"""

BUILD_SILVER_LAYER = f"""
SELECT 'bronze_sales_orders' AS table_name, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'bronze_customer_events', count(*) FROM raw_events
UNION ALL SELECT 'silver_sales_orders', count(*) FROM ({SILVER_ORDERS})
UNION ALL SELECT 'silver_customer_events', count(*) FROM ({SILVER_EVENTS})
UNION ALL SELECT 'silver_products', count(*) FROM ({SILVER_PRODUCTS})
UNION ALL SELECT 'silver_dq_log', 10"""

KNOWN_STATUS = "status IN ('completed', 'pending', 'shipped', 'cancelled', 'returned')"
KNOWN_PAYMENT = "payment_type IN ('credit_card', 'debit_card', 'paypal', 'apple_pay', 'bank_transfer')"
KNOWN_CHANNEL = "channel IN ('web', 'mobile_app', 'marketplace', 'in_store')"
KNOWN_EVENT_TYPE = "event_type IN ('page_view', 'add_to_cart', 'purchase', 'search', 'wishlist_add', 'review')"
_VIOLATIONS = {
    "not_null:order_id": "order_id IS NULL",
    "not_null:customer_id": "customer_id IS NULL",
    "not_null:product_id": "product_id IS NULL",
    "not_null:total_amount": "total_amount IS NULL",
    "not_null:order_date": "order_date IS NULL",
    "positive:quantity": f"{integer('quantity')} <= 0",
    "positive:unit_price": f"{double('unit_price')} <= 0",
    "accepted_values:status": f"NOT {KNOWN_STATUS}",
    "accepted_values:payment_type": f"NOT {KNOWN_PAYMENT}",
    "accepted_values:channel": f"NOT {KNOWN_CHANNEL}",
}

ORDER_QUALITY_METRICS = " UNION ALL ".join(
    f"""SELECT 'bronze_sales_orders' AS table_name, '{check}' AS "check", count(*) FILTER ({violation}) AS bad_rows,
        count(*) AS total_rows, CASE bad_rows WHEN 0 THEN 'PASS' ELSE 'WARN' END AS status FROM raw_orders"""
    for check, violation in _VIOLATIONS.items()
)

QUARANTINE_ORDERS = f"""
SELECT * REPLACE ({in_utc("_ingest_timestamp")} AS _ingest_timestamp), concat_ws(',',
    CASE WHEN order_id IS NULL THEN 'valid_order_id' END,
    CASE WHEN customer_id IS NULL THEN 'valid_customer' END,
    CASE WHEN {timestamp("order_date")} IS NULL THEN 'valid_order_date' END,
    CASE WHEN coalesce({double("total_amount")}, 0) <= 0 THEN 'positive_amount' END,
    CASE WHEN coalesce({integer("quantity")}, 0) <= 0 THEN 'positive_quantity' END) AS failed_rules
FROM raw_orders WHERE failed_rules <> ''"""

ORDER_LOAD_ACCOUNTING = f"""
WITH assessed AS (
    SELECT *, {IS_VALID_ORDER} AS is_valid,
        row_number() OVER (PARTITION BY order_id, {IS_VALID_ORDER} ORDER BY _ingest_timestamp DESC) = 1 AS is_last
    FROM ({TYPED_ORDERS}))
SELECT _ingest_timestamp, count(*) AS rows_in, count(*) FILTER (NOT is_valid) AS rows_invalid,
    count(*) FILTER (is_valid AND is_last) AS rows_kept, count(*) FILTER (is_valid AND NOT is_last) AS rows_superseded,
    count(*) FILTER (is_valid AND order_date < _ingest_timestamp - INTERVAL 48 HOUR) AS rows_late
FROM assessed GROUP BY 1"""

ORDER_LOAD_ALERTS = f"""
SELECT {in_utc("_ingest_timestamp")} AS _ingest_timestamp, column_name, count(*) - count(cell) AS null_rows,
    count(*) AS total_rows, null_rows / total_rows AS null_share,
    sum(null_rows) OVER all_loads / sum(total_rows) OVER all_loads AS usual_share
FROM (SELECT * EXCLUDE (discount_pct, _source_file) FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (_ingest_timestamp))))
GROUP BY 1, 2 WINDOW all_loads AS (PARTITION BY column_name)
QUALIFY null_rows >= 3 AND null_share > usual_share + 0.1"""

DUPLICATE_KEYS = f"""
SELECT dataset, key_value, count(*) AS row_count
FROM (SELECT 'raw_orders' AS dataset, order_id AS key_value FROM raw_orders
    UNION ALL SELECT 'raw_events', event_id FROM raw_events
    UNION ALL SELECT 'silver_products', product_id FROM ({SILVER_PRODUCTS}))
WHERE key_value IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

ROWS_PER_FILE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, _source_file, count(*) AS row_count FROM {table} GROUP BY 2"
    for table in ("raw_orders", "raw_events", "order_changes")
)
