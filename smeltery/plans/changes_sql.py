"""DuckDB SQL equivalents of the plans in `changes`."""

from smeltery.plans.cleaning_sql import SILVER_ORDERS, order_by_desc, timestamp

FLAT_CHANGES = f"""
SELECT coalesce(c.after.order_id, c.before.order_id) AS order_id, op, ts_ms,
    make_timestamp(1000 * CASE WHEN ts_ms BETWEEN -62135596800000 AND 253402300799999 THEN ts_ms END) AS event_ts,
    c.after.customer_id, c.after.status, c.after.total_amount, {timestamp("c.after.updated_at")} AS updated_at,
    delivery_no
FROM order_changes c"""


def _deduplicate_changes_sql(dedup_keys: str) -> str:
    return f"""
SELECT *, count(*) OVER (PARTITION BY {dedup_keys}) AS copies FROM ({FLAT_CHANGES})
WHERE order_id IS NOT NULL AND op IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {dedup_keys}
    ORDER BY op = 'DELETE' DESC, {order_by_desc("op customer_id status total_amount updated_at")}) = 1"""


CHANGE_LOG = f"SELECT * EXCLUDE (delivery_no) FROM ({_deduplicate_changes_sql('order_id, ts_ms')})"

CHANGE_OP_COUNTS = "SELECT op, count(*) AS changes FROM order_changes GROUP BY 1"

LATEST_CHANGE = f"""
SELECT * EXCLUDE (copies), min(event_ts) OVER (PARTITION BY order_id) AS first_change_ts FROM ({CHANGE_LOG})
QUALIFY ts_ms = max(ts_ms) OVER (PARTITION BY order_id)"""

_BATCH_LOG = _deduplicate_changes_sql("delivery_no, order_id, ts_ms")

_MERGE_STEPS = f"""
WITH latest AS (SELECT * FROM ({_BATCH_LOG}) QUALIFY ts_ms = max(ts_ms) OVER (PARTITION BY delivery_no, order_id)),
born AS (SELECT *, min(delivery_no) FILTER (op <> 'DELETE') OVER (PARTITION BY order_id) AS born_in FROM latest)
SELECT *, CASE WHEN born_in IS NULL OR delivery_no < born_in THEN 'unknown_delete'
    WHEN delivery_no = born_in THEN 'inserted'
    WHEN EXISTS (SELECT 1 FROM latest l WHERE l.order_id = b.order_id AND l.delivery_no >= b.born_in
        AND l.delivery_no < b.delivery_no AND l.ts_ms >= b.ts_ms) THEN 'stale'
    WHEN op = 'DELETE' THEN 'soft_deleted' ELSE 'updated' END AS step
FROM born b"""

SCD1_SOFT_DELETE = f"""
WITH applied AS (SELECT * FROM ({_MERGE_STEPS}) WHERE step IN ('inserted', 'updated', 'soft_deleted')),
content AS (
    SELECT * FROM applied WHERE op <> 'DELETE' QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY order_id)),
marks AS (SELECT * FROM applied QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY order_id))
SELECT order_id, content.customer_id, content.status, content.total_amount, content.updated_at,
    marks.op = 'DELETE' AS _is_deleted, marks.event_ts AS _event_ts
FROM content JOIN marks USING (order_id)"""

SCD1_MERGE_ACTIONS = f"""
WITH counted AS (
    SELECT delivery_no, count(*) FILTER (step = 'inserted') AS inserted,
        count(*) FILTER (step = 'unknown_delete') AS unknown_deletes, count(*) FILTER (step = 'updated') AS updated,
        count(*) FILTER (step = 'soft_deleted') AS soft_deleted, count(*) FILTER (step = 'stale') AS stale
    FROM (SELECT DISTINCT delivery_no FROM order_changes) LEFT JOIN ({_MERGE_STEPS}) USING (delivery_no) GROUP BY 1)
SELECT *, (sum(inserted) OVER so_far - inserted - updated - soft_deleted - stale)::BIGINT AS untouched,
    sum(inserted) OVER so_far::BIGINT AS table_rows
FROM counted WINDOW so_far AS (ORDER BY delivery_no)"""

SCD2_CLOSE_APPEND = f"""
WITH log AS ({_BATCH_LOG}),
closings AS (
    SELECT order_id, delivery_no, lead(min(event_ts)) OVER (PARTITION BY order_id ORDER BY delivery_no) AS closed_at
    FROM log GROUP BY 1, 2)
SELECT order_id, customer_id, status, total_amount, updated_at, event_ts AS effective_start,
    coalesce(lead(event_ts) OVER (PARTITION BY order_id, delivery_no ORDER BY ts_ms), closed_at) AS effective_end,
    effective_end IS NULL AS is_current, op AS _cdc_operation
FROM log JOIN closings USING (order_id, delivery_no) QUALIFY op <> 'DELETE'"""

SCD1_SEQUENCED = f"""
SELECT order_id, event_ts, customer_id, status, total_amount, updated_at FROM ({LATEST_CHANGE}) WHERE op <> 'DELETE'"""

SCD2_SEQUENCED = f"""
SELECT order_id, customer_id, status, total_amount, updated_at, event_ts AS effective_start,
    lead(event_ts) OVER (PARTITION BY order_id ORDER BY ts_ms) AS effective_end, effective_end IS NULL AS is_current
FROM ({CHANGE_LOG}) QUALIFY op <> 'DELETE'"""

CURRENT_STATUS_COUNTS = f"SELECT _is_deleted, status, count(*) AS orders FROM ({SCD1_SOFT_DELETE}) GROUP BY 1, 2"

BUSIEST_ORDER_HISTORIES = f"""
SELECT * EXCLUDE (customer_id, updated_at, versions)
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS versions FROM ({SCD2_CLOSE_APPEND}))
QUALIFY dense_rank() OVER (ORDER BY versions DESC, order_id) <= 3"""

AUDIT_ORDER_HISTORY = f"""
WITH history AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, coalesce(effective_end, 'infinity') AS reach FROM ({SCD2_CLOSE_APPEND})),
marked AS (
    SELECT *, EXISTS (SELECT 1 FROM history o WHERE o.order_id = h.order_id AND o.id <> h.id
        AND greatest(o.effective_start, h.effective_start) < least(o.reach, h.reach)) AS has_overlap
    FROM history h)
SELECT order_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
    count(*) FILTER (effective_end < effective_start) AS inverted_versions,
    count(*) - count(DISTINCT effective_start) AS repeated_starts, count(*) FILTER (has_overlap) AS overlapping_versions
FROM marked GROUP BY 1
HAVING current_versions > 1 OR inverted_versions > 0 OR repeated_starts > 0 OR overlapping_versions > 0"""

LATE_CHANGES = f"""
WITH log AS ({_BATCH_LOG}),
lagged AS (
    SELECT *, (SELECT max(e.ts_ms) FROM log e WHERE e.order_id = c.order_id AND e.delivery_no < c.delivery_no) - ts_ms
        AS behind
    FROM log c)
SELECT delivery_no, sum(copies)::BIGINT AS changes, sum(if(behind >= 0, copies, 0))::BIGINT AS late_changes,
    count(DISTINCT order_id) FILTER (behind >= 0) AS late_keys, max(behind) FILTER (behind >= 0) AS max_lag_ms
FROM lagged GROUP BY 1"""

ORDERS_AS_OF = f"""
SELECT * EXCLUDE (effective_end, is_current) FROM ({SCD2_SEQUENCED})
WHERE effective_start <= TIMESTAMP '2026-03-01' AND (is_current OR effective_end > TIMESTAMP '2026-03-01')"""

DAILY_STATUS_BACKLOG = f"""
WITH days AS (
    SELECT unnest(generate_series(min(event_ts)::DATE, max(event_ts)::DATE, INTERVAL 1 DAY))::DATE AS status_date
    FROM ({CHANGE_LOG}))
SELECT status_date, status, count(*) AS orders
FROM days JOIN ({SCD2_SEQUENCED})
    ON effective_start < status_date + 1 AND coalesce(effective_end, 'infinity') >= status_date + 1
GROUP BY 1, 2"""

STATUS_TRANSITIONS = f"""
WITH states AS (SELECT *, CASE op WHEN 'DELETE' THEN '(deleted)' ELSE status END AS state FROM ({CHANGE_LOG})),
moves AS (
    SELECT order_id, lag(state) OVER life AS from_state, state AS to_state, ts_ms - lag(ts_ms) OVER life AS waited
    FROM states WINDOW life AS (PARTITION BY order_id ORDER BY ts_ms))
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT order_id) AS orders,
    sum(waited)::DOUBLE / count(*) / 3600000 AS mean_hours
FROM moves WHERE waited IS NOT NULL GROUP BY 1, 2"""

RECONCILE_ORDERS_WITH_CHANGES = f"""
SELECT f.order_id,
    CASE WHEN op = 'DELETE' THEN if(s.order_id IS NULL, 'deleted', 'deleted_but_in_silver')
        WHEN s.order_id IS NULL THEN 'missing_in_silver'
        WHEN f.status IS NOT DISTINCT FROM s.status AND abs(f.total_amount - s.total_amount) < 0.005 THEN 'equal'
        ELSE 'differs' END AS verdict,
    f.status AS feed_status, s.status AS silver_status, f.total_amount AS feed_amount, s.total_amount AS silver_amount
FROM ({LATEST_CHANGE}) f LEFT JOIN ({SILVER_ORDERS}) s ON f.order_id = s.order_id"""

_OFFER_PRECEDENCE = "is_delete product_name category base_price supplier_name warehouse_qty reorder_point lead_days"

SUPPLIER_OFFER_HISTORY = f"""
WITH counted AS (
    SELECT *, is_active IS FALSE AS is_delete FROM product_catalog
    WHERE product_id IS NOT NULL AND supplier_id IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, supplier_id, last_updated ORDER BY {order_by_desc(_OFFER_PRECEDENCE)}) = 1)
SELECT product_id, supplier_id, base_price, warehouse_qty, lead_days, last_updated AS valid_from,
    lead(last_updated) OVER (PARTITION BY product_id, supplier_id ORDER BY last_updated) AS valid_to,
    valid_to IS NULL AS is_current
FROM counted QUALIFY NOT is_delete"""
