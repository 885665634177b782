"""DuckDB reference queries over the archived lines for the `ingestion` plans with exact results."""

from smeltery.plans.cleaning_sql import double, integer, timestamp

_ORDER_COLUMNS = """order_id customer_id product_id product_name category quantity unit_price total_amount order_date
    status payment_type channel customer_email customer_city customer_state discount_pct""".split()
_ORDER_CONVERSIONS = {
    "quantity": integer,
    "unit_price": double,
    "total_amount": double,
    "order_date": timestamp,
    "discount_pct": integer,
}


def _non_blank_lines_sql(archive_name: str) -> str:
    return f"""
SELECT file_name, line_no, min(delivery_no) OVER (PARTITION BY file_name) AS delivery_no, line_text
FROM {archive_name} QUALIFY trim(line_text) <> ''"""


_CELLS = """list_transform(regexp_extract_all('|' || line_text, '[|]("(?:[^"]|"")*"|[^|]*)', 1),
    lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), ''))"""

_SPLIT_LINES = f"""
SELECT *, first(cells) OVER file AS header, row_number() OVER file > 1 AS is_data
FROM (SELECT *, {_CELLS} AS cells FROM ({_non_blank_lines_sql("order_file_lines")}))
WINDOW file AS (PARTITION BY file_name ORDER BY line_no)"""

ORDER_CELLS = f"""
SELECT {", ".join(f"cells[list_position(header, '{name}')] AS {name}" for name in _ORDER_COLUMNS)},
    file_name AS _source_file, delivery_no
FROM ({_SPLIT_LINES}) WHERE is_data"""

INGEST_ORDER_FILES = f"""
SELECT {", ".join(f"{_ORDER_CONVERSIONS.get(name, str)('c.' + name)} AS {name}" for name in _ORDER_COLUMNS)},
    {" OR ".join(f"(c.{name} IS NOT NULL AND {cast('c.' + name)} IS NULL)" for name, cast in _ORDER_CONVERSIONS.items())}
        AS is_rescued,
    _source_file
FROM ({ORDER_CELLS}) c"""

REFRESH_TYPED_ORDERS = (
    f"SELECT * EXCLUDE (discount_pct, is_rescued) FROM ({INGEST_ORDER_FILES})"
)

RESCUED_ORDER_VALUES = f"WITH lines AS ({ORDER_CELLS}) " + " UNION ALL ".join(
    f"""SELECT _source_file, '{name}' AS column_name, {name} AS raw_value, count(*) AS cells
        FROM lines WHERE {name} IS NOT NULL AND {cast(name)} IS NULL GROUP BY 1, 3"""
    for name, cast in _ORDER_CONVERSIONS.items()
)

_HEADERS = """
SELECT file_name, min(delivery_no) AS delivery_no,
    greatest(count(*) FILTER (trim(line_text) <> '') - 1, 0) AS data_lines,
    coalesce(string_split(arg_min(line_text, line_no) FILTER (trim(line_text) <> ''), '|'), []) AS header
FROM order_file_lines GROUP BY 1"""

LOAD_NEW_ORDER_FILES = f"""
WITH files AS (SELECT *, dense_rank() OVER (ORDER BY delivery_no) AS landed FROM ({_HEADERS})),
runs AS (SELECT unnest(generate_series(1, coalesce(max(landed), 0) + 1))::INTEGER AS run_no FROM files)
SELECT run_no, count(*) FILTER (landed = run_no) AS files_loaded, count(*) FILTER (landed < run_no) AS files_skipped,
    coalesce(sum(data_lines) FILTER (landed = run_no), 0)::BIGINT AS rows_loaded,
    coalesce(sum(data_lines), 0)::BIGINT AS table_rows, list_unique(flatten(list(header)))::INTEGER AS table_columns
FROM runs LEFT JOIN files ON landed <= run_no GROUP BY 1"""

ORDER_HEADER_DRIFT = f"""
WITH files AS ({_HEADERS}),
compared AS (
    SELECT *, coalesce((SELECT flatten(list(e.header)) FROM files e WHERE e.delivery_no < f.delivery_no), []) AS known,
        (SELECT header FROM files ORDER BY delivery_no, file_name LIMIT 1) AS original
    FROM files f)
SELECT file_name, delivery_no, len(header)::INTEGER AS column_count,
    coalesce(array_to_string(list_sort(list_distinct([n FOR n IN header IF NOT list_contains(known, n)])), ','), '')
        AS added_columns,
    coalesce(array_to_string(list_sort(list_distinct([n FOR n IN known IF NOT list_contains(header, n)])), ','), '')
        AS missing_columns,
    [n FOR n, i IN header IF list_contains(original, n) AND list_position(header, n) = i]
        <> [n FOR n, i IN original IF list_contains(header, n) AND list_position(original, n) = i] AS is_reordered
FROM compared"""

_NARROWEST_TYPE = f"""CASE WHEN count(cell) = 0 THEN 'string'
    WHEN count({integer("cell")}) = count(cell) THEN 'int'
    WHEN count({integer("cell", "BIGINT")}) = count(cell) THEN 'bigint'
    WHEN count({double("cell")}) = count(cell) THEN 'double'
    WHEN count({timestamp("cell")}) = count(cell) THEN 'timestamp' ELSE 'string' END"""

INFER_ORDER_FILE_TYPES = f"""
WITH named AS (SELECT *, unnest(list_distinct(header)) AS column_name FROM ({_SPLIT_LINES})),
bound AS (
    SELECT delivery_no, column_name, if(is_data, cells[list_position(header, column_name)], NULL) AS cell FROM named),
own AS (
    SELECT delivery_no, column_name, count(cell) AS filled_cells, {_NARROWEST_TYPE} AS inferred_type
    FROM bound GROUP BY 1, 2)
SELECT own.*, {_NARROWEST_TYPE} AS merged_type
FROM own JOIN bound ON bound.column_name = own.column_name AND bound.delivery_no <= own.delivery_no
GROUP BY 1, 2, 3, 4"""


def _json_objects_sql(archive_name: str) -> str:
    return f"""
SELECT *, CASE WHEN starts_with(trim(line_text), '{{') THEN try_cast(line_text AS JSON) END AS body
FROM ({_non_blank_lines_sql(archive_name)})"""


def _parse_json_fields_sql(
    archive_name: str, column_paths: dict[str, str], casts: dict
) -> str:
    """Build SQL that parses the JSON objects in an archive into columns.

    `column_paths` maps column names to JSON paths. `casts` maps the paths that need a cast to its SQL builder.
    """
    raw_exprs = {
        path: f"json_extract_string(body, '$.{path}')" for path in column_paths.values()
    }
    select_exprs = [
        f"{casts.get(path, str)(raw_exprs[path])} AS {name}"
        for name, path in column_paths.items()
    ]
    rescue_checks = [
        f"({raw_exprs[path]} IS NOT NULL AND {cast(raw_exprs[path])} IS NULL)"
        for path, cast in casts.items()
    ]
    struct_fields = sorted({path.split(".")[0] for path in raw_exprs if "." in path})
    rescue_checks += [
        f"coalesce(json_type(body, '$.{field}'), 'NULL') NOT IN ('OBJECT', 'NULL')"
        for field in struct_fields
    ]
    return f"""
SELECT {", ".join(select_exprs)}, body IS NULL OR {" OR ".join(rescue_checks)} AS is_rescued, file_name AS _source_file, delivery_no
FROM ({_json_objects_sql(archive_name)})"""


_EVENT_PATHS = """event_id event_type event_time platform search_query referrer
    user.user_id user.session_id user.device_type user.browser user.country user.city
    product.product_id product.product_name product.category product.price product.in_stock""".split()

EVENT_VALUES = _parse_json_fields_sql(
    "event_file_lines",
    {path.split(".")[-1].replace("price", "unit_price"): path for path in _EVENT_PATHS},
    {
        "event_time": timestamp,
        "product.price": double,
        "product.in_stock": lambda expr: f"CASE trim({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    },
)

INGEST_EVENT_FILES = f"SELECT * EXCLUDE (delivery_no) FROM ({EVENT_VALUES})"

SNAPSHOT_EVENT_FILES = f"""
SELECT event_id, event_type, event_time, platform, user_id, device_type, product_id, unit_price AS product_price,
    _source_file
FROM ({EVENT_VALUES})"""

_CHANGE_PATHS = """op ts_ms before.order_id before.customer_id before.status before.total_amount before.updated_at
    after.order_id after.customer_id after.status after.total_amount after.updated_at
    source.db source.schema source.table""".split()

CHANGE_VALUES = _parse_json_fields_sql(
    "change_file_lines",
    {path.replace(".", "_"): path for path in _CHANGE_PATHS},
    {
        "ts_ms": lambda expr: integer(expr, "BIGINT"),
        "before.total_amount": double,
        "after.total_amount": double,
    },
)

INGEST_CHANGE_FILES = f"SELECT * EXCLUDE (delivery_no) FROM ({CHANGE_VALUES})"

_EVENT_MEMBERS = f"""
WITH RECURSIVE members (path, value, delivery_no) AS (
    SELECT []::VARCHAR[], body, delivery_no FROM ({_json_objects_sql("event_file_lines")}) WHERE body IS NOT NULL
    UNION ALL
    SELECT list_append(path, entry.key), entry.value, delivery_no
    FROM (SELECT path, unnest(map_entries(try_cast(value AS MAP(VARCHAR, JSON)))) AS entry, delivery_no
        FROM members WHERE json_type(value) = 'OBJECT'))
SELECT array_to_string(path, '.') AS field_path, value, delivery_no
FROM members WHERE json_type(value) NOT IN ('OBJECT', 'NULL')"""

_JSON_TYPES = f"""CASE WHEN bool_and(json_type(value) = 'BOOLEAN') THEN 'boolean'
        WHEN count({integer("value::VARCHAR", "BIGINT")}) = count(*) THEN 'bigint'
        WHEN bool_and(json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double' ELSE 'string' END
        AS inferred_type,
    CASE field_path WHEN 'event_time' THEN 'timestamp' WHEN 'product.price' THEN 'double' ELSE inferred_type END
        AS final_type"""

INFER_EVENT_FILE_SCHEMA = f"""
SELECT field_path, count(*) AS filled_lines, min(delivery_no) AS first_delivery, {_JSON_TYPES}
FROM ({_EVENT_MEMBERS}) GROUP BY 1"""

LOAD_WITH_SAVED_SCHEMA = f"""
WITH listed (dataset, field_path, delivery_no, kind) AS (
    SELECT 'orders', column_name, delivery_no, inferred_type FROM ({INFER_ORDER_FILE_TYPES})
    UNION ALL SELECT 'events', field_path, delivery_no, final_type
    FROM (SELECT field_path, delivery_no, {_JSON_TYPES} FROM ({_EVENT_MEMBERS}) GROUP BY 1, 2)),
saved AS (
    SELECT dataset, field_path, arg_min(kind, delivery_no) AS saved_type, min(delivery_no) AS added_in FROM listed l
    WHERE NOT EXISTS (SELECT * FROM listed WHERE dataset = 'events' AND starts_with(field_path, l.field_path || '.'))
    GROUP BY 1, 2),
sent (dataset, field_path, cell) AS (
    SELECT 'orders', name, cells[list_position(header, name)]
    FROM (SELECT *, unnest(list_distinct(header)) AS name FROM ({_SPLIT_LINES}) WHERE is_data)
    UNION ALL SELECT 'events', field_path, json_extract_string(value, '$') FROM ({_EVENT_MEMBERS}))
SELECT saved.*, count(cell) FILTER (CASE saved_type WHEN 'int' THEN {integer("cell")} IS NOT NULL
        WHEN 'bigint' THEN {integer("cell", "BIGINT")} IS NOT NULL WHEN 'double' THEN {double("cell")} IS NOT NULL
        WHEN 'timestamp' THEN {timestamp("cell")} IS NOT NULL WHEN 'boolean' THEN trim(cell) IN ('true', 'false')
        ELSE true END) AS stored_values,
    count(cell) - stored_values AS rescued_values
FROM saved LEFT JOIN sent USING (dataset, field_path) GROUP BY 1, 2, 3, 4"""
