"""A small extract covering edge cases. All people, addresses and malformed lines are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from smeltery.retail.formats import ORDER
from tests.support import parse_utc

MARCH_MILLIS = 1_772_323_200_000
DAY_MILLIS = 86_400_000


def write_extract(folder: Path, like: Path, *, empty: bool = False) -> Path:
    """Write the test tables using the schemas of the extract at `like`. If `empty` is set, write no rows."""
    tables = {
        "raw_orders": _make_orders(),
        "raw_events": _make_events(),
        "order_changes": _make_changes(),
        "product_catalog": _make_catalog(),
        "order_file_lines": _make_archive_lines(_make_order_files()),
        "event_file_lines": _make_archive_lines(_make_event_files()),
        "change_file_lines": _make_archive_lines(_make_change_files()),
        "table_lineage": _make_lineage(),
        "tag_settings": _settings(),
        "reader_groups": _make_reader_groups(),
    }
    for name, rows in tables.items():
        schema = pq.read_schema(like / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, schema),
            folder / f"{name}.parquet",
        )
    return folder


def _make_order(order_id, loaded="2026-03-01", **fields):
    defaults = "C1|P1|Tray|Kitchen|1|10.00|10.00|2026-02-10 10:00:00|completed|paypal|web|ada@shop.example|Elmstow|NY"
    row = dict(zip(ORDER.names, [order_id, *defaults.split("|")]))
    return (
        row
        | {"_source_file": f"{loaded}.csv", "_ingest_timestamp": parse_utc(loaded)}
        | fields
    )


def _make_orders():
    amounts = [
        "99.99",
        "100",
        "499.995",
        "5e2",
        " 1.005 ",
        "+.5",
        "7.",
        "0.001",
        "123456789012.345",
    ]
    invalid_amounts = [
        None,
        "",
        "0",
        "-1",
        "NaN",
        "Infinity",
        "1e999",
        "$5",
        "1,5",
        "1.2.3",
        "10d",
    ]
    quantities = [
        " 2 ",
        "+3",
        "2147483647",
        "2147483647",
        "2147483648",
        "2.5",
        "0",
        "two",
        None,
    ]
    dates = [
        "2025-12-31T23:30:00-01:00",
        "2026-01-01T00:30:00+01:00",
        "2025-06-01",
        " 2025-09-30 23:59:59.999999 ",
    ]
    invalid_dates = [
        None,
        "2025-02-30",
        "31/01/2025",
        "now",
        "10:00:00",
        "2025-01-01 25:00:00",
    ]
    emails = [None, "", "a", "no-at", "a@b@c", "@x", "é😀z@Ü.example"]
    states = [None, "ny", " NY", "FL", "TX", "CA", "WA", "OR", "NV", "AZ", "UT", "NJ"]
    values_by_column = {
        "total_amount": amounts + invalid_amounts,
        "quantity": quantities,
        "order_date": dates + invalid_dates,
        "customer_email": emails,
        "customer_state": states,
        "status": [None, "Completed", "pending", "shipped"],
        "channel": [None, "marketplace", "kiosk"],
        "category": [None, "", "kitchen"],
        "product_id": [None, "P2", "P3", "P4", "P5", "P9"],
    }
    return [
        *(
            _make_order(f"{column}{i}", customer_id=f"C{i}", **{column: value})
            for column, values in values_by_column.items()
            for i, value in enumerate(values)
        ),
        *[_make_order("copied", customer_id="")] * 30,
        *[_make_order(None, "2026-03-02", customer_id=None)] * 4,
        _make_order("tied", customer_city=None),
        _make_order("tied", customer_city="～"),
        _make_order("tied", customer_city="😀"),
        _make_order("moved", order_date="2026-03-05", category="Garden"),
        _make_order(
            "moved", "2026-03-16", order_date="2026-03-20", category=None, status=None
        ),
        _make_order("resent broken", order_date="2026-03-06", category=None),
        _make_order("resent broken", "2026-04-06", quantity="-1"),
        _make_order("same group", "2026-04-06", order_date="2026-03-06", category=None),
        _make_order("late", "2026-04-06", order_date="2025-06-01"),
        _make_order("worthless", category="Dust", total_amount="0.004"),
    ]


def _make_event(
    event_id,
    event_type,
    event_time,
    session_id="S1",
    device_type="mobile",
    loaded="2026-03-01",
    **fields,
):
    return {
        "event_id": event_id,
        "event_type": event_type,
        "event_time": event_time,
        "user": {"user_id": "U1", "session_id": session_id, "device_type": device_type},
        "product": {"product_id": "P1", "price": 9.5, "in_stock": True},
        "_source_file": "events.json",
        "_ingest_timestamp": parse_utc(loaded),
    } | fields


def _make_events():
    funnels = {
        "whole": "vcp",
        "cart first": "cvp",
        "buys early": "vpc",
        "twice": "cvpcp",
        "no view": "cp",
        None: "vc",
    }
    event_types = {"v": "page_view", "c": "add_to_cart", "p": "purchase"}
    return [
        *(
            _make_event(
                f"{session_id}{position}",
                event_types[step],
                f"2026-02-01T23:59:0{position}",
                session_id,
            )
            for session_id, steps in funnels.items()
            for position, step in enumerate(steps)
        ),
        *(
            _make_event(f"instant {name}", name, "2026-02-02", "instant", None)
            for name in event_types.values()
        ),
        _make_event(
            "instant view on a tablet", "page_view", "2026-02-02", "instant", "tablet"
        ),
        *[
            _make_event(
                "copied",
                "search",
                "2026-02-28T23:00:00-05:00",
                user={"user_id": ""},
                product=None,
            )
        ]
        * 9,
        _make_event("retried", "page_view", "2026-02-03T10:00:00"),
        _make_event("retried", "page_view", "2026-02-04T10:00:00", search_query=""),
        _make_event("retried", "page_view", "soon", loaded="2026-03-02"),
        _make_event(None, "swipe", "2026-02-05"),
        _make_event("nobody", None, "2026-02-05", user=None),
    ]


def _make_change(
    delivery_no, operation, order_id, offset_ms, status="pending", amount=10.0
):
    row_image = {
        "order_id": order_id,
        "status": status,
        "total_amount": amount,
        "updated_at": "2026-02-01T10:00:00Z",
    }
    return {
        "op": operation,
        "ts_ms": None if offset_ms is None else MARCH_MILLIS + offset_ms,
        "before" if operation == "DELETE" else "after": row_image,
        "_source_file": f"changes{delivery_no}.json",
        "delivery_no": delivery_no,
    }


def _make_changes():
    return [
        _make_change(1, "INSERT", "copied", -3 * DAY_MILLIS),
        _make_change(1, "UPDATE", "copied", 0, "completed", 10.004),
        _make_change(2, "UPDATE", "copied", 0, "completed", 10.004),
        _make_change(4, "UPDATE", "copied", -DAY_MILLIS, None),
        _make_change(1, "DELETE", "tied", 5),
        _make_change(2, "INSERT", "tied", -5),
        _make_change(1, "INSERT", "moved", 1),
        _make_change(2, "DELETE", "moved", 2),
        _make_change(2, "UPDATE", "moved", 2, "shipped"),
        _make_change(4, "delete", "moved", 2 * DAY_MILLIS, "returned", None),
        _make_change(1, "SNAPSHOT", "gone", -1),
        _make_change(1, "DELETE", "gone", 4 * DAY_MILLIS),
        _make_change(1, "INSERT", "unknown", 7, amount=1.0),
        _make_change(1, "INSERT", "unknown", 7, amount=2.0),
        *(
            _make_change(
                1 + step % 2, "UPDATE", "busy", step * 100_000, f"step {step % 3}"
            )
            for step in range(20)
        ),
        _make_change(7, None, "copied", 9),
        _make_change(7, "UPDATE", None, 9),
        _make_change(7, "UPDATE", "copied", None),
        _make_change(7, "UPDATE", "copied", 2**62),
    ]


def _make_catalog():
    columns = "product_id base_price supplier_id warehouse_qty lead_days is_active last_updated".split()
    rows = [
        ("P1", 9.5, "S1", 5, 3, True, "2026-01-01"),
        ("P1", 9.5, "S1", 5, 3, True, "2026-01-01"),
        ("P1", 9.5, "S1", 6, 3, False, None),
        ("P1", 9.9, None, -2, None, True, "2026-01-02"),
        ("P1", None, None, 1, 2, None, "2026-01-02"),
        ("P2", 1.0, "S1", None, 4, True, None),
        ("P3", 1.0, "S2", 9, 1, False, "2026-01-01"),
        ("P4", 1.0, "S2", 1, 30, True, "2026-01-01"),
        ("P5", 1.0, "S2", 0, None, True, "2026-01-01"),
    ]
    return [dict(zip(columns, row)) for row in rows]


def _make_archive_lines(files):
    """Build archive rows in which only a file's last line has its actual (lowest) delivery number."""
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "delivery_no": delivery_no + (line_no < len(lines)),
            "line_text": line,
        }
        for (delivery_no, name), lines in files.items()
        for line_no, line in reversed(list(enumerate(lines, 1)))
    ]


def _make_order_files():
    header = "order_id|customer_id|product_name|quantity|total_amount|order_date|status"
    return {
        (1, "z.csv"): [
            header,
            "O1|C1|Tray|1|10|2025-01-01|pending",
            "",
            "O2|C2| é |2|20|2025-04-01|shipped",
        ],
        (1, "header_only.csv"): [f"{header}|note"],
        (2, "blank.csv"): ["", "   "],
        (3, "a"): [
            "",
            f"{header}|discount_pct",
            'O3|C1|"Tray | ""XL"""| 3 |30.5|2025-07-01T00:00:00+02:00|completed|5',
            'O4|C3|""|many|NaN|31/01/2025|completed|half',
            "O5|C3|back\\slash|99999999999",
            "O6|C3|Hook|1|5|2025-07-02|completed|0|surplus|cells",
            "|||",
            header,
        ],
        (5, "B.txt"): ["status|order_date|total_amount|quantity|customer_id|order_id"]
        + ["completed|2025-01-02|11|1|C1|O1"] * 3,
    }


def _make_event_files():
    def event_json(event_id, **fields):
        user = {"user_id": "U1", "device_type": "mobile"}
        defaults = {
            "event_id": event_id,
            "event_type": "page_view",
            "event_time": "2026-02-01T10:00:00",
            "user": user,
        }
        return json.dumps(defaults | fields)

    return {
        (1, "b.json"): [
            event_json("E1", product={"price": 5, "in_stock": True}),
            "",
            event_json("E2", search_query='é "😀"\\'),
        ],
        (2, "blank.json"): [" "],
        (3, "a.json"): [
            event_json(
                "E3",
                product={"price": " 7.5 ", "in_stock": "false"},
                campaign="spring",
                referrer="",
            ),
            event_json(
                "E4", product={"price": "free", "in_stock": "maybe"}, event_time="soon"
            ),
            event_json(
                "E5", product=None, user="nobody", tags=[{"a": 1}], ratio=1, empty={}
            ),
            event_json(
                "E6",
                user={"user_id": "U2", "app": {"build": {"major": {"number": 7}}}},
                ratio=0.5,
                huge=2**70,
            ),
            event_json("E7")[:-1],
            event_json("E8") + " and more",
            "plain text",
            "[1, 2]",
            "null",
            "{}",
        ],
    }


def _make_change_files():
    files = {}
    for change in _make_changes():
        file_key = change.pop("delivery_no"), change.pop("_source_file")
        files.setdefault(file_key, []).append(json.dumps(change))
    bad_record = {
        "op": "INSERT",
        "ts_ms": MARCH_MILLIS,
        "after": {"order_id": "wordy", "total_amount": "lots"},
    }
    return files | {
        (2, "odd.json"): [
            json.dumps(bad_record),
            json.dumps(bad_record | {"ts_ms": 1.5}),
            '{"op": "INS',
            "",
        ]
    }


def _make_lineage():
    chain = [
        "bronze_sales_orders",
        *(f"step_{i}" for i in range(9)),
        "gold_executive_summary",
    ]
    edges = [
        *zip(chain, chain[1:]),
        ("step_3", "bronze_sales_orders"),
        ("step_3", "step_3"),
        ("step_0", "detour"),
        ("detour", "step_2"),
        ("silver_sales_orders", "step_0"),
        ("step_5", None),
        *[(None, "bronze_sales_orders")] * 45,
    ]
    qualified_edges = [
        [table and f"shop.retail.{table}" for table in edge] for edge in edges
    ]
    return [
        {
            "source_table_full_name": source,
            "target_table_full_name": target,
            "event_time": parse_utc("2026-01-01"),
        }
        for source, target in [
            *qualified_edges,
            ("shop.retail.step_8", "shop.retail_4.copy"),
            ("a.b.c", "shop.retailer.d"),
        ]
    ]


def _settings():
    columns = "table_name column_name tag_name tag_value set_at".split()
    earlier_ts = parse_utc("2026-01-01")
    later_ts = parse_utc("2026-02-01")
    settings = [
        ("silver_sales_orders", "customer_email", "pii", "email", later_ts),
        ("silver_sales_orders", "customer_email", "pii", "other", earlier_ts),
        ("silver_sales_orders", "customer_city", "pii", "email", earlier_ts),
        ("silver_sales_orders", "customer_city", "pii", None, earlier_ts),
        ("silver_sales_orders", "total_amount", "pii", "email", earlier_ts),
        ("silver_sales_orders", "customer_state", "PII", "location", earlier_ts),
        ("silver_sales_orders", "CUSTOMER_ID", "pii", "id", earlier_ts),
        ("silver_sales_orders", "order_id", "pii", "id", earlier_ts),
        ("bronze_sales_orders", "customer_email", "pii", "email", earlier_ts),
        ("step_1", None, "pii_level", "high", earlier_ts),
        ("step_1", None, "pii_level", None, later_ts),
        ("step_2", None, "pii_level", "none", earlier_ts),
        ("step_3", None, "pii_level", "None", earlier_ts),
    ]
    namespace = {"catalog_name": "shop", "schema_name": "retail"}
    return [
        dict(zip(columns, setting), setting_id=i, **namespace)
        for i, setting in enumerate(settings)
    ]


def _make_reader_groups():
    groups = {
        "both": ["data_engineers", "us_east_analysts"],
        "east": ["us_east_analysts", "us_east_analysts", None],
        "look-alike": ["Data_Engineers"],
        "outsider": [None],
    }
    return [
        {"reader_name": reader, "group_name": group}
        for reader in groups
        for group in groups[reader]
    ]
