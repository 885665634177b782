"""Schemas, file formats and accepted values for the order, event and CDC source files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from smeltery.sources.delimited import EvolvingDelimitedFormat
from smeltery.sources.json_lines import JsonLinesFormat

# The codes that the source systems are known to use, per column.
KNOWN_CODES = {
    "status": ("completed", "pending", "shipped", "cancelled", "returned"),
    "payment_type": (
        "credit_card",
        "debit_card",
        "paypal",
        "apple_pay",
        "bank_transfer",
    ),
    "channel": ("web", "mobile_app", "marketplace", "in_store"),
    "event_type": (
        "page_view",
        "add_to_cart",
        "purchase",
        "search",
        "wishlist_add",
        "review",
    ),
}


def record(names: str, **types: DataType) -> StructType:
    """Build a schema from space-separated field `names`. Fields are strings unless overridden in `types`."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names.split()]
    )


ORDER_SEPARATOR = "|"
ORDER = record(
    """order_id customer_id product_id product_name category quantity unit_price total_amount order_date
    status payment_type channel customer_email customer_city customer_state""",
    quantity=IntegerType(),
    unit_price=DoubleType(),
    total_amount=DoubleType(),
    order_date=TimestampType(),
)
ORDER_WITH_DISCOUNT_SCHEMA = StructType(
    [*ORDER, StructField("discount_pct", IntegerType())]
)

# Schema hints for fields that would be inferred as strings: JSON has no timestamp type, and prices are often quoted.
EVENT_HINTS = {"event_time": TimestampType(), "product.price": DoubleType()}
EVENT_SCHEMA = record(
    "event_id event_type event_time platform user product search_query referrer",
    event_time=EVENT_HINTS["event_time"],
    user=record("user_id session_id device_type browser country city"),
    product=record(
        "product_id product_name category price in_stock",
        price=EVENT_HINTS["product.price"],
        in_stock=BooleanType(),
    ),
)

_ORDER_IMAGE_SCHEMA = record(
    "order_id customer_id status total_amount updated_at", total_amount=DoubleType()
)
CHANGE_SCHEMA = record(
    "op ts_ms before after source",
    ts_ms=LongType(),
    before=_ORDER_IMAGE_SCHEMA,
    after=_ORDER_IMAGE_SCHEMA,
    source=record("db schema table"),
)

ORDER_FILES = EvolvingDelimitedFormat(ORDER_SEPARATOR, hints=ORDER_WITH_DISCOUNT_SCHEMA)
EVENT_FILES = JsonLinesFormat(hints=EVENT_SCHEMA)
CHANGE_FILES = JsonLinesFormat(hints=CHANGE_SCHEMA)
# Formats for loading the same files with schema inference.
INFERRED_FILES = {
    "orders": EvolvingDelimitedFormat(ORDER_SEPARATOR),
    "events": JsonLinesFormat(pins=EVENT_HINTS),
}
