"""Clickstream event flattening, cleaning and funnel analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, TimestampType

from smeltery.functions.dates import utc_day
from smeltery.functions.exact import ratio
from smeltery.functions.sketches import distinct_sketch
from smeltery.operators.dedup import keep_latest
from smeltery.operators.joins import Lookup, join_null_safe
from smeltery.operators.quality import Rule, is_valid, one_of, present
from smeltery.operators.shaping import (
    prevent_filter_pushdown,
    conform_to_schema,
    flatten_fields,
)
from smeltery.retail.formats import EVENT_SCHEMA, KNOWN_CODES, record
from smeltery.sources.provenance import INGESTED_AT

FLAT_EVENT_SCHEMA = record(
    """event_id event_type event_time platform search_query referrer
    user_id session_id device_type browser country city
    product_id product_name category unit_price in_stock""",
    event_time=TimestampType(),
    unit_price=DoubleType(),
    in_stock=BooleanType(),
)
EVENT_RULES = (
    Rule("valid_event_id", "event_id", present),
    Rule("valid_user", "user_id", present),
    Rule("valid_event_time", "event_time", present),
    Rule("known_event_type", "event_type", one_of(KNOWN_CODES["event_type"]), "warn"),
)
VIEW = "page_view"
CART = "add_to_cart"
PURCHASE = "purchase"
FUNNEL_KEY = ("device_type", "event_date")
ACTIVITY_KEY = ("event_date", "event_type", "device_type")

_COLUMN_RENAMES = {"price": "unit_price"}
_NESTED_PATHS = {
    _COLUMN_RENAMES.get(name, name): f"{parent}.{name}"
    for parent in ("user", "product")
    for name in EVENT_SCHEMA[parent].dataType.names
}


def flat_events(bronze: DataFrame, *, strict: bool = False) -> DataFrame:
    """Flatten the `user` and `product` structs of every Bronze row into typed columns."""
    return conform_to_schema(
        flatten_fields(bronze, _NESTED_PATHS), FLAT_EVENT_SCHEMA, strict=strict
    )


def get_valid_events(bronze: DataFrame) -> DataFrame:
    """Return the flattened events that have an event ID, user ID and event time, including duplicates."""
    return prevent_filter_pushdown(flat_events(bronze), ["event_time"]).filter(
        is_valid(EVENT_RULES)
    )


def clean_events(bronze: DataFrame, through: str | None = None) -> DataFrame:
    """Build Silver events by deduplicating valid rows, keeping the latest by ingestion time, then event time.

    `through` prunes the columns after the named one so they are neither read nor shuffled. Those
    columns only break ties between rows that match on all earlier columns.
    """
    valid_df = get_valid_events(bronze)
    if through:
        valid_df = valid_df.select(
            *FLAT_EVENT_SCHEMA.names[: FLAT_EVENT_SCHEMA.names.index(through) + 1],
            INGESTED_AT,
        )
    return keep_latest(valid_df, ["event_id"], [INGESTED_AT, "event_time"])


def count_by_device(events: DataFrame) -> DataFrame:
    """Return event counts and exact distinct user counts by event type and device."""
    group_keys = ["event_type", "device_type"]
    per_user = events.groupBy(*group_keys, "user_id").count()
    return per_user.groupBy(*group_keys).agg(
        F.sum("count").alias("events"), F.count("user_id").alias("users")
    )


def aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct users by day, event type and device. Supports streaming input.

    No watermark is needed: the state is one fixed-size sketch per group, and late events should
    still count towards their event date.
    """
    return (
        events.withColumn("event_date", utc_day("event_time"))
        .groupBy(*ACTIVITY_KEY)
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_estimate(distinct_sketch("user_id")).alias("users"),
        )
    )


def event_funnel(events: DataFrame) -> DataFrame:
    """Count views, cart additions and purchases by device and day. Rates use event counts, so they may exceed 1."""
    step_counts = [
        F.count_if(F.col("event_type") == step).alias(step)
        for step in (VIEW, CART, PURCHASE)
    ]
    return (
        events.withColumn("event_date", utc_day("event_time"))
        .groupBy(*FUNNEL_KEY)
        .agg(*step_counts)
        .withColumns(
            {
                "cart_rate": ratio(CART, VIEW, 4),
                "purchase_rate": ratio(PURCHASE, CART, 4),
            }
        )
    )


def session_funnel(events: DataFrame) -> DataFrame:
    """Count sessions through the ordered view, cart and purchase funnel, by the device and day of the first view.

    Avoids sorting or collecting each session's events. A session reaches the cart step if its last cart addition
    is at or after its first view, and the purchase step if any addition is between its first view and last purchase.
    """
    session_keys = ["user_id", "session_id"]
    event_type = F.col("event_type")
    event_time = F.col("event_time")
    funnel_events = events.filter(
        F.col("session_id").isNotNull() & event_type.isin(VIEW, CART, PURCHASE)
    )
    sessions = (
        funnel_events.groupBy(*session_keys)
        .agg(
            F.min(
                F.when(
                    event_type == VIEW, F.struct(event_time, "event_id", "device_type")
                )
            ).alias("view"),
            F.max(F.when(event_type == CART, event_time)).alias("last_cart"),
            F.max(F.when(event_type == PURCHASE, event_time)).alias("last_purchase"),
        )
        .filter("view IS NOT NULL")
        .selectExpr(
            "* EXCEPT (view)", "view.device_type", "view.event_time AS first_view"
        )
        .withColumn("event_date", utc_day("first_view"))
    )
    session_lookup = Lookup(sessions, session_keys)
    session_counts = session_lookup.facts.groupBy(*FUNNEL_KEY).agg(
        F.count("*").alias("sessions"),
        F.expr("count_if(last_cart >= first_view)").alias("cart_sessions"),
    )
    conversion_counts = (
        session_lookup.attach(
            funnel_events.filter(event_type == CART).select(
                *session_keys, "event_id", event_time
            )
        )
        .filter("event_time BETWEEN first_view AND last_purchase")
        .groupBy(*FUNNEL_KEY)
        .agg(F.count_distinct(*session_keys).alias("purchase_sessions"))
    )
    return (
        join_null_safe(session_counts, conversion_counts, FUNNEL_KEY, "left")
        .fillna({"purchase_sessions": 0})
        .withColumn("cart_rate", ratio("cart_sessions", "sessions", 4))
        .withColumn("purchase_rate", ratio("purchase_sessions", "cart_sessions", 4))
    )
