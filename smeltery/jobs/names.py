"""Source paths and table names used by the jobs."""

from dataclasses import dataclass

BRONZE_ORDERS = "bronze_sales_orders"
BRONZE_EVENTS = "bronze_customer_events"
BRONZE_CHANGES = "bronze_orders_cdc"

SILVER_ORDERS = "silver_sales_orders"
SILVER_EVENTS = "silver_customer_events"
SILVER_PRODUCTS = "silver_products"
QUALITY_LOG = "silver_dq_log"
ORDER_STATE = "silver_orders_scd1"
ORDER_HISTORY = "silver_orders_scd2"
OFFER_STATE = "silver_offers_scd1"
OFFER_HISTORY = "silver_offers_scd2"

DAILY_REVENUE = "gold_daily_revenue"
CHANNEL_REVENUE = "gold_daily_revenue_by_channel"
PRODUCT_PERFORMANCE = "gold_product_performance"
CUSTOMER_SEGMENTS = "gold_customer_segments"
EXECUTIVE_SUMMARY = "gold_executive_summary"
EVENT_FUNNEL = "gold_event_funnel"
SEGMENT_REVENUE = "gold_segment_revenue"
CUSTOMER_SKETCHES = "gold_customer_sketches"
DAILY_ACTIVITY = "gold_daily_activity"

TYPED_ORDERS = "typed_orders"
LOADED_ORDERS = "loaded_orders"
EVENT_SNAPSHOT = "event_snapshot"
QUARANTINE = "quarantined_orders"
CLASSIFICATION = "classification"


@dataclass(frozen=True)
class Sources:
    """Paths to the three landing folders and the Parquet product catalog."""

    orders: str
    events: str
    changes: str
    catalog: str

    @classmethod
    def under(cls, root: str) -> "Sources":
        """Build paths for the default layout: one subfolder of `root` per source."""
        return cls(
            *(
                f"{root.rstrip('/')}/{name}"
                for name in ("orders", "events", "changes", "catalog")
            )
        )
