"""The fully incremental pipeline: ten tables, each processing only new data from its upstream source.

It intentionally differs from the batch pipeline. Silver is append-only, so duplicate orders and events are retained,
and changes are applied in commit order, however late they arrive. It reuses the batch pipeline's table names and
therefore needs its own namespace.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from smeltery.execution import run_in_parallel
from smeltery.governance.tags import Tag
from smeltery.jobs import bronze, governance, names, silver
from smeltery.operators.quality import rule_totals
from smeltery.operators.shaping import union_with_label
from smeltery.retail import events, orders, products, revenue
from smeltery.retail.changes import ORDER_CHANGE_LAYOUT, flat_changes
from smeltery.retail.revenue import MONTH
from smeltery.sinks.dimensions import SequencedHistory, SequencedState
from smeltery.sinks.namespaces import Namespace
from smeltery.sinks.tables import WriteOrigin
from smeltery.streaming.changes import follow_changes
from smeltery.streaming.feeds import TableFeed
from smeltery.streaming.ingest import AppendedDays
from smeltery.streaming.summaries import Summary, refresh_summary

# Maps each Gold table to its Silver source table and aggregation definition.
GOLD_TABLES = {
    names.CHANNEL_REVENUE: (
        names.SILVER_ORDERS,
        Summary(
            revenue.daily_channel_revenue,
            revenue.CHANNEL_DAY_KEY,
            time="order_date",
            grain="day",
            month=MONTH,
        ),
    ),
    names.PRODUCT_PERFORMANCE: (
        names.SILVER_ORDERS,
        Summary(
            products.product_rank,
            products.PRODUCT_QUARTER_KEY,
            time="order_date",
            grain="quarter",
            month=MONTH,
        ),
    ),
    names.EVENT_FUNNEL: (
        names.SILVER_EVENTS,
        Summary(events.event_funnel, events.FUNNEL_KEY, time="event_time", grain="day"),
    ),
}
TIERS = {
    "bronze": (names.BRONZE_ORDERS, names.BRONZE_EVENTS, names.BRONZE_CHANGES),
    "silver": (
        names.SILVER_ORDERS,
        names.SILVER_EVENTS,
        names.ORDER_STATE,
        names.ORDER_HISTORY,
    ),
    "gold": tuple(GOLD_TABLES),
}
TABLES = [name for tier in TIERS.values() for name in tier]


def refresh_declared(
    sources: names.Sources, target: Namespace, loaded: Namespace | None = None
) -> None:
    """Refresh all ten tables. The order, event and CDC branches are independent and run in parallel.

    Data already ingested into the Bronze tables of `loaded` is copied from there instead of being parsed again.
    """

    def refresh_downstream_gold(
        silver_name: str, appended_days: Sequence[AppendedDays]
    ) -> None:
        gold_names = [
            name for name, (source, _) in GOLD_TABLES.items() if source == silver_name
        ]
        run_in_parallel(
            target.spark,
            *(partial(refresh_gold, name, target, appended_days) for name in gold_names)
        )

    def refresh_orders() -> None:
        bronze.ingest_orders(sources.orders, target, loaded)
        appended_days = silver.stream_orders(
            TableFeed(target[names.BRONZE_ORDERS]), target
        )
        refresh_downstream_gold(names.SILVER_ORDERS, appended_days)

    def refresh_events() -> None:
        bronze.ingest_events(sources.events, target, loaded)
        appended_days = silver.stream_events(
            TableFeed(target[names.BRONZE_EVENTS]), target
        )
        refresh_downstream_gold(names.SILVER_EVENTS, appended_days)

    def refresh_changes() -> None:
        bronze.ingest_changes(sources.changes, target, loaded)
        follow_changes(
            TableFeed(target[names.BRONZE_CHANGES]).transform(flat_changes),
            SequencedState(target[names.ORDER_STATE], ORDER_CHANGE_LAYOUT),
            SequencedHistory(target[names.ORDER_HISTORY], ORDER_CHANGE_LAYOUT),
        )

    def tag_tiers_once() -> None:
        tags = [
            Tag(name, "quality_tier", tier)
            for tier, tables in TIERS.items()
            for name in tables
        ]
        governance.set_tags(tags, target, WriteOrigin(stream="quality tiers"))

    run_in_parallel(
        target.spark, refresh_orders, refresh_events, refresh_changes, tag_tiers_once
    )


def refresh_gold(
    name: str, target: Namespace, arrivals: Sequence[AppendedDays] = ()
) -> None:
    """Refresh one of the `GOLD_TABLES` from its Silver source. `arrivals` describes the latest appends, if known."""
    source, summary = GOLD_TABLES[name]
    refresh_summary(summary, target[source], target[name], arrivals)


def rule_report(target: Namespace) -> DataFrame:
    """Return cumulative pass and fail row counts for each data quality rule of the two Silver streams."""
    rules = {
        names.SILVER_ORDERS: orders.ORDER_RULES,
        names.SILVER_EVENTS: events.EVENT_RULES,
    }
    return union_with_label(
        {name: rule_totals(target[name].history(), rules[name]) for name in rules},
        "dataset",
    )
