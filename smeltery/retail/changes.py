"""Change data capture (CDC) transformations for the order database, and order status reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, TimestampType

from smeltery.execution import materialize_with_metric
from smeltery.functions.dates import from_epoch_millis, utc_day
from smeltery.operators import scd
from smeltery.operators.shaping import conform_to_schema, flatten_fields
from smeltery.retail.formats import record

ORDER_CHANGE_LAYOUT = scd.ChangeLayout(
    keys=("order_id",), values=("customer_id", "status", "total_amount", "updated_at")
)
FLAT_CHANGE_SCHEMA = record(
    "order_id op ts_ms event_ts customer_id status total_amount updated_at",
    ts_ms=LongType(),
    event_ts=TimestampType(),
    total_amount=DoubleType(),
    updated_at=TimestampType(),
)
# Amounts that differ by less than half a cent are treated as equal.
_AMOUNT_TOLERANCE = 0.005


def flat_changes(bronze: DataFrame, *also: str) -> DataFrame:
    """Flatten each CDC envelope to its key, commit time and new values, followed by the Bronze columns in `also`.

    Deletes have only a `before` image, so their key is read from it and their values are null.
    """
    field_paths = {
        name: f"after.{name}" for name in ("order_id", *ORDER_CHANGE_LAYOUT.values)
    } | {"_old_key": "before.order_id"}
    derived_columns = {
        "order_id": F.coalesce("order_id", "_old_key"),
        "event_ts": from_epoch_millis(F.col("ts_ms")),
    }
    return conform_to_schema(
        flatten_fields(bronze, field_paths).withColumns(derived_columns),
        FLAT_CHANGE_SCHEMA,
    ).select(*FLAT_CHANGE_SCHEMA.names, *also)


def count_by_operation(changes: DataFrame) -> DataFrame:
    """Count change records per `op`, including invalid records."""
    return changes.groupBy("op").agg(F.count("*").alias("changes"))


def count_by_status(current_state: DataFrame) -> DataFrame:
    """Count the orders in a current-state table by deletion flag and status."""
    return current_state.groupBy(scd.IS_DELETED, "status").agg(
        F.count("*").alias("orders")
    )


def build_order_overview(current_state: DataFrame, history: DataFrame) -> DataFrame:
    """Return the current state, version count and current version's start time for each order in either table."""
    history_summary = history.groupBy("order_id").agg(
        F.count("*").alias("versions"),
        F.max(F.when(F.col(scd.CURRENT), F.col(scd.START))).alias("open_since"),
    )
    return (
        current_state.drop(scd.PROCESSED_AT)
        .join(history_summary, "order_id", "full")
        .fillna({"versions": 0})
    )


def get_most_changed_histories(history: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the full history of the `top_n` orders by version count, breaking ties by lowest order ID."""
    top_orders = (
        history.groupBy("order_id")
        .count()
        .orderBy(F.desc("count"), "order_id")
        .limit(top_n)
    )
    return history.join(F.broadcast(top_orders), "order_id", "left_semi")


def compute_status_backlog(timeline: DataFrame) -> DataFrame:
    """Count the orders in each status at the end of each day, given the output of `scd.build_timeline`.

    To avoid exploding versions into daily rows, each version contributes +1 on its start date and -1 on
    its end date. The running total is computed over the net delta per status and day.
    """
    weight = (~F.col(scd.IS_DELETED)).cast("int")
    deltas = F.stack(
        F.lit(2), utc_day(scd.START), weight, utc_day(scd.END), -weight
    ).alias("day", "move")
    grouped_deltas = (
        timeline.select("status", deltas)
        .filter("day IS NOT NULL")
        .groupBy("status", "day")
    )
    net_deltas, last_day = materialize_with_metric(
        grouped_deltas.agg(F.sum("move").alias("move")), F.unix_date(F.max("day"))
    )
    status_window = Window.partitionBy("status").orderBy("day")
    end_date = F.coalesce(
        F.date_sub(F.lead("day").over(status_window), 1),
        F.date_from_unix_date(F.lit(last_day)),
    )
    return (
        net_deltas.withColumns(
            {"orders": F.sum("move").over(status_window), "until": end_date}
        )
        .filter("orders > 0")
        .select(
            F.explode(F.sequence(F.unix_date("day"), F.unix_date("until"))).alias(
                "day"
            ),
            "status",
            "orders",
        )
        .select(F.date_from_unix_date("day").alias("status_date"), "status", "orders")
    )


def status_transitions(changes: DataFrame) -> DataFrame:
    """Return the transition count, distinct order count and mean elapsed hours for each state transition."""
    state = F.when(F.col(scd.IS_DELETED), "(deleted)").otherwise(F.col("status"))
    elapsed_millis = (F.unix_millis("next.event_ts") - F.unix_millis("event_ts")).cast(
        "decimal(18,0)"
    )
    return (
        scd.build_change_log_with_lead(
            changes,
            ORDER_CHANGE_LAYOUT,
            F.struct("event_ts", state.alias("state")),
            "next",
        )
        .filter(F.col("next").isNotNull())
        .groupBy(state.alias("from_state"), F.col("next.state").alias("to_state"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("orders"),
            (F.sum(elapsed_millis).cast("double") / F.count("*") / 3_600_000).alias(
                "mean_hours"
            ),
        )
    )


def reconcile_with_orders(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile each order's latest CDC record against Silver and report the result in `verdict`."""
    latest_changes = scd.get_latest_changes(changes, ORDER_CHANGE_LAYOUT).selectExpr(
        "order_id",
        scd.IS_DELETED,
        "status AS feed_status",
        "total_amount AS feed_amount",
    )
    silver = orders.selectExpr(
        "order_id",
        "true AS in_silver",
        "status AS silver_status",
        "total_amount AS silver_amount",
    )
    is_deleted = F.col(scd.IS_DELETED)
    in_silver = F.col("in_silver").isNotNull()
    values_match = F.expr("feed_status <=> silver_status") & (
        F.expr("abs(feed_amount - silver_amount)") < _AMOUNT_TOLERANCE
    )
    match_status = (
        F.when(is_deleted & in_silver, "deleted_but_in_silver")
        .when(is_deleted, "deleted")
        .when(~in_silver, "missing_in_silver")
        .when(values_match, "equal")
        .otherwise("differs")
    )
    return latest_changes.join(silver, "order_id", "left").select(
        "order_id",
        match_status.alias("verdict"),
        "feed_status",
        "silver_status",
        "feed_amount",
        "silver_amount",
    )
