"""Classify tables and expose orders to restricted readers through row filters, column masks and redaction."""

import json
from collections.abc import Collection, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from smeltery.governance import tags
from smeltery.governance.tags import Tag
from smeltery.jobs import names
from smeltery.operators.policies import Policy
from smeltery.retail.access import POLICIES
from smeltery.retail.orders import ORDER_KEY
from smeltery.sinks.namespaces import Namespace
from smeltery.sinks.tables import WriteOrigin, Table, WriteRecord
from smeltery.sinks.updates import upsert_latest
from smeltery.sources.provenance import RESCUED_DATA

GOVERNED_VIEW = "governed_orders"
# Classification tags for the order tables and their PII columns.
ORDER_TAGS = (
    Tag(names.BRONZE_ORDERS, "quality_tier", "bronze"),
    Tag(names.BRONZE_ORDERS, "pii_level", "high"),
    Tag(names.SILVER_ORDERS, "quality_tier", "silver"),
    Tag(names.SILVER_ORDERS, "pii_level", "medium"),
    Tag(names.DAILY_REVENUE, "quality_tier", "gold"),
    Tag(names.DAILY_REVENUE, "pii_level", "none"),
    Tag(names.SILVER_ORDERS, "pii", "email", column_name="customer_email"),
    Tag(names.SILVER_ORDERS, "pii", "location", column_name="customer_city"),
)


def upsert_tag_settings(
    settings_df: DataFrame, target: Namespace, origin: WriteOrigin = WriteOrigin()
) -> WriteRecord:
    """Upsert tag settings into the classification table, keeping the latest per tag regardless of arrival order."""
    return upsert_latest(
        target[names.CLASSIFICATION],
        settings_df,
        tags.TAG_KEY,
        tags.SETTING_ORDER,
        origin,
    )


def set_tags(
    new_tags: Sequence[Tag], target: Namespace, origin: WriteOrigin = WriteOrigin()
) -> WriteRecord:
    """Set tags on tables and columns in `target`, effective from the current time."""
    settings_df = tags.tags_to_settings(
        target.spark, target.name, new_tags, datetime.now(timezone.utc)
    )
    return upsert_tag_settings(settings_df, target, origin)


def attach_policies(table: Table, policies: Collection[str]) -> None:
    """Replace a table's policies with the named `POLICIES`, persisting them across sessions.

    An empty collection removes all policies.
    """
    if unknown := set(policies) - set(POLICIES):
        raise ValueError(f"Unknown policies: {sorted(unknown)}")
    table.storage.add_text(f"{table.folder}/policies", json.dumps(sorted(policies)))


def get_attached_policy(table: Table) -> Policy:
    """Return one policy combining all row filters and column masks attached to a table."""
    policy_names = json.loads(
        table.storage.last_text(f"{table.folder}/policies") or "[]"
    )
    return sum((POLICIES[name] for name in policy_names), Policy())


def run_query_as_reader(
    target: Namespace, query: str, groups: Collection[str]
) -> DataFrame:
    """Run a SQL `query` as a reader in `groups`, applying each table's policies to whichever version is read."""
    return target.sql(
        query, lambda name, df: get_attached_policy(target[name]).apply(df, groups)
    )


def publish_orders(
    target: Namespace,
    groups: Collection[str],
    view_name: str = GOVERNED_VIEW,
    policies: Collection[str] = tuple(POLICIES),
) -> DataFrame:
    """Classify the order tables, attach `policies` to Silver, and publish it as a temp view for a reader in `groups`.

    The stored rows do not change. Republishing with fewer `policies` removes the omitted masks or filters.
    """
    set_tags(ORDER_TAGS, target)
    attach_policies(target[names.SILVER_ORDERS], policies)
    governed_df = run_query_as_reader(
        target, f"SELECT * FROM {names.SILVER_ORDERS}", groups
    )
    governed_df.createOrReplaceTempView(view_name)
    return governed_df


def export_redacted_orders(
    orders_df: DataFrame, settings_df: DataFrame, namespace: str, output_path: str
) -> None:
    """Write the Silver orders of `namespace` to a new folder as plain Parquet, with tagged columns redacted.

    Rescued data is dropped because it may contain the raw text of any column.
    """
    table_name = f"{namespace}.{names.SILVER_ORDERS}"
    tags.redact(
        orders_df.drop(RESCUED_DATA), settings_df, table_name, keep=ORDER_KEY
    ).write.parquet(output_path)
