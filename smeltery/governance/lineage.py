"""Table lineage queries. Each lineage record links a source table to the target table that a run wrote from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.governance import tags
from smeltery.operators.graph import find_reachable_nodes
from smeltery.operators.ranking import top_rows

_SOURCE = "source_table_full_name"
_TARGET = "target_table_full_name"


def recent_writes(lineage_df: DataFrame, namespace: str, limit: int = 50) -> DataFrame:
    """Return the latest `limit` lineage records whose target table is in `namespace` (`catalog.schema`)."""
    key_columns = [_SOURCE, _TARGET, "entity_type"]
    writes_df = lineage_df.filter(F.col(_TARGET).startswith(f"{namespace}.")).select(
        *key_columns, "event_time"
    )
    return top_rows(writes_df, [F.desc("event_time"), *map(F.asc, key_columns)], limit)


def dependencies(lineage_df: DataFrame) -> DataFrame:
    """Return the write count and latest target row count for each source-target pair in a `Namespace.lineage`."""
    return lineage_df.groupBy(_SOURCE, _TARGET).agg(
        F.count("*").alias("writes"),
        F.max_by("target_rows", "event_time").alias("target_rows"),
    )


def downstream_tables(lineage_df: DataFrame, table: str) -> DataFrame:
    """Return all direct and transitive dependents of `table`, with hop count and the table each is reached via."""
    return _traverse_lineage(lineage_df.select(_SOURCE, _TARGET), table)


def upstream_tables(lineage_df: DataFrame, table: str) -> DataFrame:
    """Return all direct and transitive sources of `table`, with hop count and the next table on the path to it."""
    return _traverse_lineage(lineage_df.select(_TARGET, _SOURCE), table)


def pii_exposure(lineage_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Return all tables that have a column tagged `pii` or are downstream of such a table.

    `needs_review` is true if the table's `pii_level` tag is missing or set to `none`.
    """
    exposed_df = find_reachable_nodes(
        lineage_df.select(_SOURCE, _TARGET),
        tags.pii_columns(settings_df).select(tags.full_table_name()),
    )
    pii_levels_df = tags.table_tags(
        settings_df.filter("tag_name = 'pii_level'")
    ).select(
        tags.full_table_name().alias("node"), F.col("tag_value").alias("pii_level")
    )
    return exposed_df.join(pii_levels_df, "node", "left").selectExpr(
        "node AS table_full_name",
        "hops",
        "origin AS nearest_origin",
        "pii_level",
        "coalesce(pii_level = 'none', true) AS needs_review",
    )


def _traverse_lineage(edges_df: DataFrame, table: str) -> DataFrame:
    start_df = edges_df.sparkSession.range(1, numPartitions=1).select(F.lit(table))
    return (
        find_reachable_nodes(edges_df, start_df)
        .filter("hops > 0")
        .selectExpr("node AS table_full_name", "hops", "via AS via_table")
    )
