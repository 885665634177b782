"""Table and column tags.

A *setting* records the assignment of a value to a tag; the latest setting determines the current value.
The query functions accept either the full history of settings or a snapshot of the current ones.
"""

from collections.abc import Collection, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from smeltery.functions.columns import quoted
from smeltery.functions.masking import mask_email
from smeltery.operators.dedup import keep_latest

TABLE_KEY = ("catalog_name", "schema_name", "table_name")
TAG_KEY = (*TABLE_KEY, "column_name", "tag_name")
SETTING_ORDER = ("set_at", "setting_id")


class Tag(NamedTuple):
    """A table-level tag, or a column-level tag if `column_name` is set."""

    table_name: str
    tag_name: str
    tag_value: str | None = None
    column_name: str | None = None


def tags_to_settings(
    spark: SparkSession, namespace: str, tags: Sequence[Tag], set_at: datetime
) -> DataFrame:
    """Build the setting records that apply `tags`, in order, to tables in `namespace` (`catalog.schema`)."""
    catalog, schema = namespace.split(".")
    tag_structs = [
        F.struct(
            *(
                F.lit(value).cast("string").alias(name)
                for name, value in tag._asdict().items()
            )
        )
        for tag in tags
    ]
    return (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(F.array(*tag_structs)).alias("position", "tag"))
        .selectExpr("bigint(position) AS setting_id", "tag.*")
        .withColumns(
            {
                "catalog_name": F.lit(catalog),
                "schema_name": F.lit(schema),
                "set_at": F.lit(set_at),
            }
        )
        .select("setting_id", *TAG_KEY, "tag_value", "set_at")
    )


def full_table_name() -> Column:
    """Return a setting's fully qualified table name (`catalog.schema.table`)."""
    return F.concat_ws(".", *TABLE_KEY)


def table_tags(settings_df: DataFrame, schema_name: str | None = None) -> DataFrame:
    """Return the current table-level tags, optionally filtered to one schema."""
    table_tags_df = _filter_by_schema(settings_df, schema_name).filter(
        F.col("column_name").isNull()
    )
    return keep_latest(table_tags_df, TAG_KEY, SETTING_ORDER).select(
        *TABLE_KEY, "tag_name", "tag_value", "set_at"
    )


def pii_columns(settings_df: DataFrame, schema_name: str | None = None) -> DataFrame:
    """Return the columns tagged `pii`, with the tag's current value as `pii_type`."""
    pii_tags_df = _filter_by_schema(settings_df, schema_name).filter(
        "column_name IS NOT NULL AND tag_name = 'pii'"
    )
    latest_df = keep_latest(pii_tags_df, TAG_KEY, SETTING_ORDER)
    return latest_df.selectExpr(*TABLE_KEY, "column_name", "tag_value AS pii_type")


def redact(
    df: DataFrame, settings_df: DataFrame, table: str, keep: Collection[str] = ()
) -> DataFrame:
    """Redact the columns of `df` that are tagged `pii` on `table` (a fully qualified name).

    String columns with PII type `email` are masked; other tagged columns become null. Columns in `keep` are skipped.
    """
    candidate_columns = [name for name in df.columns if name not in keep]
    for key_column, name in zip(TABLE_KEY, table.split("."), strict=True):
        settings_df = settings_df.filter(F.col(key_column) == name)
    redacted_columns = {}
    for pii_tag in pii_columns(
        settings_df.filter(F.col("column_name").isin(candidate_columns))
    ).collect():
        data_type = df.schema[pii_tag.column_name].dataType
        is_email = pii_tag.pii_type == "email" and data_type == StringType()
        masked = mask_email(F.col(quoted(pii_tag.column_name)))
        redacted_columns[pii_tag.column_name] = (
            masked if is_email else F.lit(None).cast(data_type)
        )
    return df.withColumns(redacted_columns)


def _filter_by_schema(settings_df: DataFrame, schema_name: str | None) -> DataFrame:
    return (
        settings_df
        if schema_name is None
        else settings_df.filter(F.col("schema_name") == schema_name)
    )
