"""Provenance columns that loaders add to each row: source file metadata, ingestion time and rescued data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from smeltery.functions.columns import quoted
from smeltery.schemas import get_field_types, get_leaf_fields, sent_name

RESCUED_DATA = "_rescued_data"
SOURCE_FILE = "_source_file"
FILE_MODIFIED_AT = "_file_mod_time"
INGESTED_AT = "_ingest_timestamp"
# Key in `_rescued_data` for a line that could not be parsed at all.
RAW_LINE = "_line"

FILE_METADATA_FIELDS = [
    StructField(SOURCE_FILE, StringType()),
    StructField(FILE_MODIFIED_AT, TimestampType()),
]
FILE_METADATA_EXPRESSIONS = [
    f"_metadata.file_path AS {SOURCE_FILE}",
    f"_metadata.file_modification_time AS {FILE_MODIFIED_AT}",
]
INGEST_METADATA_FIELDS = [
    *FILE_METADATA_FIELDS,
    StructField(INGESTED_AT, TimestampType()),
]
RESCUED_DATA_FIELD = StructField(RESCUED_DATA, StringType())
# Names that source columns must not use: the provenance columns, plus two reserved by Spark's readers.
RESERVED_NAMES = (
    RESCUED_DATA,
    SOURCE_FILE,
    FILE_MODIFIED_AT,
    INGESTED_AT,
    "_metadata",
    "_corrupt_record",
)


def get_data_schema(schema: StructType) -> StructType:
    """Return the source data fields of `schema`, excluding reserved columns."""
    return StructType([field for field in schema if field.name not in RESERVED_NAMES])


def build_rescued_data(rescued_columns: Mapping[str, Column]) -> Column:
    """Build the `_rescued_data` column: a JSON object of the non-null `rescued_columns`, or null if there are none."""
    if not rescued_columns:
        return F.lit(None).cast("string").alias(RESCUED_DATA)
    rescued_json = F.to_json(
        F.struct(*(value.alias(name) for name, value in rescued_columns.items())),
        {"ignoreNullFields": "true"},
    )
    return F.when(
        F.coalesce(*rescued_columns.values()).isNotNull(), rescued_json
    ).alias(RESCUED_DATA)


def was_rescued(expected_schema: StructType) -> Column:
    """Return a boolean column that is true if the entire line or any field in `expected_schema` was rescued."""
    return F.arrays_overlap(
        F.json_object_keys(RESCUED_DATA),
        F.lit([RAW_LINE, *get_field_types(expected_schema)]),
    ).eqNullSafe(True)


def rescued_values(df: DataFrame) -> DataFrame:
    """Return one row per rescued value, with `_source_file`, `column_name` and `raw_value`."""
    rescued_entries = F.explode(F.from_json(RESCUED_DATA, "map<string, string>")).alias(
        "column_name", "raw_value"
    )
    return df.filter(F.col(RESCUED_DATA).isNotNull()).select(
        SOURCE_FILE, rescued_entries
    )


def count_field_values(df: DataFrame) -> DataFrame:
    """Count `stored_values` and `rescued_values` for each `field_path` of a loaded table and report its `saved_type`."""
    field_stats = [
        F.struct(
            F.lit(".".join(map(sent_name, leaf_path))),
            F.lit(leaf_path[-1].dataType.simpleString()),
            F.count(".".join(quoted(field.name) for field in leaf_path)),
            F.count_if(
                F.array_contains(
                    RESCUED_DATA, ".".join(field.name for field in leaf_path)
                )
            ),
        )
        for leaf_path in get_leaf_fields(get_data_schema(df.schema))
    ]
    stats_type = "array<struct<field_path string, saved_type string, stored_values bigint, rescued_values bigint>>"
    stats_df = df.withColumn(RESCUED_DATA, F.json_object_keys(RESCUED_DATA)).agg(
        F.array(*field_stats).cast(stats_type).alias("fields")
    )
    return stats_df.select(F.inline("fields"))
