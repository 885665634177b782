"""Lossless reader that parses JSON Lines files into nested columns.

Spark's built-in JSON reader silently drops fields missing from the schema and cannot report which value
in a line failed to convert. This module parses every object into strings and converts each field
separately. Values that fail conversion go to `_rescued_data`. Regular lines are parsed in a single
pass; all others fall back to level-by-level parsing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

from smeltery.functions.conversion import convert
from smeltery.functions.json_text import (
    nested_members,
    is_losslessly_parsable,
    member_text,
    object_members,
    parse_as_strings,
)
from smeltery.schemas import add_fields, get_leaf_paths, sent_name, merge_schemas
from smeltery.sources import provenance
from smeltery.sources.inference import TYPES, profile_json
from smeltery.storage import escape_glob_paths


def read_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read the non-blank lines of `files` into the `_line` column, with file path and modification time."""
    return (
        spark.read.text(escape_glob_paths(files), recursiveFileLookup=True)
        .filter(F.col("value").rlike(r"\S"))
        .selectExpr(
            f"value AS {provenance.RAW_LINE}", *provenance.FILE_METADATA_EXPRESSIONS
        )
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the output of `read_lines` into the columns of `schema` plus `_rescued_data`. Other fields are ignored."""
    line = F.col(provenance.RAW_LINE)
    fallback_line = F.when(F.isnull("_plain"), line)
    object_columns = {
        "_plain": parse_as_strings(line, schema),
        "_object_0": object_members(fallback_line),
    }
    rescued_columns = {
        provenance.RAW_LINE: F.when(F.isnull("_object_0"), fallback_line)
    }
    converted_columns = {}

    def build_columns(
        struct_type: StructType, parsed_struct: Column, members: Column, prefix: str
    ) -> list[Column]:
        values = []
        for position, column in enumerate(struct_type):
            parsed_field = parsed_struct[f"_{position}"]
            member = members[sent_name(column)]
            if isinstance(column.dataType, (StructType, MapType)):
                child_members = F.col(name := f"_object_{len(object_columns)}")
                object_columns[name] = nested_members(member)
                rescued_columns[prefix + column.name] = F.when(
                    child_members.isNull(), member_text(member)
                )
                if isinstance(column.dataType, MapType):
                    value = F.transform_values(
                        child_members, lambda _, entry: member_text(entry)
                    )
                else:
                    child_columns = build_columns(
                        column.dataType,
                        parsed_field,
                        child_members,
                        f"{prefix}{column.name}.",
                    )
                    value = F.when(
                        parsed_field.isNotNull() | child_members.isNotNull(),
                        F.struct(*child_columns),
                    )
            else:
                value = raw_value = F.coalesce(parsed_field, member_text(member))
                if column.dataType != StringType():
                    value = F.col(name := f"_value_{len(converted_columns)}")
                    converted_columns[name] = convert(raw_value, column.dataType)
                    rescued_columns[prefix + column.name] = F.when(
                        value.isNull(), raw_value
                    )
            values.append(value.alias(column.name, metadata=column.metadata or None))
        return values

    columns = build_columns(schema, F.col("_plain"), F.col("_object_0"), "")
    for name, members in object_columns.items():
        lines_df = lines_df.withColumn(name, members)
    lines_df = lines_df.select(
        "*", *(value.alias(name) for name, value in converted_columns.items())
    )
    return lines_df.select(
        *columns,
        provenance.build_rescued_data(rescued_columns),
        provenance.SOURCE_FILE,
        provenance.FILE_MODIFIED_AT,
    )


@dataclass(frozen=True)
class JsonLinesFormat:
    """JSON Lines file format with schema evolution at any nesting depth. Every field becomes a column.

    Fields in `hints` are always present and use the hinted types. Hint an object keyed by IDs as
    `map<string, string>` to keep it in a single column. Any other field's type is fixed when it first
    appears, from the overrides in `pins` (keyed by dotted path) or otherwise by inference.
    """

    hints: StructType = field(default_factory=StructType)
    pins: Mapping[str, DataType] = field(default_factory=dict)

    def initial_schema(self) -> StructType:
        """Return the table schema before any file is loaded."""
        return StructType(
            [
                *self.hints,
                provenance.RESCUED_DATA_FIELD,
                *provenance.INGEST_METADATA_FIELDS,
            ]
        )

    def read(
        self, spark: SparkSession, files: Sequence[str], known: StructType | None = None
    ) -> DataFrame:
        """Read `files` as typed rows with the `known` fields plus any new fields found by a cheap first pass."""
        lines_df = read_lines(spark, files)
        known = merge_schemas(known or StructType(), self.hints)
        nonconforming_df = lines_df.filter(
            ~is_losslessly_parsable(F.col(provenance.RAW_LINE), known)
        )
        field_profiles = profile_json(
            nonconforming_df, provenance.RAW_LINE, ignored=get_leaf_paths(known)
        ).collect()
        new_fields = {
            tuple(row.path): self.pins.get(row.field_path, TYPES[row.inferred_type])
            for row in sorted(field_profiles)
        }
        return parse_lines(
            lines_df, add_fields(known, new_fields, provenance.RESERVED_NAMES)
        )
