"""Schema evolution: adding fields, applying schema hints and persisting schemas."""

import json
from collections.abc import Collection, Mapping
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from smeltery.storage import Storage

FieldPath = tuple[str, ...]
_SOURCE_NAME_KEY = "sent_as"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, without starting a Python worker."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(ArrayType(schema.toNullable()))))
        .limit(0)
    )


def sent_name(field: StructField) -> str:
    """Return the name of `field` in the source files, which may differ from the column name (see `add_fields`)."""
    return field.metadata.get(_SOURCE_NAME_KEY, field.name)


def get_field_types(schema: StructType) -> dict[str, DataType]:
    """Map each field's dotted source path to its data type, including structs and their nested fields."""
    types = {}
    for field in schema:
        types[sent_name(field)] = field.dataType
        if isinstance(field.dataType, StructType):
            types |= {
                f"{sent_name(field)}.{path}": data_type
                for path, data_type in get_field_types(field.dataType).items()
            }
    return types


def get_leaf_paths(schema: StructType) -> list[str]:
    """Return the dotted source paths of all non-struct fields."""
    return [".".join(map(sent_name, leaf)) for leaf in get_leaf_fields(schema)]


def get_leaf_fields(schema: StructType) -> list[tuple[StructField, ...]]:
    """Return one tuple per non-struct field: its parent struct fields followed by the field itself."""
    return [
        (field, *nested_fields)
        for field in schema
        for nested_fields in (
            get_leaf_fields(field.dataType)
            if isinstance(field.dataType, StructType)
            else [()]
        )
    ]


def add_fields(
    schema: StructType,
    discovered: Mapping[FieldPath, DataType],
    reserved: Collection[str] = (),
) -> StructType:
    """Return `schema` with any missing `discovered` fields added, at any depth. Existing fields keep their type.

    Source field names are case-sensitive, but Spark's are not. A name that would collide with a sibling or a
    `reserved` name gets a numeric suffix, and the original is stored in the field's metadata.
    """
    fields = {sent_name(field): field for field in schema}
    used_names = {name.lower() for name in (*schema.names, *reserved, "")}
    for name in dict.fromkeys(path[0] for path in discovered):
        nested_types = {
            path[1:]: data_type
            for path, data_type in discovered.items()
            if path[0] == name and path[1:]
        }
        if name not in fields:
            candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
            unique_name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(unique_name.lower())
            data_type = StructType() if nested_types else discovered[(name,)]
            fields[name] = StructField(
                unique_name,
                data_type,
                metadata={} if unique_name == name else {_SOURCE_NAME_KEY: name},
            )
        field = fields[name]
        if isinstance(field.dataType, StructType):
            fields[name] = StructField(
                field.name,
                add_fields(field.dataType, nested_types),
                metadata=field.metadata,
            )
    return StructType(list(fields.values()))


def build_schema_from_hints(hints: Mapping[str, DataType]) -> StructType:
    """Build a nested schema from hints keyed by dotted path, such as `product.price`."""
    return add_fields(
        StructType(),
        {tuple(path.split(".")): data_type for path, data_type in hints.items()},
    )


def merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Recursively merge two schemas. Raise `TypeError` if a field has conflicting types."""
    fields = {field.name: field for field in schema.toNullable()}
    for field in other.toNullable():
        existing = fields.setdefault(field.name, field)
        if isinstance(existing.dataType, StructType) and isinstance(
            field.dataType, StructType
        ):
            fields[field.name] = StructField(
                field.name,
                merge_schemas(existing.dataType, field.dataType),
                metadata=existing.metadata,
            )
        elif existing.dataType != field.dataType:
            raise TypeError(
                f"{field.name} is {existing.dataType.simpleString()}, not {field.dataType.simpleString()}"
            )
    return StructType(list(fields.values()))


def save_schema(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Save `schema` to `folder`, retaining earlier versions."""
    Storage(spark).add_text(folder, schema.json())


def load_schema(spark: SparkSession, folder: str) -> StructType:
    """Load the latest schema from `folder`, or return an empty schema if none has been saved."""
    schema_json = Storage(spark).last_text(folder)
    return StructType.fromJson(json.loads(schema_json)) if schema_json else StructType()
