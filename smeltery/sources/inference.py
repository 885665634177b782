"""Type inference over all values, without sampling: a single incompatible value changes the inferred type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from smeltery.execution import materialize_with_metric
from smeltery.functions.conversion import convert
from smeltery.functions.json_text import (
    nested_members,
    member_type,
    object_members,
    shape,
)

TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
    "string": StringType(),
}
# A value's bitmask encodes its compatible types, so a bitwise AND gives the types compatible with a whole column.
_BITS = {
    "int": 0b00111,
    "bigint": 0b00110,
    "double": 0b00100,
    "timestamp": 0b01000,
    "boolean": 0b10000,
    "string": 0,
}
# Number of nesting levels flattened per pass over the distinct JSON object shapes.
_LEVELS_PER_PASS = 2


def infer_type_name(type_bits: Column | str) -> Column:
    """Return the name of the narrowest type allowed by a profile's `type_bits`."""
    type_names = F.map_from_arrays(F.lit(list(_BITS.values())), F.lit(list(_BITS)))
    return F.coalesce(F.try_element_at(type_names, type_bits), F.lit("string"))


def profile_text_values(cells_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Profile the `cell` strings per group: `filled_cells` (non-null count) and `type_bits` (null if all are null)."""
    cell = F.col("cell")
    # Numbers and dates begin with a space, sign, decimal point or digit, all of which sort before the colon.
    type_bits = F.when(cell.isNull(), None).when(cell >= ":", _BITS["string"])
    for type_name in ("int", "bigint", "double", "timestamp"):
        type_bits = type_bits.when(
            convert(cell, TYPES[type_name]).isNotNull(), _BITS[type_name]
        )
    return cells_df.groupBy(*group_by).agg(
        F.count(cell).alias("filled_cells"),
        F.bit_and(type_bits.otherwise(_BITS["string"])).alias("type_bits"),
    )


def profile_json(
    lines_df: DataFrame,
    text: str,
    position: Column | None = None,
    ignored: Sequence[str] = (),
) -> DataFrame:
    """Profile the JSON in column `text`, returning one row per dotted `field_path` with a non-null, non-object value.

    `path` holds the field's keys, `filled_lines` counts the lines with such a value, and `first_position`
    is their minimum `position`. `inferred_type` follows native JSON types, so a quoted number is a string.
    Arrays and `ignored` paths are not traversed. All values of a duplicate key contribute to the type,
    but the line is counted once.

    Lines are grouped by shape first, and only the distinct shapes are flattened, level by level. Lines
    that are not exactly one JSON object are skipped.
    """
    shapes_df = lines_df.groupBy(shape(F.col(text)).alias("shape")).agg(
        F.count("*").alias("lines"), F.min(F.lit(position)).alias("position")
    )
    shape_stats = F.struct(F.xxhash64("shape"), "lines", "position").alias("source")
    fields_df = shapes_df.select(
        shape_stats,
        F.explode_outer(object_members(F.col("shape"))).alias("key", "member"),
    )
    fields_df = fields_df.select("source", F.array("key").alias("path"), "member")
    member = F.col("member")
    field_path = F.array_join("path", ".").alias("field_path")
    is_object = member.startswith("{")
    is_included = member.isNotNull() & ~field_path.isin(list(ignored))
    remaining_objects = True
    while remaining_objects:
        for _ in range(_LEVELS_PER_PASS):
            exploded_df = fields_df.filter(is_included).select(
                "*", F.explode_outer(nested_members(member)).alias("key", "inner")
            )
            fields_df = exploded_df.selectExpr(
                "source",
                "if(key IS NULL, path, array_append(path, key)) AS path",
                "if(startswith(member, '{'), inner, member) AS member",
            )
        fields_df, remaining_objects = materialize_with_metric(
            fields_df.filter(is_included), F.count_if(is_object)
        )

    type_bits = F.map_from_arrays(F.lit(list(_BITS)), F.lit(list(_BITS.values())))[
        member_type(member)
    ]
    return (
        fields_df.groupBy(field_path, "source")
        .agg(F.min("path").alias("path"), F.bit_and(type_bits).alias("bits"))
        .groupBy("field_path")
        .agg(
            F.min("path").alias("path"),
            F.sum("source.lines").alias("filled_lines"),
            F.min("source.position").alias("first_position"),
            infer_type_name(F.bit_and("bits")).alias("inferred_type"),
        )
    )
