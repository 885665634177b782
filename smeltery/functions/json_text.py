"""Lossless JSON object parsing that preserves each value's JSON type and source text.

Spark's parser returns all members as untyped strings and round-trips numbers through a double. To avoid this, string
values are prefixed with a marker and numbers are quoted before parsing. A parsed *member* is then a prefixed string,
a number's source text, `true`, `false`, or an object or array whose own values are still encoded this way.

This encoding is expensive, so it is skipped for *losslessly parsable* lines: those with only the schema's keys,
no duplicate keys, and values that Spark's parser does not alter.
"""

import json
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, MapType, StringType, StructType

from smeltery.functions.columns import let
from smeltery.functions.conversion import to_integer
from smeltery.schemas import sent_name

_MARK = "s"
_CONTENT = r'(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_KEY = rf'"{_CONTENT}"\s*+:'
# Anchor each match at the end of the previous one, so string contents are never mistaken for JSON syntax.
_UP_TO_A_STRING = rf'\G((?:[^"]++|{_KEY})*+)'
_MEMBERS = "map<string, string>"
_GAP = r"[ \t]*+"
_UNALTERED = rf'"{_CONTENT}"|true|false|0|-?[1-9]\d{{0,18}}+'
# Spark may reformat these numbers, but they still represent the same finite double.
_FRACTION = r"-?(?:0|[1-9]\d{0,18}+)\.\d{1,30}+"
# Well below the length limits of Spark's JSON parser.
_MAX_PLAIN_BYTES = 2**15


def is_losslessly_parsable(line: Column, schema: StructType) -> Column:
    """Check whether `line` is exactly one JSON object that Spark can parse into `schema` without data loss."""
    group_names = (f"key{index}" for index in count())

    def build_unique_key_pattern(name: str) -> str:
        escaped_key = "".join(
            rf"\x{{{ord(char):X}}}" for char in json.dumps(name, ensure_ascii=False)
        )
        # Reject duplicate keys: a backreference fails until its group has matched, so this group matches only once.
        group_name = next(group_names)
        return rf"{escaped_key}(?<{group_name}>(?!\k<{group_name}>))"

    def build_value_pattern(data_type: DataType) -> str:
        if not isinstance(data_type, StructType):
            return (
                f"{_FRACTION}|{_UNALTERED}" if data_type == DoubleType() else _UNALTERED
            )
        member_pattern = "|".join(
            f"{build_unique_key_pattern(sent_name(field))}{_GAP}:{_GAP}(?:{build_value_pattern(field.dataType)}|null)"
            for field in data_type
            if not isinstance(field.dataType, MapType)
        )
        return rf'\{{{_GAP}(?:(?:{member_pattern or "(?!)"}){_GAP}(?:,{_GAP}(?=")|(?=\}})))*+\}}'

    return (F.octet_length(line) <= _MAX_PLAIN_BYTES) & line.rlike(
        rf"^{_GAP}{build_value_pattern(schema)}{_GAP}\z"
    )


def parse_as_strings(line: Column, schema: StructType) -> Column:
    """Parse `line` into string fields nested like `schema` and named by position (`_0`, `_1`, ...).

    Returns null if the line fails `is_losslessly_parsable`.
    """

    def to_string_schema(data_type: DataType, positional: bool) -> DataType:
        if not isinstance(data_type, StructType):
            return StringType()
        string_schema = StructType()
        for index, field in enumerate(data_type):
            string_schema.add(
                f"_{index}" if positional else sent_name(field),
                to_string_schema(field.dataType, positional),
            )
        return string_schema

    source_schema = to_string_schema(schema, positional=False)
    # Spark skips any field named after the corrupt record column, so pick a name that cannot collide.
    options = {
        "columnNameOfCorruptRecord": max(source_schema.names, key=len, default="") + "_"
    }
    return F.from_json(
        F.when(is_losslessly_parsable(line, schema), line), source_schema, options
    ).cast(to_string_schema(schema, positional=True))


def object_members(line: Column) -> Column:
    """Parse `line` into a map of keys to encoded members, or null unless it is exactly one complete JSON object."""
    encoded = F.regexp_replace(
        line, rf'{_UP_TO_A_STRING}"({_CONTENT})"', f'$1"{_MARK}$2"'
    )
    encoded = F.regexp_replace(
        encoded, rf'\G((?:[^"\d-]++|"{_CONTENT}")*+)({_NUMBER})(?!\s*:)', '$1"$2"'
    )
    # Spark stops parsing after the first value. Wrap the line in a two-element array to detect trailing content.
    wrapped = F.concat(F.lit("["), encoded, F.lit(",null]"))
    objects = F.from_json(wrapped, f"array<{_MEMBERS}>", {"allowSingleQuotes": "false"})
    return let(
        objects,
        lambda arr: F.when((F.size(arr) == 2) & F.get(arr, 1).isNull(), F.get(arr, 0)),
    )


def nested_members(member: Column) -> Column:
    """Parse a nested object into a map of its members, or null if `member` is not an object."""
    return F.from_json(F.when(member.startswith("{"), member), _MEMBERS)


def member_text(member: Column) -> Column:
    """Decode `member`, returning the value of a string or the JSON text of any other type."""
    decoded = F.regexp_replace(
        member, rf'{_UP_TO_A_STRING}(?:("){_MARK}({_CONTENT}")|"([^"]*+)")', "$1$2$3$4"
    )
    return F.when(member.startswith(_MARK), F.substr(member, F.lit(2))).otherwise(
        decoded
    )


def member_type(member: Column) -> Column:
    """Infer the type of `member`: `boolean`, `bigint` or `double` for such unquoted literals, otherwise `string`."""
    return (
        F.when(member.isin("true", "false"), "boolean")
        .when(to_integer(member, "bigint").isNotNull(), "bigint")
        .when(member.rlike(rf"^{_NUMBER}"), "double")
        .otherwise("string")
    )


def shape(line: Column) -> Column:
    """Normalize the values in `line` to empty strings and zeros, preserving its keys, types and JSON validity."""
    normalized = F.regexp_replace(line, rf'{_UP_TO_A_STRING}"{_CONTENT}"', '$1""')
    return F.regexp_replace(
        normalized,
        rf'\G((?:[^"\d]++|"{_CONTENT}"|\d{{19,}}+)*+(?:0(?=\d))?+)\d++',
        r"$1\0",
    )
