"""Safe casts from strings to typed values. Invalid values become null instead of failing the job.

`try_cast` alone is too permissive for business data: it parses `NaN`, `10d` and `0x1p3` as numbers,
and `now` and `10:00:00` as timestamps that depend on the run date. Each conversion therefore validates
the format first, which also avoids the cost of an exception inside Spark for every malformed value.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?[\d.]++(?:[eE][+-]?\d++)?"
# Fast path for the common amount format, which has too few digits to overflow.
_PLAIN_NUMBER_PATTERN = r"\d{1,99}+(?:\.\d++)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^ *{pattern} *\z")


def to_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse an optionally signed integer within the range of `data_type`."""
    return F.when(_matches_pattern(text, _INTEGER_PATTERN), text).try_cast(data_type)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) <= sys.float_info.max, number)


def to_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    number = text.try_cast("double")
    return F.when(_matches_pattern(text, _PLAIN_NUMBER_PATTERN), number).when(
        _matches_pattern(text, _DECIMAL_PATTERN), finite_or_null(number)
    )


def to_timestamp(text: Column) -> Column:
    """Parse an ISO date with optional time, fractional seconds and time zone, defaulting to midnight and UTC."""
    # Parsing a time zone triples the cost of the cast, so omit the suffix if the session is already in UTC.
    utc_suffix = F.when(F.current_timezone().isin("UTC", "Etc/UTC"), "").otherwise("Z")
    suffix = (
        F.when(_matches_pattern(text, _DATE_PATTERN + _TIME_PATTERN), utc_suffix)
        .when(
            _matches_pattern(text, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN),
            "",
        )
        .when(_matches_pattern(text, _DATE_PATTERN), " 00:00:00Z")
    )
    return F.concat(F.trim(text), suffix).try_cast("timestamp_ltz")


def to_boolean(text: Column) -> Column:
    """Parse a boolean, accepting only `true` and `false`."""
    return F.when(_matches_pattern(text, "(?:true|false)"), text).try_cast("boolean")


def convert(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, or null if invalid. Types without a dedicated parser fall back to `try_cast`."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return to_integer(text, data_type)
        case DoubleType():
            return to_double(text)
        case TimestampType():
            return to_timestamp(text)
        case BooleanType():
            return to_boolean(text)
        case _:
            return text.try_cast(data_type)
