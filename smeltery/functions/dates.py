"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_FIRST_MILLI = -62_135_596_800_000
_LAST_MILLI = 253_402_300_799_999


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of the timestamp `instant`."""
    return F.date_from_unix_date(
        time_bucket_index(instant, _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at which `day` starts in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def period_start(day: Column, grain: str) -> Column:
    """Truncate a date to the given `grain`: `day`, `week`, `month`, `quarter` or `year`."""
    return day if grain == "day" else F.trunc(day, grain)


def time_bucket_index(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing `instant`, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to an exact timestamp, or null outside the years 1 to 9999."""
    return F.timestamp_millis(F.when(millis.between(_FIRST_MILLI, _LAST_MILLI), millis))
