"""Filter by whole calendar periods, such as days, months or quarters, using predicates that allow data skipping."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.columns import any_of
from smeltery.functions.dates import period_start, utc_day, utc_midnight

_LONGEST_PERIOD_DAYS = {"day": 1, "week": 7, "month": 31, "quarter": 92, "year": 366}
# Maximum number of time ranges pushed down to the scan. This affects data skipping only, never the result.
_MAX_RANGES = 16


def day_numbers(days: DataFrame) -> list[int]:
    """Collect the distinct dates in the single column of `days`. The result size is bounded by the calendar.

    Dates are returned as sorted epoch days because Spark supports later dates than Python does.
    """
    return sorted(
        epoch_day
        for (epoch_day,) in days.dropna()
        .distinct()
        .select(F.unix_date(days[0]))
        .collect()
    )


def days_to_dataframe(
    spark: SparkSession, days: Collection[int], name: str
) -> DataFrame:
    """Convert epoch days to an inline table with date column `name`, which Spark can read without running a job."""
    # VALUES requires at least one row, so include a null placeholder in case `days` is empty.
    epoch_days_df = spark.sql(
        f"VALUES {', '.join(['int(NULL)', *map(str, days)])} AS days(number)"
    ).dropna()
    return epoch_days_df.select(F.date_from_unix_date("number").alias(name))


def period_starts(spark: SparkSession, days: Collection[int], grain: str) -> list[int]:
    """Return the sorted, distinct starts of the periods containing `days`. Input and output are epoch days."""
    starts_df = days_to_dataframe(spark, days, "day").select(
        F.unix_date(period_start(F.col("day"), grain))
    )
    return sorted({start for (start,) in starts_df.collect()})


def in_same_periods(
    rows: DataFrame,
    days: DataFrame | Collection[int],
    time: str,
    grain: str = "day",
    month: Sequence[str] = (),
) -> DataFrame:
    """Return the `rows` whose `time` column is in the same UTC period as any of `days` (dates or epoch days).

    `month` optionally names the columns holding the UTC year and month of `time`. They enable partition pruning,
    as well as file skipping when timestamps have no statistics, which is Spark's default.
    """
    starts = period_starts(
        rows.sparkSession,
        day_numbers(days) if isinstance(days, DataFrame) else days,
        grain,
    )
    if not starts:
        return rows.limit(0)
    max_days = _LONGEST_PERIOD_DAYS[grain]
    gaps = [
        (start + max_days, next_start)
        for start, next_start in zip(starts, starts[1:])
        if start + max_days < next_start
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted(
        [
            starts[0],
            *(bound for gap in largest_gaps for bound in gap),
            starts[-1] + max_days,
        ]
    )
    date_bounds = [
        period_start(F.date_from_unix_date(F.lit(bound)), grain) for bound in bounds
    ]
    ranges = list(zip(date_bounds[::2], date_bounds[1::2]))
    timestamp = F.col(time)
    if month:
        rows = rows.filter(
            any_of(
                _in_month_range(month, start, F.date_sub(end, 1))
                for start, end in ranges
            )
        )
    in_range = any_of(
        (timestamp >= utc_midnight(start)) & (timestamp < utc_midnight(end))
        for start, end in ranges
    )
    return rows.filter(
        in_range & F.unix_date(period_start(utc_day(time), grain)).isin(starts)
    )


def changed_days(old_df: DataFrame, new_df: DataFrame, time: str) -> DataFrame:
    """Return the UTC dates on which two table snapshots differ, under the same name as the timestamp column `time`.

    Days are compared by the sum of their row hashes, so only partial aggregates are shuffled.
    """
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")
    day = utc_day(time).alias(time)
    signed_hashes_df = old_df.select(day, (-row_hash).alias("digest")).union(
        new_df.select(day, row_hash)
    )
    return (
        signed_hashes_df.groupBy(time)
        .agg(F.sum("digest").alias("balance"))
        .filter("balance <> 0")
        .select(time)
    )


def _in_month_range(
    month: Sequence[str], start_date: Column, end_date: Column
) -> Column:
    """Check whether the (year, month) columns in `month` are between those of the two dates, inclusive."""
    year_col, month_col = map(F.col, month)
    on_or_after_start = (year_col > F.year(start_date)) | (
        year_col == F.year(start_date)
    ) & (month_col >= F.month(start_date))
    on_or_before_end = (year_col < F.year(end_date)) | (
        year_col == F.year(end_date)
    ) & (month_col <= F.month(end_date))
    return on_or_after_start & on_or_before_end
