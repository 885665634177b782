"""Skew-resistant window operations over each key's timeline.

A window partitioned only by key processes that key's entire history in one task. With `split`, a key's
rows are divided into consecutive ranges (spans) instead. Each span is processed independently, and only one
or two rows per span enter a second window that propagates results across span boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.execution import settle
from smeltery.functions.dates import time_bucket_index
from smeltery.operators.joins import join_null_safe
from smeltery.operators.skew import get_salt_bucket_count

# Width in seconds. At millisecond precision, a key has at most 600,000 distinct start times per bucket.
_OVERLAP_BUCKET_WIDTH = 600


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    output_col: str,
    *,
    batch: Sequence[str] = (),
    split: bool
) -> DataFrame:
    """Add `value` from the key's next row as `output_col`, which is null for the key's last row.

    Rows are ordered by the `batch` columns, then by `order_col`, which can be of any type. The ordering
    must have no ties or nulls within a key, and `value` must not be null.
    """
    if not split:
        return df.withColumn(
            output_col,
            F.lead(value).over(Window.partitionBy(*keys).orderBy(*batch, order_col)),
        )

    # Spans are range partitions, materialized so that their boundaries stay the same across task retries.
    partitioned_df = df.withColumn("_value", value).repartitionByRange(
        get_salt_bucket_count(df), *keys, *batch, order_col
    )
    span_window = Window.partitionBy(*keys, "_span").orderBy(*batch, order_col)
    lead_in_span = F.lead("_value").over(span_window)
    # The first and last rows of each span share a null salt, so a span's last row is followed by the next
    # span's first row. Interior rows already have their lead value and are salted by span.
    salt = F.when(
        (F.row_number().over(span_window) > 1) & lead_in_span.isNotNull(),
        F.col("_span"),
    )
    salted_df = settle(
        partitioned_df.withColumn("_span", F.spark_partition_id())
    ).withColumns({output_col: lead_in_span, "_lane": salt})
    lead_across_spans = F.lead("_value").over(
        Window.partitionBy(*keys, "_lane").orderBy(*batch, order_col)
    )
    return salted_df.withColumn(
        output_col, F.coalesce(output_col, lead_across_spans)
    ).drop("_span", "_value", "_lane")


def count_overlaps(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    *,
    split: bool,
    **extra_aggs: Column
) -> DataFrame:
    """Count all `intervals` and the `overlapping` ones per key and `start`, along with any `extra_aggs`.

    An interval overlaps if it intersects another with the same key. Intervals are half-open, [start, end),
    and a null end is unbounded. Empty and inverted intervals never overlap.
    """
    max_long = 2**63 - 1
    start_micros = F.unix_micros(start)
    end_micros = F.coalesce(F.unix_micros(end), F.lit(max_long))
    is_non_empty = end_micros > start_micros
    starts_df = intervals_df.groupBy(*keys, start).agg(
        F.count("*").alias("intervals"),
        F.count_if(is_non_empty).alias("_covering"),
        F.min(F.when(is_non_empty, start_micros)).alias("_begin"),
        F.max(F.when(is_non_empty, end_micros)).alias("_reach"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    bounds_df = (
        _with_bucketed_neighbour_bounds(starts_df, keys, start)
        if split
        else _with_neighbour_bounds(starts_df, keys, start)
    )
    overlap_expr = "if(_covering > 1 OR _reach_before > _begin OR _begin_after < _reach, _covering, 0) AS overlapping"
    return bounds_df.select(
        *keys, start, "intervals", F.expr(overlap_expr), *extra_aggs
    )


def _with_neighbour_bounds(
    starts_df: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add the maximum end time of all preceding rows and the start time of the next non-empty interval."""
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    return starts_df.withColumns(
        {
            "_reach_before": F.max("_reach").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_begin_after": F.expr("lead(_begin) IGNORE NULLS").over(window),
        }
    )


def _with_bucketed_neighbour_bounds(
    starts_df: DataFrame, keys: Sequence[str], start: str
) -> DataFrame:
    span_keys = [*keys, "_span"]
    starts_df = starts_df.withColumn(
        "_span", time_bucket_index(start, _OVERLAP_BUCKET_WIDTH)
    )
    span_bounds_df = starts_df.groupBy(*span_keys).agg(
        F.max("_reach").alias("_reach"), F.min("_begin").alias("_begin")
    )
    neighbour_bounds_df = _with_neighbour_bounds(span_bounds_df, keys, "_span").select(
        *span_keys, F.struct("*").alias("_outside")
    )
    return join_null_safe(
        _with_neighbour_bounds(starts_df, span_keys, start),
        neighbour_bounds_df,
        span_keys,
    ).withColumns(
        {
            "_reach_before": F.greatest("_reach_before", "_outside._reach_before"),
            "_begin_after": F.coalesce("_begin_after", "_outside._begin_after"),
        }
    )
