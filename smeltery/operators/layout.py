"""Cluster rows so that filtered reads can skip most files using min/max statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Z-ordering distinguishes up to 2 ** _BITS_PER_DIMENSION values in each dimension.
_BITS_PER_DIMENSION = 10


def cluster(
    rows: DataFrame, by: Sequence[Column], files: int, identity: Sequence[str]
) -> DataFrame:
    """Range-partition `rows` on `by` into `files` sorted partitions of roughly equal size.

    A hash of the `identity` columns is the final sort key, so a heavily skewed value of `by` is
    spread over several adjacent files instead of producing one oversized file.
    """
    sort_keys = [*by, F.xxhash64(*identity)]
    return rows.repartitionByRange(files, *sort_keys).sortWithinPartitions(*sort_keys)


def z_order(
    rows: DataFrame, by: Sequence[Column], files: int, identity: Sequence[str]
) -> DataFrame:
    """Apply `cluster` along a Z-order curve, so that a filter on any column in `by` can skip files."""
    input_cols = rows.columns
    boundaries = [
        _sample_range_boundaries(rows, dimension).scalar() for dimension in by
    ]
    for axis, dimension in enumerate(by):
        rows = _with_coordinate(rows, dimension, boundaries[axis], f"_axis_{axis}")
    z_value_sql = " + ".join(
        f"shiftleft(bigint(getbit(_axis_{axis}, {bit})), {(bit + 1) * len(by) - axis - 1})"
        for bit in range(_BITS_PER_DIMENSION)
        for axis in range(len(by))
    )
    clustered_df = cluster(
        rows.withColumn("_z", F.expr(z_value_sql)), [F.col("_z"), *by], files, identity
    )
    return clustered_df.drop(
        *(name for name in clustered_df.columns if name not in input_cols)
    )


def _sample_range_boundaries(rows: DataFrame, dimension: Column) -> DataFrame:
    """Return the distinct values of `dimension` as one sorted array, sampled by hash if there are too many."""
    return (
        rows.select(dimension.alias("value"))
        .distinct()
        .orderBy(F.xxhash64("value"))
        .limit(2**_BITS_PER_DIMENSION - 1)
        .agg(F.sort_array(F.collect_list("value")))
    )


def _with_coordinate(
    rows: DataFrame, dimension: Column, boundaries: Column, output_col: str
) -> DataFrame:
    """Add the number of boundaries below each row's value, found by binary search and scaled to the full bit range."""
    rows = rows.withColumns(
        {"_value": dimension, "_marks": boundaries, output_col: F.lit(0)}
    )
    for bit in reversed(range(_BITS_PER_DIMENSION)):
        probe_index = f"{output_col} + {2**bit}"
        rows = rows.withColumn(
            output_col,
            F.expr(
                f"if(try_element_at(_marks, {probe_index}) < _value, {probe_index}, {output_col})"
            ),
        )
    scaled_rank = F.expr(
        f"shiftleft({output_col}, {_BITS_PER_DIMENSION}) div (size(_marks) + 1)"
    )
    return rows.withColumn(output_col, scaled_rank).drop("_value", "_marks")
