"""Ranking and quantile scoring that avoid sorting an entire table or large group in a single task."""

from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from smeltery.execution import settle
from smeltery.operators.joins import Lookup, join_null_safe
from smeltery.operators.skew import apply_with_skew_split

# Values within about 0.4% of each other share a band.
_BANDS_PER_LOG_UNIT = 256
# Approximate tile boundaries have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def with_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank within its group by descending `value_col`, equivalent to SQL `RANK`.

    Small groups use a plain window; large groups are split into value bands. `df` is scanned several times,
    so materialize it first, in storage or with `settle`.
    """

    def add_rank(subset_df: DataFrame, is_hot: bool) -> DataFrame:
        return (
            _with_rank_in_bands(subset_df, group_cols, value_col, output_col)
            if is_hot
            else subset_df.withColumn(output_col, _rank(group_cols, value_col))
        )

    return apply_with_skew_split(df, group_cols, add_rank)


def top_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows sorted by `order_by`, with a leading 1-based `row_no` column."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*")
    )


def with_tiles(
    df: DataFrame, measures: Mapping[str, Column], id_col: str, num_tiles: int
) -> DataFrame:
    """Add `NTILE(num_tiles) OVER (ORDER BY measure, id_col)` for each named numeric measure.

    Only the tile boundaries are needed. They come from one range-partitioned sort of all measures,
    where the unique `id_col` prevents skew even if most rows share a value. Each row is then compared
    with the boundaries, without another shuffle. Measures must not be null. `df` is scanned several
    times, so materialize it first, in storage or with `settle`.
    """
    measure_exprs = [measure.cast("double") for measure in measures.values()]
    sort_cols = ["measure", "value", "identifier"]
    sorted_df = settle(
        df.select(
            F.posexplode(F.array(*measure_exprs)).alias("measure", "value"),
            F.col(id_col).alias("identifier"),
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"slice": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    # Both collects are small: one row per partition and measure, then one per tile and measure.
    partition_stats = (
        sorted_df.groupBy("measure", "slice")
        .agg(F.min("serial").alias("first"), F.count("*").alias("size"))
        .collect()
    )
    boundary_ids = [
        row_id
        for measure_index in range(len(measure_exprs))
        for row_id in _tile_starts(
            [stats for stats in partition_stats if stats.measure == measure_index],
            num_tiles,
        )
    ]
    boundary_rows = sorted_df.filter(F.col("serial").isin(boundary_ids)).collect()

    def assign_tile(measure_index: int) -> Column:
        sort_key = F.struct(
            measure_exprs[measure_index].alias("value"),
            F.col(id_col).alias("identifier"),
        )
        boundaries = [
            F.struct(F.lit(row.value), F.lit(row.identifier)).cast(
                sorted_df.select("value", "identifier").schema
            )
            for row in boundary_rows
            if row.measure == measure_index
        ]
        return sum(
            ((sort_key >= boundary).cast("int") for boundary in boundaries), F.lit(1)
        )

    return df.withColumns(
        {
            name: assign_tile(measure_index)
            for measure_index, name in enumerate(measures)
        }
    )


def approximate_tiles(
    df: DataFrame, measures: Collection[Column], num_tiles: int
) -> list[Column]:
    """Return a tile expression per measure, approximating `with_tiles` without a sort. Equal values share a tile."""
    percentiles = [tile / num_tiles for tile in range(1, num_tiles + 1)]
    quantiles = df.agg(
        *(
            F.percentile_approx(measure, percentiles, _QUANTILE_ACCURACY)
            for measure in measures
        )
    ).first()
    return [
        sum(
            ((measure > bound).cast("int") for bound in (upper_bounds or ())[:-1]),
            F.lit(1),
        )
        for measure, upper_bounds in zip(measures, quantiles)
    ]


def _rank(group_cols: Sequence[str], value_col: str) -> Column:
    return F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc(value_col)))


def _with_rank_in_bands(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ranks by counting rows per distinct value and bucketing the values into narrow logarithmic bands.

    Each band is ranked independently, then offset by the row count of all higher bands.
    """
    band_keys = [*group_cols, "_band"]
    value_counts_df = (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_band",
            F.signum(value_col)
            * F.floor(F.log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT + 1),
        )
    )

    def count_preceding_rows(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("_rows").over(
            Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        ) - F.col("_rows")

    offsets_df = (
        value_counts_df.groupBy(*band_keys)
        .agg(F.sum("_rows").alias("_rows"))
        .select(*band_keys, count_preceding_rows(group_cols, "_band").alias("_shift"))
    )
    rank = (F.col("_shift") + count_preceding_rows(band_keys, value_col) + 1).cast(
        "int"
    )
    ranks_df = join_null_safe(value_counts_df, offsets_df, band_keys).select(
        *group_cols, value_col, rank.alias(output_col)
    )
    return Lookup(ranks_df, [*group_cols, value_col]).attach(df)


def _tile_starts(partition_stats: Sequence[Row], num_tiles: int) -> list[int]:
    """Return the starting row ID of each tile after the first, given each sorted partition's first ID and size."""
    partition_stats = sorted(partition_stats, key=lambda stats: stats.first)
    tile_size, remainder = divmod(
        sum(stats.size for stats in partition_stats), num_tiles
    )
    positions = [
        tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)
    ]
    offsets = accumulate((stats.size for stats in partition_stats), initial=0)
    return [
        stats.first + position - offset
        for stats, offset in zip(partition_stats, offsets)
        for position in positions
        if offset <= position < offset + stats.size
    ]
