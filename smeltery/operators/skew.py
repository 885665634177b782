"""Hot key detection, so that only skewed keys incur the overhead of salting or splitting."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from smeltery.execution import get_shuffle_partitions
from smeltery.functions.columns import quoted

# Fraction of rows sampled to estimate key counts. The estimate affects only partitioning, never results.
PROBED_SHARE = 0.01
# A key with fewer rows is not worth splitting, regardless of its share of the data.
MIN_HOT_ROWS = 5_000
_LANES_PER_PARTITION = 4


def get_salt_bucket_count(rows: DataFrame) -> int:
    """Return the number of salt buckets needed to spread a hot key roughly evenly across all shuffle partitions."""
    return _LANES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys with more than 1 / `get_salt_bucket_count` of the rows, or None if there are none.

    The number of hot keys is bounded by the salt bucket count. Only the key columns are scanned.
    """
    hash_expr = f"xxhash64({', '.join(map(quoted, keys))})"
    num_buckets = get_salt_bucket_count(rows)
    observation = Observation()
    top_key_counts = (
        rows.selectExpr(f"{hash_expr} AS fingerprint")
        .sample(PROBED_SHARE, seed=0)
        .groupBy("fingerprint")
        .count()
        .observe(observation, F.sum("count").alias("rows"))
        .filter(F.col("count") >= MIN_HOT_ROWS * PROBED_SHARE)
        .orderBy(F.desc("count"))
        .head(num_buckets)
    )
    hot_hashes = [
        f"{key_hash}L"
        for key_hash, count in top_key_counts
        if count * num_buckets > observation.get["rows"]
    ]
    return F.expr(f"{hash_expr} IN ({', '.join(hot_hashes)})") if hot_hashes else None


def get_salt_buckets_per_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the bucket count for a salted join: `get_salt_bucket_count` for hot keys in `rows`, otherwise 1."""
    is_hot = find_hot_keys(rows, keys)
    return (
        F.lit(1)
        if is_hot is None
        else F.when(is_hot, get_salt_bucket_count(rows)).otherwise(1)
    )


def apply_with_skew_split(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply `transform(subset_df, is_hot)` separately to regular and hot keys, and union the results.

    `transform` must process each key independently. Regular keys are repartitioned by key first, so all their
    aggregations and windows reuse one shuffle. Hot keys are not repartitioned, and `transform` must group them
    at a finer granularity than the key.
    """
    is_hot = find_hot_keys(rows, keys)
    if is_hot is None:
        return transform(rows.repartition(*keys), False)
    return transform(rows.filter(~is_hot).repartition(*keys), False).unionByName(
        transform(rows.filter(is_hot), True)
    )
