"""Null-safe joins on grouping keys that may be heavily skewed."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.execution import materialize_with_metric
from smeltery.functions.columns import all_of, quoted
from smeltery.operators.skew import get_salt_buckets_per_key

# Lookup tables up to this estimated size are broadcast.
BROADCAST_BYTES = 32 * 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but with null-safe equality. This is still an equi-join."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_aliases), join_condition, how)
    if how.startswith(("full", "outer", "right")):
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


class Lookup:
    """A lookup table with one row per key, materialized and sized once, for many-to-one joins."""

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]):
        self.facts, self._bytes = materialize_with_metric(
            lookup_df, F.zeroifnull(F.sum(_estimate_row_bytes(lookup_df)))
        )
        self._keys = keys

    def attach(
        self, rows: DataFrame, how: Literal["inner", "left"] = "inner"
    ) -> DataFrame:
        """Join `rows` to the lookup table with `join_null_safe`, spreading hot keys across tasks.

        A small lookup table is broadcast. Otherwise the join is salted: the lookup row of a hot key is replicated
        to each salt bucket, and input rows are assigned a bucket by row hash so that retries are deterministic.
        """
        # Hot keys are identified by their hash, which depends on the data type.
        if rows.select(*self._keys).dtypes != self.facts.select(*self._keys).dtypes:
            raise TypeError(f"{self._keys} must have the same types on both sides")
        if self._bytes <= BROADCAST_BYTES:
            return join_null_safe(rows, F.broadcast(self.facts), self._keys, how)
        num_buckets = get_salt_buckets_per_key(rows, self._keys)
        salted_df = rows.withColumn(
            "_lane", F.pmod(F.hash(*map(quoted, rows.columns)), num_buckets)
        )
        replicated_df = self.facts.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return join_null_safe(
            salted_df, replicated_df, [*self._keys, "_lane"], how
        ).drop("_lane")


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Find the rows that were added, removed or changed between two snapshots of a keyed table.

    Returns the keys, `change_type`, and `compare_cols` as the structs `old` and `new`. A struct is
    null if the key is missing from that snapshot.
    """
    joined_df = join_null_safe(
        old_df.select(*keys, F.struct(*compare_cols).alias("old")),
        new_df.select(*keys, F.struct(*compare_cols).alias("new")),
        keys,
        "full",
    )
    before, after = F.col("old"), F.col("new")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return joined_df.filter(~before.eqNullSafe(after)).select(
        *keys, change_type.alias("change_type"), before, after
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's size in a hash table: a fixed slot per column plus the size of variable-length values."""
    variable_length_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary") or "<" in dtype
    ]
    length_exprs = (
        f"nvl(octet_length(string({quoted(name)})), 0)" for name in variable_length_cols
    )
    return F.expr(" + ".join([f"{32 + 16 * len(rows.columns)}L", *length_exprs]))
