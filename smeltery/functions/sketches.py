"""Sketches for approximate distinct counts in bounded memory."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers take at most 16 KB and give a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate function: build a HyperLogLog sketch of non-null values for `hll_union_agg` and `hll_sketch_estimate`.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), _REGISTER_BITS
    )
