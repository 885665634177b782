"""Use a Bloom filter to isolate the rows that may match a batch's keys, without shuffling the rest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.execution import materialize_with_metric
from smeltery.functions.columns import quoted

# Each key sets one bit per 64-bit word of its block. At 16 bits per key, the false positive rate is about 0.1%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32
# Caps the broadcast at about 25 MB. Above 8 million keys false positives increase, but there are no false negatives.
MAX_BLOCKS = 2**18


def split_by_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key may be in `batch` and those whose key definitely is not. Null keys match.

    The keys of `batch` are broadcast as a Bloom filter, so `rows` is not shuffled. Both outputs scan
    `rows`, so it should be read from storage or already materialized.
    """
    key_cols = list(map(quoted, keys))
    # Keys are matched by their hash, which depends on the data type.
    if rows.select(key_cols).dtypes != batch.select(key_cols).dtypes:
        return rows, rows.limit(0)
    key_hash = F.xxhash64(*key_cols).alias("_key_hash")
    hashes_df, key_count = materialize_with_metric(batch.select(key_hash), F.count("*"))
    block_index = F.pmod(
        F.xxhash64("_key_hash"),
        F.lit(min(key_count // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)),
    )
    masks = {
        f"_word_{n}": f"shiftleft(1L, int(shiftright(_key_hash, {6 * n}) & 63))"
        for n in range(_WORDS_PER_BLOCK)
    }
    bloom_df = hashes_df.groupBy(block_index.alias("_block")).agg(
        *(F.expr(f"bit_or({mask}) {word}") for word, mask in masks.items())
    )
    probed_df = rows.select("*", key_hash).join(
        F.broadcast(bloom_df), block_index == F.col("_block"), "left"
    )
    might_match = F.expr(
        " AND ".join(f"({word} & {mask}) <> 0" for word, mask in masks.items())
    ).eqNullSafe(True)
    temp_cols = ["_key_hash", *bloom_df.columns]
    return probed_df.filter(might_match).drop(*temp_cols), probed_df.filter(
        ~might_match
    ).drop(*temp_cols)
