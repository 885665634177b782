"""Detect benchmark contamination in training text, allowing for word substitutions. Uses built-in functions only.

A spaced seed is the hash of the tokens at the 1 positions of a mask; tokens at 0 positions may differ. Corpus seeds
are joined to benchmark seeds, and the text around each match is then verified token by token. Items too short for
the masks also get contiguous seeds, as long as the item length allows.

Items built from the same template share seeds, which would pair them all with every document containing that phrase.
These frequent seeds are extended with one nearby token before the join, chosen so that no overlap is missed.

Tokens are lowercased runs of letters and digits, so matching ignores case, punctuation and whitespace.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.execution import settle, materialize_as_parquet
from smeltery.functions.columns import let
from smeltery.llm.documents import filter_by_ids, select_id_and_text, sanitize_text
from smeltery.operators.joins import Lookup

# Maximum rows in the broadcast Bloom filter (one 64-bit word each), regardless of benchmark size.
SIEVE_WORDS = 2**20
# Seeds occurring at least this often in the benchmark count as frequent. Affects performance only, not results.
CROWDED_USES = 8


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: two aligned texts must match on at least `min_matches` of `window` consecutive tokens.

    Items shorter than the window must match on the same fraction of their tokens, rounded up. Items with fewer than
    `exact_below` tokens require an exact match. Items with fewer than `min_item_tokens` (single words by default)
    never match. The `masks` are validated to ensure they detect every overlap in a full window.
    """

    window: int = 16
    min_matches: int = 13
    min_item_tokens: int = 2
    masks: tuple[str, ...] = ("1110111", "111000001011")
    exact_below: int = 8

    def __post_init__(self):
        if not self.masks or not all(
            re.fullmatch("1([01]*1)?", mask) for mask in self.masks
        ):
            raise ValueError("A mask consists of 0 and 1, and begins and ends with 1")
        if not 1 <= self.min_item_tokens <= self.min_matches <= self.window:
            raise ValueError(
                "min_item_tokens, min_matches and window must be positive and must not decrease"
            )
        for mismatches in self._missed(self.window):
            raise ValueError(
                f"The masks miss an overlap with other tokens at {mismatches}"
            )

    @cached_property
    def short_masks(self) -> dict[int, str]:
        """Map each item length at which `masks` miss overlaps to the longest contiguous mask that detects them all."""

        def longest_matching_run(mismatches: tuple[int, ...], length: int) -> int:
            return max(
                right - left - 1 for left, right in pairwise((-1, *mismatches, length))
            )

        lengths = range(self.min_item_tokens, self.window)
        runs = {
            length: [
                longest_matching_run(mismatches, length)
                for mismatches in self._missed(length)
            ]
            for length in lengths
        }
        return {
            length: "1" * min(run_lengths)
            for length, run_lengths in runs.items()
            if run_lengths
        }

    @property
    def lead(self) -> int:
        """Maximum number of tokens that can precede a seed within a window or short item."""
        short_item_leads = (
            length - len(mask) for length, mask in self.short_masks.items()
        )
        return max([self.window - min(map(len, self.masks)), *short_item_leads])

    def needed(self, tokens_col: str) -> Column:
        """Return the number of matching tokens required for an overlap with the item in `tokens_col`."""
        required_by_length = F.array(
            *(F.lit(self._needed(length)) for length in range(self.window + 1))
        )
        return F.get(
            required_by_length, F.least(F.lit(self.window), F.size(tokens_col))
        )

    def _needed(self, length: int) -> int:
        return (
            length
            if length < min(self.exact_below, self.window)
            else -(-length * self.min_matches // self.window)
        )

    def _missed(self, length: int) -> Iterator[tuple[int, ...]]:
        """Yield the mismatch positions of each overlap of `length` tokens that none of the `masks` detects."""
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for mismatches in combinations(range(length), length - self._needed(length)):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                yield mismatches


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per alignment in which a document overlaps an item in `benchmark` (`item_id`, `text`).

    Output columns are `doc_id`, `item_id`, the document token range `[start, end)`, and its match count `n_matched`.
    Items with identical tokens are deduplicated, keeping the smallest id. Null texts and null `doc_id`s never match,
    and duplicate rows do not produce duplicate overlaps.
    """
    tokens = F.regexp_extract_all(
        F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    ).alias("tokens")
    items = (
        benchmark.select("item_id", sanitize_text().alias("text"))
        .groupBy(tokens)
        .agg(F.min("item_id").alias("item_id"))
    )
    items = settle(
        items.filter(F.size("tokens") >= rule.min_item_tokens).withColumn(
            "item", F.xxhash64("tokens")
        )
    )

    shift = F.col("position") - F.col("item_position")
    alignments = settle(
        _find_seed_matches(
            select_id_and_text(docs)
            .filter(F.isnotnull("doc_id"))
            .select("doc_id", tokens),
            items,
            rule,
        )
        .groupBy("doc_id", "item", shift.alias("shift"))
        .agg(F.min("position").alias("first_hit"), F.max("position").alias("last_hit"))
    )

    candidate_docs = (
        filter_by_ids(select_id_and_text(docs), alignments, "semi")
        .distinct()
        .select("doc_id", tokens)
    )
    start = F.greatest(F.col("first_hit") - rule.window, "shift", F.lit(0))
    context_tokens = F.slice(
        "tokens", start + 1, F.col("last_hit") + rule.window - start
    )
    candidate_spans = alignments.join(candidate_docs, "doc_id").select(
        "doc_id", "item", "shift", start.alias("start"), context_tokens.alias("around")
    )
    candidate_pairs = Lookup(items, ["item"]).attach(candidate_spans)
    return candidate_pairs.select("doc_id", "item_id", F.inline(_verify_overlap(rule)))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` (overlapping items) and `n_matched` (total tokens) per row of `docs`.

    Rows with the same id are evaluated together. See `benchmark_overlaps` for other edge cases.
    """
    per_item = (
        benchmark_overlaps(docs, benchmark, rule)
        .groupBy("doc_id", "item_id")
        .agg(F.sum("n_matched").alias("n"))
    )
    per_doc = per_item.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.sum("n").alias("n_matched")
    )
    counts = (F.zeroifnull(name).alias(name) for name in ("n_items", "n_matched"))
    flagged = select_id_and_text(docs).select("doc_id").join(per_doc, "doc_id", "left")
    return flagged.select(
        "doc_id", F.isnotnull("n_items").alias("contaminated"), *counts
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of `docs` that `flag_contaminated` would flag, preserving all columns."""
    return filter_by_ids(docs, benchmark_overlaps(docs, benchmark, rule), "anti")


def _find_seed_matches(
    docs: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return seed matches (`doc_id`, `position`, `item`, `item_position`), at least one per overlapping window."""
    masks = _masks_for(items, rule)
    doc_seeds = _generate_seeds(docs, dict.fromkeys(masks, F.lit(True)))
    item_seeds = _generate_seeds(items, masks)
    frequent_seeds = settle(
        item_seeds.groupBy("seed").count().filter(F.col("count") >= CROWDED_USES)
    )
    probes = [doc_seeds]
    index_entries = item_seeds.select("seed", "item", "position")
    if not frequent_seeds.isEmpty():
        probes.append(_extend_seeds(_prefilter_seeds(doc_seeds, frequent_seeds), rule))
        extended_seeds = _select_rarest_seeds(
            _extend_seeds(_prefilter_seeds(item_seeds, frequent_seeds), rule), rule
        )
        index_entries = index_entries.join(frequent_seeds, "seed", "anti").unionByName(
            extended_seeds
        )
    index = Lookup(
        index_entries.withColumnRenamed("position", "item_position"), ["seed"]
    )
    filtered_probes = (
        _prefilter_seeds(seeds.select("doc_id", "position", "seed"), index.facts)
        for seeds in probes
    )
    return index.attach(
        materialize_as_parquet(reduce(DataFrame.union, filtered_probes))
    )


def _masks_for(items: DataFrame, rule: OverlapRule) -> dict[str, Column]:
    """Map each mask required by `items` to a predicate selecting the items it applies to."""
    masks = dict.fromkeys(rule.masks, F.lit(True))
    token_count = F.size("tokens")
    for length in sorted(
        items.filter(token_count.isin(list(rule.short_masks)))
        .agg(F.collect_set(token_count))
        .first()[0]
    ):
        mask = rule.short_masks[length]
        masks[mask] = masks.get(mask, F.lit(False)) | (token_count == length)
    return masks


def _generate_seeds(rows: DataFrame, masks: Mapping[str, Column]) -> DataFrame:
    """Explode `rows` into one `seed` per applicable mask and `position` at which the mask fits in `tokens`.

    All seeds of a text share one `tokens` array. Drop it before shuffling or writing, or it is copied for every seed.
    """
    tokens_by_mask = [
        [F.get("tokens", F.col("position") + offset) for offset in _mask_offsets(mask)]
        for mask in masks
    ]
    seeds = (
        F.when(
            predicate & seed_tokens[-1].isNotNull(),
            F.xxhash64(F.lit(mask_index), *seed_tokens),
        )
        for mask_index, (seed_tokens, predicate) in enumerate(
            zip(tokens_by_mask, masks.values())
        )
    )
    with_positions = rows.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.size("tokens")))
    )
    return with_positions.withColumn("seed", F.explode(F.array(*seeds))).filter(
        F.isnotnull("seed")
    )


def _extend_seeds(seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Rehash each `seed` with the token at every `offset` that can share its window, keeping the original as `stem`."""
    with_offsets = seeds.withColumn(
        "offset", F.explode(F.sequence(F.lit(-rule.lead), F.lit(rule.window - 1)))
    )
    token = F.get("tokens", F.col("position") + F.col("offset"))
    extended_cols = {"stem": F.col("seed"), "seed": F.xxhash64("seed", "offset", token)}
    return with_offsets.filter(token.isNotNull()).withColumns(extended_cols)


def _select_rarest_seeds(extended_seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return `seed`, `item` and `position` for the rarest extended item seeds that still detect every overlap.

    This is prefix filtering: if a window requires n matching tokens, at least one is outside its n - 1 most frequent.
    """
    offset = F.col("offset")
    window_starts = F.sequence(
        F.greatest(offset - rule.window + 1, F.lit(-rule.lead)),
        F.least(offset, F.lit(0)),
    )
    seeds = extended_seeds.select(
        "seed",
        "item",
        "position",
        "stem",
        "offset",
        rule.needed("tokens").alias("needed"),
    )
    window_seeds = seeds.join(seeds.groupBy("seed").count(), "seed").withColumn(
        "first", F.explode(window_starts)
    )
    by_frequency_desc = Window.partitionBy("item", "position", "stem", "first").orderBy(
        F.desc("count"), "offset"
    )
    ranked = window_seeds.withColumn("rank", F.row_number().over(by_frequency_desc))
    return ranked.filter("rank >= needed").select("seed", "item", "position").distinct()


def _prefilter_seeds(seeds: DataFrame, target_seeds: DataFrame) -> DataFrame:
    """Filter `seeds` without shuffling them, using a Bloom filter of `target_seeds`. May keep false positives."""
    word_index = F.pmod("seed", F.lit(SIEVE_WORDS)).alias("word")
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = target_seeds.groupBy(word_index).agg(F.bit_or(bits).alias("bits"))
    joined = seeds.select("*", word_index).join(F.broadcast(bloom_filter), "word")
    return joined.filter(F.col("bits").bitwiseAND(bits) == bits).select(*seeds.columns)


def _verify_overlap(rule: OverlapRule) -> Column:
    """Compare the document span `around` with the item's `tokens`. Return a one-element overlap array, or null."""
    start = F.col("start")
    required_matches = rule.needed("tokens")

    def position_if_match(token: Column, offset: Column) -> Column:
        return F.when(
            token == F.get("tokens", start + offset - F.col("shift")), start + offset
        )

    def find_overlap(matches: Column) -> Column:
        def index_if_window_matches(position: Column, index: Column) -> Column:
            return F.when(
                F.get(matches, index + required_matches - 1) - position < rule.window,
                index,
            )

        def build_span(indices: Column) -> Column:
            first = F.array_min(indices)
            last = F.array_max(indices) + required_matches - 1
            fields = {
                "start": matches[first],
                "end": matches[last] + 1,
                "n_matched": last - first + 1,
            }
            return F.when(
                F.size(indices) > 0,
                F.array(
                    F.struct(*(value.alias(name) for name, value in fields.items()))
                ),
            )

        return let(
            F.array_compact(F.transform(matches, index_if_window_matches)), build_span
        )

    return let(F.array_compact(F.transform("around", position_if_match)), find_overlap)
