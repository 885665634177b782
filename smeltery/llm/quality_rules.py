"""Learn interpretable quality rules as a decision list from labeled documents, using only built-in Spark functions.

Uses sequential covering with reduced-error pruning, following Cohen, "Fast effective rule induction" (1995).
Spark aggregates all labeled rows into histograms; only those are collected to the driver to select the next condition.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.execution import settle, materialize_as_parquet
from smeltery.functions.columns import all_of
from smeltery.llm.text_statistics import RATIOS, text_statistics

# Base rule thresholds: the minimum word count and the maximum percentage of words in repeated windows.
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
# Number of folds to split the examples into; one is held out for pruning.
_PRUNING_FOLDS = 3
# Histogram bins per doubling of a statistic's value. Log-scale binning bounds the histogram size.
_BINS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Condition:
    """A predicate that compares a statistic with a threshold."""

    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:g}"

    def holds(self) -> Column:
        """Return the comparison as a boolean column."""
        value = F.col(self.statistic)
        return value > self.threshold if self.is_above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Documents that match all of them are rejected."""

    conditions: tuple[Condition, ...] = ()

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def covers(self) -> Column:
        """Return a boolean column that is true for rows matching all conditions."""
        return all_of(condition.holds() for condition in self.conditions)


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(), str(rule))
    return case_expr


def evaluate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each document's `text_statistics`, plus `base_failed`, `kept` and the learned `rule` that rejects it.

    A document is kept if it passes the base rules and matches no learned rule. Rules are learned from all
    documents that pass the base rules and have a `quality` of 0 (bad) or 1 in `labels`.

    Null or empty text fails the base rules. Null labels are ignored, and conflicting labels resolve to bad.
    If there are no bad examples, only the base rules apply. Duplicate rows and rows with null IDs are preserved.
    """
    num_words = F.col("n_words")
    num_repeated = F.col("n_repeat_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEAT_PERCENT * num_words
    )
    stats_df = materialize_as_parquet(text_statistics(docs)).withColumn(
        "base_failed", base_failed
    )
    doc_labels_df = (
        labels.filter(F.isnotnull("quality"))
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_bad"))
    )
    rules = learn_rules(
        stats_df.filter(~F.col("base_failed")).join(doc_labels_df, "doc_id"),
        ["n_words", *RATIOS],
    )
    evaluated_df = stats_df.withColumn(
        "rule", F.when(~F.col("base_failed"), first_matching_rule(rules))
    )
    return evaluated_df.withColumn("kept", ~F.col("base_failed") & F.isnull("rule"))


def learn_rules(
    examples: DataFrame,
    feature_cols: Sequence[str],
    max_rules: int = 16,
    max_conditions: int = 4,
    min_precision: float = 0.7,
) -> list[Rule]:
    """Learn rules that cover bad `examples`. Requires `doc_id`, `is_bad` and non-negative, non-null `feature_cols`.

    Each rule is grown on two thirds of the remaining uncovered examples and pruned on the other third.
    Learning stops at the first rule whose smoothed precision is below `min_precision`. Ties between
    conditions are broken by the widest margin.
    """
    is_for_pruning = F.pmod(F.xxhash64("doc_id"), F.lit(_PRUNING_FOLDS)) == 0
    uncovered_df = settle(
        examples.select("is_bad", is_for_pruning.alias("is_for_pruning"), *feature_cols)
    )
    rules = []
    while len(rules) < max_rules:
        candidates = list(_grow_rule(uncovered_df, feature_cols, max_conditions))
        if not candidates:
            break
        pruned = max(
            candidates,
            key=lambda candidate: (
                candidate.pruning.bad - candidate.pruning.good,
                candidate.precision,
            ),
        )
        if pruned.precision < min_precision:
            break
        rules.append(pruned.rule)
        uncovered_df = uncovered_df.filter(~pruned.rule.covers())
    return rules


class _Coverage(NamedTuple):
    bad: int
    good: int


class _Bin(NamedTuple):
    least: float
    greatest: float
    bad: int
    good: int


class _PartialRule(NamedTuple):
    """A partially grown rule with its coverage of the growing and pruning sets."""

    rule: Rule
    growing: _Coverage
    pruning: _Coverage

    @property
    def precision(self) -> float:
        return (self.growing.bad + self.pruning.bad + 1) / (
            sum(self.growing) + sum(self.pruning) + 2
        )


def _grow_rule(
    examples: DataFrame, feature_cols: Sequence[str], max_conditions: int
) -> Iterator[_PartialRule]:
    """Greedily add the highest-gain condition until the rule covers no good examples or cannot be improved."""
    rule = Rule()
    while True:
        histograms = _build_histograms(examples.filter(rule.covers()), feature_cols)
        growing, pruning = (
            _total_coverage(histograms[feature_cols[0], is_for_pruning])
            for is_for_pruning in (False, True)
        )
        if rule.conditions:
            yield _PartialRule(rule, growing, pruning)
        candidates = [
            candidate
            for name in feature_cols
            for candidate in _candidate_conditions(
                name, histograms[name, False], growing
            )
        ]
        if not candidates or len(rule.conditions) == max_conditions:
            return
        rule = Rule(
            (*rule.conditions, max(candidates, key=lambda candidate: candidate[:2])[2])
        )


def _build_histograms(
    examples: DataFrame, feature_cols: Sequence[str]
) -> dict[tuple[str, bool], list[_Bin]]:
    """Return each feature's histogram bins in ascending order, separately for the growing and pruning sets."""
    unpivoted_df = examples.unpivot(
        ["is_bad", "is_for_pruning"], list(feature_cols), "statistic", "value"
    )
    binned = unpivoted_df.groupBy(
        "statistic", "is_for_pruning", F.floor(F.log2("value") * _BINS_PER_DOUBLING)
    )
    counts_df = binned.agg(
        F.min("value"),
        F.max("value"),
        F.count_if("is_bad"),
        F.count_if(~F.col("is_bad")),
    )
    histograms = defaultdict(list)
    for feature, is_for_pruning, _, *bin_stats in sorted(
        counts_df.collect(), key=lambda row: row[3]
    ):
        histograms[feature, is_for_pruning].append(_Bin(*bin_stats))
    return histograms


def _total_coverage(bins: Sequence[_Bin]) -> _Coverage:
    return _Coverage(sum(b.bad for b in bins), sum(b.good for b in bins))


def _candidate_conditions(
    feature: str, bins: Sequence[_Bin], baseline: _Coverage
) -> Iterator[tuple[float, float, Condition]]:
    """Yield (FOIL gain, relative margin, condition) for each condition that increases the fraction of bad examples."""
    below = _Coverage(0, 0)
    for lower, upper in pairwise(bins):
        below = _Coverage(below.bad + lower.bad, below.good + lower.good)
        for is_above, coverage in (
            (False, below),
            (True, _Coverage(baseline.bad - below.bad, baseline.good - below.good)),
        ):
            if coverage.bad * sum(baseline) > baseline.bad * sum(coverage):
                gain = coverage.bad * math.log2(
                    coverage.bad * sum(baseline) / (baseline.bad * sum(coverage))
                )
                condition = Condition(
                    feature,
                    is_above,
                    _round_number_between(lower.greatest, upper.least),
                )
                yield gain, 1 - lower.greatest / upper.least, condition


def _round_number_between(low: float, high: float) -> float:
    """Return a number with few significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )
