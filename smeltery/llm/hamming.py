"""Find all pairs of 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

Based on Qin et al., "GPH: Similarity search in Hamming space" (2018). Split the bits into m parts and assign each a
threshold of at least -1, such that the thresholds sum to `distance - m + 1`. Two fingerprints within the distance
are then within the threshold in at least one part. Any such allocation finds every pair, so each fingerprint uses
the one with the lowest estimated cost, skipping (threshold -1) parts that would produce too many candidates.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 20
# Index buckets are salted into lanes of about this many fingerprints to spread verification across tasks.
LANE_SIZE = 256
# Candidate counts are estimated from exact histograms over cells of at most this many bits.
_CELL_BITS = 11
# Above this many fingerprints, a third of the bits is no longer selective enough, so the bits are split in two.
_MOST_FOR_THREE_PARTS = 2**24


def near_neighbours(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return every pair within `distance` bits, as rows of a `node` and a subset of its smaller `neighbours`.

    `fingerprints` must be materialized, with distinct longs in a `fingerprint` column. Only fixed-size statistics are
    collected to the driver. They affect performance only, not results.
    """
    moments = _sum_over_batches(fingerprints, _bit_moments, (65, 65))
    count = int(moments[64, 64])
    parts = group_correlated_bits(
        moments, max(3 if count <= _MOST_FOR_THREE_PARTS else 2, distance // 2 + 1)
    )
    cells = [
        [bits[start : start + _CELL_BITS] for start in range(0, len(bits), _CELL_BITS)]
        for bits in parts
    ]
    all_cells = [cell for part in cells for cell in part]
    histograms = _sum_over_batches(
        fingerprints,
        lambda values: np.stack(
            [
                np.bincount(_extract_bits(values, cell), minlength=2**_CELL_BITS)
                for cell in all_cells
            ]
        ),
        (len(all_cells), 2**_CELL_BITS),
    )
    distributions = (
        _distance_distribution(histogram / max(count, 1), distance)
        for histogram in histograms
    )
    plan = _ProbePlan(
        parts,
        [[(cell, next(distributions)) for cell in part] for part in cells],
        count,
        distance,
    )

    bucket_keys = ["part", "signature"]
    fingerprint = F.col("fingerprint")
    signatures = F.array(
        *(fingerprint.bitwiseAND(mask) for mask in _build_bit_masks(parts).tolist())
    )
    index = fingerprints.select(
        F.posexplode(signatures).alias(*bucket_keys), fingerprint
    )
    lane_counts = index.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / LANE_SIZE).alias("lanes")
    )
    members = (
        index.join(lane_counts, bucket_keys)
        .groupBy(*bucket_keys, F.pmod(F.xxhash64(fingerprint), "lanes").alias("lane"))
        .agg(F.collect_list(fingerprint).alias("members"))
    )
    probes = (
        fingerprints.select(fingerprint)
        .mapInArrow(plan.probes, "part int, signature long, node long")
        .join(lane_counts, bucket_keys)
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
    )
    node = F.col("node")
    neighbours = F.filter(
        "members",
        lambda member: (member < node)
        & (F.bit_count(member.bitwiseXOR(node)) <= distance),
    )
    return probes.join(members, [*bucket_keys, "lane"]).select(
        node, neighbours.alias("neighbours")
    )


def group_correlated_bits(moments: np.ndarray, part_count: int) -> list[list[int]]:
    """Split the 64 bits into evenly sized parts, greedily adding the bit most correlated with each part.

    This concentrates skew in a few parts that fingerprints can skip, instead of making every part less selective.
    """
    joint_probs = moments[:64, :64] / max(moments[64, 64], 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev))
    unassigned, parts = list(range(64)), []
    for remaining_parts in range(part_count, 0, -1):
        part = []
        for _ in range(len(unassigned) // remaining_parts):
            part.append(
                unassigned.pop(
                    int(
                        abs_correlation[np.ix_(unassigned, part or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds, indexed `[part, fingerprint]`, by dynamic programming over the parts.

    `costs[part, t + 1, fingerprint]` is the cost of threshold t, for t from -1 to the maximum distance.
    """
    part_count, threshold_count, fingerprint_count = costs.shape
    min_costs, backpointers = costs[0], []
    for part in range(1, part_count):
        options = [
            costs[part, : budget + 1] + min_costs[budget::-1]
            for budget in range(threshold_count)
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    budgets = np.full(fingerprint_count, threshold_count - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[budgets, np.arange(fingerprint_count)])
        budgets = budgets - allocations[-1]
    return np.stack([budgets, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class _ProbePlan:
    """Inputs for generating probes: each part's bits, plus the bits and `_distance_distribution` of its cells."""

    parts: list[list[int]]
    cells: list[list[tuple[list[int], np.ndarray]]]
    count: int
    distance: int

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield all signatures within the allocated threshold for each fingerprint and part."""
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            thresholds = allocate_thresholds(
                np.stack([self._costs(values, part) for part in range(len(self.parts))])
            )
            for part, bits in enumerate(self.parts):
                for flip_count in range(thresholds[part].max(initial=-1) + 1):
                    nodes = values[thresholds[part] >= flip_count]
                    part_ids = np.full(len(nodes), part, np.int32)
                    signatures = nodes & _build_bit_masks([bits])
                    for flip_mask in _build_bit_masks(combinations(bits, flip_count)):
                        yield pa.record_batch(
                            {
                                "part": part_ids,
                                "signature": signatures ^ flip_mask,
                                "node": nodes,
                            }
                        )

    def _costs(self, values: np.ndarray, part: int) -> np.ndarray:
        """Estimate the probe and verification cost of each threshold, assuming the part's cells are independent."""
        distances = range(self.distance + 1)
        distance_probs, *other_cells = (
            distribution[:, _extract_bits(values, bits)]
            for bits, distribution in self.cells[part]
        )
        for cell_probs in other_cells:
            distance_probs = np.stack(
                [
                    (distance_probs[: d + 1] * cell_probs[d::-1]).sum(axis=0)
                    for d in distances
                ]
            )
        probe_counts = np.array(
            [[math.comb(len(self.parts[part]), d)] for d in distances]
        )
        return np.vstack(
            [
                np.zeros(len(values)),
                np.cumsum(
                    PROBE_COST * probe_counts + self.count * distance_probs, axis=0
                ),
            ]
        )


def _sum_over_batches(
    fingerprints: DataFrame,
    count: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the integer matrix `count(batch)` over all batches of fingerprints."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(shape, np.int64),
        ).ravel()
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        count_partition, "slot long, count long"
    )
    slots, counts = partial_counts.groupBy("slot").sum("count").toArrow()
    totals = np.zeros(shape, np.int64)
    totals.flat[slots.to_numpy()] = counts.to_numpy()
    return totals


def _bit_moments(values: np.ndarray) -> np.ndarray:
    """Return the co-occurrence matrix of set bits. An always-set 65th bit provides the number of values."""
    bits = np.column_stack([values[:, None] >> np.arange(64) & 1, np.ones(len(values))])
    return (bits.T @ bits).astype(np.int64)


def _extract_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given `bits` from each value and pack them into an integer."""
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _build_bit_masks(bit_sets: Iterable[Sequence[int]]) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _distance_distribution(frequencies: np.ndarray, distance: int) -> np.ndarray:
    """Return a matrix where `[d, v]` is the fraction of fingerprints whose cell differs from v in exactly d bits."""
    values = np.arange(len(frequencies))
    masks_by_distance = (
        values[np.bitwise_count(values) == d] for d in range(distance + 1)
    )
    return np.stack(
        [
            frequencies[values[:, None] ^ flip_masks].sum(axis=1)
            for flip_masks in masks_by_distance
        ]
    )
