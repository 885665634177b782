"""Executor-side NumPy helpers for hashing, searching and ragged arrays.

A ragged array is a flat array with `offsets`: segment `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

import numpy as np
import pyarrow as pa
import xxhash

# Matches the seed of Spark's `xxhash64`, so a string has the same hash in Python and in SQL.
HASH_SEED = 42
# Odd multipliers with well-mixed bits: the golden ratio constant and the two SplitMix64 multipliers.
MULTIPLIERS = tuple(
    map(np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_segment(offsets: np.ndarray) -> np.ndarray:
    """Return each value's position within its segment of a ragged array."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged array. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def find_in_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `queries` found in `sorted_values`, and their indices in `sorted_values`."""
    positions = np.searchsorted(sorted_values, queries)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    matched_indices = in_bounds[
        sorted_values[positions[in_bounds]] == queries[in_bounds]
    ]
    return matched_indices, positions[matched_indices]


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on all input bits."""
    keys = (keys ^ (keys >> 30)) * MULTIPLIERS[1]
    keys = (keys ^ (keys >> 27)) * MULTIPLIERS[2]
    return keys ^ (keys >> 31)


def rolling_hashes(
    hashes: np.ndarray, window_size: int, base: np.uint64 = MULTIPLIERS[0]
) -> np.ndarray:
    """Compute a polynomial hash of each sliding window, in linear time regardless of `window_size`."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(hashes * np.cumprod(np.full(len(hashes), base))),
        ]
    )
    inverse = np.uint64(pow(int(base), -1, 2**64))
    return mix64(
        (prefix_sums[window_size:] - prefix_sums[:num_windows])
        * np.cumprod(np.full(num_windows, inverse))
    )


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the unsigned XXH64 hash of each `data[start:end]`."""
    digest = xxhash.xxh64_intdigest
    slices = zip(memoryview(starts), memoryview(ends))
    return np.fromiter(
        (digest(data[start:end], HASH_SEED) for start, end in slices),
        np.uint64,
        len(starts),
    )


def to_ragged_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Convert an Arrow string or binary array to a ragged array of bytes."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return b"", np.zeros(1, np.int64)
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        values.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one element per segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
