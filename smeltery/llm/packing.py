"""Pack tokenized documents into training sequences with a configurable source mixture.

Each source has a token queue, and the queues are scheduled by deficit round-robin: in each round, a queue is credited
with its share of a window, emits as many whole tokens as its credit covers, and carries the remainder (its deficit)
into the next round. The emitted tokens form one stream that is split into windows, so only the last one can be partial.

Credit grows linearly until a queue is exhausted. A small table of those breakpoints is therefore enough to compute the
deficits at any round, so each partition can be processed independently of the preceding ones.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from smeltery.execution import settle, get_shuffle_partitions, materialize_as_parquet
from smeltery.llm.arrays import (
    lengths_to_offsets,
    to_ragged_bytes,
    segment_ids,
    positions_in_segment,
    to_binary_array,
)
from smeltery.llm.documents import sanitize_text
from smeltery.llm.subwords import AnyTokenizer, CachingEncoder, open_tokenizer
from smeltery.llm.terms import map_chunks
from smeltery.operators.joins import Lookup, join_null_safe

# Fixed-point credit units per token. Integer arithmetic keeps the results identical across tasks.
UNITS = 2**16
_PIECES_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    shares: Mapping[str, float] | None = None,
    max_queues: int = 64,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and split them into pieces that fill `window`-token sequences.

    `shares` maps `source` values to their fraction of each window. Unlisted sources split the remainder in
    proportion to their sizes, so by default each window matches the corpus distribution. When a source is exhausted,
    its share is redistributed. The largest unlisted sources get dedicated queues, up to `max_queues` queues in total.
    The rest use a shared queue, where whole documents are interleaved in proportion to source size. Documents within
    a source are in a deterministic pseudo-random order.

    Returns one row per piece: `doc_id`, `source`, `doc_tokens`, `start` and `length` within the document,
    `sequence_id`, `offset` within the sequence, and `ids` as little-endian uint32. Each token is in exactly one piece.
    Null or empty text yields only `end_id`. A null or missing source is assigned to the shared queue. Duplicate rows
    and null IDs are packed like any other row.
    """
    shares = dict(shares or {})
    if (
        window < 1
        or min(shares.values(), default=1) <= 0
        or sum(shares.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "window must be at least 1, and shares must be positive and add up to at most 1"
        )
    tokenizer = open_tokenizer(docs.sparkSession, tokenizer_path)
    id_dtype = np.min_scalar_type(max(tokenizer.vocabulary_size - 1, end_id))
    tokenized_df = materialize_as_parquet(
        _tokenise(docs, tokenizer, end_id, id_dtype).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    assignments_df, schedule = _plan_packing(tokenized_df, window, shares, max_queues)
    queued_df = Lookup(
        _with_token_offsets(assignments_df, "queue").select("row", "queue", "place"),
        ["row"],
    ).attach(tokenized_df)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queue_ids = batch["queue"].to_numpy()
            for queue_id in np.unique(queue_ids):
                yield _split_into_pieces(
                    batch.filter(queue_ids == queue_id),
                    queue_id,
                    schedule,
                    window,
                    id_dtype,
                )

    return map_chunks(queued_df, split_batches, _PIECES_SCHEMA, column="ids")


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return `sequence_id`, `length` and `ids` per sequence, padded to `window` unless the length is a power of two."""
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated_ids = F.aggregate(
        ordered_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), concatenated_ids.alias("ids")
    )
    padded_ids = F.rpad("ids", 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return sequences_df.withColumn(
        "ids", F.when(F.bit_count("length") == 1, F.col("ids")).otherwise(padded_ids)
    )


@dataclass(frozen=True)
class Schedule:
    """Deficit round-robin schedule for queues of `sizes` tokens. Each phase ends when a queue is exhausted.

    Phase p starts at round `first_turns[p]` with cumulative credits `earned[p]`, which grow by `quanta[p]` per round.
    """

    sizes: np.ndarray
    first_turns: np.ndarray
    earned: np.ndarray
    quanta: np.ndarray

    @staticmethod
    def of(sizes: Sequence[int], weights: Sequence[float], window: int) -> "Schedule":
        """Build a schedule in which non-empty queues split each window according to their positive `weights`."""
        sizes = np.array(sizes, np.int64)
        start_round = 0
        credit = np.zeros_like(sizes)
        phases = []
        while (is_active := credit < sizes * UNITS).any():
            active_weights = np.where(is_active, weights, 0)
            quanta = np.ceil(
                active_weights / active_weights.sum() * window * UNITS
            ).astype(np.int64)
            phases.append((start_round, credit, quanta))
            num_rounds = (
                -((credit - sizes * UNITS)[is_active] // quanta[is_active])
            ).min()
            start_round = start_round + num_rounds
            credit = credit + num_rounds * quanta
        return Schedule(
            sizes, *(np.array([phase[field] for phase in phases]) for field in range(3))
        )

    def served(self, rounds: np.ndarray) -> np.ndarray:
        """Count tokens emitted before each round, indexed `[round, queue]`. The fractional remainder is the deficit."""
        phases = np.searchsorted(self.first_turns, rounds, "right") - 1
        credit = (
            self.earned[phases]
            + (rounds - self.first_turns[phases])[:, None] * self.quanta[phases]
        )
        return np.minimum(credit // UNITS, self.sizes)

    def turns_of(self, queue_id: int, queue_offsets: np.ndarray) -> np.ndarray:
        """Return the round in which the token at each of `queue_offsets` is emitted."""
        last_units = (queue_offsets + 1) * UNITS - 1
        phases = np.searchsorted(self.earned[:, queue_id], last_units, "right") - 1
        return (
            self.first_turns[phases]
            + (last_units - self.earned[phases, queue_id])
            // self.quanta[phases, queue_id]
        )

    def servings(
        self, queue_id: int, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split queue ranges by round and return each slice's range index, queue offset, length and stream offset."""
        # Quanta never decrease, so stepping by the first quantum hits every round that overlaps the range.
        step = max(self.quanta[0, queue_id] // UNITS, 1)
        step_offsets = lengths_to_offsets((ends - starts) // step + 2)
        range_ids = segment_ids(step_offsets)
        rounds = self.turns_of(
            queue_id,
            np.minimum(
                starts[range_ids] + positions_in_segment(step_offsets) * step,
                ends[range_ids] - 1,
            ),
        )
        is_new = (positions_in_segment(step_offsets) == 0) | (
            rounds != np.roll(rounds, 1)
        )
        range_ids = range_ids[is_new]
        served_before = self.served(rounds[is_new])
        served_after = self.served(rounds[is_new] + 1)
        queue_offsets = np.maximum(served_before[:, queue_id], starts[range_ids])
        stream_offsets = (
            served_after[:, :queue_id].sum(axis=1)
            + queue_offsets
            + served_before[:, queue_id + 1 :].sum(axis=1)
        )
        return (
            range_ids,
            queue_offsets,
            np.minimum(served_after[:, queue_id], ends[range_ids]) - queue_offsets,
            stream_offsets,
        )


def _tokenise(
    docs: DataFrame, tokenizer: AnyTokenizer, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(tokenizer)
        for batch in batches:
            ids, offsets = encoder(batch["text"])
            ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            with_counts = batch.drop_columns("text").append_column(
                "doc_tokens", pa.array(np.diff(offsets))
            )
            yield with_counts.append_column("ids", to_binary_array(ids, offsets))

    doc_id = F.col("doc_id").cast("long")
    source = F.col("source") if "source" in docs.columns else F.lit(None)
    texts_df = docs.select(
        doc_id, source.cast("string").alias("source"), sanitize_text().alias("text")
    )
    hashed_df = texts_df.withColumn("draw", F.xxhash64("doc_id", "source", "text"))
    return map_chunks(
        hashed_df,
        encode_batches,
        "doc_id long, source string, draw long, doc_tokens long, ids binary",
    )


def _plan_packing(
    tokenized_df: DataFrame, window: int, shares: dict[str, float], max_queues: int
) -> tuple[DataFrame, Schedule]:
    """Return each `row` with its `queue` and sort key (`draw`), plus the schedule. The last queue is the shared one."""
    source_sizes_df = (
        tokenized_df.filter(F.isnotnull("source"))
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    ranked_df = source_sizes_df.orderBy(
        F.col("source").isin(list(shares)).desc(), F.desc("tokens"), "source"
    )
    max_dedicated_queues = max(max_queues - 1, len(shares))
    top_sources = ranked_df.head(max_dedicated_queues + 1)
    sizes = dict(top_sources[:max_dedicated_queues])
    queue_by_source = F.create_map(
        *(
            F.lit(entry)
            for index, source in enumerate(sizes)
            for entry in (source, index)
        )
    )
    queue_id = F.coalesce(
        F.try_element_at(queue_by_source.cast("map<string, int>"), F.col("source")),
        F.lit(len(sizes)),
    )
    assignments_df = tokenized_df.select(
        "row", "source", "draw", "doc_tokens", queue_id.alias("queue")
    )
    if len(top_sources) > max_dedicated_queues:
        is_shared = F.col("queue") == max_dedicated_queues
        assignments_df = settle(
            assignments_df.filter(~is_shared).unionByName(
                _interleave_sources(assignments_df.filter(is_shared))
            )
        )
    sizes[None] = (tokenized_df.agg(F.sum("doc_tokens")).first()[0] or 0) - sum(
        sizes.values()
    )
    unlisted_tokens = sum(
        size for source, size in sizes.items() if source not in shares
    )
    # If the explicit shares sum to 1, the other sources get a negligible weight until the listed ones are exhausted.
    weight_per_token = max(
        1 - sum(shares.get(source, 0) for source in sizes), 1e-12
    ) / max(unlisted_tokens, 1)
    weights = [
        shares.get(source, weight_per_token * size) for source, size in sizes.items()
    ]
    return assignments_df, Schedule.of(list(sizes.values()), weights, window)


def _interleave_sources(docs: DataFrame) -> DataFrame:
    """Replace `draw` with a sort key based on each document's relative token offset within its source.

    Sorting by this key consumes all sources at the same relative rate, to within one document each.
    """
    # Add per-source jitter within each document so that sources with few documents do not cluster together.
    jitter = F.xxhash64("source") / 2.0**64 + 0.5
    progress = (F.col("place") + jitter * F.col("doc_tokens")) / F.col("total")
    return (
        _with_token_offsets(docs, "source")
        .withColumn("draw", ((progress - 0.5) * 2.0**64).cast("long"))
        .select(*docs.columns)
    )


def _with_token_offsets(docs: DataFrame, key: str) -> DataFrame:
    """Add the token `total` and each row's offset (`place`) per `key`, using a bucketed prefix sum in `draw` order."""
    bucket_bits = (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    bucketed_df = docs.withColumn("stretch", F.shiftright("draw", 64 - bucket_bits))

    def sum_preceding_tokens(window_spec: WindowSpec) -> Column:
        return F.sum("doc_tokens").over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("doc_tokens")

    key_window = Window.partitionBy(key)
    sums = {
        "base": sum_preceding_tokens(key_window.orderBy("stretch")),
        "total": F.sum("doc_tokens").over(key_window),
    }
    bucket_offsets_df = (
        bucketed_df.groupBy(key, "stretch")
        .agg(F.sum("doc_tokens").alias("doc_tokens"))
        .withColumns(sums)
    )
    token_offset = F.col("base") + sum_preceding_tokens(
        Window.partitionBy(key, "stretch").orderBy("draw", "row")
    )
    return join_null_safe(
        bucketed_df, bucket_offsets_df.drop("doc_tokens"), [key, "stretch"]
    ).withColumn("place", token_offset)


def _split_into_pieces(
    docs: pa.RecordBatch,
    queue_id: int,
    schedule: Schedule,
    window: int,
    id_dtype: np.dtype,
) -> pa.RecordBatch:
    """Split one queue's documents into pieces, first by scheduling round and then at window boundaries."""
    doc_starts = docs["place"].to_numpy()
    doc_indices, queue_offsets, lengths, stream_offsets = schedule.servings(
        queue_id, doc_starts, doc_starts + docs["doc_tokens"].to_numpy()
    )
    piece_offsets = lengths_to_offsets(
        (stream_offsets + lengths - 1) // window - stream_offsets // window + 1
    )
    slice_ids = segment_ids(piece_offsets)
    sequence_ids = stream_offsets[slice_ids] // window + positions_in_segment(
        piece_offsets
    )
    piece_starts = np.maximum(stream_offsets[slice_ids], sequence_ids * window)
    lengths = (
        np.minimum((stream_offsets + lengths)[slice_ids], (sequence_ids + 1) * window)
        - piece_starts
    )
    ids = np.frombuffer(to_ragged_bytes(docs["ids"])[0], id_dtype).astype("<u4")
    columns = {
        **{
            name: docs[name].take(doc_indices[slice_ids])
            for name in ("doc_id", "source", "doc_tokens")
        },
        "start": (queue_offsets - doc_starts[doc_indices] - stream_offsets)[slice_ids]
        + piece_starts,
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": piece_starts % window,
        "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
    }
    return pa.record_batch(columns)
