"""Shuffle one small record per corpus word with minimal per-row overhead.

A Spark row is several times larger than a hash, so each task batches all records for a destination address into a
single message row, storing each field as a packed array. Spark then groups the messages by address like any other rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from smeltery.execution import get_shuffle_partitions
from smeltery.llm.arrays import to_ragged_bytes, run_starts, to_binary_array
from smeltery.llm.terms import CHUNK_BYTES


class MessageCodec:
    """Encodes and decodes batched messages, given the NumPy dtype of each record field."""

    def __init__(self, **fields: type):
        self._fields = {name: np.dtype(dtype) for name, dtype in fields.items()}
        self.schema = ", ".join(
            ["address int", "sender long", *(f"{name} binary" for name in fields)]
        )

    def pack(self, addresses: np.ndarray, sender: int, *fields: np.ndarray) -> pa.Table:
        """Pack records into one message per distinct address, preserving input order within each message."""
        # NumPy uses linear-time radix sort for narrow integer types.
        order = np.argsort(
            addresses.astype(np.min_scalar_type(addresses.max(initial=0))),
            kind="stable",
        )
        starts = run_starts(addresses[order])
        offsets = np.append(starts, len(order))
        columns = {
            "address": addresses[order[starts]].astype(np.int32),
            "sender": np.full(len(starts), sender),
        }
        for (name, dtype), values in zip(self._fields.items(), fields, strict=True):
            columns[name] = to_binary_array(
                values[order].astype(dtype, copy=False), offsets
            )
        return pa.table(columns)

    def unpack(self, messages: pa.Table) -> tuple[np.ndarray, ...]:
        """Unpack messages into per-record arrays: the senders, followed by one array per field."""
        fields = []
        for name, dtype in self._fields.items():
            data, offsets = to_ragged_bytes(
                messages[name].cast(pa.large_binary()).combine_chunks()
            )
            fields.append(np.frombuffer(data, dtype))
        return (
            np.repeat(
                messages["sender"].to_numpy(), np.diff(offsets) // dtype.itemsize
            ),
            *fields,
        )


def group_by_partition_id(df: DataFrame, partition_col: str = "address") -> GroupedData:
    """Group by a zero-based ID column. Unlike hash partitioning, this spreads equal-sized groups evenly over tasks."""
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), partition_col
    ).groupBy(partition_col)


def group_into_bundles(docs: DataFrame) -> tuple[GroupedData, int]:
    """Group documents into numbered bundles of up to about `CHUNK_BYTES`, and return the groups and their count.

    A bundle can send messages and receive replies. Documents are assigned by a hash of ID and text, which distributes
    duplicate texts evenly and keeps task retries deterministic. All uses of the bundles in a query share one shuffle.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_bundles = num_partitions * (total_bytes // (num_partitions * CHUNK_BYTES) + 1)
    return (
        group_by_partition_id(
            docs.withColumn(
                "bundle", F.pmod(F.hash("doc_id", "text"), F.lit(num_bundles))
            ),
            "bundle",
        ),
        num_bundles,
    )
