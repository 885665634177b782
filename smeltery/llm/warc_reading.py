"""Read WARC archives in parallel splits, even though the format has no unambiguous record delimiter.

A payload may contain the magic bytes, or even a nested archive. The real records are those on the chain that starts
at offset 0 and advances by each record's length:

1. Each task finds the candidate records in its split and their successors, then uses pointer jumping to compute the
   offset at which each candidate's chain exits the split.
2. Pointer jumping over those offsets, implemented as joins, finds the ones reachable from the start of the file.
3. Each split is read sequentially from its first reachable offset. The other candidates are never read.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.execution import settle, materialize_with_metric, get_shuffle_partitions
from smeltery.llm.arrays import find_in_sorted
from smeltery.llm.warc_records import (
    MAGIC,
    MAGIC_BYTES,
    open_archive,
    read_record_at,
    find_successor_offsets,
)
from smeltery.operators.joins import Lookup
from smeltery.storage import escape_glob_paths

# Maps each output column to the WARC header field it is read from.
_COLUMN_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
}
_NAMED_FIELDS_SCHEMA = ", ".join(f"{name} string" for name in _COLUMN_FIELDS)
_RECORDS_SCHEMA = f"path string, offset long, {_NAMED_FIELDS_SCHEMA}, fields map<string, string>, payload binary"
_LOCATION_COLUMNS = ["path", "offset"]


def read_warc(
    spark: SparkSession,
    input_dir: str,
    split_bytes: int = 4 * 2**20,
    strict: bool = True,
) -> DataFrame:
    """Read all records from the archives under `input_dir`, which may be uncompressed or gzipped per record.

    Returns `path`, `offset`, `record_type`, `record_id`, `refers_to`, `url`, all header `fields` keyed by lowercase
    name, and the `payload`. Empty files yield no records. A corrupt or truncated file fails the read unless `strict`
    is False, in which case that file is read up to the first corrupt record. A gzip member containing multiple
    records is not splittable and is treated as corrupt.
    """
    listing_df = spark.read.load(
        escape_glob_paths([input_dir]), format="binaryFile", recursiveFileLookup=True
    )
    files_df, max_length = materialize_with_metric(
        listing_df.select("path", "length").where("length > 0"), F.max("length")
    )
    num_partitions = get_shuffle_partitions(spark)
    split_offsets = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")
    )
    splits_df = files_df.withColumn("offset", F.explode(split_offsets)).repartition(
        num_partitions, *_LOCATION_COLUMNS
    )
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _find_candidate_records(split_bytes=split_bytes, **split)
                for split in batch.to_pylist()
            )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                records = _read_split_records(
                    split_bytes=split_bytes, strict=strict, **split
                )
                yield pa.RecordBatch.from_pylist(list(records), arrow_schema)

    jumps_df = splits_df.mapInArrow(
        scan_splits, "path string, offset long, target long"
    )
    starts_df = files_df.select("path", F.lit(0).cast("long").alias("offset"))
    reachable_df = _find_reachable_offsets(
        starts_df, jumps_df, most_jumps=(max_length or 0) // split_bytes + 1
    ).join(files_df, "path")
    by_split = reachable_df.where("offset < length").groupBy(
        "path", "length", F.expr(f"offset div {split_bytes}")
    )
    first_offsets_df = by_split.agg(F.min("offset").alias("offset")).select(
        "path", "length", "offset"
    )
    return first_offsets_df.repartition(num_partitions, *_LOCATION_COLUMNS).mapInArrow(
        read_splits, schema
    )


def resolve_revisits(records_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add `original`, a struct with the given `columns` of the response that each revisit record refers to.

    It is null for other records or if the response is missing. `records_df` is read three times, so persist it first.
    """
    referenced_ids_df = (
        records_df.where("record_type = 'revisit' AND refers_to IS NOT NULL")
        .select("refers_to")
        .distinct()
    )
    responses_df = records_df.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    originals_df = responses_df.join(
        referenced_ids_df, "refers_to", "semi"
    ).dropDuplicates(["refers_to"])
    return Lookup(originals_df, ["refers_to"]).attach(records_df, "left")


def _find_candidate_records(
    path: str, length: int, offset: int, split_bytes: int
) -> pa.RecordBatch:
    """Find each well-formed record in a split and the `target` offset where its chain exits the split or breaks."""
    with open_archive(path) as stream:
        stream.seek(offset)
        matches = MAGIC.finditer(stream.read(split_bytes + MAGIC_BYTES))
        candidate_offsets = [
            offset + match.start() for match in matches if match.start() < split_bytes
        ]
        offset_pairs = find_successor_offsets(stream, candidate_offsets, length)
    starts, successors = np.array(offset_pairs, np.int64).reshape(-1, 2).T
    tail_indices = np.arange(len(starts))
    found, successor_indices = find_in_sorted(starts, successors)
    tail_indices[found] = successor_indices
    for _ in range(len(starts).bit_length()):
        tail_indices = tail_indices[tail_indices]
    return pa.record_batch(
        {
            "path": pa.repeat(path, len(starts)),
            "offset": starts,
            "target": successors[tail_indices],
        }
    )


def _find_reachable_offsets(
    starts_df: DataFrame, jumps_df: DataFrame, most_jumps: int
) -> DataFrame:
    """Find the offsets reachable from `starts_df` within `most_jumps` jumps. Each iteration doubles the jump length."""
    jumps_df = settle(jumps_df)
    entry_points_df = (
        jumps_df.select("path", F.col("target").alias("offset"))
        .union(starts_df)
        .distinct()
    )
    reachable_df = starts_df
    jumps_df = jumps_df.join(entry_points_df, _LOCATION_COLUMNS, "semi")
    for _ in range(most_jumps.bit_length()):
        jumps_df = settle(jumps_df)
        reachable_df = settle(
            reachable_df.union(
                jumps_df.join(reachable_df, _LOCATION_COLUMNS, "semi").select(
                    "path", "target"
                )
            )
        )
        next_jumps_df = jumps_df.toDF("path", "target", "further")
        jumps_df = jumps_df.join(next_jumps_df, ["path", "target"]).select(
            *_LOCATION_COLUMNS, F.col("further").alias("target")
        )
    return reachable_df


def _read_split_records(
    path: str, length: int, offset: int, split_bytes: int, strict: bool
) -> Iterator[dict]:
    """Yield the records from `offset`, which must be a real record boundary, to the end of its split."""
    split_end = min(length, (offset // split_bytes + 1) * split_bytes)
    with open_archive(path) as stream:
        while offset < split_end and (record := read_record_at(stream, offset, length)):
            header_values = {
                column: record.fields.get(name)
                for column, name in _COLUMN_FIELDS.items()
            }
            yield {
                "path": path,
                "offset": offset,
                **header_values,
                "fields": record.fields,
                "payload": record.payload(),
            }
            offset = record.successor
    if strict and offset < split_end:
        raise ValueError(f"No intact WARC record at byte {offset} of {path}")
