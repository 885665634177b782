"""Write web pages as WARC 1.1 archives, deduplicating identical payloads."""

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import ascii_uppercase, digits

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.documents import sanitize_text
from smeltery.llm.terms import map_chunks
from smeltery.llm.warc_records import resolve_filesystem
from smeltery.operators.joins import Lookup
from smeltery.storage import Storage

# Extension header field that stores a record's `page_id`.
PAGE_ID_FIELD = "Page-ID"
# Profile URI that the WARC spec defines for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BLANK_LINE = "\r\n\r\n"
_GZIP_LEVEL = 6


def write_warc(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compress: bool = True,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to a new `folder` and return the record count.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the highest ID is written as a
    response and the rest as revisits that refer to it. Duplicates are found by grouping on digests only.

    Each non-empty partition produces one archive: `part-N.warc.gz` with one gzip member per record, or `part-N.warc`
    if `compress` is False. An archive becomes visible only once it is complete, and `_SUCCESS` is written last.

    Null HTML becomes an empty payload and a null URL becomes `about:blank`. Spaces, tabs and line breaks in URLs are
    percent-encoded. Duplicate rows produce duplicate records. A page with a null ID is always a response.
    """
    storage = Storage(pages_df.sparkSession)
    if storage.exists(folder):
        raise FileExistsError(folder)
    digest_cols = ["sha1", "checksum"]
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"), "url", sanitize_text("html").alias("payload")
    ).withColumns({"sha1": F.sha1("payload"), "checksum": F.xxhash64("payload")})
    by_digest = payloads_df.filter(
        F.octet_length("payload") >= min_revisit_bytes
    ).groupBy(*digest_cols)
    duplicates_df = by_digest.agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("least")
    ).filter("least < original")
    annotated_df = Lookup(duplicates_df.drop("least"), digest_cols).attach(
        payloads_df, "left"
    )
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records_df = annotated_df.select(
        _format_record(warc_date).cast("binary").alias("record")
    )

    storage.make_folder(folder)
    write_partition = partial(_write_archive, storage.qualified(folder), compress)
    record_count = (
        map_chunks(records_df, write_partition, "records long", column="record")
        .agg(F.sum("records"))
        .first()[0]
    )
    storage.publish_text(f"{folder}/_SUCCESS", "")
    return record_count or 0


def base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to RFC 4648 Base32, the encoding used for WARC digests."""
    groups = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(
        F.concat(*groups), digits + ascii_uppercase[:22], ascii_uppercase + "234567"
    )


def _write_archive(
    folder: str, compress: bool, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition to an archive and yield its record count.

    Each task attempt writes its own hidden temporary file, then renames it to the partition's file name. A failed or
    re-executed task therefore leaves neither a partial archive nor a duplicate.
    """
    if (first_chunk := next(chunks, None)) is None:
        return
    task_context, (filesystem, output_dir) = TaskContext.get(), resolve_filesystem(
        folder
    )
    filename = f"part-{task_context.partitionId():05d}.warc{'.gz' if compress else ''}"
    temp_path = f"{output_dir}/.{filename}.{task_context.taskAttemptId()}.draft"
    record_count = 0
    encode = (
        partial(gzip.compress, compresslevel=_GZIP_LEVEL, mtime=0)
        if compress
        else bytes
    )
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chain([first_chunk], chunks):
            stream.write(b"".join(map(encode, chunk["record"].to_pylist())))
            record_count += len(chunk)
    filesystem.move(temp_path, f"{output_dir}/{filename}")
    yield pa.record_batch({"records": [record_count]})


def _format_record(warc_date: str) -> Column:
    """Serialize a row as a complete WARC record, including the trailing blank line."""
    is_revisit = F.col("page_id") < F.col("original")
    http_header = F.concat(
        F.lit(_HTTP_HEAD), F.octet_length("payload").cast("string"), F.lit(_BLANK_LINE)
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id"), warc_date),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": _escape_url(
            F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"), warc_date)),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines)
    return F.concat(
        warc_header, F.lit(_BLANK_LINE), http_header, body, F.lit(_BLANK_LINE)
    )


def _record_id(page_id: Column, warc_date: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's ID and retries are deterministic."""
    name_hash = F.md5(
        F.concat_ws(" ", page_id.cast("string"), "sha1", F.lit(warc_date))
    )
    return F.regexp_replace(
        name_hash, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_url(url: Column) -> Column:
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return url
