import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException

from smeltery.llm import queries, queries_sql, warc_writing
from smeltery.llm.terms import map_chunks
from smeltery.llm.warc_reading import read_warc
from smeltery.llm.warc_records import MAGIC, read_record_at, find_successor_offsets
from smeltery.llm.warc_writing import write_warc
from tests.llm.corpora import generate_prose
from tests.support import assert_rows_equal, run_duckdb_query, make_df, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block, kind="resource"):
    return b"WARC/1.0\r\nWARC-Type: %b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        kind.encode(),
        len(block),
        block,
    )


# Synthetic payloads that resemble WARC records: nested archives, bare magic bytes, and an oversized Content-Length.
WARC_LIKE_PAYLOADS = [
    record(b"inner") * 40,
    b"WARC/1.1\r\n" * 99,
    b"WARC/1.1\r\nContent-Length: 99999999999\r\n\r\n",
    b"\r\n\r\n",
]
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://example.com/a b\r\nWARC-Type: forged", "é 日本語 😀\r\n\r\n\x00"),
    (4, "http://example.com/long", generate_prose(4, 50_000)),
    *((10 + i, "http://example.com/same", "<p>same</p>") for i in range(40)),
    (49, "http://example.com/same", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    *(
        (-i - 1, "http://example.com/decoy", payload.decode())
        for i, payload in enumerate(WARC_LIKE_PAYLOADS)
    ),
]


def expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in pages
            if other_id is not None and (other_html or "") == (html or "")
        )
        is_revisit = page_id is not None and page_id < canonical_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, "revisit" if is_revisit else "response", (
            canonical_id if is_revisit else None
        )


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "none"])
def test_round_trip_query_returns_one_record_per_page(
    spark, tmp_path, spread_out, pages
):
    conflicting_cols = [f"0 AS {name}" for name in ("payload", "sha1", "original")]
    make_df(spark, PAGES_SCHEMA, pages).selectExpr(
        "*", *conflicting_cols
    ).write.parquet(str(tmp_path / "pages.parquet"))
    assert_rows_equal(
        queries.warc_round_trip(spark, tmp_path), list(expected_records(pages))
    )


def test_round_trip_query_matches_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_rows_equal(
        queries.warc_round_trip(spark, data_dir),
        run_duckdb_query(queries_sql.WARC_ROUND_TRIP, data_dir),
    )


@pytest.mark.parametrize("compress", [False, True], ids=["plain", "gzip"])
def test_payloads_round_trip_with_small_splits(spark, tmp_path, compress):
    output_dir = str(tmp_path / "crawl [1] 100%")
    write_warc(
        make_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES).repartition(2),
        output_dir,
        min_revisit_bytes=10**9,
        compress=compress,
    )
    records_df = read_warc(spark, output_dir, split_bytes=500)
    actual_df = records_df.selectExpr(
        "bigint(fields['page-id'])", "record_type", "payload"
    )
    assert_rows_equal(
        actual_df,
        [
            (page_id, "response", (html or "").encode())
            for page_id, _, html in EDGE_CASE_PAGES
        ],
    )


def test_gzip_output_decompresses_to_plain_archive(spark, tmp_path):
    pages_df = make_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES).coalesce(1)
    captured_at = datetime(2026, 1, 2, tzinfo=timezone.utc)
    assert write_warc(
        pages_df, str(tmp_path / "zipped"), captured_at=captured_at
    ) == len(EDGE_CASE_PAGES)
    write_warc(
        pages_df, str(tmp_path / "plain"), captured_at=captured_at, compress=False
    )
    assert sorted(file.name for file in tmp_path.glob("zipped/[!.]*")) == [
        "_SUCCESS",
        "part-00000.warc.gz",
    ]
    decompressed = gzip.decompress(
        (tmp_path / "zipped/part-00000.warc.gz").read_bytes()
    )
    assert decompressed == (tmp_path / "plain/part-00000.warc").read_bytes()


def test_write_raises_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES), str(tmp_path))


@pytest.mark.parametrize(
    "is_finished", [False, True], ids=["while writing", "after writing"]
)
def test_retried_task_writes_records_exactly_once(
    spark, tmp_path, monkeypatch, is_finished
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    def map_chunks_with_failure(df, write, schema, column):
        def write_with_failure(chunks):
            return (
                fail_first_attempt(write(chunks))
                if is_finished
                else write(fail_first_attempt(chunks))
            )

        return map_chunks(df, write_with_failure, schema, column)

    monkeypatch.setattr(warc_writing, "map_chunks", map_chunks_with_failure)
    output_dir = str(tmp_path / "crawl")
    assert write_warc(
        make_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES).repartition(2), output_dir
    ) == len(EDGE_CASE_PAGES)
    assert_rows_equal(
        read_warc(spark, output_dir).selectExpr("bigint(fields['page-id'])"),
        [page[:1] for page in EDGE_CASE_PAGES],
    )


@pytest.mark.parametrize("split_bytes", [16, 10**6])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    # The last embedded record ends at the same offset as its enclosing record, so both point to the same successor.
    blocks = [
        *WARC_LIKE_PAYLOADS,
        bytes(range(256)),
        gzip.compress(record(b"zipped")),
        record(b"joins the chain")[:-4],
        b"",
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), 0) for block in blocks)
    )
    (tmp_path / "empty.warc").touch()
    assert_rows_equal(
        read_warc(spark, str(tmp_path), split_bytes).select("payload"),
        [(block,) for block in blocks * 2],
    )


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    # The second record is intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(record(b"whole" * 30) + record(b"cut off")[:-6])
    with pytest.raises(PythonException, match="No intact WARC record at byte"):
        read_warc(spark, str(tmp_path), 100).collect()
    assert collect_tuples(
        read_warc(spark, str(tmp_path), 100, strict=False).select("payload")
    ) == [(b"whole" * 30,)]


def test_multi_record_gzip_member_raises_instead_of_dropping_records(spark, tmp_path):
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(record(b"first") + record(b"second"))
    )
    with pytest.raises(PythonException, match="No intact WARC record at byte 0"):
        read_warc(spark, str(tmp_path)).collect()


def test_reads_archives_recursively(spark, tmp_path):
    subdirs = [".", "segments/1/warc", "length=0"]
    for subdir in subdirs:
        (tmp_path / subdir).mkdir(parents=True, exist_ok=True)
        (tmp_path / subdir / "a.warc").write_bytes(record(subdir.encode()))
    assert_rows_equal(
        read_warc(spark, str(tmp_path)).select("payload"),
        [(subdir.encode(),) for subdir in subdirs],
    )


def find_record_successors(data, stream_type=io.BytesIO):
    return find_successor_offsets(
        stream_type(data), [match.start() for match in MAGIC.finditer(data)], len(data)
    )


@pytest.mark.parametrize(
    "line", [b"see: WARC/1.1\r\n", b" :WARC/1.1\r\n"], ids=["fields", "folded"]
)
def test_overlapping_candidate_headers_are_parsed_once(line):
    read_offsets = []

    class ReadTrackingStream(io.BytesIO):
        def readline(self):
            read_offsets.append(self.tell())
            return super().readline()

    data = record(line * 1_000)
    assert find_record_successors(data, ReadTrackingStream) == [(0, len(data))]
    assert len(read_offsets) == len(set(read_offsets))


def test_record_scan_does_not_decompress_payloads():
    data = record(gzip.compress(bytes(50 * 2**20)))
    tracemalloc.start()
    successors, (_, peak_bytes) = (
        find_record_successors(data),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert successors == [(0, len(data))] and peak_bytes < 2**20


HEADER_FRAGMENTS = [
    b"WARC/1.1\r\n",
    b"a:WARC/1.0\r\n",
    b"Content-Length:",
    b" ",
    b"\r\n",
    record(b""),
    record(b"xy"),
]


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*HEADER_FRAGMENTS, b"Content-Length: 2\r\n", b"\r\n" * 4]),
        max_size=20,
    ).map(b"".join)
)
def test_successor_offsets_match_parsing_each_candidate_independently(data):
    candidates = (
        (offset, read_record_at(io.BytesIO(data), offset, len(data)))
        for offset in range(len(data))
    )
    assert find_record_successors(data) == [
        (offset, parsed.successor) for offset, parsed in candidates if parsed
    ]
