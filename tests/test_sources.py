"""Tests for the delimited and JSON file readers. The malformed lines are synthetic."""

import gzip
import json
from itertools import permutations

import pytest
from pyspark.sql.types import DataType, DoubleType, StructType

from smeltery.plans import ingestion
from smeltery.plans.extract import Extract
from smeltery.schemas import build_schema_from_hints, load_schema, save_schema
from smeltery.sources import provenance
from smeltery.sources.delimited import (
    EvolvingDelimitedFormat,
    preview_raw_rows,
    read_raw_rows,
    read_file_headers,
)
from smeltery.sources.inference import profile_json
from smeltery.sources.json_lines import JsonLinesFormat
from smeltery.sources.loading import (
    SavedSchemaFormat,
    list_files,
    load_new_files,
    collect_paths,
)
from smeltery.streaming.replay import FileReplay
from tests.support import assert_rows_equal, make_df, land, collect_tuples

INGEST_METADATA_COLUMNS = [field.name for field in provenance.INGEST_METADATA_FIELDS]


def get_data_schema_string(table):
    return provenance.get_data_schema(table.latest().schema).simpleString()


def test_columns_are_resolved_by_name_across_file_layouts(spark, tmp_path):
    land(tmp_path, "plain [1].csv", "a|b", '1|"x|""y"""', "", "2", "3| z |surplus")
    land(tmp_path / "day=1", "reordered 100%.csv", "  ", "b|c|a|b", "v|w|4|ignored")
    (tmp_path / "windows.csv.gz").write_bytes(
        gzip.compress("\N{BYTE ORDER MARK}a|b\r\n5|é\r\n".encode())
    )
    land(tmp_path, "blank.csv", "")
    land(tmp_path, "_hidden.csv", "a", "6")
    raw_df = read_raw_rows(
        spark, collect_paths(list_files(spark, str(tmp_path))), "|"
    ).select("a", "b", "c")
    assert_rows_equal(
        raw_df,
        [
            ("1", 'x|"y"', None),
            ("2", None, None),
            ("3", " z ", None),
            ("4", "v", "w"),
            ("5", "é", None),
        ],
    )


def test_header_is_first_non_blank_line(spark, tmp_path):
    padded_file = land(tmp_path, "one file", *[""] * 50_000, "a,b", "c,d")
    headers = read_file_headers(
        spark,
        [padded_file, land(tmp_path, "two", "b"), land(tmp_path, "blank", " ")],
        ",",
    )
    headers_by_file_name = {
        url.rsplit("/", 1)[1]: header for url, header in headers.items()
    }
    assert headers_by_file_name == {"one%20file": ("a", "b"), "two": ("b",)}


@pytest.mark.parametrize("is_large", [False, True], ids=["broadcast", "shuffled"])
def test_single_scan_reads_all_header_layouts(
    spark, tmp_path, capsys, request, is_large
):
    if is_large:
        request.getfixturevalue("spread_out")
    headers = [*permutations("abcd"), *permutations("abcd", 2)]
    # The first data line of each file equals its header, and the second has an extra field.
    files = [
        land(
            tmp_path,
            f"{i} + é%20.csv",
            *[",".join(header)] * 2,
            ",".join([*header, "surplus"]).upper(),
        )
        for i, header in enumerate(headers)
    ]
    raw_df = read_raw_rows(spark, files, ",").select(*"abcd")
    raw_df.explain()
    assert capsys.readouterr().out.count("FileScan csv") == 1
    case_variants = [
        (header, convert_case)
        for header in headers
        for convert_case in (str.lower, str.upper)
    ]
    assert_rows_equal(
        raw_df,
        [
            tuple(convert_case(n) if n in header else None for n in "abcd")
            for header, convert_case in case_variants
        ],
    )


def test_single_layout_avoids_join_and_prunes_columns(spark, tmp_path, capsys):
    read_raw_rows(
        spark, [land(tmp_path, name, "a,b,c", "1,2,3") for name in "xy"], ","
    ).select("b").explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "ReadSchema: struct<b:string>" in plan


def test_header_detection_does_not_read_entire_file(spark, tmp_path):
    # The gzip file is deliberately truncated, so reading all of it would fail.
    (tmp_path / "long.csv.gz").write_bytes(
        gzip.compress(b"n\n" + b"1\n" * 20_000_000)[:-100]
    )
    assert list(
        read_file_headers(spark, [str(tmp_path / "long.csv.gz")], ",").values()
    ) == [("n",)]


def test_preview_opens_only_required_files(spark, tmp_path):
    files = [
        *(land(tmp_path, f"{i}.csv", "n", i) for i in range(4)),
        str(tmp_path / "missing.csv"),
    ]
    assert preview_raw_rows(spark, files, ",", ["n"], rows=3).count() == 3


def test_large_file_is_split_across_partitions_without_data_loss(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    raw_df = read_raw_rows(
        session, [land(tmp_path, "long.csv", "n", *range(1000))], ","
    ).select("n")
    assert raw_df.rdd.getNumPartitions() > 2
    assert_rows_equal(raw_df, [(str(i),) for i in range(1000)])


def test_batch_load_infers_and_evolves_schema_rescues_data_and_skips_loaded_files(
    target, tmp_path
):
    table = target["loaded"]
    landing_dir = tmp_path / "landing"
    land(landing_dir, "first file.csv", "id,price", "1,2.5")
    load_new_files(table, str(landing_dir), EvolvingDelimitedFormat())
    land(
        landing_dir,
        "second.csv",
        "ID,price,id,_source_file",
        "9000000000,free,2,forged",
    )
    assert (
        load_new_files(table, str(landing_dir), EvolvingDelimitedFormat()).rows_written
        == 1
    )
    assert (
        load_new_files(table, str(landing_dir), EvolvingDelimitedFormat()).input_files
        == []
    )

    assert (
        get_data_schema_string(table)
        == "struct<id:int,price:double,ID_2:bigint,_source_file_2:string>"
    )
    df = table.read().select("id", "price", "ID_2", provenance.RESCUED_DATA)
    assert_rows_equal(
        df, [(1, 2.5, None, None), (2, None, 9_000_000_000, '{"price":"free"}')]
    )
    assert table.read().dropna(subset=INGEST_METADATA_COLUMNS).count() == 2


@pytest.mark.parametrize(
    "line",
    [
        '{"a": 1',
        '{"a": 1} {"a": 2}',
        '{"a": 1}, {}',
        '{"a": 1}]',
        "{'a': 1}",
        "[{}]",
        "7",
        '{"b": 01}',
        "{1: 2}",
    ],
)
def test_rescues_raw_line_when_not_a_single_json_object(spark, tmp_path, line):
    df = JsonLinesFormat(DataType.fromDDL("a int")).read(
        spark, [land(tmp_path, "f.json", line)]
    )
    ((value, rescued),) = collect_tuples(df.drop(*INGEST_METADATA_COLUMNS))
    assert (value, json.loads(rescued or "{}")) == (None, {provenance.RAW_LINE: line})


def test_json_schema_evolves_at_any_depth_and_respects_hints(target, tmp_path):
    table = target["events"]
    landing_dir = tmp_path / "landing"
    file_format = JsonLinesFormat(build_schema_from_hints({"item.price": DoubleType()}))
    land(landing_dir, "1.json", '{"id": 1, "item": {"price": "2"}}')
    load_new_files(table, str(landing_dir), file_format)
    land(
        landing_dir,
        "2.json",
        '{"item": {"price": "free", "size": {"cm": 1.5}}, "a.b": true, "id": "x", "unset": null}',
    )
    load_new_files(table, str(landing_dir), file_format)

    assert (
        get_data_schema_string(table)
        == "struct<item:struct<price:double,size:struct<cm:double>>,id:bigint,a.b:boolean>"
    )
    assert_rows_equal(
        table.read().select("item", "id", "`a.b`"),
        [((2.0, None), 1, None), ((None, (1.5,)), None, True)],
    )
    assert_rows_equal(
        provenance.rescued_values(table.read()).drop(*INGEST_METADATA_COLUMNS),
        [("item.price", "free"), ("id", "x")],
    )


def test_every_new_field_becomes_a_column_in_a_single_write(target, tmp_path):
    fields = {f"f{i}": i for i in range(503)}
    land(tmp_path / "landing", "wide.json", json.dumps(fields))
    table = target["wide"]
    load_new_files(table, str(tmp_path / "landing"), JsonLinesFormat())
    assert table.read().drop(*INGEST_METADATA_COLUMNS).first().asDict() == fields | {
        provenance.RESCUED_DATA: None
    }
    assert len(table.storage.glob(table.data_folder, "*")) == 1


def test_object_with_map_hint_is_read_as_one_column(spark, tmp_path):
    path = land(
        tmp_path,
        "f.json",
        '{"scores": {"id1": 1.50, "id2": "v"}}',
        '{"scores": {"id3": {"a": 1}}}',
    )
    df = (
        JsonLinesFormat(DataType.fromDDL("scores map<string, string>"))
        .read(spark, [path])
        .drop(*INGEST_METADATA_COLUMNS)
    )
    assert list(map(tuple, df.collect())) == [
        ({"id1": "1.50", "id2": "v"}, None),
        ({"id3": '{"a":1}'}, None),
    ]


def test_string_field_preserves_original_value_text(spark, tmp_path):
    raw_values = [
        "1.50",
        "12345678901234567890.123",
        "-0",
        "1E+3",
        "true",
        '[1.10,"s2",{"k\\":1":2.0}]',
        '{"a":"","b":null}',
    ]
    quoted_values = ['"1.50"', '"{\\"a\\": 1}"', '"\\u00e9 \\\\"', '""']
    path = land(
        tmp_path,
        "f.json",
        *(f'{{"text" : {value} }}' for value in raw_values + quoted_values),
    )
    df = (
        JsonLinesFormat(DataType.fromDDL("text string"))
        .read(spark, [path])
        .drop(*INGEST_METADATA_COLUMNS)
    )
    assert collect_tuples(df) == [
        (text, None) for text in [*raw_values, "1.50", '{"a": 1}', "é \\", ""]
    ]


def test_json_encoded_string_in_struct_field_is_rescued(spark, tmp_path):
    texts = ['{"user_id":"U1"} junk', '{"user_id":"U1"}']
    path = land(tmp_path, "f.json", *(json.dumps({"user": text}) for text in texts))
    df = (
        JsonLinesFormat(DataType.fromDDL("user struct<user_id string>"))
        .read(spark, [path])
        .drop(*INGEST_METADATA_COLUMNS)
    )
    assert [(user, json.loads(rescued)) for user, rescued in collect_tuples(df)] == [
        (None, {"user": text}) for text in texts
    ]


def test_inference_accepts_duplicate_keys_and_reports_by_dotted_path(spark):
    lines = [
        '{"k":1,"k":2,"only_here":true,"n":"x"}',
        '{"n":1}',
        '{"a.b":1}',
        '{"a":{"b":"x"}}',
    ]
    lines += [
        f'{{"fits":{2**63 - 1},"too_big":{2**63},"ratio":1e-05,"list":[1]}}',
        '{"bad":"\\q"}',
    ]
    profile_df = profile_json(
        make_df(spark, "line string", [(line,) for line in lines]), "line"
    )
    expected = {
        "k": "bigint",
        "only_here": "boolean",
        "fits": "bigint",
        "too_big": "double",
        "ratio": "double",
    }
    assert_rows_equal(
        profile_df.select("field_path", "filled_lines", "inferred_type"),
        [
            ("n", 2, "string"),
            ("a.b", 2, "string"),
            ("list", 1, "string"),
            *((n, 1, t) for n, t in expected.items()),
        ],
    )


def test_load_applies_and_evolves_saved_schema(spark, target, tmp_path):
    schema_location = str(tmp_path / "schema")
    save_schema(spark, schema_location, DataType.fromDDL("code string, n int"))
    land(tmp_path / "landing", "f.csv", "n,code,price", "many,007,2.5")
    load_new_files(
        target["loaded"],
        str(tmp_path / "landing"),
        SavedSchemaFormat(EvolvingDelimitedFormat(), schema_location),
    )
    assert collect_tuples(target["loaded"].read().drop(*INGEST_METADATA_COLUMNS)) == [
        ('{"n":"many"}', "007", None, 2.5)
    ]
    assert load_schema(spark, schema_location) == DataType.fromDDL(
        "code string, n int, price double"
    )


def test_subsequent_loads_reuse_saved_inferred_schemas(spark, extracts):
    extract_dir = str(extracts["awkward"])
    ingestion.infer_order_file_types(spark, extract_dir)
    ingestion.infer_event_file_schema(spark, extract_dir)
    orders_schema_path, events_schema_path = map(
        Extract(spark, extract_dir).schema_location,
        ["order_file_lines", "event_file_lines"],
    )
    assert (
        load_schema(spark, events_schema_path)["product"].dataType["price"].dataType
        == DoubleType()
    )
    fields_df = ingestion.load_with_saved_schema(
        spark, extract_dir, orders=orders_schema_path, events=events_schema_path
    )
    # Inferring from the first delivery alone would type quantity as int.
    assert collect_tuples(
        fields_df.filter("field_path = 'quantity'").select(
            "saved_type", "rescued_values"
        )
    ) == [("string", 0)]


def test_load_schema_returns_latest_saved_schema(spark, tmp_path):
    assert load_schema(spark, str(tmp_path)) == StructType()
    for ddl in ("a int", "a bigint, b struct<c double>"):
        save_schema(spark, str(tmp_path), DataType.fromDDL(ddl))
    assert load_schema(spark, str(tmp_path)) == DataType.fromDDL(ddl)


def test_replay_writes_large_archived_file_complete_and_in_order(spark, tmp_path):
    column_exprs = [
        "'long.csv' AS file_name",
        "600000 - id AS line_no",
        "1 AS delivery_no",
        "string(line_no) AS line_text",
    ]
    FileReplay(
        spark.range(600_000, numPartitions=4).selectExpr(*column_exprs), str(tmp_path)
    ).land()
    assert list_files(spark, str(tmp_path)).count() == 1
    assert (tmp_path / "delivery-1" / "long.csv").read_text().split() == list(
        map(str, range(1, 600_001))
    )
