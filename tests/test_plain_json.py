"""The fast path for plain JSON lines returns the same rows as the full parser. All lines, valid or malformed, are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from smeltery.functions import json_text
from smeltery.schemas import add_fields
from smeltery.sources import inference, json_lines, provenance
from tests.support import evaluate_column_function, land, collect_tuples

VALUES = r"""null true false 0 -0 7 -7 01 1. .5 1.50 -0.0 0.00001 12345678.9 0.1234567890123456789 1e3 1e999 NaN
    9223372036854775807 9223372036854775808 123456789012345678901234 "" "s" "1.50" "true" "null" "{}" "\q" "é😀"
    "é\"\\" "😀" "\ud83d" "\u0000" "2026-01-02T03:04:05" 'x' [] [1.10] {} {"n":1} {"n":1,"n":2}"""
JSON_TEMPLATES = [
    *(
        f'{{"{key}": %s}}'
        for key in "text n price flag time tags item TEXT _corrupt_record new".split()
    ),
    *(f'{{"n":1,"item":{{"{key}":%s}}}}' for key in ("text", "price", "size", "new")),
    r' { "a.\\E\"é" : %s , "" : "x" } ',
    r'{"text":%s}',
    '{"text":%s,"n":1,"text":"again"}',
    '{"item":{"text":%s},"item":null}',
    '{"text":%s,}',
    '{"text":%s "n":1}',
    '{"text":%s} junk',
    '{"text":%s',
]


@pytest.fixture
def schema(spark):
    base_schema = DataType.fromDDL(
        """text string, n bigint, price double, flag boolean, time timestamp, tags map<string, string>,
        item struct<text string, price double, size struct<n int>>"""
    )
    edge_case_fields = {
        (name,): StringType() for name in ("TEXT", "_corrupt_record", 'a.\\E"é', "")
    }
    return add_fields(base_schema, edge_case_fields, provenance.RESERVED_NAMES)


def test_plain_lines_skip_full_parsing_and_profiling(
    spark, tmp_path, monkeypatch, schema
):
    def fail_on_non_null(column_fn):
        return lambda line: column_fn(
            F.when(line.isNotNull(), F.raise_error(line)).otherwise(line)
        )

    monkeypatch.setattr(
        json_lines, "object_members", fail_on_non_null(json_text.object_members)
    )
    monkeypatch.setattr(inference, "shape", fail_on_non_null(json_text.shape))
    path = land(
        tmp_path,
        "f.json",
        '{"n": 1, "item": {"price": 2.50, "text": "a\\"b"}}',
        '{"item":null,"n":"many"}',
    )
    df = (
        json_lines.JsonLinesFormat(schema)
        .read(spark, [path])
        .select("n", "item", provenance.RESCUED_DATA)
    )
    assert collect_tuples(df) == [
        (1, ('a"b', 2.5, None), None),
        (None, None, '{"n":"many"}'),
    ]


@pytest.mark.parametrize("is_hinted", [True, False])
def test_fast_path_matches_full_parser_schema_and_rows(
    spark, tmp_path, monkeypatch, schema, is_hinted
):
    path = land(
        tmp_path,
        "f.json",
        "{}",
        "{,}",
        *(template % value for template in JSON_TEMPLATES for value in VALUES.split()),
    )

    def read_schema_and_rows():
        df = json_lines.JsonLinesFormat(schema if is_hinted else StructType()).read(
            spark, [path]
        )
        return df.schema, collect_tuples(df.select(F.to_json(F.struct("*"))))

    result_with_fast_path = read_schema_and_rows()
    monkeypatch.setattr(json_text, "_MAX_PLAIN_BYTES", 0)
    assert result_with_fast_path == read_schema_and_rows()


def test_is_losslessly_parsable_rejects_lines_where_spark_loses_data(spark, schema):
    lossless_lines = ["{}", '{"text":"a","item":{"text":"b"}}', '{"price":1.50}']
    lossy_lines = [
        '{"n":1,"text":"a","n":2}',
        '{"item":{"text":"a","text":"b"}}',
        '{"text":1.50}',
        '{"new":1}',
        "{} {}",
    ]
    actual = evaluate_column_function(
        spark,
        lambda line: json_text.is_losslessly_parsable(line, schema),
        "string",
        lossless_lines + lossy_lines,
    )
    assert actual == [True] * len(lossless_lines) + [False] * len(lossy_lines)
