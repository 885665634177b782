"""Tests that upserts match a full rebuild and that shuffle volume scales with batch size rather than table size."""

import pytest
from pyspark.sql import functions as F

from smeltery.operators import key_filter
from smeltery.operators.dedup import keep_latest
from smeltery.operators.shaping import union_by_name
from smeltery.sinks import updates
from smeltery.sinks.tables import Table
from tests.support import assert_rows_equal, make_df


def upsert(table, df):
    return updates.upsert_latest(table, df, ["id"], ["time"])


def test_upsert_avoids_shuffling_unaffected_rows(
    spark, target, monkeypatch, spread_out
):
    shuffled_row_counts = []

    def spy_keep_latest(df, *args):
        shuffled_row_counts.append(df.count())
        return keep_latest(df, *args)

    upsert(target["rows"], spark.range(20_000).withColumn("time", F.lit(1)))
    monkeypatch.setattr(updates, "keep_latest", spy_keep_latest)
    reopened_table = Table(spark, target["rows"].folder)
    upsert(reopened_table, spark.range(19_900, 20_100).withColumn("time", F.lit(2)))
    assert 300 <= sum(shuffled_row_counts) < 400
    assert_rows_equal(
        reopened_table.read(),
        spark.range(20_100).selectExpr("id", "if(id < 19900, 1, 2)"),
    )


@pytest.mark.parametrize("max_blocks", [1, key_filter.MAX_BLOCKS])
def test_upserts_match_rebuild_regardless_of_key_filter_saturation(
    spark, target, monkeypatch, max_blocks
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    batches = [
        spark.range(900).selectExpr("int(nullif(id, 0)) AS id", "1L AS time"),
        spark.range(400).selectExpr(
            "int(nullif(id % 150 * 7, 0)) AS id", "id % 4 AS time", "string(id) AS note"
        ),
        make_df(spark, "id int, time bigint", []),
        make_df(spark, "id bigint, time bigint", [(7, 9), (2**40, 0)]),
        make_df(spark, "id int, time bigint", [(8, 9), (None, 9)]),
    ]
    for batch_df in batches:
        upsert(target["rows"], batch_df)
    assert_rows_equal(
        target["rows"].read(), keep_latest(union_by_name(batches), ["id"], ["time"])
    )


@pytest.mark.parametrize("write", [Table.append, Table.overwrite])
def test_upsert_removes_duplicates_left_by_other_writes(spark, target, write):
    table, schema = target["rows"], "id int, time int"
    upsert(table, make_df(spark, schema, [(1, 1)]))
    write(table, make_df(spark, schema, [(1, 2), (1, 3)]))
    upsert(table, make_df(spark, schema, [(2, 1)]))
    assert_rows_equal(table.read(), [(1, 3), (2, 1)])
