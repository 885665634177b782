"""Tests for table versioning, failed and retried writes, merges, and table name resolution."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from smeltery.execution import (
    WriteMetricsSpec,
    run_in_parallel,
    new_scratch_path,
    get_shared_dir,
)
from smeltery.sinks import maintenance
from smeltery.sinks.tables import WriteOrigin, Table, TableNotFound
from smeltery.sinks.updates import merge_into, replace_groups
from tests.support import assert_rows_equal, make_df, collect_tuples


def test_overwrite_replaces_schema_and_retains_previous_versions(spark, target):
    table = target["numbers"]
    table.overwrite(spark.range(2))
    table.overwrite(table.read().selectExpr("string(id + 1) AS text"))
    reopened_table = Table(spark, table.folder)
    assert_rows_equal(reopened_table.read(), [("1",), ("2",)])
    assert_rows_equal(reopened_table.read(0), [(0,), (1,)])
    with pytest.raises(TableNotFound):
        reopened_table.read(2)


def test_append_adds_top_level_and_nested_columns_but_rejects_type_changes(
    spark, target
):
    table = target["people"]
    table.append(spark.sql("SELECT struct(1 AS id) AS user"))
    table.append(spark.sql("SELECT struct('x' AS app, 2 AS id) AS user, true AS flag"))
    assert_rows_equal(table.read(), [((1, None), None), ((2, "x"), True)])
    with pytest.raises(TypeError, match="flag is boolean"):
        table.append(spark.sql("SELECT 'yes' AS flag"))


def test_failed_write_leaves_table_unchanged(spark, target):
    table = target["keys"]
    df = make_df(spark, "key int", [(1,), (2,), (None,)])
    table.create(df.schema, required=["key"])
    table.append(df.dropna())
    with pytest.raises(Exception, match="refuses a null key"):
        table.overwrite(df)
    with pytest.raises(Exception, match="disk on fire"):
        maintenance.compact(
            table, [F.expr("if(key > 0, raise_error('disk on fire'), key)")], ["key"]
        )
    assert table.latest().version == 1
    assert_rows_equal(table.read(), [(1,), (2,)])


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, target):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    df = spark.range(100, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    commit = target["numbers"].append(
        df, tally=WriteMetricsSpec({"small": F.col("id") < 10})
    )
    assert (commit.rows_written, commit.metrics, target["numbers"].read().count()) == (
        100,
        {"small": 10},
        100,
    )


def test_write_time_row_counts_match_recount_and_avoid_scans(spark, target):
    df = make_df(
        spark,
        "key int, flag boolean",
        [(1, False), (1, False), (None, False), (2, True)],
    )
    target["empty"].create(df.schema)
    target["hiding"].create(df.schema, tombstone="flag")
    target["open"].create(df.schema, open_flag="flag")
    for table_name in ("appended", "hiding", "open", "merged"):
        for batch_id in (0, 1, 1):
            target[table_name].append(df, WriteOrigin(stream="rows", batch=batch_id))
    merge_into(
        target["merged"],
        make_df(spark, "key int, flag boolean", [(None, True), (3, True)]),
        ["key"],
    )

    counts_df = target.row_counts(target.table_names(), recount=False)
    assert dict(collect_tuples(counts_df)) == {
        "empty": 0,
        "appended": 8,
        "hiding": 6,
        "open": 7,
        "merged": 9,
    }
    assert_rows_equal(counts_df, target.row_counts(target.table_names()))
    assert all("/hiding/" in path for path in counts_df.inputFiles())
    with pytest.raises(TableNotFound):
        target.row_counts(["missing"], recount=False)


def test_batch_ids_are_tracked_per_stream(spark, target):
    table = target["numbers"]
    for stream_id, batch_id in [("a", 0), ("a", 1), ("a", 1), ("a", 0), ("b", 0)]:
        table.append(spark.range(1), WriteOrigin(stream=stream_id, batch=batch_id))
    assert table.read().count() == 3


def test_concurrent_writer_cannot_overwrite_committed_version(spark, target):
    table = target["numbers"]
    stale_commit = table.latest()
    Table(spark, table.folder).append(spark.range(1))
    with pytest.raises(FileExistsError):
        table.publish(stale_commit, "append", spark.range(1).schema, WriteOrigin())


def test_merge_upserts_rows_and_reports_metrics(spark, target):
    table = target["stock"]
    for start in (0, 100):
        table.append(
            spark.range(start, start + 100, numPartitions=4).withColumn(
                "units", F.lit(0)
            )
        )
    commit = merge_into(
        table, make_df(spark, "id bigint, units int", [(3, 1), (500, 1)]), ["id"]
    )
    assert (
        commit.metrics["updated"],
        commit.metrics["inserted"],
        commit.row_count,
    ) == (1, 1, 201)
    merge_into(table, make_df(spark, "id bigint, units int", [(99, 1)]), ["id"])
    assert_rows_equal(
        table.read(),
        [(row_id, int(row_id in (3, 99, 500))) for row_id in [*range(200), 500]],
    )


def test_append_and_merge_preserve_partitioning_and_column_order(spark, target):
    table = target["sales"]
    schema = "month int, id int"
    table.overwrite(make_df(spark, schema, [(1, 1), (2, 2)]), partition_by=["month"])
    table.append(make_df(spark, schema, [(2, 3), (None, 4)]))
    merge_into(table, make_df(spark, schema, [(3, 1)]), ["id"])
    assert_rows_equal(table.read(), [(3, 1), (2, 2), (2, 3), (None, 4)])
    assert all(
        "/month=" in path
        for version in (1, 2)
        for path in table.read(version).inputFiles()
    )


def test_replace_groups_deletes_groups_without_replacement_rows(spark, target):
    table = target["daily"]
    schema = "day int, orders int"
    table.append(make_df(spark, schema, [(1, 10), (2, 20), (2, 21), (None, 30)]))
    replace_groups(
        table,
        make_df(spark, schema, [(2, 22)]),
        make_df(spark, "day int", [(2,), (None,)]),
    )
    assert_rows_equal(table.read(), [(1, 10), (2, 22)])


def test_compaction_preserves_rows_and_reduces_file_count(spark, target):
    table = target["numbers"]
    table.append(spark.range(100, numPartitions=10))
    maintenance.compact(table, [F.col("id")], ["id"])
    assert len(table.read().inputFiles()) == 1
    assert_rows_equal(table.read(), table.read(0))


def test_z_order_compaction_preserves_rows_and_respects_target_file_size(spark, target):
    table = target["grid"]
    table.append(
        spark.range(1000).selectExpr("id", "id % 10 AS x", "nullif(id div 100, 3) AS y")
    )
    target_file_bytes = maintenance.get_table_size_bytes(table) // 4 + 1
    maintenance.compact(
        table, [F.col("x"), F.col("y")], ["id"], target_file_bytes, interleave=True
    )
    assert len(table.read().inputFiles()) == 4
    assert_rows_equal(table.read(), table.read(0))


def test_sql_resolves_table_names_and_records_lineage(spark, target):
    target["numbers"].overwrite(spark.range(4))
    target.save_query(
        "total",
        "WITH odd AS (SELECT * FROM Numbers WHERE id % 2 = 1) SELECT sum(id) AS n FROM odd;",
    )
    assert collect_tuples(target.sql("SELECT n, '{}' FROM total -- a remark")) == [
        (4, "{}")
    ]
    assert [row[:2] for row in collect_tuples(target.lineage())] == [
        ("shop.retail.numbers", "shop.retail.total")
    ]


def test_save_query_atomically_replaces_rows_and_schema(spark, target):
    target["numbers"].overwrite(spark.range(2))
    target.save_query("numbers", "SELECT string(id) AS text FROM numbers")
    for failing_query in (
        "SELECT missing FROM numbers",
        "SELECT 1 / int(text) AS ratio FROM numbers",
    ):
        with pytest.raises(Exception, match="missing|DIVIDE_BY_ZERO"):
            target.save_query("numbers", failing_query)
    assert collect_tuples(target.sql("SELECT * FROM numbers ORDER BY text DESC")) == [
        ("1",),
        ("0",),
    ]


def test_sql_supports_time_travel_by_version(spark, target):
    for num_rows in (2, 3):
        target["numbers"].overwrite(spark.range(num_rows))
    counts_df = target.sql(
        "SELECT (SELECT count(*) FROM `numbers@0`) AS old, (SELECT count(*) FROM numbers) AS new"
    )
    assert collect_tuples(counts_df) == [(2, 3)]


def test_scratch_path_is_under_configured_shared_dir(spark, tmp_path):
    session_attrs = {
        name: getattr(spark, name)
        for name in ("sparkContext", "_jvm", "_jsparkSession")
    }
    stub_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": f"{tmp_path}/"}, **session_attrs
    )
    get_shared_dir(spark)
    assert new_scratch_path(stub_session).startswith(f"{tmp_path}/smeltery-")


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_run_in_parallel_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
