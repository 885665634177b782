"""Skew-aware operators: results match a brute-force reference, and hot keys are spread across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from smeltery.operators import joins
from smeltery.operators.graph import find_reachable_nodes
from smeltery.operators.layout import cluster, z_order
from smeltery.operators.ranking import with_rank, with_tiles
from smeltery.operators.skew import apply_with_skew_split
from smeltery.operators.timelines import count_overlaps, with_lead
from tests.support import (
    assert_rows_equal,
    make_df,
    largest_partition_fraction,
    second,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture(params=["broadcast", "lanes"])
def either_lookup(request, monkeypatch):
    monkeypatch.setattr(
        joins, "BROADCAST_BYTES", 2**20 if request.param == "broadcast" else 0
    )


def test_lookup_preserves_rows_and_distributes_hot_null_key(spark, either_lookup):
    df = spark.range(3000).selectExpr("id", "if(id % 10 > 0, NULL, id % 70) AS key")
    joined_df = joins.Lookup(df.groupBy("key").count(), ["key"]).attach(df)
    assert_rows_equal(
        joined_df, df.withColumn("count", F.count("*").over(Window.partitionBy("key")))
    )
    assert largest_partition_fraction(joined_df) < 0.4


def test_left_lookup_preserves_unmatched_hot_key(spark, either_lookup):
    df = spark.range(300).selectExpr("id", "least(id, 100) AS key")
    lookup_df = spark.range(50).selectExpr("id AS key", "1 AS fact")
    assert_rows_equal(
        joins.Lookup(lookup_df, ["key"]).attach(df, "left"),
        df.selectExpr("*", "if(key < 50, 1, NULL)"),
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        joins.Lookup(spark.range(3), ["id"]).attach(
            spark.range(3).selectExpr("int(id) AS id")
        )


def test_skew_split_applies_only_to_hot_keys(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, NULL, id % 100) AS key")
    flagged_df = apply_with_skew_split(
        df,
        ["key"],
        lambda subset_df, is_hot: subset_df.withColumn("is_hot", F.lit(is_hot)),
    )
    assert_rows_equal(
        flagged_df.groupBy("is_hot", F.isnull("key")).count(),
        [(True, True, 1000), (False, False, 2000)],
    )


def test_few_wide_rows_exceed_broadcast_threshold(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    lookup_df = spark.range(3).selectExpr("id", "repeat('x', 5000) AS text")
    joins.Lookup(lookup_df, ["id"]).attach(spark.range(3)).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_with_rank_matches_window_rank(spark, either_lookup):
    rng = random.Random(2)
    values = [
        None,
        0.0,
        -0.001,
        -7.5,
        1e15,
        *[25.0] * 10,
        *(100 + cents / 100 for cents in range(20)),
    ]
    rows = [
        (i, rng.choice(["a", None, str(i % 40)]), rng.choice(values))
        for i in range(600)
    ]
    df = make_df(spark, "id int, peers string, value double", rows)
    expected_df = df.withColumn(
        "place", F.rank().over(Window.partitionBy("peers").orderBy(F.desc("value")))
    )
    assert_rows_equal(with_rank(df, ["peers"], "value", "place"), expected_df)


@pytest.mark.parametrize("size", [0, 1, 4, 5, 6, 503])
def test_with_tiles_matches_window_ntile(spark, size):
    df = spark.range(size).selectExpr(
        "string(id) AS name", "if(id % 3 > 0, 1, hash(id)) AS value"
    )
    measures = {"up": F.col("value"), "down": -F.col("value")}
    expected_cols = {
        name: F.ntile(5).over(Window.orderBy(measure, "name"))
        for name, measure in measures.items()
    }
    assert_rows_equal(
        with_tiles(df, measures, "name", 5), df.withColumns(expected_cols)
    )


@pytest.mark.parametrize("batch", [[], ["batch"]])
@pytest.mark.parametrize(
    "order", ["timestamp_seconds(id - 99)", "timestamp_seconds(id * 600)", "string(id)"]
)
def test_with_lead_matches_window_lead(spark, batch, order):
    time_expr = f"{order} AS time"
    df = spark.range(6000).selectExpr(
        "id", "if(id % 10 > 0, -1, id % 300) AS key", "hash(id) % 2 AS batch", time_expr
    )
    result_df = with_lead(
        df, ["key"], "time", F.col("id"), "next", batch=batch, split=True
    )
    assert_rows_equal(
        result_df,
        df.withColumn(
            "next", F.lead("id").over(Window.partitionBy("key").orderBy(*batch, "time"))
        ),
    )
    assert largest_partition_fraction(result_df) < 0.5


@pytest.mark.parametrize("split", [False, True])
def test_count_overlaps_matches_pairwise_comparison(spark, split):
    rng = random.Random(3)
    starts = [(rng.randrange(25), rng.randrange(40) * 100) for _ in range(300)]
    durations = [None, -100, 0, 900, *[50, 100] * 8]
    intervals = [
        (
            key,
            start,
            None if (duration := rng.choice(durations)) is None else start + duration,
        )
        for key, start in starts
    ]
    covered_points = [
        {(key, t) for t in range(start, 9000 if end is None else end, 50)}
        for key, start, end in intervals
    ]
    expected = {}
    for i, start in enumerate(starts):
        has_overlap = any(
            covered_points[i] & other
            for other in covered_points[:i] + covered_points[i + 1 :]
        )
        expected.setdefault(start, []).append(has_overlap)

    df = make_df(
        spark,
        "key int, start timestamp, end timestamp",
        [(k, second(s), second(e)) for k, s, e in intervals],
    )
    assert_rows_equal(
        count_overlaps(df, ["key"], "start", "end", split=split),
        [
            (key, second(start), len(flags), sum(flags))
            for (key, start), flags in expected.items()
        ],
    )


def test_reachability_matches_breadth_first_search(spark):
    rng = random.Random(4)
    edges = [(node, node + rng.randint(-6, 9)) for node in range(60) for _ in range(3)]
    edges += [(5, leaf) for leaf in range(100, 200)] + [(0, 5), (None, 1), (1, None)]
    visited = {origin: (0, origin, None) for origin in (0, 3)}
    for hops in range(1, len(edges)):
        frontier_edges = [
            (src, dst)
            for src, dst in edges
            if src in visited and dst is not None and dst not in visited
        ]
        for node in {dst for _, dst in frontier_edges}:
            predecessors = [src for src, dst in frontier_edges if dst == node]
            visited[node] = (
                hops,
                min(visited[src][1] for src in predecessors),
                min(predecessors),
            )

    result_df = find_reachable_nodes(
        make_df(spark, "a int, b int", edges),
        make_df(spark, "node int", [(0,), (3,), (3,), (None,)]),
    )
    assert_rows_equal(
        result_df, [(node, *path_info) for node, path_info in visited.items()]
    )
    assert max(hops for hops, _, _ in visited.values()) > 4


def test_cluster_spreads_hot_value_across_partitions(spark):
    df = spark.range(4000).selectExpr("id", "if(id % 10 > 0, 7, id) AS day")
    assert largest_partition_fraction(cluster(df, [F.col("day")], 8, ["id"])) < 0.25


def test_z_order_enables_file_skipping_on_either_column(spark):
    grid_df = spark.range(4096).selectExpr(
        "id", "id % 64 AS x", "format_string('%02d', id div 64) AS y"
    )
    z_ordered_df = z_order(grid_df, [F.col("x"), F.col("y")], 16, ["id"])
    partitioned_rows = collect_tuples(z_ordered_df.select("*", F.spark_partition_id()))
    assert_rows_equal([row[:3] for row in partitioned_rows], grid_df)
    assert (
        len({partition_id for _, x, _, partition_id in partitioned_rows if x == 20})
        <= 8
    )
    assert (
        len({partition_id for _, _, y, partition_id in partitioned_rows if y == "20"})
        <= 8
    )
