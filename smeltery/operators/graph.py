"""Directed graph reachability using iterative joins."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.execution import settle, materialize_with_metric
from smeltery.operators.skew import get_salt_buckets_per_key

# Number of hops chained into one query plan before truncating lineage and checking for termination.
_HOPS_PER_CHECKPOINT = 4


def find_reachable_nodes(edges_df: DataFrame, origins_df: DataFrame) -> DataFrame:
    """Run an unbounded breadth-first search from `origins_df` (node) over `edges_df` (source, target; same type).

    Returns each reachable `node`, including the origins, with its minimum distance in `hops`, the smallest
    `origin` at that distance, and its smallest predecessor on a shortest path as `via`. Cycles, self-loops
    and duplicate edges are supported. Each hop processes only the nodes visited since the last checkpoint.
    """
    distinct_edges_df = settle(
        edges_df.toDF("node", "_target").filter("node <> _target").distinct()
    )
    # Salt the edges of high-degree nodes to spread them across tasks.
    num_buckets = get_salt_buckets_per_key(distinct_edges_df, ["node"])
    salted_edges_df = distinct_edges_df.withColumn(
        "_link_lane", F.pmod(F.hash("_target"), num_buckets)
    ).withColumnRenamed("node", "_source")
    visited_df = (
        origins_df.toDF("node")
        .select(F.col("node").cast(distinct_edges_df.schema["node"].dataType))
        .filter("node IS NOT NULL")
        .distinct()
        .selectExpr(
            "node", "0 AS hops", "node AS origin", "if(false, node, NULL) AS via"
        )
    )
    active_df = visited_df
    for depth in count(1):
        active_df = _expand_frontier(active_df, salted_edges_df, num_buckets, depth)
        if depth % _HOPS_PER_CHECKPOINT == 0:
            is_frontier = F.col("hops") == depth
            new_nodes_df, frontier_size = materialize_with_metric(
                active_df.join(visited_df, "node", "anti"), F.count_if(is_frontier)
            )
            visited_df = visited_df.union(new_nodes_df)
            active_df = new_nodes_df.filter(is_frontier)
            if frontier_size == 0:
                return visited_df


def _expand_frontier(
    active_df: DataFrame, salted_edges_df: DataFrame, num_buckets: Column, depth: int
) -> DataFrame:
    """Expand the search by one hop, adding the nodes at `depth`.

    Every node gets a row with salt -1, which matches no edge and keeps the node in the result. Frontier nodes are
    also replicated to their edges' salt buckets. `active_df` is referenced only once, so the plan grows linearly.
    """
    max_salt = F.when(F.col("hops") == depth - 1, num_buckets - 1).otherwise(-1)
    return (
        active_df.withColumn("_lane", F.explode(F.sequence(F.lit(-1), max_salt)))
        .join(salted_edges_df, F.expr("node = _source AND _lane = _link_lane"), "left")
        .filter("_lane = -1 OR _target IS NOT NULL")
        .selectExpr(
            "coalesce(_target, node) AS node",
            f"if(_lane = -1, hops, {depth}) AS hops",
            "origin",
            "if(_lane = -1, via, node) AS via",
        )
        .groupBy("node")
        .agg(
            F.expr("min(hops) AS hops"),
            F.expr("min(struct(hops, origin)).origin AS origin"),
            F.expr("min(struct(hops, via)).via AS via"),
        )
    )
