"""Connected components for graphs that are too large for one machine and may have high-degree nodes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.execution import materialize_with_metric
from smeltery.operators.joins import Lookup


def connected_components(adjacency_df: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `adjacency_df` has a `node` and an array of its `neighbours`, all longs; an edge need only be listed in one
    direction. Each task first reduces its edges to a spanning forest, so dense clusters are never shuffled as all
    pairs. Then, until no edges remain, each root is hooked to its smallest neighbour, paths are compressed, and edge
    endpoints are replaced by their roots. This takes a logarithmic number of iterations, each checkpointed.
    """
    edges_df, num_edges = _deduplicate_edges(
        adjacency_df.mapInArrow(_spanning_forests, "node long, other long")
    )
    roots_df = edges_df.select("node", F.col("other").alias("root")).limit(0)
    while num_edges:
        parents_df = edges_df.groupBy("node").agg(F.min("other").alias("root"))
        forest = _compress_paths(roots_df.unionByName(parents_df))
        roots_df = forest.facts.select("node", "root")
        for _ in ("one end", "the other end"):
            joined_df = forest.attach(edges_df, "left")
            edges_df = joined_df.select(
                F.col("other").alias("node"), F.coalesce("root", "node").alias("other")
            )
        edges_df, num_edges = _deduplicate_edges(edges_df)
    return roots_df


def _deduplicate_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and return the distinct edges, oriented from larger to smaller node, with their count."""
    endpoints = ("node", "other")
    oriented_df = (
        edges_df.filter(F.col("node") != F.col("other"))
        .select(F.greatest(*endpoints), F.least(*endpoints))
        .toDF(*endpoints)
    )
    return materialize_with_metric(oriented_df.distinct(), F.count("*"))


def _compress_paths(parents_df: DataFrame) -> Lookup:
    """Apply pointer jumping: replace each node's parent with its grandparent until all nodes point to roots."""
    forest = Lookup(parents_df, ["node"])
    while True:
        children_df = forest.facts.select(
            F.col("node").alias("child"), F.col("root").alias("node")
        )
        grandparents_df = forest.attach(children_df, "left").select(
            "child", F.coalesce("root", "node"), F.isnotnull("root")
        )
        forest = Lookup(grandparents_df.toDF("node", "root", "has_moved"), ["node"])
        if forest.facts.filter("has_moved").isEmpty():
            return forest


def _spanning_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch, yield an edge from every node to the smallest node in its batch-local component."""
    for batch in batches:
        neighbours = batch["neighbours"]
        endpoints = [
            np.repeat(batch["node"].to_numpy(), neighbours.value_lengths()),
            neighbours.flatten().to_numpy(),
        ]
        nodes, edges = np.unique(np.stack(endpoints), return_inverse=True)
        roots = np.arange(len(nodes))
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            edges = roots[edges]
        yield pa.record_batch({"node": nodes, "other": nodes[roots]})
