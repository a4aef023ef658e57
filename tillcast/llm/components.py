"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.scratch import ScratchStorage
from tillcast.operators.skew import salted_join

EDGES_PER_TASK = 1_000_000


def connected_components(
    graph: DataFrame, scratch: ScratchStorage, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``graph`` is a materialized edge list with columns ``a`` and ``b``.

    Two steps alternate until the graph converges to a set of stars, in a logarithmic number of iterations:
    each task contracts its partition's edges into stars, then each node reconnects its larger neighbours
    to its smallest one. Neither step adds edges. The first leaves each node at most one edge per task to a
    smaller node, so repartitioning edges by their larger endpoint creates no hot keys.
    """
    num_partitions = max(1, -(-graph.count() // edges_per_task))
    edges = graph.select("a", "b").toDF("node", "root").repartition(num_partitions)
    stars = None
    while True:
        contracted = edges.mapInArrow(_local_star_edges, "node bigint, root bigint")
        prev_stars = stars
        stars = scratch.store(contracted)
        scratch.drop(prev_stars)
        neighbours = stars.union(stars.select("root", "node")).toDF("node", "neighbour")
        node_stats = neighbours.groupBy("node").agg(
            F.min("neighbour").alias("least"), F.count("*").alias("count")
        )
        if node_stats.filter(
            (F.col("least") < F.col("node")) & (F.col("count") > 1)
        ).isEmpty():
            return stars
        new_roots = node_stats.select(
            F.col("node").alias("root"), F.least("node", "least").alias("lowest")
        )
        reconnected = salted_join(stars, new_roots, ["root"], spread=F.col("node"))
        edges = reconnected.select("node", F.col("lowest").alias("root")).repartition(
            num_partitions, "node"
        )


def _local_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root node to the smallest node in its partition-local component."""
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    nodes, edges = np.unique(
        np.concatenate([np.zeros((2, 0), np.int64), *endpoints], axis=1),
        return_inverse=True,
    )
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = parent != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})
