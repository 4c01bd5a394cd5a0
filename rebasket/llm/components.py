"""Distributed connected components for graphs that may not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from rebasket.sources.scratch import Scratch


def _to_star_edges(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Convert a subset of edges to stars, with one edge from each node to the smallest node in its local component."""
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in ("node", "group") for batch in edges]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_child = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_child], "group": nodes[root[is_child]]})


def _contract_edges(edges: DataFrame, max_edges: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), max_edges):
                buffer.append(batch.slice(start, max_edges))
                if sum(map(len, buffer)) >= max_edges:
                    yield _to_star_edges(buffer)
                    buffer = []
        if buffer:
            yield _to_star_edges(buffer)

    return edges.mapInArrow(contract_partition, "node long, group long")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node is either the root of a star or the child of exactly one root."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, group, 0, 1) AS (node, follows, leads)"
    )
    return (
        roles.groupBy("node")
        .agg((F.sum("follows") + F.max("leads")).alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )


def _hook_and_shortcut(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Point each node at its grandparent, and replace the endpoints of its other edges with their parents."""
    parents = scratch.store(edges.groupBy("node").agg(F.min("group").alias("parent")))
    joined = edges.join(parents, "node").join(
        parents.toDF("group", "above"), "group", "left"
    )
    src = when(col("group") == col("parent"), col("node")).otherwise(col("parent"))
    dst = coalesce("above", "group")
    return joined.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("group")
    )


def find_connected_components(
    links: DataFrame, scratch: Scratch, max_edges: int = 500_000
) -> DataFrame:
    """Map each ``node`` to ``group``, the smallest node in its connected component.

    ``links`` holds materialized edges between integer nodes ``a`` and ``b``. The smallest node of a component has
    no output row. Each task contracts ``max_edges`` edges at a time; joins then hook and shortcut the remaining
    edges (Liu and Tarjan, 2019) until only stars remain. The edge count never grows, and the edges of a
    high-degree node are never collected in one place.
    """
    edges = links.selectExpr("a AS node", "b AS group")
    n_partitions = links.count() // max_edges + 1
    while True:
        edges = scratch.store(_contract_edges(edges.coalesce(n_partitions), max_edges))
        if _has_converged(edges):
            return edges
        edges = _hook_and_shortcut(edges, scratch).distinct()


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component of each row's ``node`` as ``group``. An isolated node is its own component."""
    return df.join(components, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )
