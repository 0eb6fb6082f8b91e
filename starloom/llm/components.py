"""Distributed connected components. No component needs to fit in a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import get_partition_count, materialize
from starloom.operators.skew import skew_join


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each node to its local component's minimum node."""
    edge_arrays = [np.column_stack([batch["node"], batch["root"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    is_non_root = roots != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def connected_components(
    edges_df: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    `edges_df` has two long columns. Root nodes get no output row. Each iteration contracts the
    edges within each partition, hooks a node's candidate roots to the smallest one, and points
    every node at its grandparent (pointer jumping). This repeats until each component is a star.
    """
    edges_df = materialize(edges_df.toDF("node", "root"))
    while True:
        n_partitions = get_partition_count(edges_df.count(), links_per_task)
        contracted_df = edges_df.repartition(n_partitions).mapInArrow(
            _contract_edges, "node long, root long"
        )
        edges_df = materialize(contracted_df)
        if n_partitions == 1:
            return edges_df
        min_roots_df = materialize(
            edges_df.groupBy("node").agg(F.min("root").alias("least"))
        )
        root_edges_df = (
            edges_df.join(min_roots_df, "node")
            .filter("root != least")
            .select("root", "least")
        )
        parents_df = min_roots_df.select(
            F.col("node").alias("least"), F.col("least").alias("above")
        )
        grandparents_df = materialize(
            skew_join(min_roots_df, parents_df, ["least"], "left")
        )
        if (
            root_edges_df.isEmpty()
            and grandparents_df.filter("above IS NOT NULL").isEmpty()
        ):
            return min_roots_df.toDF("node", "root")
        compressed_df = grandparents_df.select(
            "node", F.coalesce("above", "least").alias("root")
        )
        edges_df = materialize(compressed_df.union(root_edges_df).distinct())
