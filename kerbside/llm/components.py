"""Connected components by iterative local contraction, for graphs whose node IDs are hashes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import mix64
from kerbside.session import materialize, materialize_with_count

EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in an edge list (two long columns) with its `component`'s representative.

    Edges are partitioned evenly regardless of node degree, and each task contracts its local
    components to one root each. A node's roots from different tasks form the next pass's edges.
    """
    edges_df, count = materialize_with_count(edges_df)
    levels: list[DataFrame] = []
    while count or not levels:
        partitioned_df = edges_df.repartition(max(math.ceil(count / edges_per_task), 1))
        roots_df = partitioned_df.mapInArrow(
            partial(_contract, len(levels)), "node long, root long"
        )
        # A node has at most one root per task.
        roots_df = roots_df.groupBy("node").agg(
            F.sort_array(F.collect_set("root")).alias("roots")
        )
        roots_df, count = materialize_with_count(roots_df, F.size("roots") > 1)
        component = F.col("roots")[0].alias("component")
        levels.append(roots_df.select("node", component))
        if count:
            other_roots = F.explode(F.slice("roots", 2, F.size("roots")))
            edges_df, count = materialize_with_count(
                roots_df.select(component, other_roots).distinct()
            )
    labels_df = levels.pop()
    for level in reversed(levels):
        labels_df = materialize(relabel(level, labels_df))
    return labels_df


def relabel(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Remap `component` using the (node, component) rows of `labels_df`, keeping unmatched IDs."""
    joined_df = df.join(
        labels_df.toDF("component", "merged").hint("merge"), "component", "left"
    )
    return joined_df.withColumn("component", F.coalesce("merged", "component")).select(
        *df.columns
    )


def _contract(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find each node's root within a partition. Nodes are re-ranked per level to shorten chains."""
    chunks = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not chunks:
        return
    endpoints = np.concatenate(chunks, axis=1)
    ranks = mix64(endpoints.view(np.uint64).ravel() + level)
    _, first_idx, node_idx = np.unique(ranks, return_index=True, return_inverse=True)
    nodes = endpoints.ravel()[first_idx]
    node_idx = node_idx.reshape(2, -1)
    parent = np.arange(len(first_idx))
    while ((edge_roots := parent[node_idx])[0] != edge_roots[1]).any():
        np.minimum.at(parent, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    yield pa.record_batch([nodes, nodes[parent]], ["node", "root"])
