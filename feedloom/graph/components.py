"""Connected components by repeated graph contraction.

Each task finds the local components of its own edges and labels each with a representative node. A node seen by
several tasks links their components, and those links form the next, much smaller graph. No contraction needs a
join, and a task emits a single row for a hub regardless of how many of its edges the task holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.graph.edges import Grouping, add_reverse_edges, resolve_final_groups
from feedloom.operators.skew import materialize_with_hot_keys

# About two million edges, which bounds task memory regardless of partition size.
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum node id (``group``) and ``size``, ignoring edge direction."""
    levels: list[Grouping] = []
    while True:
        labels, hot_groups = materialize_with_hot_keys(
            _find_local_components(edges, seed=len(levels)), "group"
        )
        if levels and not hot_groups.rows:
            return resolve_final_groups(levels)
        levels.append(
            Grouping(
                labels.groupBy("node").agg(F.min("group").alias("group")), hot_groups
            )
        )
        # A node has at most one row per chunk regardless of its degree, so the window partitions stay small.
        min_group = F.min("group").over(Window.partitionBy("node"))
        edges = labels.select(
            F.col("group").alias("source"), min_group.alias("target")
        ).filter("source <> target")


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return one row of ``node`` and ``group`` for each chunk of edges in which a node occurs.

    A group's representative is its first node in a new pseudo-random order, so the graph shrinks by a constant
    factor on average even if it is one long chain (Bögeholz, Brand and Todor, 2020).
    """
    batches_per_chunk = _BATCHES_PER_CHUNK
    # Multiplying by an odd number permutes the 64-bit integers.
    multiplier = np.random.default_rng(seed).integers(2**62) * 2 + 1

    def label_nodes(endpoints: np.ndarray) -> pa.RecordBatch:
        _, first_indices, inverse = np.unique(
            endpoints * multiplier, return_index=True, return_inverse=True
        )
        parent = np.arange(len(first_indices))
        sources, targets = inverse.reshape(2, -1)
        while (unmerged := parent[sources] != parent[targets]).any():
            sources = parent[sources[unmerged]]
            targets = parent[targets[unmerged]]
            np.minimum.at(
                parent, np.maximum(sources, targets), np.minimum(sources, targets)
            )
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
        nodes = endpoints[first_indices]
        return pa.record_batch({"node": nodes, "group": nodes[parent]})

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            yield label_nodes(
                np.concatenate(
                    [
                        batch[name].to_numpy()
                        for name in ("source", "target")
                        for batch in chunk
                    ]
                )
            )

    # Rebalancing co-locates a node's edges while still splitting a hub's edges across several tasks.
    edges_by_node = (
        add_reverse_edges(edges.select("source", "target"))
        .hint("rebalance", "source")
        .sortWithinPartitions("source")
    )
    return edges_by_node.mapInArrow(label_chunks, "node bigint, group bigint")
