"""Helpers for edge tables (columns ``source``, ``target`` and ``weight``) and node groupings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.skew import HotKeys, join_skewed, materialize_with_hot_keys


@dataclass(frozen=True)
class Grouping:
    """An assignment of each ``node`` to a ``group``, with hot keys for the groups too large for one task."""

    members: DataFrame
    hot: HotKeys


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving all other columns."""
    other_columns = [name for name in edges.columns if name not in ("source", "target")]
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *other_columns
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return one edge per direction for each adjacent pair, with the weights of both directions summed."""
    return _sum_edge_weights(add_reverse_edges(edges))


def contract_graph(
    edges: DataFrame, hot_nodes: HotKeys, grouping: Grouping
) -> DataFrame:
    """Contract each group of an undirected graph into a single node. Edges within a group become a self-loop."""
    for endpoint in ("source", "target"):
        groups = grouping.members.select(F.col("node").alias(endpoint), "group")
        edges = _sum_edge_weights(
            join_skewed(edges, groups, endpoint, "inner", hot_nodes).withColumn(
                endpoint, F.col("group")
            )
        )
    return edges


def resolve_final_groups(levels: Sequence[Grouping]) -> DataFrame:
    """Resolve each node's final group across successive contraction levels.

    Returns ``node``, its final ``group`` labelled with the group's minimum node id, and the group's ``size``. A group
    that is missing from a later level is left unchanged.
    """
    labels = levels[-1].members.select("node", "group")
    for level in reversed(levels[:-1]):
        joined = join_skewed(
            level.members, labels.toDF("group", "outer_group"), "group", hot=level.hot
        )
        labels = joined.select(
            "node", F.coalesce("outer_group", "group").alias("group")
        )
    labels, hot_groups = materialize_with_hot_keys(labels, "group")
    groups = labels.groupBy("group").agg(
        F.min("node").alias("least_node"), F.count("*").alias("size")
    )
    return join_skewed(labels, groups, "group", hot=hot_groups).select(
        "node", F.col("least_node").alias("group"), "size"
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
