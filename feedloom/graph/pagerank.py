"""Weighted PageRank.

A node's score is the sum of its ``inflow`` from incoming edges and a base score that is the same for all nodes.
Most accounts are never retweeted and have only the base score, whose contribution to each target can be aggregated
once up front. The iterations therefore process only nodes with incoming edges, and those nodes' outgoing edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.deltas import hint_hash_join_if_small
from feedloom.operators.skew import SALT, join_skewed, materialize_with_hot_keys
from feedloom.session import cached, get_shuffle_partitions
from feedloom.sources.scratch import (
    IterationTables,
    materialize,
    materialize_with_metrics,
)


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node`` and ``score`` after ``iterations`` rounds, starting from uniform scores. The scores sum to 1.

    A node distributes its score over its outgoing edges by weight, or over all nodes if it has none. The edges are
    salted and partitioned once; each iteration shuffles only the inflows and their partial sums.
    """
    edges, hot_nodes = materialize_with_hot_keys(edges, "source")
    nodes, [num_nodes] = materialize_with_metrics(
        _compute_node_stats(edges), F.greatest(F.count("*"), F.lit(1))
    )
    joined = join_skewed(
        edges, nodes.withColumnRenamed("node", "source"), "source", "inner", hot_nodes
    )
    shares = materialize(
        joined.selectExpr(
            "source", "target AS node", "weight / outgoing AS share", "receives"
        )
    )
    incoming_shares = materialize(
        shares.groupBy("node").agg(F.sum("share").alias("share"))
    )
    salted_edges = hot_nodes.scatter(
        shares.filter("receives").drop("receives"), "source"
    )

    inflows = incoming_shares.select("node", F.lit(0.0).alias("inflow"))
    base_score = 1 / num_nodes
    inflow = (damping * F.sum("amount")).alias("inflow")
    salted_edges = salted_edges.repartition(
        get_shuffle_partitions(edges.sparkSession), "source", SALT
    )
    with cached(salted_edges), IterationTables() as checkpoints:
        for _ in range(iterations):
            salted_inflows = hint_hash_join_if_small(
                hot_nodes.replicate(
                    inflows.withColumnRenamed("node", "source"), "source"
                ),
                num_nodes,
            )
            propagated = salted_edges.join(salted_inflows, ["source", SALT]).selectExpr(
                "node", "share * inflow AS amount"
            )
            contributions = propagated.union(
                incoming_shares.select("node", F.col("share") * base_score)
            )
            inflows, [total_inflow] = checkpoints.write(
                contributions.groupBy("node").agg(inflow), F.sum("inflow")
            )
            checkpoints.keep_only(inflows)
            # Redistribute the remaining mass (teleportation and dangling nodes) uniformly.
            base_score = (1 - (total_inflow or 0)) / num_nodes
        scored = nodes.join(inflows, "node", "left")
        return materialize(
            scored.select("node", (F.zeroifnull("inflow") + base_score).alias("score"))
        )


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Return each node's total ``outgoing`` weight and whether it has any incoming edges (``receives``)."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    return endpoints.groupBy("node").agg(
        F.sum("weight").alias("outgoing"),
        F.bool_or(F.isnull("weight")).alias("receives"),
    )
