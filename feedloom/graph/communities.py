"""Modularity-based community detection using the Louvain method (Blondel et al., 2008) with parallel node moves."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.graph.edges import (
    Grouping,
    contract_graph,
    to_undirected,
    resolve_final_groups,
)
from feedloom.operators.deltas import hint_hash_join_if_small
from feedloom.operators.skew import (
    SALT,
    HotKeys,
    join_skewed,
    materialize_with_hot_keys,
)
from feedloom.session import cached, get_shuffle_partitions
from feedloom.sources.scratch import (
    IterationTables,
    materialize,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

_EPSILON = 1e-9


@dataclass(frozen=True)
class _GroupingState:
    """A grouping with each node's proposed group (``wish``) and the modularity that the grouping adds.

    ``promise`` is the total expected gain of the proposed moves, each evaluated in isolation.
    """

    grouping: Grouping
    modularity: float
    promise: float


def find_communities(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return each ``node`` with its community's minimum node id (``group``) and ``size``, ignoring edge direction.

    Nodes move between communities until the relative modularity gain is at most ``tolerance``. The communities then
    become the nodes of the next level, until the gain of a whole level is within the same tolerance. There is no
    other stopping criterion. The result is deterministic.
    """
    graph, modularity = to_undirected(edges), 0.0
    levels: list[Grouping] = []
    while True:
        graph, hot_nodes = materialize_with_hot_keys(graph, "source")
        grouping, gain = _optimize_modularity(graph, hot_nodes, modularity, tolerance)
        levels.append(grouping)
        modularity += gain
        if gain <= tolerance * modularity:
            return resolve_final_groups(levels)
        graph = contract_graph(graph, hot_nodes, grouping)


def _optimize_modularity(
    graph: DataFrame, hot_nodes: HotKeys, base_modularity: float, tolerance: float
) -> tuple[Grouping, float]:
    """Start from singleton groups and return the best grouping found, with its gain over ``base_modularity``.

    Moves that improve modularity individually can reduce it when applied together. Such a step is rolled back and
    retried with half as many nodes moving, as long as their expected gain exceeds the tolerance.
    """
    spark = graph.sparkSession
    degrees = graph.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    singletons = degrees.withColumn("group", F.col("node"))
    singletons, [total_degree, num_nodes] = materialize_with_metrics(
        singletons, F.sum("degree"), F.count("*")
    )
    if not total_degree:
        return Grouping(singletons, HotKeys(0, {})), 0.0

    metrics = [
        F.sum("modularity"),
        F.sum("promise"),
        HotKeys.sketch(spark, "group"),
        HotKeys.sketch(spark, "wish"),
    ]
    with cached(
        _prepare_edges(graph, hot_nodes, singletons)
    ) as salted_edges, IterationTables() as checkpoints:

        def evaluate(grouping: Grouping, step: int) -> _GroupingState:
            proposals = _choose_best_moves(
                _find_candidate_groups(salted_edges, hot_nodes, grouping, num_nodes),
                total_degree,
                step,
            )
            proposals, [modularity, expected_gain, *sketches] = checkpoints.write(
                proposals, *metrics
            )
            log.info(
                "step %d on %d edges: modularity %.4f",
                step,
                hot_nodes.rows,
                base_modularity + modularity,
            )
            current_splits, proposed_splits = (
                HotKeys.from_sketch(spark, sketch).pieces for sketch in sketches
            )
            return _GroupingState(
                Grouping(
                    proposals,
                    HotKeys(
                        num_nodes, Counter(current_splits) | Counter(proposed_splits)
                    ),
                ),
                modularity,
                expected_gain,
            )

        best, move_fraction, step = (
            evaluate(Grouping(singletons, HotKeys(0, {})), 0),
            1.0,
            0,
        )
        while (
            move_fraction * best.promise
            > tolerance * (base_modularity + best.modularity) + _EPSILON
        ):
            step += 1
            should_move = (
                F.pmod(F.xxhash64("node", F.lit(step)), F.lit(2**32))
                < move_fraction * 2**32
            )
            moved = best.grouping.members.withColumn(
                "group", F.when(should_move, F.col("wish")).otherwise(F.col("group"))
            )
            candidate = evaluate(replace(best.grouping, members=moved), step)
            gain = candidate.modularity - best.modularity
            best, move_fraction = (
                (candidate, move_fraction)
                if gain > _EPSILON
                else (best, move_fraction / 2)
            )
            checkpoints.keep_only(best.grouping.members)
            if _EPSILON < gain <= tolerance * (base_modularity + best.modularity):
                break
        return (
            Grouping(
                materialize(best.grouping.members.select("node", "group")),
                best.grouping.hot,
            ),
            best.modularity,
        )


def _prepare_edges(graph: DataFrame, hot_nodes: HotKeys, nodes: DataFrame) -> DataFrame:
    """Add the source node's degree to each edge, then salt and partition the edges once for all iterations.

    Each node gets a zero-weight self-loop so that its current group is always a candidate.
    """
    degrees = nodes.selectExpr("node AS source", "degree")
    self_loops = degrees.selectExpr("*", "source AS target", "0 AS weight")
    edges = join_skewed(
        graph.filter("source <> target"), degrees, "source", "inner", hot_nodes
    ).unionByName(self_loops)
    return hot_nodes.scatter(edges, "target").repartition(
        get_shuffle_partitions(graph.sparkSession), "target", SALT
    )


def _find_candidate_groups(
    salted_edges: DataFrame, hot_nodes: HotKeys, grouping: Grouping, num_nodes: int
) -> DataFrame:
    """Return each node's adjacent groups, with its total edge ``weight`` to each and the group's ``volume``."""
    volumes = grouping.members.groupBy("group").agg(F.sum("degree").alias("volume"))
    neighbours = join_skewed(
        grouping.members.selectExpr("node AS target", "group"),
        volumes,
        "group",
        hot=grouping.hot,
    )
    return (
        salted_edges.join(
            hint_hash_join_if_small(
                hot_nodes.replicate(neighbours, "target"), num_nodes
            ),
            ["target", SALT],
        )
        .groupBy(F.col("source").alias("node"), "degree", "group", "volume")
        .agg(
            F.sum("weight").alias("weight"),
            F.expr("bool_or(source = target) AS is_own"),
        )
    )


def _choose_best_moves(
    candidates: DataFrame, total_degree: int, step: int
) -> DataFrame:
    """Return each node's ``group``, ``modularity`` term, proposed group (``wish``) and expected gain (``promise``)."""
    surplus = F.expr(
        f"weight - degree * ((volume - if(is_own, degree, 0)) / {total_degree}) AS surplus"
    )
    candidate = F.struct(surplus, "is_own", "volume", "group")
    choices = candidates.groupBy("node", "degree").agg(
        F.max(candidate).alias("best"), F.max_by(candidate, "is_own").alias("own")
    )

    # Two nodes that move to each other's group would oscillate forever. To break the symmetry, always accept a move
    # to a larger group, but accept a move to a smaller one with 50% probability. A hub never leaves its followers
    # for a group whose volume is below the hub's own degree.
    is_larger = F.expr("(best.volume, best.group) > (own.volume, own.group)")
    is_sampled = F.expr("best.volume > degree") & (F.xxhash64(F.lit(step), "node") > 0)
    return choices.withColumn(
        "chosen", F.when(is_larger | is_sampled, F.col("best")).otherwise(F.col("own"))
    ).selectExpr(
        "node",
        "degree",
        "own.group",
        "chosen.group AS wish",
        f"own.surplus / {total_degree} AS modularity",
        f"(chosen.surplus - own.surplus) / {total_degree} AS promise",
    )
