"""Compute the roots and depths of nodes in a forest by pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.skew import HotKeys, join_skewed, materialize_with_hot_keys
from feedloom.operators.stored import union_all
from feedloom.sources.scratch import materialize_with_metrics


def find_roots(children: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for each row of ``node`` and ``parent``. The input must be acyclic.

    Each iteration doubles the distance that a node's pointer spans, so a chain of length ``n`` takes about
    ``log2(n)`` iterations. Only nodes that have not reached their root are rewritten.
    """
    spark = children.sparkSession
    initial = children.selectExpr(
        "node", "parent AS root", "1 AS depth", "false AS done"
    )
    active, hot_roots = materialize_with_hot_keys(initial, "root")
    num_active, finished = hot_roots.rows, []
    while num_active:
        pointers = union_all([active, *finished]).selectExpr(
            "node AS root", "struct(root, depth, done) AS above"
        )
        updated = join_skewed(active, pointers, "root", hot=hot_roots).selectExpr(
            "node",
            "coalesce(above.root, root) AS root",
            "depth + coalesce(above.depth, 0) AS depth",
            "coalesce(above.done, true) AS done",
        )
        updated, [num_active, sketch] = materialize_with_metrics(
            updated, F.count_if(~F.col("done")), HotKeys.sketch(spark, "root")
        )
        finished.append(updated.filter("done"))
        active = updated.filter("NOT done")
        hot_roots = HotKeys.from_sketch(spark, sketch)
    return union_all([active, *finished]).drop("done")
