"""Segment accounts by audience and activity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.models.profiles import PROFILE_COUNTERS, log_count
from feedloom.operators.dedupe import get_latest_records
from feedloom.sources.scratch import materialize, materialize_with_metrics

_FEATURE_TO_COUNTER = {f"log_{counter}": counter for counter in PROFILE_COUNTERS}


@dataclass(frozen=True)
class Segmentation:
    """Each account's ``segment`` and ``distance`` to its centroid, and each segment's centroid and ``accounts``."""

    members: DataFrame
    segments: DataFrame


def segment_accounts(
    users: DataFrame, num_segments: int = 8, seed: int = 1
) -> Segmentation:
    """Cluster accounts by k-means on the logarithms of their latest counters."""
    log_features = (
        log_count(counter).alias(feature)
        for feature, counter in _FEATURE_TO_COUNTER.items()
    )
    # Spark's k-means fails unless there are at least two distinct points.
    point = F.struct(*_FEATURE_TO_COUNTER)
    points, [has_distinct_points] = materialize_with_metrics(
        get_latest_records(users).select("id", *log_features),
        F.min(point) != F.max(point),
    )
    assignments = materialize(
        _assign_segments(points, num_segments, seed)
        if has_distinct_points
        else points.withColumn("segment", F.lit(0))
    )

    # The fitted centroids lag the final assignment by one iteration, so recompute them from the members.
    means = (F.avg(feature).alias(feature) for feature in _FEATURE_TO_COUNTER)
    centroids = assignments.groupBy("segment").agg(
        F.count("*").alias("accounts"), *means
    )
    centroid_lookup = F.broadcast(
        centroids.select("segment", F.struct(*_FEATURE_TO_COUNTER).alias("centre"))
    )
    distance = F.sqrt(
        sum(
            F.pow(F.col(feature) - F.col("centre")[feature], 2)
            for feature in _FEATURE_TO_COUNTER
        )
    )
    members = assignments.join(centroid_lookup, "segment").select(
        "id", "segment", distance.alias("distance")
    )
    return Segmentation(members, centroids)


def _assign_segments(points: DataFrame, num_segments: int, seed: int) -> DataFrame:
    vectors = VectorAssembler(
        inputCols=list(_FEATURE_TO_COUNTER), outputCol="features"
    ).transform(points)
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        vectors
    )
    return model.transform(vectors).drop("features")
