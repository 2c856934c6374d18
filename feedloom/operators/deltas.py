"""Helpers for joining a small delta to a large table without shuffling the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import get_shuffle_partitions
from feedloom.sources.scratch import materialize_with_metrics

# Roughly 100 MB per executor.
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_HASHED_ROWS_PER_TASK = 1_000_000


def prefilter_by_delta(
    table: DataFrame, delta: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``table`` that may match a key in ``delta``, and ``delta`` materialized to scratch.

    If the delta's keys are few enough to broadcast, the table is filtered as it is scanned. Otherwise it is unchanged.
    """
    delta, [row_count] = materialize_with_metrics(delta, F.count("*"))
    if row_count <= MAX_BROADCAST_KEYS:
        table = table.join(
            F.broadcast(delta.select(*join_keys)), list(join_keys), "left_semi"
        )
    return table, delta


def broadcast_if_few_keys(keys: DataFrame, key_count: int) -> DataFrame:
    """Add a broadcast hint to ``keys`` if ``key_count`` is within the broadcast limit."""
    return F.broadcast(keys) if key_count <= MAX_BROADCAST_KEYS else keys


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured ``size_bytes`` is within the broadcast limit."""
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def hint_hash_join_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a shuffle hash join hint if each task's share of ``row_count`` rows fits in memory. Assumes narrow rows.

    A hash join avoids sorting the other side, but cannot spill.
    """
    fits_in_memory = row_count <= MAX_HASHED_ROWS_PER_TASK * get_shuffle_partitions(
        df.sparkSession
    )
    return df.hint("shuffle_hash") if fits_in_memory else df
