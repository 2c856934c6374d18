"""Deduplicate to one complete row per key.

Spark applies a limit on ``row_number`` in every task before the shuffle, so duplicates are dropped map-side.
On rows with text this is nearly twice as fast as aggregating with ``min_by``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.ranking import get_top_n_per_group


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Tied rows must be exact duplicates."""
    return get_top_n_per_group(df, keys, order_by, 1).drop("position")


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by``. Tied rows must be exact duplicates."""
    return get_top_n_per_group(df, keys, [F.desc(name) for name in order_by], 1).drop(
        "position"
    )


def get_earliest_records(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``id`` and ``columns`` (all by default) from the earliest-inserted row for each non-null id."""
    return _select_with_id(
        first_per_key(df.filter(F.isnotnull("id")), ["id"], ["inserted_at"]), columns
    )


def get_latest_records(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``id`` and ``columns`` (all by default) from the latest-inserted row for each non-null id."""
    return _select_with_id(
        get_last_per_key(df.filter(F.isnotnull("id")), ["id"], ["inserted_at"]), columns
    )


def _select_with_id(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select("id", *columns) if columns else df
