"""Salted joins that spread a hot key, such as a viral tweet, across many tasks.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. Here one side is
nearly always an aggregate, so hot keys are detected with a sketch and salted instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import get_shuffle_partitions
from feedloom.sources.scratch import materialize_with_metrics

SALT = "_salt"

_MAX_HOT_KEYS = 1000
_PIECES_PER_TASK = 4
_MIN_ROWS_PER_PIECE = 2000


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. ``pieces`` maps each to its salt count; ``rows`` is the total row count.

    The choice of hot keys affects only how evenly work is distributed, never the result.
    """

    rows: int
    pieces: Mapping[object, int]

    @classmethod
    def of(cls, df: DataFrame, key: str) -> HotKeys:
        """Detect the hot values of a column, including null, in a single pass with a fixed-size sketch."""
        return cls.of_each(df, key)[0]

    @classmethod
    def of_each(cls, df: DataFrame, *keys: str) -> list[HotKeys]:
        """Detect the hot values of several columns in a single pass. See ``of``."""
        spark = df.sparkSession
        return [
            cls.from_sketch(spark, sketch)
            for sketch in df.agg(*(cls.sketch(spark, key) for key in keys)).first()
        ]

    @staticmethod
    def sketch(spark: SparkSession, key: str) -> Column:
        """Return the aggregate for ``from_sketch``: the row count and the most frequent keys with their counts."""
        top_k = min(get_shuffle_partitions(spark) * _PIECES_PER_TASK, _MAX_HOT_KEYS)
        return F.expr(f"struct(count(*), approx_top_k(`{key}`, {top_k}, {8 * top_k}))")

    @classmethod
    def from_sketch(
        cls, spark: SparkSession, sketch: tuple[int, Iterable[tuple[object, int]]]
    ) -> HotKeys:
        """Derive the hot keys from the result of the ``sketch`` aggregate."""
        row_count, key_counts = sketch
        rows_per_salt = max(
            row_count / (get_shuffle_partitions(spark) * _PIECES_PER_TASK),
            _MIN_ROWS_PER_PIECE,
        )
        return cls(
            row_count,
            {
                value: math.ceil(count / rows_per_salt)
                for value, count in key_counts
                if count > rows_per_salt
            },
        )

    def holds(self, key: str) -> Column:
        """Return a boolean column that is true where the row's key is hot."""
        return self._pieces_of(key) > 1

    def scatter(self, df: DataFrame, key: str) -> DataFrame:
        """Assign each row one of its key's salts. The salt is a hash of the row, so task retries are deterministic."""
        return df.withColumn(
            SALT, F.pmod(F.xxhash64(*df.columns), self._pieces_of(key)).cast("int")
        )

    def replicate(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        return df.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._pieces_of(key) - 1))
        )

    def _pieces_of(self, key: str) -> Column:
        hot_values = [value for value in self.pieces if value is not None]
        salt_count = F.when(F.isnull(key), self.pieces.get(None, 1))
        if hot_values:
            salt_count_map = F.map_from_arrays(
                F.lit(hot_values), F.lit([self.pieces[value] for value in hot_values])
            )
            salt_count = salt_count.when(
                F.col(key).isin(hot_values), F.element_at(salt_count_map, F.col(key))
            )
        return salt_count.otherwise(1)


def materialize_with_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, HotKeys]:
    """Materialize ``df`` to scratch, counting its rows and detecting the hot values of ``key`` in the same pass."""
    materialized, [sketch] = materialize_with_metrics(
        df, HotKeys.sketch(df.sparkSession, key)
    )
    return materialized, HotKeys.from_sketch(df.sparkSession, sketch)


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup``, which has few rows per key, salting any hot keys.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Detecting hot keys takes a pass over ``df``;
    provide ``hot`` if they are already known or can be detected in a table that is cheaper to read.
    """
    hot = hot or HotKeys.of(df, key)
    if not hot.pieces:
        return df.join(lookup, key, how)
    return (
        hot.scatter(df, key)
        .join(hot.replicate(lookup, key), [key, SALT], how)
        .drop(SALT)
    )
