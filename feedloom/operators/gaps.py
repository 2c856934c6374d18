"""Gap detection for integer sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_gaps(
    df: DataFrame, keys: Sequence[str], sequence_col: str, block_bits: int = 14
) -> DataFrame:
    """Return the rows that follow a gap in their key's sequence of distinct ``sequence_col`` values.

    Adds ``first_missing``, ``last_missing`` and the ``missing`` count. Each sequence is sorted in blocks of
    ``2 ** block_bits`` values, so a long one is spread across many tasks. Only the boundary rows of each block are
    compared in a second pass, to find the gaps between blocks.
    """
    current = F.col(sequence_col)
    previous = F.col("_before")
    block_window = Window.partitionBy(*keys, F.shiftright(current, block_bits)).orderBy(
        current
    )
    with_neighbours = df.withColumns(
        {
            "_before": F.lag(current).over(block_window),
            "_after": F.lead(current).over(block_window),
        }
    )
    follows_gap = current - previous > 1
    is_block_boundary = previous.isNull() | F.col("_after").isNull()

    # An interior row already has its previous value, so it gets a window partition of its own.
    boundary_window = Window.partitionBy(
        *keys, F.when(~is_block_boundary, current)
    ).orderBy(current)
    candidates = with_neighbours.filter(follows_gap | is_block_boundary).withColumn(
        "_before", F.coalesce(previous, F.lag(current).over(boundary_window))
    )
    return candidates.filter(follows_gap).select(
        *df.columns,
        (previous + 1).alias("first_missing"),
        (current - 1).alias("last_missing"),
        (current - previous - 1).alias("missing"),
    )
