"""Event-time window counts for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import QUARTER_HOUR, to_interval_string


def count_per_window(
    rows: DataFrame,
    length: timedelta = QUARTER_HOUR,
    slide: timedelta | None = None,
    by: Sequence[str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return the ``count`` of non-null ids per epoch-aligned ``created_at`` window, excluding null timestamps.

    Windows are tumbling unless ``slide`` is given. ``by`` adds grouping columns, and ``measures`` adds aggregates.
    """
    window = F.window(
        "created_at", to_interval_string(length), to_interval_string(slide or length)
    )
    counts = rows.groupBy(*by, window).agg(F.count("id").alias("count"), *measures)
    return counts.selectExpr(
        "* EXCEPT (window)", "window.start AS window_start", "window.end AS window_end"
    )


def get_latest_totals(count_log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each window's row from its latest batch, with the number of batches that logged it in ``versions``."""
    return count_log.groupBy(*by, "window_start").agg(
        F.max_by("window_end", "batch_id").alias("window_end"),
        F.max_by("count", "batch_id").alias("count"),
        F.max("batch_id").alias("batch_id"),
        F.count_distinct("batch_id").alias("versions"),
    )
