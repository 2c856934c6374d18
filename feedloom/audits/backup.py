"""Row-level diff between a table and its backup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.audits.tables import compare_with_copy
from feedloom.functions.dates import utc_day
from feedloom.operators.deltas import broadcast_if_few_keys
from feedloom.operators.stored import union_all
from feedloom.sources.scratch import materialize_with_metrics

_ROW_KEY = ("id", "inserted_at")


def diff_backup(table: DataFrame, backup: DataFrame) -> DataFrame:
    """Return each (``id``, ``inserted_at``) key whose rows differ, with row counts per side and the ``changed`` columns.

    ``difference`` is ``missing`` (table only), ``extra`` (backup only), ``changed``, or otherwise ``miscounted``.
    Daily checksums are compared first, so only rows from mismatched days are shuffled.
    """
    mismatched_days = (
        compare_with_copy(table, backup).filter("NOT is_equal").select("day")
    )
    mismatched_days, [day_count] = materialize_with_metrics(
        mismatched_days, F.count("*")
    )
    value_columns = [name for name in table.columns if name not in _ROW_KEY]
    combined = union_all(
        df.select(*_ROW_KEY, F.struct(*value_columns).alias(side))
        for side, df in (("ours", table), ("theirs", backup))
    )
    candidates = combined.join(
        broadcast_if_few_keys(mismatched_days, day_count),
        utc_day("inserted_at") == F.col("day"),
        "left_semi",
    )
    paired = candidates.groupBy(*_ROW_KEY).agg(
        F.count("ours").alias("table_rows"),
        F.count("theirs").alias("backup_rows"),
        F.max("ours").alias("ours"),
        F.max("theirs").alias("theirs"),
    )

    on_both_sides = F.isnotnull("ours") & F.isnotnull("theirs")
    changed_columns = (
        F.when(on_both_sides & F.expr(f"NOT ours.`{name}` <=> theirs.`{name}`"), name)
        for name in value_columns
    )
    difference = (
        F.when(F.isnull("theirs"), "missing")
        .when(F.isnull("ours"), "extra")
        .when(F.col("changed") != "", "changed")
        .when(F.col("table_rows") != F.col("backup_rows"), "miscounted")
    )
    classified = paired.withColumn(
        "changed", F.concat_ws(",", *changed_columns)
    ).withColumn("difference", difference)
    return classified.filter(F.isnotnull("difference")).drop("ours", "theirs")
