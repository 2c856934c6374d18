"""Integrity checks that detect problems caused by restarts, retries and outages in stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.dates import (
    QUARTER_HOUR,
    period_number,
    start_of_period,
    utc_day,
)
from feedloom.operators.gaps import find_gaps
from feedloom.operators.stored import union_all


def health(table: DataFrame) -> DataFrame:
    """Return one row counting null ids, null creation times, exact duplicates and ids inserted more than once."""
    has_id = F.col("id").isNotNull()
    count_exprs = [
        F.count("*").alias("rows"),
        F.count_if(F.col("created_at").isNull()).alias("undated"),
    ]
    # Ids are unique per micro-batch, so (id, inserted_at) identifies a row. Only null-id rows need all columns read.
    with_id = table.filter(has_id).groupBy("id", "inserted_at").agg(*count_exprs)
    without_id = (
        table.filter(~has_id)
        .groupBy(*table.columns)
        .agg(*count_exprs)
        .select(*with_id.columns)
    )
    per_id = (
        with_id.unionByName(without_id)
        .groupBy("id")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("undated").alias("undated"),
            F.count("*").alias("distinct_rows"),
            F.max("inserted_at").alias("inserted_at"),
        )
    )
    return per_id.agg(
        F.sum("rows").alias("total_rows"),
        F.sum(F.when(~has_id, F.col("rows"))).alias("null_ids"),
        F.sum("undated").alias("undated"),
        F.count("id").alias("distinct_ids"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
        F.count_if(has_id & (F.col("distinct_rows") > 1)).alias("reinserted_ids"),
        F.max("inserted_at").alias("last_inserted_at"),
    ).fillna(0)


def find_missing_references(
    users: DataFrame, tweets: DataFrame, retweets: DataFrame
) -> DataFrame:
    """Find referenced users and original tweets that were never stored, and count the ids referencing each."""
    foreign_keys = {
        "tweet_user": (tweets, "user_id", users),
        "retweet_user": (retweets, "user_id", users),
        "retweet_original": (retweets, "original_id", tweets),
    }
    return union_all(
        _find_unmatched_ids(*fk).select(F.lit(name).alias("link"), "*")
        for name, fk in foreign_keys.items()
    )


def outages(table: DataFrame) -> DataFrame:
    """Find ingestion gaps: consecutive 15-minute windows with no inserts between two active windows."""
    active_windows = table.select(
        period_number("inserted_at", QUARTER_HOUR).alias("window_no")
    ).distinct()
    return find_gaps(active_windows, [], "window_no").select(
        start_of_period(F.col("first_missing"), QUARTER_HOUR).alias("gap_start"),
        start_of_period(F.col("window_no"), QUARTER_HOUR).alias("gap_end"),
        F.col("missing").alias("windows"),
    )


def compare_with_copy(table: DataFrame, copy: DataFrame) -> DataFrame:
    """Reconcile a table with its copy, returning both row counts and whether the rows match per UTC insertion day.

    Days are compared by the sum of their row hashes, so each side is scanned once and no source rows are shuffled.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*table.columns, *map(F.isnull, table.columns)).cast(
        "decimal(20, 0)"
    )
    combined = union_all(
        df.select(
            utc_day("inserted_at").alias("day"),
            F.lit(sign).alias("sign"),
            row_hash.alias("fingerprint"),
        )
        for df, sign in ((table, 1), (copy, -1))
    )
    return combined.groupBy("day").agg(
        F.count_if(F.col("sign") > 0).alias("table_rows"),
        F.count_if(F.col("sign") < 0).alias("copy_rows"),
        F.expr("sum(sign) = 0 AND sum(sign * fingerprint) = 0").alias("is_equal"),
    )


def find_decreased_totals(log_df: DataFrame) -> DataFrame:
    """Find window log entries whose total decreased, which indicates that the count job lost its state."""
    entries = log_df.select("topic", "window_start", "batch_id", "count").distinct()
    # After deduplicating replayed entries, a window has at most one entry per micro-batch.
    window_spec = Window.partitionBy("topic", "window_start").orderBy("batch_id")
    lag_columns = {
        "earlier_batch_id": F.lag("batch_id").over(window_spec),
        "earlier_count": F.lag("count").over(window_spec),
    }
    return entries.withColumns(lag_columns).filter("count < earlier_count")


def _find_unmatched_ids(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    grouped = child_df.dropna(subset=["id", foreign_key]).groupBy(
        F.col(foreign_key).alias("missing_id")
    )
    referenced_ids = grouped.agg(
        F.count_distinct("id").alias("referrers"),
        F.min("inserted_at").alias("first_inserted_at"),
    )
    existing_ids = parent_df.select(F.col("id").alias("missing_id")).distinct()
    return referenced_ids.join(existing_ids, "missing_id", "left_anti")
