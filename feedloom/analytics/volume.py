"""Post volume over time: window counts, roll-ups, bursts, language shares and top originals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.dates import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    floor_div,
    floor_time,
    period_number,
    start_of_day,
    start_of_period,
    utc_day,
)
from feedloom.operators.dedupe import get_earliest_records
from feedloom.operators.ranking import get_top_n_per_group
from feedloom.operators.stored import union_posts, union_per_topic
from feedloom.operators.windows import count_per_window
from feedloom.schemas import TOPICS
from feedloom.sources.tables import Catalog

_WINDOWS_PER_DAY = DAY // QUARTER_HOUR


def count_stored_rows_by_window(
    catalog: Catalog, topics: Iterable[str] = TOPICS
) -> DataFrame:
    """Count rows with a non-null id in each topic's table per 15-minute window of creation time, including duplicates."""
    return union_per_topic(catalog, count_per_window, topics)


def roll_up_window_totals(totals: DataFrame) -> DataFrame:
    """Roll up each topic's window totals by UTC hour, day and month, with each period's earliest peak window."""
    start = F.col("window_start")
    periods = F.create_map(
        *(F.lit("hour"), floor_time(start, HOUR)),
        *(F.lit("day"), floor_time(start, DAY)),
        *(F.lit("month"), start_of_day(F.trunc(utc_day(start), "month"))),
    )
    with_periods = totals.select(
        "topic", "count", start, F.explode(periods).alias("grain", "period_start")
    )
    return with_periods.groupBy("topic", "grain", "period_start").agg(
        F.sum("count").alias("total"),
        F.count("*").alias("windows"),
        F.max("count").alias("peak_count"),
        F.min_by(start, F.struct(-F.col("count"), start)).alias("peak_start"),
    )


def detect_bursts(table: DataFrame, factor: int = 4) -> DataFrame:
    """Return non-empty 15-minute windows, flagging counts of at least ``factor`` times the preceding 24-hour mean."""
    deduped = get_earliest_records(table, "created_at").dropna()
    counts = deduped.groupBy(
        period_number("created_at", QUARTER_HOUR).alias("window_no")
    ).count()

    # Partition by day to avoid a global sort. Each partition includes a copy of the previous day for the lookback.
    day = floor_div(F.col("window_no"), _WINDOWS_PER_DAY) + F.col("days_ahead")
    lookback_window = (
        Window.partitionBy(day).orderBy("window_no").rangeBetween(-_WINDOWS_PER_DAY, -1)
    )
    with_lookback = (
        counts.withColumn("days_ahead", F.explode(F.lit([0, 1])))
        .withColumn(
            "before", F.coalesce(F.sum("count").over(lookback_window), F.lit(0))
        )
        .filter(F.col("days_ahead") == 0)
    )
    lookback_total = F.col("before")
    return with_lookback.select(
        start_of_period(F.col("window_no"), QUARTER_HOUR).alias("window_start"),
        "count",
        (lookback_total / _WINDOWS_PER_DAY).alias("baseline"),
        (
            (lookback_total > 0)
            & (F.col("count") * _WINDOWS_PER_DAY >= lookback_total * factor)
        ).alias("is_burst"),
    )


def compute_language_shares(tweets: DataFrame, retweets: DataFrame) -> DataFrame:
    """Count tweets and retweets per 15-minute window and language, with each language's share of the window."""
    posts = union_posts(tweets, retweets, "created_at", "lang").filter(
        F.col("created_at").isNotNull()
    )
    counts = (
        posts.fillna({"lang": "und"})
        .groupBy(floor_time("created_at", QUARTER_HOUR).alias("window_start"), "lang")
        .agg(
            F.count_if(~F.col("is_retweet")).alias("tweets"),
            F.count_if("is_retweet").alias("retweets"),
        )
    )
    post_count = F.col("tweets") + F.col("retweets")
    return counts.withColumn(
        "share", post_count / F.sum(post_count).over(Window.partitionBy("window_start"))
    )


def get_top_originals(retweets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each UTC hour's most retweeted originals and their share of its retweets. Ties go to the smaller id."""
    deduped = get_earliest_records(retweets, "created_at", "original_id").dropna()
    counts = deduped.groupBy(
        floor_time("created_at", HOUR).alias("hour_start"), "original_id"
    ).count()
    totals = counts.groupBy("hour_start").agg(F.sum("count").alias("total"))
    top_originals = get_top_n_per_group(
        counts, ["hour_start"], [F.desc("count"), "original_id"], top_n
    )
    return top_originals.join(totals, "hour_start").select(
        "hour_start",
        "position",
        "original_id",
        F.col("count").alias("retweets"),
        (F.col("count") / F.col("total")).alias("share"),
    )
