"""Account and cohort activity. Posts are aggregated before joins to avoid skew from high-volume accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import utc_day
from feedloom.operators.dedupe import get_earliest_records, get_latest_records
from feedloom.operators.messages import parse_topic_records
from feedloom.operators.stored import union_posts, union_all
from feedloom.schemas import USERS


def summarize_account_activity(
    users: DataFrame, tweets: DataFrame, retweets: DataFrame
) -> DataFrame:
    """Count tweets, retweets made and received, and active days per account, including accounts with no profile."""
    posts = union_posts(tweets, retweets, "user_id", "created_at")
    daily_counts = posts.groupBy("user_id", utc_day("created_at").alias("day")).agg(
        F.count_if(~F.col("is_retweet")).alias("tweets"),
        F.count_if("is_retweet").alias("retweets_made"),
    )
    retweet_counts = (
        get_earliest_records(retweets, "original_id")
        .groupBy(F.col("original_id").alias("id"))
        .count()
    )
    retweets_received = (
        get_earliest_records(tweets, "user_id")
        .join(retweet_counts, "id")
        .select("user_id", "count")
    )
    profile_flags = users.select(
        F.col("id").alias("user_id"), F.lit(True).alias("has_profile")
    )

    by_account = (
        union_all([daily_counts, retweets_received, profile_flags])
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
    )
    return by_account.agg(
        (F.count("has_profile") > 0).alias("has_profile"),
        F.sum("tweets").alias("tweets"),
        F.sum("retweets_made").alias("retweets_made"),
        F.sum("count").alias("retweets_received"),
        F.count("day").alias("active_days"),
    ).fillna(0)


def compute_weekly_cohort_activity(
    users: DataFrame, tweets: DataFrame, retweets: DataFrame
) -> DataFrame:
    """Compute weekly post counts and the share of active accounts for each signup-month cohort."""
    profiles = get_latest_records(users, "created_at").dropna()
    accounts = profiles.select(
        F.col("id").alias("user_id"),
        F.trunc(utc_day("created_at"), "month").alias("cohort"),
    )
    cohort_sizes = accounts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))

    posts = union_posts(tweets, retweets, "user_id", "created_at").dropna()
    weekly_counts = posts.groupBy(
        "user_id", F.trunc(utc_day("created_at"), "week").alias("week_start")
    ).count()
    return (
        weekly_counts.join(accounts, "user_id")
        .groupBy("cohort", "week_start")
        .agg(F.sum("count").alias("statuses"), F.count("*").alias("active_accounts"))
        .join(cohort_sizes, "cohort")
        .withColumn("active_share", F.col("active_accounts") / F.col("cohort_size"))
    )


def compute_follower_growth(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each account's first and last follower counts, their timestamps and the net change (``gained``).

    The table holds the profile as first ingested, while the users topic carries a new snapshot with every status.
    Counts with the same timestamp are assumed to be increasing.
    """
    stored = users.selectExpr("id", "inserted_at AS seen_at", "followers_count")
    streamed = parse_topic_records(messages, USERS, "followers_count").select(
        "id", "arrived_at", "followers_count"
    )
    snapshots = stored.union(streamed).filter("id IS NOT NULL AND followers_count >= 0")
    snapshot = F.struct("seen_at", "followers_count")
    first_and_last = snapshots.groupBy("id").agg(
        F.min(snapshot).alias("first"), F.max(snapshot).alias("last")
    )
    return first_and_last.selectExpr(
        "id AS user_id",
        "first.seen_at AS first_seen_at",
        "last.seen_at AS last_seen_at",
        "first.followers_count AS first_followers",
        "last.followers_count AS last_followers",
        "last.followers_count - first.followers_count AS gained",
    )
