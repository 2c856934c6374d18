"""Automation (bot-likelihood) scores for accounts.

No labelled data is available, so the score is a weighted mean of signals in [0, 1]. The signals are returned with
the score so that an analyst can see why an account stands out. All are built from sums, so no timeline is sorted.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import DAY, to_micros, utc_day
from feedloom.operators.dedupe import get_latest_records
from feedloom.operators.stored import union_posts

SIGNAL_WEIGHTS = {
    "sleepless": 0.25,
    "clockwork": 0.10,
    "pace": 0.15,
    "echo": 0.15,
    "lifetime_pace": 0.20,
    "youth": 0.05,
    "unfollowed": 0.10,
}

# Half-saturation points: the values at which a signal reaches 0.5.
_EVIDENCE_HALF_SATURATION_POSTS = 20
_HIGH_POSTS_PER_DAY = 20
_HIGH_LIFETIME_POSTS_PER_DAY = 100
_NEW_ACCOUNT_AGE_DAYS = 90
_HIGH_FRIEND_FOLLOWER_RATIO = 5

# Time-of-day concentration of a person who posts uniformly over 16 waking hours.
_HUMAN_DAILY_CONCENTRATION = 0.41


def compute_automation_scores(
    users: DataFrame, tweets: DataFrame, retweets: DataFrame
) -> DataFrame:
    """Return the ``score``, number of ``posts`` and signals for each account that has a profile or a post.

    - ``sleepless``: posts are spread uniformly across the day.
    - ``clockwork``: posts cluster at the same second of the minute.
    - ``pace``: high number of posts per active day.
    - ``echo``: high share of retweets.
    - ``lifetime_pace``: high profile status count relative to account age.
    - ``youth``: the account was created shortly before its profile was stored.
    - ``unfollowed``: high ratio of followed accounts to followers.

    A signal with no supporting data defaults to 0.
    """
    signals = (
        _compute_behaviour_signals(tweets, retweets)
        .join(_compute_profile_signals(users), "user_id", "full")
        .fillna(0)
    )
    score = sum(weight * F.col(signal) for signal, weight in SIGNAL_WEIGHTS.items())
    return signals.select("user_id", score.alias("score"), "posts", *SIGNAL_WEIGHTS)


def _compute_behaviour_signals(tweets: DataFrame, retweets: DataFrame) -> DataFrame:
    posts = union_posts(tweets, retweets, "user_id", "created_at").filter(
        F.col("user_id").isNotNull()
    )
    dated_post_count = F.count("created_at")
    evidence_weight = _saturate(dated_post_count, _EVIDENCE_HALF_SATURATION_POSTS)
    uniformity = 1 - F.least(
        _phase_concentration(DAY) / _HUMAN_DAILY_CONCENTRATION, F.lit(1.0)
    )
    return posts.groupBy("user_id").agg(
        F.count("*").alias("posts"),
        (evidence_weight * uniformity).alias("sleepless"),
        (evidence_weight * _phase_concentration(timedelta(minutes=1))).alias(
            "clockwork"
        ),
        _saturate(
            F.try_divide(dated_post_count, F.count_distinct(utc_day("created_at"))),
            _HIGH_POSTS_PER_DAY,
        ).alias("pace"),
        (
            F.count_if("is_retweet") / (F.count("*") + _EVIDENCE_HALF_SATURATION_POSTS)
        ).alias("echo"),
    )


def _compute_profile_signals(users: DataFrame) -> DataFrame:
    def valid_count(name: str) -> Column:
        return F.when(F.col(name) >= 0, F.col(name).cast("double"))

    days_since_creation = F.datediff(utc_day("inserted_at"), utc_day("created_at"))
    age_days = F.when(days_since_creation >= 0, days_since_creation + 1)
    friends_per_follower = valid_count("friends_count") / (
        valid_count("followers_count") + 1
    )
    return get_latest_records(users).select(
        F.col("id").alias("user_id"),
        _saturate(
            valid_count("statuses_count") / age_days, _HIGH_LIFETIME_POSTS_PER_DAY
        ).alias("lifetime_pace"),
        (1 - _saturate(age_days, _NEW_ACCOUNT_AGE_DAYS)).alias("youth"),
        _saturate(friends_per_follower, _HIGH_FRIEND_FOLLOWER_RATIO).alias(
            "unfollowed"
        ),
    )


def _phase_concentration(cycle: timedelta) -> Column:
    """Return an aggregate from 0 (posts uniform over ``cycle``) to 1 (all at one phase); null for under two posts.

    This is the mean resultant length of the phase vectors, corrected for small-sample bias.
    """
    phase = F.pmod(F.unix_micros("created_at"), F.lit(to_micros(cycle))) * (
        2 * math.pi / to_micros(cycle)
    )
    post_count = F.count("created_at").cast("double")
    excess = F.pow(F.sum(F.cos(phase)), 2) + F.pow(F.sum(F.sin(phase)), 2) - post_count
    return F.when(
        post_count > 1,
        F.sqrt(F.greatest(excess, F.lit(0.0)) / (post_count * (post_count - 1))),
    )


def _saturate(value: Column, half_saturation: float) -> Column:
    return value / (value + half_saturation)
