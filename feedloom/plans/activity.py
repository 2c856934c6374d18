"""Plans for retweet propagation and account activity analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.analytics import accounts, spread
from feedloom.analytics.coordination import find_coordinated_pairs
from feedloom.plans import sql
from feedloom.plans.workspace import create_warehouse
from feedloom.sources.dataset import Inputs, open_inputs
from feedloom.sources.tables import save


def enrich_retweets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Save a denormalized table joining each retweet to its original tweet, original author and retweeter."""
    data = open_inputs(spark, inputs)
    return save(
        create_warehouse(spark),
        "retweet_wide",
        spread.enrich(data.retweets(), data.tweets(), data.users()),
    )


ENRICH_RETWEETS_SQL = f"""WITH {sql.STORED_CTES}
SELECT r.id, r.created_at, r.user_id, r.original_id, u.screen_name AS retweeter_name, t.user_id AS author_id,
       t.text AS original_text, a.screen_name AS author_name, a.verified AS author_verified,
       (floor(epoch(r.created_at)) - floor(epoch(t.created_at)))::BIGINT AS delay_seconds
FROM retweets r
LEFT JOIN users u ON u.id = r.user_id
LEFT JOIN tweets t ON t.id = r.original_id
LEFT JOIN users a ON a.id = t.user_id"""


def retweet_spread(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute retweet volume and timing metrics for each original tweet."""
    data = open_inputs(spark, inputs)
    return spread.compute_spread_metrics(data.retweets(), data.tweets())


RETWEET_SPREAD_SQL = f"""WITH {sql.STORED_CTES}
SELECT original_id, count(*) AS retweets, count(DISTINCT r.user_id) AS retweeters, min(r.created_at) AS first_at,
       list(r.created_at ORDER BY r.created_at NULLS LAST)[(count(r.created_at) + 1) // 2] AS half_at,
       max(r.created_at) AS last_at,
       CASE WHEN t.created_at IS NOT NULL
       THEN count(*) FILTER (r.created_at >= t.created_at AND r.created_at < t.created_at + INTERVAL 1 HOUR)
       END AS first_hour
FROM retweets r LEFT JOIN tweets t ON t.id = original_id
WHERE original_id IS NOT NULL GROUP BY original_id, t.created_at"""


def audience_at_retweet_time(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each original tweet's audience from its retweeters' point-in-time follower counts."""
    data = open_inputs(spark, inputs)
    return spread.audience(data.retweets(), data.users())


AUDIENCE_AT_RETWEET_TIME_SQL = f"""WITH {sql.STORED_CTES},
shares AS (
    SELECT original_id, user_id, min(inserted_at) AS shared_at
    FROM retweets WHERE original_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
SELECT original_id, count(*) AS retweeters, count(*) - count(followers_count) AS unknown_retweeters,
       coalesce(sum(followers_count), 0)::BIGINT AS audience
FROM shares ASOF LEFT JOIN stored_users u ON u.id = user_id AND u.inserted_at <= shared_at GROUP BY original_id"""


def account_activity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize tweets posted, retweets made and retweets received per account."""
    data = open_inputs(spark, inputs)
    return accounts.summarize_account_activity(
        data.users(), data.tweets(), data.retweets()
    )


ACCOUNT_ACTIVITY_SQL = f"""WITH {sql.STORED_CTES},
events AS (
    SELECT id AS user_id, 'profile' AS kind, NULL::DATE AS day FROM users
    UNION ALL SELECT user_id, 'tweet', {sql.day("created_at")} FROM tweets
    UNION ALL SELECT user_id, 'made', {sql.day("created_at")} FROM retweets
    UNION ALL SELECT t.user_id, 'received', NULL FROM retweets r JOIN tweets t ON t.id = r.original_id)
SELECT user_id, bool_or(kind = 'profile') AS has_profile, count(*) FILTER (kind = 'tweet') AS tweets,
       count(*) FILTER (kind = 'made') AS retweets_made, count(*) FILTER (kind = 'received') AS retweets_received,
       count(DISTINCT day) AS active_days
FROM events WHERE user_id IS NOT NULL GROUP BY user_id"""


def cohort_activity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute weekly activity by account creation month to detect spikes in new accounts."""
    data = open_inputs(spark, inputs)
    return accounts.compute_weekly_cohort_activity(
        data.users(), data.tweets(), data.retweets()
    )


COHORT_ACTIVITY_SQL = f"""WITH {sql.STORED_CTES},
members AS (
    SELECT id AS user_id, date_trunc('month', {sql.day("created_at")})::DATE AS cohort,
           count(*) OVER (PARTITION BY cohort) AS size
    FROM users WHERE created_at IS NOT NULL),
posts AS (SELECT user_id, created_at FROM tweets UNION ALL SELECT user_id, created_at FROM retweets)
SELECT cohort, date_trunc('week', {sql.day("created_at")})::DATE AS week_start, count(*) AS statuses,
       count(DISTINCT user_id) AS active_accounts, max(size) AS cohort_size,
       active_accounts / cohort_size AS active_share
FROM posts JOIN members USING (user_id) WHERE created_at IS NOT NULL GROUP BY cohort, week_start"""


def follower_growth(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each account's follower growth between its first and last observation.

    Also reads the users topic, because the stored table alone does not capture the change.
    """
    data = open_inputs(spark, inputs)
    return accounts.compute_follower_growth(data.users(), data.messages("users"))


FOLLOWER_GROWTH_SQL = f"""{sql.WITH_MESSAGES},
sightings AS (
    SELECT id, inserted_at AS seen_at, followers_count AS followers FROM stored_users
    UNION ALL SELECT id, arrived_at, followers_count FROM valid WHERE topic = 'users')
SELECT id AS user_id, min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at,
       first(followers ORDER BY seen_at, followers) AS first_followers,
       last(followers ORDER BY seen_at, followers) AS last_followers, last_followers - first_followers AS gained
FROM sightings WHERE id IS NOT NULL AND followers >= 0 GROUP BY id"""


def coordinated_retweeters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find account pairs that retweeted at least three of the same tweets within ten seconds of each other."""
    return find_coordinated_pairs(open_inputs(spark, inputs).retweets())


COORDINATED_RETWEETERS_SQL = f"""WITH {sql.STORED_CTES}
SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT original_id) AS originals
FROM retweets a JOIN retweets b USING (original_id)
WHERE a.user_id < b.user_id AND abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= 10000000
GROUP BY ALL HAVING originals >= 3"""
