"""Plans for raw feed audits and analytics on fields available only in the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.analytics import conversations
from feedloom.audits.feed import build_file_report, first_statuses, profile_json_fields
from feedloom.feed.entities import TWEET_ENTITIES, tweet_entities
from feedloom.feed.recover import extract_full_texts
from feedloom.operators.statuses import FEED_QUARANTINE, get_invalid_lines, split_lines
from feedloom.plans import sql
from feedloom.plans.workspace import create_warehouse
from feedloom.sources.dataset import Inputs, open_inputs
from feedloom.sources.tables import save


def quarantine_feed_lines(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Quarantine feed lines that cannot be fully split into records or have unparseable dates."""
    invalid_lines = get_invalid_lines(
        split_lines(open_inputs(spark, inputs).feed_lines())
    )
    return save(create_warehouse(spark), FEED_QUARANTINE.name, invalid_lines)


QUARANTINE_FEED_LINES_SQL = rf"""{sql.WITH_FEED}
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
            WHEN doc IS NULL THEN 'not_object'
            WHEN {sql.integer("id")} IS NULL THEN 'bad_id'
            WHEN {sql.integer("user.id")} IS NULL THEN 'bad_user'
            WHEN {sql.is_object("retweeted_status")} AND {sql.integer("retweeted_status.id")} IS NULL
            THEN 'bad_original'
            WHEN {sql.feed_date()} IS NULL OR {sql.feed_date("user.created_at")} IS NULL
              OR {sql.is_object("retweeted_status")} AND {sql.feed_date("retweeted_status.created_at")} IS NULL
            THEN 'bad_date' END AS reason,
       line
FROM lines WHERE reason IS NOT NULL"""


def preview_feed_files(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the first status in each feed file as pretty-printed JSON."""
    return first_statuses(open_inputs(spark, inputs).feed_lines())


def feed_member_census(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile the feed's JSON fields and types to detect schema drift and undeclared fields."""
    return profile_json_fields(open_inputs(spark, inputs).feed_lines())


FEED_MEMBER_CENSUS_SQL = f"""{sql.WITH_FEED},
parents AS (
    SELECT file_name, unnest(['status', 'user', 'retweeted_status']) AS parent,
           unnest(json_extract(doc, ['$', '$.user', '$.retweeted_status'])) AS object
    FROM lines),
members AS (
    SELECT file_name, parent, unnest(json_keys(object)) AS member, unnest(json_type(object, '$.*')) AS kind
    FROM parents WHERE json_type(object) = 'OBJECT')
SELECT parent, member,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS lines, min(file_name) AS first_file
FROM members GROUP BY ALL"""


def feed_file_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each feed file's time range and its counts of posts, retweets, duplicates and unusable lines."""
    return build_file_report(open_inputs(spark, inputs).feed_lines())


FEED_FILE_REPORT_SQL = f"""{sql.WITH_FEED},
dated AS (SELECT file_name, line_no, status_id, {sql.feed_date()} AS created_at FROM statuses)
SELECT file_name, count(*) AS lines, count(*) - count(d.status_id) AS unusable,
       count(d.status_id) - count(f.status_id) AS repeats,
       count(*) FILTER (f.is_retweet) AS retweets, count(*) FILTER (NOT f.is_retweet) AS posts,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM feed_lines LEFT JOIN dated d USING (file_name, line_no) LEFT JOIN first_statuses f USING (file_name, line_no)
GROUP BY file_name"""


def restore_full_text(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the untruncated text of each tweet in the feed."""
    return extract_full_texts(open_inputs(spark, inputs).feed_lines())


RESTORE_FULL_TEXT_SQL = f"""{sql.WITH_FEED},
marked AS (
    SELECT *, json_type(doc, '$.extended_tweet.full_text') IS NOT DISTINCT FROM 'VARCHAR' AS restored
    FROM first_records WHERE topic = 'tweet')
SELECT id, if(restored, {sql.text("extended_tweet.full_text")}, text) AS full_text, restored,
       length(full_text)::INT AS chars
FROM marked"""


def extract_tweet_entities(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract each tweet's hashtags, mentions and URLs and save them to a table."""
    return save(
        create_warehouse(spark),
        TWEET_ENTITIES.name,
        tweet_entities(open_inputs(spark, inputs).feed_lines()),
    )


EXTRACT_TWEET_ENTITIES_SQL = f"""{sql.WITH_FEED},
kinds(kind, list, member) AS (
    VALUES ('hashtag', 'hashtags', 'text'), ('mention', 'user_mentions', 'screen_name'),
           ('url', 'urls', 'expanded_url')),
lists AS (
    SELECT id, kind, member, json_extract(json_extract(doc,
        if({sql.is_object("extended_tweet.entities")}, '$.extended_tweet', '$') || '.entities.' || list),
        '$[*]') AS items
    FROM first_records, kinds WHERE topic = 'tweet'),
elements AS (SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT AS position FROM lists)
SELECT id AS tweet_id, kind, position,
       if(json_type(item, '$.' || member) = 'VARCHAR', json_extract_string(item, '$.' || member), NULL) AS value,
       if(kind = 'mention', {sql.integer("id", "item")}, NULL) AS account_id
FROM elements"""


def interaction_edges(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Save an edge table of retweet, reply and mention counts between accounts."""
    edges = conversations.count_interactions(open_inputs(spark, inputs).feed_lines())
    return save(create_warehouse(spark), "interaction", edges)


INTERACTION_EDGES_SQL = f"""{sql.WITH_FEED},
authored AS (SELECT *, {sql.integer("user.id")} AS source_id FROM first_statuses),
mentions AS (SELECT *, unnest(json_extract(doc, '$.entities.user_mentions[*]')) AS mention FROM authored),
edges AS (
    SELECT status_id, source_id, {sql.integer("retweeted_status.user.id")} AS target_id, 'retweet' AS kind
    FROM authored WHERE is_retweet
    UNION SELECT status_id, source_id, {sql.integer("in_reply_to_user_id")}, 'reply' FROM authored WHERE NOT is_retweet
    UNION SELECT status_id, source_id, {sql.integer("id", "mention")}, 'mention' FROM mentions WHERE NOT is_retweet)
SELECT source_id, target_id, kind, count(*) AS statuses
FROM edges WHERE source_id IS NOT NULL AND target_id IS NOT NULL GROUP BY ALL"""


def client_apps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize usage per client app to identify apps used by few accounts or only for retweeting."""
    return conversations.summarize_client_usage(open_inputs(spark, inputs).feed_lines())


CLIENT_APPS_SQL = f"""{sql.WITH_FEED}
SELECT coalesce(nullif(trim(regexp_replace({sql.text("source")}, '<[^<>]*>', '', 'g'), ' '), ''), 'unknown') AS app,
       count(*) AS statuses, count(*) FILTER (is_retweet) AS retweets,
       count(DISTINCT {sql.integer("user.id")}) AS accounts
FROM first_statuses GROUP BY ALL"""


def hashtag_pairs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute co-occurrence counts and lift for hashtag pairs."""
    return conversations.compute_hashtag_lift(open_inputs(spark, inputs).feed_lines())


HASHTAG_PAIRS_SQL = f"""{sql.WITH_FEED},
counted AS (SELECT *, count(*) OVER (PARTITION BY hashtag) AS total FROM tags)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS statuses,
       count(*) * (SELECT count(DISTINCT status_id) FROM tags) / (max(a.total) * max(b.total)) AS lift
FROM counted a JOIN counted b ON a.status_id = b.status_id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag HAVING count(*) >= 2"""


def reply_threads(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each post with its thread root, reply depth and thread size."""
    return conversations.build_reply_threads(open_inputs(spark, inputs).feed_lines())


REPLY_THREADS_SQL = f"""{sql.WITH_FEED},
posts AS (
    SELECT status_id AS id, {sql.integer("in_reply_to_status_id")} AS parent FROM first_statuses WHERE NOT is_retweet),
replies AS MATERIALIZED (SELECT * FROM posts WHERE parent < id AND parent IN (SELECT id FROM posts)),
placed AS (
    SELECT id, id AS root_id, 0 AS depth FROM posts ANTI JOIN replies USING (id)
    UNION ALL SELECT r.id, p.root_id, p.depth + 1 FROM replies r JOIN placed p ON p.id = r.parent)
SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM placed"""
