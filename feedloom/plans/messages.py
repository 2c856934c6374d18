"""Plans for auditing topic message quality and delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.audits import delivery
from feedloom.audits.messages import (
    check_parsing,
    failure_table_spec,
    check_field_quality,
    get_parse_failures,
    preview,
)
from feedloom.maintenance.repair import repair_messages
from feedloom.operators.messages import MESSAGE_QUARANTINE, get_rejected_messages
from feedloom.operators.stored import union_all
from feedloom.plans import sql
from feedloom.plans.workspace import create_warehouse
from feedloom.schemas import TOPICS
from feedloom.sources.dataset import Inputs, open_inputs
from feedloom.sources.tables import save


def preview_topics(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the first 20 valid messages from each of the tweet and retweet topics as pretty-printed JSON."""
    return union_all(
        preview(open_inputs(spark, inputs).messages(), topic)
        for topic in ("tweet", "retweet")
    )


def check_user_messages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the parse outcome of each message in the users topic and save failures with their payloads to a table."""
    warehouse = create_warehouse(spark)
    parse_results = save(
        warehouse,
        "users_check",
        check_parsing(open_inputs(spark, inputs).messages(), "users"),
    )
    warehouse.table(failure_table_spec("users")).append(
        get_parse_failures(parse_results)
    )
    return parse_results.drop("msg_value")


CHECK_USER_MESSAGES_SQL = f"""{sql.WITH_MESSAGES}
SELECT partition_id, msg_offset,
       CASE WHEN doc IS NULL THEN 'failed' WHEN doc = body THEN 'ok' ELSE 'repaired' END AS outcome, id
FROM parsed WHERE topic = 'users'"""


def quarantine_messages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Save messages that cannot be ingested to the quarantine table."""
    return save(
        create_warehouse(spark),
        MESSAGE_QUARANTINE.name,
        get_rejected_messages(open_inputs(spark, inputs).messages()),
    )


QUARANTINE_MESSAGES_SQL = rf"""{sql.WITH_MESSAGES}
SELECT topic, partition_id, msg_offset,
       CASE WHEN topic NOT IN ('users', 'tweet', 'retweet') THEN 'unknown_topic'
            WHEN msg_value IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
            WHEN body IS NULL THEN 'bad_encoding'
            WHEN doc IS NULL THEN 'not_object'
            WHEN id IS NULL THEN 'bad_id' END AS reason,
       msg_value
FROM parsed WHERE reason IS NOT NULL"""


def repair_rejected_messages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the recoverable quarantined messages with their repaired payloads."""
    return repair_messages(quarantine_messages(spark, inputs))


def message_member_quality(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count missing and unparseable values per topic and declared field to detect silent data loss in parsing."""
    return union_all(
        check_field_quality(open_inputs(spark, inputs).messages(), topic)
        for topic in TOPICS
    )


MESSAGE_MEMBER_QUALITY_SQL = f"""{sql.WITH_MESSAGES},
listed AS (
    SELECT topic, doc, created_at, user_id, original_id, unnest(CASE topic
        WHEN 'users' THEN string_split('{sql.USER_COLUMNS}', ', ')
        WHEN 'tweet' THEN string_split('{sql.POST_COLUMNS}, user', ', ')
        ELSE string_split('{sql.POST_COLUMNS}, user, retweeted_status', ', ') END) AS member
    FROM valid),
judged AS (
    SELECT topic, member, coalesce(json_type(doc, '$.' || member), 'NULL') AS kind,
           CASE WHEN member = 'created_at' THEN created_at IS NOT NULL
                WHEN member = 'user' THEN user_id IS NOT NULL
                WHEN member = 'retweeted_status' THEN original_id IS NOT NULL
                WHEN member IN ('verified', 'retweeted') THEN kind = 'BOOLEAN'
                WHEN member LIKE '%count'
                THEN kind LIKE '%BIGINT' AND TRY_CAST(json_extract(doc, '$.' || member) AS BIGINT) IS NOT NULL
                ELSE kind = 'VARCHAR' END AS fits
    FROM listed WHERE member <> 'id')
SELECT topic, member, count(*) AS messages, count(*) FILTER (kind = 'NULL') AS missing,
       count(*) FILTER (kind <> 'NULL' AND NOT fits) AS unreadable
FROM judged GROUP BY ALL"""


def arrival_lateness(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the records per topic that would be dropped as late at each watermark delay."""
    return delivery.count_late_arrivals(open_inputs(spark, inputs).messages())


ARRIVAL_LATENESS_SQL = f"""{sql.WITH_MESSAGES},
waits AS (SELECT *, unnest([0, 10, 60, 360, 1440]) AS wait_minutes FROM firsts WHERE created_at IS NOT NULL)
SELECT topic, wait_minutes, count(*) AS ids,
       count(*) FILTER (arrived_at > {sql.time_bucket("created_at")} + to_minutes(15 + wait_minutes)) AS late,
       late / ids AS late_share
FROM waits GROUP BY topic, wait_minutes"""


def topic_offset_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find offset gaps within each topic partition, which may indicate lost messages."""
    return delivery.find_offset_gaps(open_inputs(spark, inputs).messages())


TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, partition_id,
       lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing, arrived_at AS resumed_at
FROM topic_messages QUALIFY missing > 0"""


def topic_partition_load(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize partition load and skew per topic to help size topics and their consumers."""
    return delivery.summarize_partition_load(open_inputs(spark, inputs).messages())


TOPIC_PARTITION_LOAD_SQL = f"""
WITH timed AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS in_topic,
           count(*) OVER (PARTITION BY topic, partition_id, {sql.time_bucket("arrived_at", 60)}) AS in_hour
    FROM topic_messages)
SELECT topic, partition_id, count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS bytes,
       max(in_hour) AS peak_hour_messages, count(*) / max(in_topic) AS share
FROM timed GROUP BY ALL"""


def reconcile_topics_with_tables(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile published IDs against their target tables, counting stored and missing IDs per topic and hour."""
    data = open_inputs(spark, inputs)
    return delivery.reconcile_published_ids(data.messages(), data)


RECONCILE_TOPICS_WITH_TABLES_SQL = f"""{sql.WITH_MESSAGES}, {sql.STORED_ROWS_CTE},
held AS (SELECT DISTINCT topic, id, true AS found FROM stored_rows)
SELECT topic, {sql.time_bucket("arrived_at", 60)} AS hour_start, count(*) AS published, count(found) AS stored,
       count(*) - count(found) AS missing
FROM firsts LEFT JOIN held USING (topic, id) GROUP BY ALL"""
