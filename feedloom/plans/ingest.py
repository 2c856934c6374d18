"""Plans for streaming ingestion of topic messages into tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.messages import parse_topic_records
from feedloom.plans import sql
from feedloom.plans.workspace import create_run, create_warehouse
from feedloom.schemas import TWEET, get_topic
from feedloom.sources.dataset import Inputs, open_inputs
from feedloom.sources.scratch import make_scratch_path
from feedloom.streaming.bounded import deduplicated_records_spec, start_horizon_dedupe
from feedloom.streaming.ingest import ingest_totals, start_ingest, start_ingest_all
from feedloom.streaming.replay import Replay
from feedloom.streaming.runner import follow
from feedloom.streaming.tail import decode_messages, start_tail


def ingest_users(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Ingest the users topic, keeping the first valid message for each account."""
    return _ingest(spark, inputs, "users")


INGEST_USERS_SQL = f"{sql.WITH_MESSAGES} SELECT {sql.USER_COLUMNS}, now() AS inserted_at FROM new_users"


def ingest_tweets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Ingest the tweet topic, deduplicating by ID because every retweet republishes its original tweet."""
    return _ingest(spark, inputs, "tweet")


INGEST_TWEETS_SQL = f"{sql.WITH_MESSAGES} SELECT {sql.POST_COLUMNS}, now() AS inserted_at, user_id FROM new_tweets"


def ingest_retweets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Ingest the retweet topic into a table linking each retweet to its account and original tweet."""
    return _ingest(spark, inputs, "retweet")


INGEST_RETWEETS_SQL = f"""{sql.WITH_MESSAGES}
SELECT {sql.POST_COLUMNS}, now() AS inserted_at, user_id, original_id FROM new_retweets"""


def ingest_all_topics(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load all three tables from one stream and count total, rejected, stored and duplicate messages per topic."""
    warehouse = create_warehouse(spark)
    follow(
        start_ingest_all(
            open_inputs(spark, inputs).message_stream(), warehouse, create_run(spark)
        )
    )
    return ingest_totals(warehouse)


INGEST_ALL_TOPICS_SQL = f"""{sql.WITH_MESSAGES}
SELECT topic, count(*) AS messages, count(*) - count(id) AS rejected, count(DISTINCT id) AS stored,
       count(id) - count(DISTINCT id) AS repeats
FROM topic_messages LEFT JOIN valid USING (topic, partition_id, msg_offset) GROUP BY topic"""


def tail_raw_messages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stream every message in the users topic to an append-only sink without parsing it."""
    messages = open_inputs(spark, inputs).message_stream()
    output_path = make_scratch_path(spark, "tail")
    follow(
        start_tail(
            messages, "users", create_run(spark), sink="parquet", path=output_path
        )
    )
    return spark.read.schema(decode_messages(messages).schema).parquet(output_path)


TAIL_RAW_MESSAGES_SQL = """
SELECT partition_id, msg_offset, try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text
FROM topic_messages WHERE topic = 'users'"""


def dedupe_within_horizon(
    spark: SparkSession, inputs: Inputs, batch_period: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Replay and deduplicate the tweet topic with one-hour state retention, counting input and output rows per ID."""
    messages = open_inputs(spark, inputs).messages("tweet")
    warehouse = create_warehouse(spark)
    replay = Replay.by_period(messages, "arrived_at", batch_period)
    replay.play(start_horizon_dedupe(replay.stream, "tweet", warehouse, replay.run))

    input_counts = (
        parse_topic_records(messages, TWEET, "id")
        .groupBy("id")
        .agg(F.count("*").alias("messages"))
    )
    output_counts = (
        warehouse.table(deduplicated_records_spec("tweet"))
        .read()
        .groupBy("id")
        .agg(F.count("*").alias("passed"))
    )
    return input_counts.join(output_counts, "id", "left").fillna({"passed": 0})


def _ingest(spark: SparkSession, inputs: Inputs, topic: str) -> DataFrame:
    warehouse = create_warehouse(spark)
    follow(
        start_ingest(
            open_inputs(spark, inputs).message_stream(),
            topic,
            warehouse,
            create_run(spark),
        )
    )
    return warehouse.table(get_topic(topic).table).read()
