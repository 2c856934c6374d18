"""Stream-stream join of retweets with their original tweets.

Hot keys cannot be known in advance in a stream, so every retweet is salted, and an original is replicated only to
the salts that its retweets use. A viral tweet reaches every task, while a tweet with no retweets is not replicated.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.dates import DAY, floor_div, to_micros
from feedloom.operators.messages import parse_topic_records
from feedloom.schemas import ARRIVAL_ORDER, RETWEET, TWEET, TableSpec
from feedloom.session import get_shuffle_partitions
from feedloom.sources.tables import Warehouse
from feedloom.streaming.dedupe import (
    deduplicate_within_batch,
    deduplicate_topic_records,
)
from feedloom.streaming.runner import Run, start_appending

RETWEET_MATCHES = TableSpec(
    "retweet_match",
    dict.fromkeys(
        ["id", "original_id", "user_id", "author_id", "delay_seconds"], "bigint"
    ),
    key=("id",),
)

_SALTS_PER_TASK = 4


def start_matching(
    retweet_messages: DataFrame,
    tweet_messages: DataFrame,
    warehouse: Warehouse,
    run: Run,
    max_delay: timedelta = DAY,
) -> StreamingQuery:
    """Append each retweet created at most ``max_delay`` after its original, regardless of which arrives first."""
    num_salts = get_shuffle_partitions(retweet_messages.sparkSession) * _SALTS_PER_TASK
    retweets = parse_topic_records(
        retweet_messages, RETWEET, "created_at", "user_id", "original_id"
    )
    salted_retweets = deduplicate_within_batch(retweets, ["id"], ARRIVAL_ORDER).select(
        "id",
        "original_id",
        "user_id",
        "created_at",
        F.pmod(F.xxhash64("id"), F.lit(num_salts)).alias("salt"),
    )
    originals = deduplicate_topic_records(
        tweet_messages, TWEET, "created_at", "user_id"
    ).selectExpr("id AS original_id", "user_id AS author_id", "created_at AS posted_at")
    salted_originals = (
        salted_retweets.select("original_id", "salt")
        .dropDuplicates()
        .join(originals, "original_id")
    )

    delay = F.unix_micros("created_at") - F.unix_micros("posted_at")
    joined = salted_retweets.dropDuplicates(["id"]).join(
        salted_originals, ["original_id", "salt"]
    )
    matches = joined.filter(delay.between(0, to_micros(max_delay))).withColumn(
        "delay_seconds", floor_div(delay, 1_000_000)
    )
    return start_appending(matches, warehouse.table(RETWEET_MATCHES), run)
