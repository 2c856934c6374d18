"""Split feed lines into the three topics, or load them directly into the three tables.

The jobs take lines from ``scan_feed_files`` or ``stream_feed_files``, or from a table of numbered lines. Each line
is read and parsed once, regardless of the number of outputs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.dates import format_message_date
from feedloom.functions.documents import variant_to_map, evaluate_once, with_map_entry
from feedloom.maintenance.merge import insert_missing
from feedloom.operators.dedupe import first_per_key
from feedloom.operators.messages import encode_record
from feedloom.operators.statuses import (
    FEED_QUARANTINE,
    get_invalid_lines,
    split_lines,
    select_topic_records,
)
from feedloom.schemas import FEED_ORDER, RETWEET, TOPICS, TWEET, USERS, TableSpec, Topic
from feedloom.session import run_concurrently
from feedloom.sources.brokers import Broker
from feedloom.sources.feed_files import numbered, scan_feed_files
from feedloom.sources.files import Folder
from feedloom.sources.tables import Table, Warehouse
from feedloom.streaming.runner import Run, start_stateless

# Lineage metadata that the split attaches to each message. A folder broker persists these columns.
LINEAGE_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "id": "bigint",
    "created_at": "timestamp",
}

_MANIFEST_COUNTS = {"users": USERS, "tweets": TWEET, "retweets": RETWEET}
FEED_MANIFEST = TableSpec(
    "feed_manifest",
    {
        "name": "string",
        **dict.fromkeys(["bytes", "lines", *_MANIFEST_COUNTS], "bigint"),
        "published_at": "timestamp",
    },
    key=("name", "published_at"),
)


def publish_feed(
    lines: DataFrame, broker: Broker, warehouse: Warehouse, *, whole: bool = False
) -> None:
    """Publish every record in ``lines`` to its topic, and write invalid lines to ``feed_quarantine``.

    By default, a message contains only the fields in its topic's schema. With ``whole``, it contains all of the
    record's fields, which makes it several times larger.
    """
    _publish(lines, broker, warehouse.table(FEED_QUARANTINE), whole)


def publish_folder(
    spark: SparkSession,
    folder: str,
    broker: Broker,
    warehouse: Warehouse,
    *,
    whole: bool = False,
) -> None:
    """Publish every file under ``folder`` as ``publish_feed`` does, and append per-file counts to ``feed_manifest``."""
    files = spark.createDataFrame(Folder(spark, folder).files()).selectExpr(
        "name", "size AS bytes"
    )

    def write_manifest(parsed: DataFrame) -> None:
        counts = (
            F.count(f"{topic.name}.id").alias(name)
            for name, topic in _MANIFEST_COUNTS.items()
        )
        file_counts = parsed.groupBy(F.col("file_name").alias("name")).agg(
            F.count("*").alias("lines"), *counts
        )
        manifest = (
            files.join(file_counts, "name", "left")
            .fillna(0)
            .withColumn("published_at", F.current_timestamp())
        )
        warehouse.table(FEED_MANIFEST).append(manifest)

    with numbered(
        split_lines(scan_feed_files(spark, folder), keep_text=whole)
    ) as parsed:
        _publish_split(parsed, broker, warehouse.table(FEED_QUARANTINE), whole)
        write_manifest(parsed)


def start_publishing(
    lines: DataFrame,
    broker: Broker,
    warehouse: Warehouse,
    run: Run,
    *,
    whole: bool = False,
) -> StreamingQuery:
    """Start the streaming equivalent of ``publish_feed``. The checkpoint tracks which files have been processed."""
    quarantine = warehouse.table(FEED_QUARANTINE).create()
    return start_stateless(
        lines,
        lambda batch: _publish(batch.rows, broker, quarantine, whole, batch.load),
        run,
    )


def backfill_tables(lines: DataFrame, warehouse: Warehouse) -> None:
    """Insert the first record for each id in ``lines`` into its table, skipping ids that already exist."""

    def backfill_topic(parsed: DataFrame, topic: Topic) -> None:
        deduplicated = first_per_key(
            select_topic_records(parsed, topic), ["id"], FEED_ORDER
        )
        insert_missing(
            warehouse.table(topic.table),
            deduplicated.withColumn("inserted_at", F.current_timestamp()),
        )

    with numbered(split_lines(lines)) as parsed:
        run_concurrently(
            lines.sparkSession,
            partial(
                insert_missing,
                warehouse.table(FEED_QUARANTINE),
                get_invalid_lines(parsed),
            ),
            *(partial(backfill_topic, parsed, topic) for topic in TOPICS.values()),
        )


def _publish(
    lines: DataFrame,
    broker: Broker,
    quarantine: Table,
    whole: bool,
    load_id: str | None = None,
) -> None:
    with numbered(split_lines(lines, keep_text=whole)) as parsed:
        _publish_split(parsed, broker, quarantine, whole, load_id)


def _publish_split(
    parsed: DataFrame,
    broker: Broker,
    quarantine: Table,
    whole: bool,
    load_id: str | None = None,
) -> None:
    run_concurrently(
        parsed.sparkSession,
        lambda: quarantine.append(get_invalid_lines(parsed), load_id),
        lambda: broker.publish(_as_messages(parsed, whole), load_id),
    )


def _as_messages(parsed: DataFrame, whole: bool) -> DataFrame:
    """Convert records to keyless messages whose arrival time is the current time, regardless of file age.

    Each file maps to a partition, with its line numbers as offsets. Partition ids follow file name order and start
    from the current epoch microsecond, to avoid collisions with those of earlier loads.
    """

    def build_message(topic: Topic) -> Column:
        declared_json = encode_record(topic, inside=topic.name)
        # A status with duplicate keys cannot be parsed as a variant, so fall back to its declared fields.
        encoded = (
            F.coalesce(_encode_full_record(topic), declared_json)
            if whole
            else declared_json
        )
        value = F.when(F.isnotnull(topic.name), encoded).alias("msg_value")
        return F.struct(
            F.lit(topic.name).alias("topic"),
            f"{topic.name}.id",
            f"{topic.name}.created_at",
            value,
        )

    if whole:
        parsed = parsed.withColumn(
            "members", evaluate_once(variant_to_map(F.try_parse_json("line")))
        )
    messages = parsed.select(
        *FEED_ORDER,
        (F.unix_micros(F.current_timestamp()) + F.col("file_no")).alias("partition_id"),
        F.col("line_no").alias("msg_offset"),
        F.current_timestamp().alias("arrived_at"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.inline(F.array(*map(build_message, TOPICS.values()))),
    )
    return messages.filter(F.isnotnull("id"))


def _encode_full_record(topic: Topic) -> Column:
    """Serialize a topic's full record from ``members``, reformatting its date and that of any retweeted tweet."""

    def with_message_date(fields: Column, record_topic: Topic) -> Column:
        return with_map_entry(
            fields,
            "created_at",
            format_message_date(f"{record_topic.name}.created_at").cast("variant"),
        )

    status = F.col("members")
    tweet = with_message_date(
        F.coalesce(variant_to_map(status["retweeted_status"]), status), TWEET
    )
    documents = {
        USERS.name: with_message_date(variant_to_map(status["user"]), USERS),
        TWEET.name: tweet,
        RETWEET.name: with_map_entry(
            with_message_date(status, RETWEET),
            "retweeted_status",
            F.to_variant_object(tweet),
        ),
    }
    return F.to_json(documents[topic.name]).cast("binary")
