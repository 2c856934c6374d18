"""Streaming ingestion of messages into per-topic tables, deduplicated by id."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.documents import evaluate_once
from feedloom.operators.messages import (
    MESSAGE_QUARANTINE,
    flatten,
    parse_message,
    rejection_reason,
)
from feedloom.schemas import ARRIVAL_ORDER, TOPICS, TableSpec, Topic, get_topic
from feedloom.session import run_concurrently
from feedloom.sources.tables import Warehouse
from feedloom.streaming.dedupe import deduplicate_stream
from feedloom.streaming.runner import Batch, Run, start

_OUTCOMES = ("messages", "rejected", "stored", "repeats")

INGEST_LEDGER = TableSpec(
    "ingest_ledger",
    {
        "topic": "string",
        "batch_id": "bigint",
        "inserted_at": "timestamp",
        **dict.fromkeys(_OUTCOMES, "bigint"),
    },
    key=("topic", "batch_id", "inserted_at"),
)


def start_ingest(
    messages: DataFrame, topic: str, warehouse: Warehouse, run: Run
) -> StreamingQuery:
    """Append the first valid message for each id in ``topic`` to that topic's table.

    Invalid messages go to ``message_quarantine``, and each micro-batch's counts are recorded in ``ingest_ledger``.
    """
    return _start_ingest_query(
        messages.filter(F.col("topic") == topic), [get_topic(topic)], warehouse, run
    )


def start_ingest_all(
    messages: DataFrame, warehouse: Warehouse, run: Run
) -> StreamingQuery:
    """Ingest all three topics from one stream. Messages from any other topic are quarantined."""
    return _start_ingest_query(messages, list(TOPICS.values()), warehouse, run)


def ingest_totals(warehouse: Warehouse) -> DataFrame:
    """Return per-topic counts of messages read, rejected, stored and dropped as duplicates across all ingest runs."""
    return (
        warehouse.table(INGEST_LEDGER)
        .read()
        .groupBy("topic")
        .agg(*(F.sum(name).alias(name) for name in _OUTCOMES))
    )


def _start_ingest_query(
    messages: DataFrame, topics: Sequence[Topic], warehouse: Warehouse, run: Run
) -> StreamingQuery:
    tables = {topic.name: warehouse.table(topic.table).create() for topic in topics}
    quarantine = warehouse.table(MESSAGE_QUARANTINE).create()
    ledger = warehouse.table(INGEST_LEDGER).create()

    def append_topic_records(batch: Batch, topic: Topic) -> None:
        valid_messages = batch.rows.filter(
            F.isnotnull("id") & (F.col("topic") == topic.name)
        )
        records = valid_messages.select(
            "inserted_at", *flatten(f"documents.{topic.name}", topic.record_columns)
        )
        tables[topic.name].append(records, batch.load)

    def write_batch(batch: Batch) -> None:
        run_concurrently(
            batch.rows.sparkSession,
            *(partial(append_topic_records, batch, topic) for topic in topics),
            lambda: quarantine.append(
                batch.rows.filter(F.isnotnull("reason")), batch.load
            ),
            lambda: ledger.append(_build_ledger_rows(batch), batch.load),
        )

    return start(
        _deduplicate_with_counts(_validate_messages(messages, topics), topics),
        write_batch,
        run,
    )


def _validate_messages(messages: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Parse messages by topic schema. Valid rows get an ``id``; invalid rows get a ``reason`` and keep their bytes."""
    documents = F.struct(
        *(
            F.when(F.col("topic") == topic.name, parse_message(topic.members)).alias(
                topic.name
            )
            for topic in topics
        )
    )
    paths = [f"documents.{topic.name}" for topic in topics]
    document = F.coalesce(
        *(F.when(F.isnotnull(path), F.struct(f"{path}.id")) for path in paths)
    )
    record_id = document["id"]
    return messages.withColumn("documents", evaluate_once(documents)).select(
        "topic",
        *ARRIVAL_ORDER,
        "documents",
        record_id.alias("id"),
        rejection_reason(document).alias("reason"),
        F.when(record_id.isNull(), F.col("msg_value")).alias("msg_value"),
    )


def _deduplicate_with_counts(
    validated: DataFrame, topics: Sequence[Topic]
) -> DataFrame:
    """Return the first message per id, all rejected messages, and ``tally`` rows counting each topic's valid messages.

    This lets one read of the stream feed the tables, the quarantine and the ledger. Each task numbers a topic's valid
    messages, and the ranking that picks first occurrences also picks the highest number. Rows without an id survive
    deduplication through a unique ``tag``: partition and offset for rejected messages, task and batch time for counts.
    """
    is_valid = F.isnotnull("id")
    batch_time = F.current_timestamp()
    # The low 33 bits of this id are a per-task counter of the rows for which it was evaluated.
    row_ids = (
        F.when(
            is_valid & (F.col("topic") == topic.name), F.monotonically_increasing_id()
        )
        for topic in topics
    )
    numbered = validated.withColumns(
        {"number": F.coalesce(*row_ids) % 2**33 + 1, "task": F.spark_partition_id()}
    )

    rejected_tag = F.when(~is_valid, F.concat_ws(":", "partition_id", "msg_offset"))
    is_message = F.isnull("tally")
    tagged = numbered.withColumn(
        "tally", F.explode(F.array_distinct(F.array(F.lit(None), "number")))
    ).select(
        "topic",
        "tally",
        F.when(is_message, rejected_tag)
        .otherwise(F.concat_ws("@", "task", F.unix_micros(batch_time)))
        .alias("tag"),
        *(
            F.when(is_message, F.col(name)).alias(name)
            for name in validated.columns
            if name != "topic"
        ),
    )
    deduplicated = deduplicate_stream(
        tagged, ["id", "topic", "tag"], [F.desc("tally"), *ARRIVAL_ORDER]
    )
    return deduplicated.withColumn("inserted_at", batch_time)


def _build_ledger_rows(batch: Batch) -> DataFrame:
    counts = batch.rows.groupBy("topic", "inserted_at").agg(
        (F.zeroifnull(F.sum("tally")) + F.count("reason")).alias("messages"),
        F.count("reason").alias("rejected"),
        F.count("id").alias("stored"),
    )
    return counts.withColumns(
        {"repeats": F.expr("messages - rejected - stored"), "batch_id": F.lit(batch.id)}
    )
