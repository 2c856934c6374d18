"""Streaming queries for tailing and inspecting topic messages."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.audits.messages import (
    check_parsing,
    format_for_display,
    failure_table_spec,
    get_parse_failures,
)
from feedloom.operators.messages import decode_utf8
from feedloom.schemas import ARRIVAL_ORDER, MESSAGE_COLUMNS, TableSpec, pick_columns
from feedloom.sources.tables import Warehouse
from feedloom.streaming.runner import Batch, Run, start_appending, start_stateless

SHOWN_MESSAGES = TableSpec(
    "shown_message",
    {
        **pick_columns(MESSAGE_COLUMNS, "topic", *ARRIVAL_ORDER),
        "readable": "boolean",
        "pretty": "string",
        "batch_id": "bigint",
    },
    key=("topic", "partition_id", "msg_offset"),
)


def start_tail(
    messages_df: DataFrame, topic: str, run: Run, sink: str = "console", **options: str
) -> StreamingQuery:
    """Stream any topic's unparsed messages to a Spark ``sink``, with keys and values decoded as text."""
    decoded_df = decode_messages(messages_df.filter(F.col("topic") == topic))
    return run.launch(
        messages_df.sparkSession,
        decoded_df.writeStream.format(sink).outputMode("append").options(**options),
    )


def start_following(
    messages_df: DataFrame, topics: Sequence[str], warehouse: Warehouse, run: Run
) -> StreamingQuery:
    """Append each new message in ``topics`` to ``shown_message`` exactly once, as pretty-printed JSON if readable."""
    table = warehouse.table(SHOWN_MESSAGES).create()

    def append_batch(batch: Batch) -> None:
        table.append(
            format_for_display(batch.rows).withColumn("batch_id", F.lit(batch.id)),
            batch.load,
        )

    return start_stateless(
        messages_df.filter(F.col("topic").isin(*topics)), append_batch, run
    )


def start_showing(
    messages_df: DataFrame, run: Run, show: Callable[[str], None] = print
) -> StreamingQuery:
    """Pretty-print new messages through ``show`` in arrival order. Intended for interactive use, not high throughput."""

    def show_batch(batch: Batch) -> None:
        for message in format_for_display(
            batch.rows.orderBy(*ARRIVAL_ORDER)
        ).toLocalIterator():
            position = f"{message.topic} {message.partition_id}:{message.msg_offset}"
            show(
                message.pretty if message.readable else f"({position} is not readable)"
            )

    return start_stateless(messages_df, show_batch, run)


def start_parse_check(
    messages_df: DataFrame, topic: str, warehouse: Warehouse, run: Run
) -> StreamingQuery:
    """Append a topic's messages that fail to parse, including their payloads, to ``<topic>_failure``."""
    table = warehouse.table(failure_table_spec(topic))
    return start_appending(
        get_parse_failures(check_parsing(messages_df, topic)), table, run
    )


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Return each message's partition, offset, and decoded key and value. Invalid UTF-8 decodes to null."""
    return messages_df.select(
        "partition_id",
        "msg_offset",
        decode_utf8("msg_key").alias("key_text"),
        decode_utf8("msg_value").alias("value_text"),
    )
