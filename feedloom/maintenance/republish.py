"""Replay a stored table to its topic."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedloom.operators.dedupe import get_earliest_records
from feedloom.operators.messages import encode_record
from feedloom.schemas import get_topic
from feedloom.sources.brokers import Broker
from feedloom.sources.tables import Catalog


def republish_table(catalog: Catalog, topic: str, broker: Broker) -> None:
    """Publish the earliest-inserted row per id as a keyless message that reproduces the row when ingested.

    ``arrived_at`` is set to the current time. A folder broker orders the messages by insertion time and also retains
    ``id`` and ``created_at``.
    """
    topic_spec = get_topic(topic)
    messages = get_earliest_records(catalog.table(topic_spec.table).read()).select(
        F.lit(topic).alias("topic"),
        F.unix_micros("inserted_at").alias("partition_id"),
        F.col("id").alias("msg_offset"),
        F.current_timestamp().alias("arrived_at"),
        F.lit(None).cast("binary").alias("msg_key"),
        encode_record(topic_spec).alias("msg_value"),
        "id",
        "created_at",
    )
    broker.publish(messages)
