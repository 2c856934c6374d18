"""Recover quarantined messages that can be repaired automatically.

Three repairs are applied: invalid UTF-8 bytes are replaced with U+FFFD, a Python dict repr is converted to JSON, and a
missing or malformed id is parsed from its quoted value or recovered from ``id_str``, its exact string copy. Truncated
or empty messages remain rejected.
"""

from __future__ import annotations

import ast
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.documents import (
    variant_to_map,
    evaluate_once,
    parse_object,
    with_map_entry,
)
from feedloom.operators.messages import MESSAGE_QUARANTINE, encode_record, flatten
from feedloom.operators.stored import union_all
from feedloom.schemas import TOPICS, Topic
from feedloom.sources.brokers import Broker
from feedloom.sources.tables import Catalog


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Return the repairable quarantined messages with their position, ``reason``, ``id`` and repaired value."""
    return union_all(
        _repair_topic_messages(rejected.filter(F.col("topic") == name), topic)
        for name, topic in TOPICS.items()
    )


def republish_repaired(catalog: Catalog, broker: Broker) -> None:
    """Repair and republish messages from ``message_quarantine``. Safe to rerun, since ingestion drops duplicates."""
    repaired = repair_messages(catalog.table(MESSAGE_QUARANTINE).read()).drop("reason")
    broker.publish(
        repaired.withColumns(
            {"arrived_at": F.current_timestamp(), "msg_key": F.lit(None).cast("binary")}
        )
    )


def _repair_topic_messages(rejected: DataFrame, topic: Topic) -> DataFrame:
    metadata_columns = [*MESSAGE_QUARANTINE.key, "reason"]
    normalized = rejected.withColumn(
        "json",
        evaluate_once(
            _dict_repr_to_json(F.make_valid_utf8(F.col("msg_value").cast("string")))
        ),
    )
    parsed = parse_object(
        F.col("json"),
        {**topic.members, "id": "string", "id_str": "string"},
        single_quotes=True,
    )
    records = normalized.withColumn("document", evaluate_once(parsed)).select(
        *metadata_columns,
        "json",
        "document.id_str",
        *flatten("document", topic.record_columns),
    )
    record_id = F.coalesce(
        F.col("id").try_cast("bigint"), F.col("id_str").try_cast("bigint")
    )
    valid_records = records.withColumn("id", record_id).filter(F.isnotnull("id"))
    full_json = F.to_json(
        with_map_entry(
            variant_to_map(F.try_parse_json("json")), "id", F.col("id").cast("variant")
        )
    )
    # Messages with single quotes or duplicate keys cannot be parsed as VARIANT, so they keep only the schema's fields.
    return valid_records.select(
        *metadata_columns,
        "id",
        F.coalesce(full_json.cast("binary"), encode_record(topic)).alias("msg_value"),
    )


def _dict_repr_to_json(text: Column) -> Column:
    """Convert a Python dict repr to JSON, leaving other text unchanged. Only dict reprs are sent to the Python UDF."""

    @F.udf("string", useArrow=True)
    def convert_to_json(dict_repr: str | None) -> str | None:
        try:
            return json.dumps(ast.literal_eval(dict_repr)) if dict_repr else None
        except (ValueError, TypeError, SyntaxError, MemoryError, RecursionError):
            return None

    return F.coalesce(convert_to_json(F.when(text.startswith("{'"), text)), text)
