"""Parse topic messages into typed, flat records, and serialize records back to messages."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import format_message_date, parse_message_date
from feedloom.functions.documents import is_blank, evaluate_once, parse_object
from feedloom.schemas import (
    ARRIVAL_ORDER,
    LINK_COLUMNS,
    MESSAGE_COLUMNS,
    TOPICS,
    Columns,
    TableSpec,
    Topic,
    pick_columns,
)

_POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")
_LINK_COLUMN_TO_FIELD = {column: field for field, column in LINK_COLUMNS.items()}

MESSAGE_QUARANTINE = TableSpec(
    "message_quarantine",
    {
        **pick_columns(MESSAGE_COLUMNS, *_POSITION_COLUMNS),
        "reason": "string",
        "msg_value": "binary",
    },
    key=_POSITION_COLUMNS,
)


def decode_utf8(column: str) -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(F.col(column).cast("string"))


def parse_message(fields: Columns, *, single_quotes: bool = True) -> Column:
    """Parse ``msg_value`` into a struct of ``fields``, or null if it is not a single UTF-8 JSON object."""
    return parse_object(decode_utf8("msg_value"), fields, single_quotes=single_quotes)


def parse_valid_messages(messages: DataFrame, fields: Columns) -> DataFrame:
    """Keep messages that are a single JSON object with an integer id; parse ``id`` and ``fields`` into ``document``."""
    parsed = messages.withColumn(
        "document", evaluate_once(parse_message({**fields, "id": "bigint"}))
    )
    return parsed.filter(F.col("document.id").isNotNull())


def parse_topic_records(messages: DataFrame, topic: Topic, *columns: str) -> DataFrame:
    """Return the arrival position, ``id`` and record ``columns`` (all by default) of each valid message in a topic.

    Only the fields needed for those columns are parsed. Duplicate ids are kept.
    """
    column_names = list(dict.fromkeys(["id", *(columns or topic.record_columns)]))
    fields = pick_columns(
        topic.members, *(_LINK_COLUMN_TO_FIELD.get(name, name) for name in column_names)
    )
    valid_messages = parse_valid_messages(
        messages.filter(F.col("topic") == topic.name), fields
    )
    return valid_messages.select(*ARRIVAL_ORDER, *flatten("document", column_names))


def flatten(
    struct_col: str,
    columns: Iterable[str],
    parse_date: Callable[[Column], Column] = parse_message_date,
) -> list[Column | str]:
    """Flatten ``struct_col`` into record columns, parsing its timestamp and replacing nested objects with their ids."""

    def extract_column(name: str) -> Column | str:
        if name in _LINK_COLUMN_TO_FIELD:
            return F.col(f"{struct_col}.{_LINK_COLUMN_TO_FIELD[name]}.id").alias(name)
        field_path = f"{struct_col}.{name}"
        return (
            parse_date(F.col(field_path)).alias(name)
            if name == "created_at"
            else field_path
        )

    return [extract_column(name) for name in columns]


def encode_record(topic: Topic, inside: str | None = None) -> Column:
    """Serialize the topic's record columns, top-level or ``inside`` a struct, to a message value that round-trips."""
    prefix = f"{inside}." if inside else ""

    def encode_field(field: str) -> Column | str:
        if field in LINK_COLUMNS:
            return F.named_struct(F.lit("id"), prefix + LINK_COLUMNS[field]).alias(
                field
            )
        return (
            format_message_date(prefix + field).alias(field)
            if field == "created_at"
            else prefix + field
        )

    return F.to_json(
        F.struct(*map(encode_field, topic.members)), {"ignoreNullFields": "false"}
    ).cast("binary")


def rejection_reason(document: Column) -> Column:
    """Return the reason a message with this parsed value cannot be ingested, or null if it is valid."""
    return (
        F.when(~F.col("topic").isin(*TOPICS), "unknown_topic")
        .when(document.isNotNull(), F.when(document["id"].isNull(), "bad_id"))
        .when(is_blank(F.col("msg_value").cast("string")), "empty")
        .when(decode_utf8("msg_value").isNull(), "bad_encoding")
        .otherwise("not_object")
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the position, rejection reason and original bytes of each message that cannot be ingested."""
    parsed = messages.withColumn(
        "document", evaluate_once(parse_message({"id": "bigint"}))
    )
    with_reason = parsed.withColumn("reason", rejection_reason(F.col("document")))
    return with_reason.filter(F.col("reason").isNotNull()).select(
        *MESSAGE_QUARANTINE.columns
    )
