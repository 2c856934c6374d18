"""Audits of topic messages: previews, parse checks and field-level data quality."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import parse_message_date
from feedloom.functions.documents import (
    strict_variant_get,
    is_single_json_value,
    evaluate_once,
)
from feedloom.functions.layout import pretty_print_json
from feedloom.operators.messages import parse_message, decode_utf8, parse_valid_messages
from feedloom.operators.ranking import get_top_n_per_group
from feedloom.schemas import (
    ARRIVAL_ORDER,
    LINK_COLUMNS,
    MESSAGE_COLUMNS,
    TableSpec,
    pick_columns,
    get_topic,
)
from feedloom.sources.scratch import materialize_with_metrics

_PREVIEW_OVERSAMPLE_FACTOR = 10
# Matches a JSON object, array, number or boolean that was read as a string. Numbers that overflow are quoted.
_NON_STRING_JSON_PATTERN = r'^([{\[]|("-?Infinity"|[-\d][-+.\deE]*|true|false)$)'


def preview(messages: DataFrame, topic: str, size: int = 20) -> DataFrame:
    """Return a topic's first ``size`` valid messages in full as pretty-printed JSON.

    The earliest messages are selected by arrival time alone. The rest are parsed only if too few of those are valid.
    """

    def get_first_valid(df: DataFrame) -> DataFrame:
        return parse_valid_messages(df, {}).orderBy(*ARRIVAL_ORDER).limit(size)

    topic_df = messages.filter(F.col("topic") == topic).select(
        "topic", *ARRIVAL_ORDER, "msg_value"
    )
    cutoff = (
        topic_df.select("arrived_at")
        .orderBy("arrived_at")
        .limit(size * _PREVIEW_OVERSAMPLE_FACTOR)
        .agg(F.max("arrived_at"))
    )
    earliest, [valid_count] = materialize_with_metrics(
        get_first_valid(topic_df.filter(F.col("arrived_at") <= cutoff.scalar())),
        F.count("*"),
    )
    preview_df = get_top_n_per_group(
        earliest if valid_count == size else get_first_valid(topic_df),
        ["topic"],
        ARRIVAL_ORDER,
        size,
    )
    pretty = pretty_print_json(decode_utf8("msg_value"))
    return preview_df.select(
        "topic",
        "position",
        "partition_id",
        "msg_offset",
        "document.id",
        pretty.alias("pretty"),
    )


def format_for_display(messages: DataFrame) -> DataFrame:
    """Return each message's topic, position and ``readable`` flag, plus the ``pretty`` value if it is valid JSON."""
    flagged = messages.withColumn(
        "readable", evaluate_once(is_single_json_value(decode_utf8("msg_value")))
    )
    pretty = pretty_print_json(F.when(F.col("readable"), F.col("msg_value")))
    return flagged.select("topic", *ARRIVAL_ORDER, "readable", pretty.alias("pretty"))


def check_parsing(messages: DataFrame, topic: str) -> DataFrame:
    """Return the ``id`` and parse ``outcome`` of each message in a topic, keeping ``msg_value`` for failures.

    The outcome is ``ok`` for a standard JSON object, ``repaired`` for one that only parses with single quotes allowed,
    and ``failed`` for anything else.
    """

    def try_parse(outcome: str, single_quotes: bool) -> Column:
        parsed = F.array(parse_message({"id": "bigint"}, single_quotes=single_quotes))
        return F.transform(
            parsed, lambda document: document.withField("outcome", F.lit(outcome))
        )[0]

    result = evaluate_once(
        F.coalesce(
            try_parse("ok", single_quotes=False),
            try_parse("repaired", single_quotes=True),
        )
    )
    parse_results = messages.filter(F.col("topic") == topic).withColumn(
        "result", result
    )
    return parse_results.select(
        "partition_id",
        "msg_offset",
        F.coalesce("result.outcome", F.lit("failed")).alias("outcome"),
        "result.id",
        F.when(F.col("result").isNull(), F.col("msg_value")).alias("msg_value"),
    )


def failure_table_spec(topic: str) -> TableSpec:
    """Return the spec of the ``<topic>_failure`` table, which stores the output of ``get_parse_failures``."""
    key_columns = ("partition_id", "msg_offset")
    columns = {**pick_columns(MESSAGE_COLUMNS, *key_columns), "content": "string"}
    return TableSpec(f"{get_topic(topic).name}_failure", columns, key=key_columns)


def get_parse_failures(parse_results: DataFrame) -> DataFrame:
    """Return the failures from ``check_parsing`` with their ``content`` as text; invalid UTF-8 becomes U+FFFD."""
    content = F.make_valid_utf8(F.col("msg_value").cast("string"))
    return parse_results.filter(F.col("outcome") == "failed").select(
        "partition_id", "msg_offset", content.alias("content")
    )


def check_field_quality(messages: DataFrame, topic: str) -> DataFrame:
    """Count missing and invalid values for each declared field across a topic's valid messages."""
    field_types = {
        name: data_type
        for name, data_type in get_topic(topic).members.items()
        if name != "id"
    }
    string_fields = [
        name
        for name, data_type in field_types.items()
        if data_type == "string" and name != "created_at"
    ]
    non_string_fields = [
        name for name, data_type in field_types.items() if data_type != "string"
    ]

    def looks_like_non_string(name: str) -> Column:
        return F.col(f"document.{name}").rlike(_NON_STRING_JSON_PATTERN)

    def is_invalid(name: str) -> Column:
        value = F.col(f"document.{name}")
        if name in string_fields:
            return (
                looks_like_non_string(name)
                & strict_variant_get(F.col(f"variants.{name}"), "string").isNull()
            )
        if name == "created_at":
            return parse_message_date(value).isNull()
        return (value["id"] if name in LINK_COLUMNS else value).isNull()

    def build_field_metrics(name: str) -> Column:
        is_missing = F.isnull(f"document.{name}") & (
            F.isnull(f"raw.{name}") if name in non_string_fields else True
        )
        return F.struct(
            F.lit(name).alias("member"),
            F.count("*").alias("messages"),
            F.count_if(is_missing).alias("missing"),
            F.count_if(~is_missing & is_invalid(name)).alias("unreadable"),
        )

    # Reparse only the few ambiguous messages, to tell missing values from invalid ones and strings from other types.
    has_null = reduce(or_, (F.isnull(f"document.{name}") for name in non_string_fields))
    variants = (
        F.when(
            looks_like_non_string(name), parse_message({name: "variant"})[name]
        ).alias(name)
        for name in string_fields
    )
    valid_df = parse_valid_messages(
        messages.filter(F.col("topic") == topic), field_types
    )
    reparsed = valid_df.withColumn(
        "raw",
        evaluate_once(
            F.when(has_null, parse_message(dict.fromkeys(non_string_fields, "string")))
        ),
    )
    reparsed = reparsed.withColumn("variants", evaluate_once(F.struct(*variants)))
    metrics = reparsed.groupBy("topic").agg(
        F.array(*map(build_field_metrics, field_types)).alias("members")
    )
    return metrics.select("topic", F.inline("members"))
