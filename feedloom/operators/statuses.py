"""Parse raw feed lines into statuses, and split each status into user, tweet and retweet records.

A status is a line that contains a single JSON object with an integer id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import parse_feed_date
from feedloom.functions.documents import (
    strict_variant_get,
    is_blank,
    evaluate_once,
    parse_object,
)
from feedloom.operators.messages import flatten
from feedloom.schemas import (
    FEED_LINE_COLUMNS,
    FEED_ORDER,
    RETWEET,
    TWEET,
    USERS,
    Columns,
    TableSpec,
    Topic,
    pick_columns,
    to_struct_ddl,
)

FEED_QUARANTINE = TableSpec(
    "feed_quarantine",
    {
        **pick_columns(FEED_LINE_COLUMNS, *FEED_ORDER),
        "reason": "string",
        "line": "string",
    },
    key=FEED_ORDER,
)

# Any element parses as a string. With a stricter type, one malformed element would null the whole array.
ENTITY_LIST = "array<string>"
HASHTAG_FIELDS = {"entities": to_struct_ddl({"hashtags": ENTITY_LIST})}

_SPLIT_FIELDS = {
    **TWEET.members,
    "user": to_struct_ddl(USERS.members),
    "retweeted_status": to_struct_ddl(TWEET.members),
}


def parse_lines(lines: DataFrame, fields: Columns) -> DataFrame:
    """Add a ``status`` struct with the ``id`` and ``fields`` of the line's JSON object, or null if there is none."""
    return lines.withColumn(
        "status", evaluate_once(parse_object(F.col("line"), {"id": "bigint", **fields}))
    )


def statuses(lines: DataFrame, fields: Columns) -> DataFrame:
    """Parse lines with ``parse_lines`` and keep only the statuses. Duplicate ids are kept."""
    return parse_lines(lines, fields).filter(F.col("status.id").isNotNull())


def hashtags(status: Column) -> Column:
    """Return the distinct lower-cased hashtags of a status parsed with ``HASHTAG_FIELDS``, in code point order."""
    tags = parse_entities(
        status["entities"]["hashtags"], F.lit("$.entities.hashtags"), {"text": "string"}
    )
    texts = F.transform(tags, lambda tag: F.lower(tag["text"]))
    return F.sort_array(F.array_distinct(F.filter(texts, lambda text: text != "")))


def parse_entities(raw_entities: Column, json_path: Column, fields: Columns) -> Column:
    """Parse each element of an ``ENTITY_LIST``, read from ``json_path`` in ``line``, into a struct of ``fields``.

    A field is null unless the element is an object that contains it with the exact type. A null list becomes empty.
    """
    # A JSON string can look like an object once read as text. Re-parse only the rare lines that may contain one.
    reparsed = F.try_parse_json(
        F.call_function("get_json_object", "line", json_path)
    ).try_cast("array<variant>")
    variants = F.when(
        F.col("line").contains('"{') | F.col("line").contains('"\\u007'), reparsed
    )
    entity_schema = to_struct_ddl(
        {
            name: "variant" if dtype == "string" else dtype
            for name, dtype in fields.items()
        }
    )

    def parse_entity(text: Column, variant: Column) -> Column:
        return F.when(
            text.startswith("{") & strict_variant_get(variant, "string").isNull(),
            F.from_json(text, entity_schema),
        )

    def enforce_types(entity: Column) -> Column:
        values = (
            (
                strict_variant_get(entity[name], dtype)
                if dtype == "string"
                else entity[name]
            )
            for name, dtype in fields.items()
        )
        return F.struct(*(value.alias(name) for name, value in zip(fields, values)))

    return F.coalesce(
        F.transform(
            F.zip_with(raw_entities, F.coalesce(variants, F.array()), parse_entity),
            enforce_types,
        ),
        F.array(),
    )


def split_lines(lines: DataFrame, *, keep_text: bool = False) -> DataFrame:
    """Split each line into records, one struct column per topic, and add a ``reason`` if the line is invalid.

    A status's author goes to ``users``. A retweet goes to ``retweet`` and its embedded original to ``tweet``;
    any other status goes to ``tweet``. Unless ``keep_text`` is set, the raw text is kept only for invalid lines.
    """

    def build_record(struct_col: str, topic: Topic) -> Column:
        return F.when(
            F.isnotnull(struct_col),
            F.struct(*flatten(struct_col, topic.record_columns, parse_feed_date)),
        )

    parsed = parse_lines(lines, _SPLIT_FIELDS).withColumns(
        {
            "author": build_record("status.user", USERS),
            "post": build_record("status", RETWEET),
            "original": build_record("status.retweeted_status", TWEET),
        }
    )
    post = F.col("post")
    is_status = F.isnotnull("post.id")
    output_columns = {
        USERS.name: F.when(is_status, F.col("author")),
        TWEET.name: F.when(
            is_status, F.coalesce("original", post.dropFields("original_id"))
        ),
        RETWEET.name: F.when(is_status & F.isnotnull("original"), post),
        "line": F.when(F.isnotnull("reason") | F.lit(keep_text), F.col("line")),
    }
    return (
        parsed.withColumn("reason", evaluate_once(_rejection_reason()))
        .withColumns(output_columns)
        .drop("status", "author", "post", "original")
    )


def get_invalid_lines(split_df: DataFrame) -> DataFrame:
    """Return the ``split_lines`` rows that have an invalid record or date, with the first applicable reason."""
    return split_df.filter(F.isnotnull("reason")).select(*FEED_QUARANTINE.columns)


def select_topic_records(split_df: DataFrame, topic: Topic) -> DataFrame:
    """Select a topic's records and their feed positions from ``split_lines``, dropping those without an integer id."""
    return split_df.select(*FEED_ORDER, f"{topic.name}.*").filter(F.isnotnull("id"))


def _rejection_reason() -> Column:
    has_original = F.isnotnull("original")
    return (
        F.when(
            F.isnull("post"),
            F.when(is_blank(F.col("line")), "blank").otherwise("not_object"),
        )
        .when(F.isnull("post.id"), "bad_id")
        .when(F.isnull("author.id"), "bad_user")
        .when(has_original & F.isnull("original.id"), "bad_original")
        .when(F.isnull("post.created_at") | F.isnull("author.created_at"), "bad_date")
        .when(has_original & F.isnull("original.created_at"), "bad_date")
    )
