"""Recover data that the split drops: untruncated texts, and the authors and latest counters of retweeted tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import parse_feed_date
from feedloom.functions.documents import strict_variant_get
from feedloom.maintenance.merge import upsert_changes, find_new_rows
from feedloom.operators.dedupe import first_per_key
from feedloom.operators.deltas import prefilter_by_delta
from feedloom.operators.messages import flatten
from feedloom.operators.statuses import statuses
from feedloom.schemas import FEED_ORDER, TWEET, USERS, to_struct_ddl
from feedloom.sources.scratch import materialize
from feedloom.sources.tables import Table

_TEXT_FIELDS = {
    "id": "bigint",
    "text": "string",
    "extended_tweet": "struct<full_text: variant>",
}
_COUNTER_COLUMNS = ("retweet_count", "favorite_count")


def extract_full_texts(lines: DataFrame) -> DataFrame:
    """Return the full text of each tweet's first occurrence, flagged ``restored`` if read from ``extended_tweet``."""
    status = F.col("status")
    tweet = F.coalesce(
        status["retweeted_status"], status.dropFields("retweeted_status")
    )
    extended_text = strict_variant_get(tweet["extended_tweet"]["full_text"], "string")
    texts = statuses(
        lines, {**_TEXT_FIELDS, "retweeted_status": to_struct_ddl(_TEXT_FIELDS)}
    ).select(
        *FEED_ORDER,
        tweet["id"].alias("id"),
        F.coalesce(extended_text, tweet["text"]).alias("full_text"),
        extended_text.isNotNull().alias("restored"),
    )
    deduplicated = first_per_key(
        texts.filter(F.col("id").isNotNull()), ["id"], FEED_ORDER
    )
    return deduplicated.select(
        "id", "full_text", "restored", F.length("full_text").alias("chars")
    )


def append_original_authors(lines: DataFrame, users: Table) -> DataFrame:
    """Append the first record of each retweeted author missing from ``users``, and return the new rows."""
    author_path = "status.retweeted_status.user"
    fields = {"retweeted_status": to_struct_ddl({"user": to_struct_ddl(USERS.members)})}
    authors = statuses(lines, fields).filter(F.isnotnull(f"{author_path}.id"))
    records = authors.select(
        *FEED_ORDER, *flatten(author_path, USERS.record_columns, parse_feed_date)
    )
    new_users = materialize(
        find_new_rows(
            users, first_per_key(records, ["id"], FEED_ORDER).drop(*FEED_ORDER)
        )
    )
    users.append(new_users.withColumn("inserted_at", F.current_timestamp()))
    return new_users


def refresh_counters(lines: DataFrame, tweets: Table) -> DataFrame:
    """Upsert retweeted tweets into ``tweets``, keeping the maximum of each stored and incoming counter.

    Ids must be unique in the table. Returns the changed rows, with ``action`` set to ``inserted`` or ``updated``.
    """
    original = F.col("status.retweeted_status")
    retweets = statuses(
        lines, {"retweeted_status": to_struct_ddl(TWEET.members)}
    ).filter(original["id"].isNotNull())
    record = F.struct(
        *flatten("status.retweeted_status", TWEET.record_columns, parse_feed_date)
    )
    incoming = retweets.groupBy(original["id"].alias("id")).agg(
        F.min_by(record, F.struct(*FEED_ORDER)).alias("first_seen"),
        *(F.max(original[name]).alias(name) for name in _COUNTER_COLUMNS),
    )

    stored = F.col("stored")
    existing, incoming = prefilter_by_delta(tweets.create().read(), incoming, ["id"])
    joined = incoming.join(
        existing.select("id", F.struct("*").alias("stored")), "id", "left"
    )
    first_seen = F.col("first_seen").withField("inserted_at", F.current_timestamp())
    row = {
        name: F.when(stored.isNull(), first_seen[name]).otherwise(stored[name])
        for name in tweets.spec.columns
    }
    row |= {name: F.greatest(name, stored[name]) for name in _COUNTER_COLUMNS}
    unchanged = F.array(*(row[name] for name in _COUNTER_COLUMNS)) == F.array(
        *(stored[name] for name in _COUNTER_COLUMNS)
    )
    action = F.when(stored.isNull(), "inserted").when(~unchanged, "updated")
    return upsert_changes(tweets, joined.withColumns({**row, "action": action}))
