"""Definitions of the three topics and their JSON fields, and schemas for feed lines, messages and tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from feedloom.errors import UsageError

Columns = Mapping[str, str]

FEED_LINE_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "file_time": "timestamp",
    "line": "string",
}
FEED_ORDER = ("file_name", "line_no")

MESSAGE_COLUMNS = {
    "topic": "string",
    "partition_id": "bigint",
    "msg_offset": "bigint",
    "arrived_at": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
    "headers": "array<struct<key: string, value: binary>>",
}
ARRIVAL_ORDER = ("arrived_at", "partition_id", "msg_offset")

# Sort key for a stream's log writes. The run number increases with each new checkpoint, and the batch id within a run.
LOG_ORDER = {"run_no": "int", "batch_id": "bigint"}

WINDOW_COUNT_COLUMNS = {
    "count": "bigint",
    "window_start": "timestamp",
    "window_end": "timestamp",
}
WINDOW_LOG_COLUMNS = {"topic": "string", "batch_id": "bigint", **WINDOW_COUNT_COLUMNS}

ID_STRUCT = "struct<id: bigint>"

# Maps each nested field to its foreign key column. Tables store only the nested object's id.
LINK_COLUMNS = {"user": "user_id", "retweeted_status": "original_id"}


def to_schema_ddl(columns: Columns) -> str:
    """Return the DDL schema string for the given columns."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def to_struct_ddl(columns: Columns) -> str:
    """Return the Spark struct type string for a JSON object with the given fields."""
    return f"struct<{to_schema_ddl(columns)}>"


def pick_columns(columns: Columns, *names: str) -> dict[str, str]:
    """Return the named columns in the order given."""
    return {name: columns[name] for name in names}


@dataclass(frozen=True)
class TableSpec:
    """A table's name, its ordered columns, and the key columns that identify a written row."""

    name: str
    columns: Columns
    key: tuple[str, ...] = ()

    def sibling(self, suffix: str, **extra_columns: str) -> TableSpec:
        """Return a copy of this spec named ``<name>_<suffix>``, with any extra columns added."""
        return replace(
            self,
            name=f"{self.name}_{suffix}",
            columns={**self.columns, **extra_columns},
        )


@dataclass(frozen=True)
class Topic:
    """A record type and the JSON fields parsed from its messages."""

    name: str
    members: Columns

    @property
    def record_columns(self) -> dict[str, str]:
        """The schema of a flattened, typed record: scalar fields followed by the ids of nested objects."""
        scalar_columns = {
            name: dtype
            for name, dtype in self.members.items()
            if name not in LINK_COLUMNS
        }
        foreign_keys = {
            column: "bigint"
            for field, column in LINK_COLUMNS.items()
            if field in self.members
        }
        return {**scalar_columns, "created_at": "timestamp", **foreign_keys}

    @property
    def table(self) -> TableSpec:
        """The table that the topic is ingested into."""
        scalar_columns = {
            name: dtype
            for name, dtype in self.record_columns.items()
            if name in self.members
        }
        return TableSpec(
            self.name,
            {**scalar_columns, "inserted_at": "timestamp", **self.record_columns},
            key=("id",),
        )


# The JSON fields parsed from each topic's messages. All other fields are ignored.
_USER_FIELDS = {
    "id": "bigint",
    "name": "string",
    "screen_name": "string",
    "location": "string",
    "url": "string",
    "description": "string",
    "verified": "boolean",
    "followers_count": "bigint",
    "friends_count": "bigint",
    "listed_count": "bigint",
    "favourites_count": "bigint",
    "statuses_count": "bigint",
    "created_at": "string",
}
_TWEET_FIELDS = {
    "id": "bigint",
    "user": ID_STRUCT,
    "text": "string",
    "retweet_count": "bigint",
    "favorite_count": "bigint",
    "lang": "string",
    "retweeted": "boolean",
    "created_at": "string",
}

USERS = Topic("users", _USER_FIELDS)
TWEET = Topic("tweet", _TWEET_FIELDS)
RETWEET = Topic("retweet", {**_TWEET_FIELDS, "retweeted_status": ID_STRUCT})
TOPICS = {topic.name: topic for topic in (USERS, TWEET, RETWEET)}


def get_topic(name: str) -> Topic:
    """Look up a topic by exact name, raising ``UsageError`` if it is unknown."""
    if name not in TOPICS:
        raise UsageError(f"unknown topic {name!r}; expected one of {', '.join(TOPICS)}")
    return TOPICS[name]
