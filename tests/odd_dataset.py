"""A small test dataset in which nearly every row is an edge case. All accounts, texts and corruptions are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedloom.schemas import (
    FEED_LINE_COLUMNS,
    MESSAGE_COLUMNS,
    RETWEET,
    TWEET,
    USERS,
    WINDOW_COUNT_COLUMNS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    MESSAGE_COLUMNS["headers"]: pa.list_(
        pa.struct({"key": pa.string(), "value": pa.binary()})
    ),
}
_EXTRACT_COLUMNS = {
    "feed_lines": FEED_LINE_COLUMNS,
    "topic_messages": MESSAGE_COLUMNS,
    "stored_users": USERS.table.columns,
    "stored_tweets": TWEET.table.columns,
    "stored_retweets": RETWEET.table.columns,
    "backup_tweets": TWEET.table.columns,
    "window_log": {"topic": "string", "batch_id": "bigint", **WINDOW_COUNT_COLUMNS},
}

_ACCOUNT_IDS = [-3, 0, *range(1, 12), 2**53 + 1, 2**63 - 1]
_TWEET_IDS = [-1, 0, *range(2**62, 2**62 + 40)]
_TEXTS = [
    "",
    " ",
    "plain",
    "it's",
    'a "quote"',
    "back\\slash",
    "tab\tand\nbreak",
    "नमस्ते 🙂 é",
    None,
]
_TAGS = ["Spark", "spark", "ÉTÉ", "été", "Дом", "z", "🙂", "ａ", "", 7, None]
_INVALID_INTEGERS = ["7", "100+", 2.5, 7.0, 2**63, None, True, [1], {"id": 1}]
_INVALID_PAYLOADS = [
    "",
    " \t",
    "\r\n",
    "null",
    "42",
    "[]",
    "{}",
    "busy",
    '{"limit":{"track":3}}',
]
_BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    datetime(2019, 3, 10, 2, 30, tzinfo=UTC),
    datetime(2019, 11, 3, 4, 30, tzinfo=UTC),
    *(datetime(2020, 2, day, tzinfo=UTC) for day in (1, 16, 17, 25, 26, 26, 27, 27)),
]
_OFFSET_SECONDS = [-1, 0, 0, 1, 10, 11, 20, 899, 900, 1800, 3600, 3601, 5401]


def write_edge_case_dataset(data_dir: Path, seed: int = 7, rows: int = 500) -> None:
    """Write each extract as a directory of three Parquet files, with its rows in random order."""
    generator = _DatasetGenerator(seed)
    extracts = {
        "feed_lines": [generator.feed_line(index) for index in range(rows)],
        "topic_messages": [generator.message(index) for index in range(2 * rows)],
        "stored_users": generator.stored(USERS, _ACCOUNT_IDS[2:], rows // 10),
        "stored_tweets": generator.stored(TWEET, _TWEET_IDS[:30], rows // 5),
        "stored_retweets": generator.stored(
            RETWEET, range(100, 100 + 2 * rows), 3 * rows
        ),
        "window_log": generator.window_log(rows // 3),
    }
    extracts["backup_tweets"] = _DatasetGenerator(seed).damaged(
        extracts["stored_tweets"]
    )
    for name, records in extracts.items():
        generator.shuffle(records)
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in _EXTRACT_COLUMNS[name].items()
            }
        )
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(records[part::3], schema),
                data_dir / f"{name}.parquet/{part}.parquet",
            )


class _DatasetGenerator(random.Random):
    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.88 else self.choice(edge_cases)

    def moment(self):
        return self.choice(_BASE_TIMESTAMPS) + timedelta(
            seconds=self.choice(_OFFSET_SECONDS)
        )

    def feed_date(self):
        tz = timezone(timedelta(minutes=self.choice([0, 0, 330, -480])))
        text = self.moment().astimezone(tz).strftime("%a %b %d %H:%M:%S %z %Y")
        return self.mostly(
            text,
            None,
            "",
            5,
            "Sun Feb 30 10:00:00 +0000 2020",
            "2020-02-01 00:00:00.000000",
        )

    def message_date(self):
        text = (
            self.moment() + timedelta(microseconds=self.mostly(0, 1, 999_999))
        ).strftime("%Y-%m-%d %H:%M:%S.%f")
        return self.mostly(
            text,
            None,
            5,
            text[:19],
            "2020-02-30 10:00:00.000000",
            "Sat Feb 29 08:05:00 +0000 2020",
        )

    def document(self, topic, ids, date_factory):
        value_factories = {
            "bigint": lambda: self.mostly(self.randrange(-1, 50), *_INVALID_INTEGERS),
            "string": lambda: self.mostly(self.mostly("plain", *_TEXTS), 5, False),
            "boolean": lambda: self.mostly(self.random() < 0.2, None, "true", 1),
        }
        document = {
            name: value_factories[dtype]()
            for name, dtype in topic.members.items()
            if dtype in value_factories
        }
        document |= {
            "id": self.mostly(self.choice(ids), *_INVALID_INTEGERS),
            "created_at": date_factory(),
        }
        if topic is not USERS:
            document |= self.post_members(date_factory)
        if topic is RETWEET:
            original = self.document(
                TWEET, _TWEET_IDS[self.choice([0, 20, 41]) :], date_factory
            )
            document["retweeted_status"] = self.mostly(
                original, None, {}, 5, [original]
            )
        sampled_fields = [field for field in document.items() if self.random() < 0.97]
        return dict(self.sample(sampled_fields, len(sampled_fields)))

    def post_members(self, date_factory):
        tags = [
            self.mostly({"text": tag}, "loose", None, {})
            for tag in self.choices(_TAGS, k=self.randrange(5))
        ]
        mentioned_ids = self.choices(_ACCOUNT_IDS, k=3)
        mentions = [
            self.mostly({"id": account_id}, 5, {"id": "5"}, {"id": 5.0})
            for account_id in mentioned_ids
        ]
        return {
            "user": self.mostly(
                self.document(USERS, _ACCOUNT_IDS, date_factory), None, 5, "someone", []
            ),
            "entities": self.mostly(
                {"hashtags": self.mostly(tags, 5), "user_mentions": mentions},
                None,
                [],
                {},
            ),
            "extended_tweet": self.choice(
                [None, 5, {"full_text": 5}, {"full_text": self.choice(_TEXTS)}]
            ),
            "in_reply_to_status_id": self.mostly(
                self.choice(_TWEET_IDS), *_INVALID_INTEGERS
            ),
            "in_reply_to_user_id": self.mostly(
                self.choice(_ACCOUNT_IDS), *_INVALID_INTEGERS
            ),
        }

    def text_of(self, document):
        text = json.dumps(
            document, ensure_ascii=self.random() < 0.5, indent=self.mostly(None, 1)
        )
        truncated = text[: self.randrange(len(text))]
        return self.mostly(
            text,
            f" {text}\n",
            truncated,
            truncated,
            f"{text} x",
            text + text,
            f"[{text}]",
            *self.sample(_INVALID_PAYLOADS, 4),
        )

    def feed_line(self, index):
        topic, ids = self.choice([(TWEET, _TWEET_IDS), (RETWEET, range(100, 300))])
        file_no = self.randrange(4)
        return {
            "file_name": ["b é+.jsonl", "a.jsonl", "a.jsonl.1", "c/d%20.jsonl"][
                file_no
            ],
            "line_no": 1 + index + 6_000 * (index % 2),
            "file_time": datetime(2020, 2, 28, 18, tzinfo=UTC)
            + timedelta(hours=3 * file_no),
            "line": self.text_of(self.document(topic, ids, self.feed_date)),
        }

    def message(self, index):
        topic, ids = self.choice(
            [(USERS, _ACCOUNT_IDS), (TWEET, _TWEET_IDS), (RETWEET, range(400))]
        )
        document = self.document(topic, ids, self.message_date)
        payload = self.text_of(document).encode()
        single_quoted = (
            json.dumps(document).replace("'", "\\'").replace('"', "'").encode()
        )
        invalid_utf8 = payload.replace(b"created", b"cr\xe0ated")
        return {
            "topic": self.mostly(topic.name, topic.name, topic.name.upper(), "scratch"),
            "partition_id": self.randrange(3),
            "msg_offset": index + self.choice([0, 0, 2**18 - 500, 2**40]),
            "arrived_at": datetime(2020, 2, 27, tzinfo=UTC)
            + timedelta(minutes=30 * self.randrange(-4, 20)),
            "msg_key": self.mostly(None, b"", "clé".encode(), b"\xff"),
            "msg_value": self.mostly(
                payload, None, single_quoted, invalid_utf8, b"{'id': None}"
            ),
        }

    def stored(self, topic, ids, count):
        value_factories = {
            "bigint": lambda: self.randrange(-1, 50),
            "string": lambda: self.choice(["und", *_TEXTS]),
            "boolean": lambda: self.random() < 0.5,
            "timestamp": lambda: self.moment()
            + timedelta(microseconds=self.mostly(0, 1, 999_999)),
        }
        rows_by_key = {}
        for _ in range(count):
            row = {
                name: value_factories[dtype]()
                for name, dtype in topic.table.columns.items()
            }
            original_id = self.choice(_TWEET_IDS[self.choice([0, 25]) : 32])
            row |= {
                "id": self.choice(ids),
                "user_id": self.choice(_ACCOUNT_IDS),
                "original_id": original_id,
            }
            row = {name: self.mostly(value, None) for name, value in row.items()}
            row["inserted_at"] = self.mostly(
                self.moment(), datetime(2020, 2, 20, tzinfo=UTC)
            )
            rows_by_key[row["id"], row["inserted_at"]] = row
        return self.with_copies(rows_by_key.values())

    def damaged(self, rows):
        def corrupt_row(row):
            shifted_timestamp = {
                "inserted_at": row["inserted_at"] + timedelta(days=400, microseconds=7)
            }
            return row | self.mostly(
                {}, {"text": "cut", "lang": None}, {"user_id": 99}, shifted_timestamp
            )

        rows_by_key = {(row["id"], row["inserted_at"]): row for row in rows}
        return self.with_copies(
            corrupt_row(row) for row in rows_by_key.values() if self.mostly(True, False)
        )

    def window_log(self, count):
        rows_by_key = {}
        for _ in range(count):
            start = self.moment().replace(minute=self.choice([0, 45]), second=0)
            key = {
                "topic": self.choice(["tweet", "Tweet"]),
                "batch_id": self.randrange(9),
                "window_start": start,
            }
            end = start + timedelta(minutes=15)
            rows_by_key[tuple(key.values())] = {
                **key,
                "count": self.randrange(4),
                "window_end": end,
            }
        return self.with_copies(rows_by_key.values())

    def with_copies(self, rows):
        return [row for row in rows for _ in range(self.mostly(1, 2, 3))]
