"""Builders for small test inputs. All accounts, texts and IDs built with them are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedloom.schemas import (
    FEED_LINE_COLUMNS,
    MESSAGE_COLUMNS,
    Columns,
    Topic,
    to_schema_ddl,
)
from feedloom.streaming.runner import Run
from tests.oracle import as_tuples

NOON = datetime(2020, 2, 27, 12, tzinfo=UTC)
FEED_DATE = "Thu Feb 27 17:30:00 +0530 2020"

_offsets = count()


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, seconds=seconds)


def make_df(spark: SparkSession, columns: Columns, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the given schema, filling missing fields with null."""
    return spark.createDataFrame(
        [[row.get(name) for name in columns] for row in rows], to_schema_ddl(columns)
    )


def stored(spark: SparkSession, topic: Topic, *rows: dict) -> DataFrame:
    """Build a DataFrame with the topic's table schema. ``inserted_at`` defaults to ``NOON``."""
    return make_df(
        spark, topic.table.columns, [{"inserted_at": NOON, **row} for row in rows]
    )


def message(
    topic: str,
    value: bytes | int | None,
    created: float = 0,
    arrived: float = 0,
    **fields,
) -> dict:
    """Build a message from a raw payload or an integer ID for a JSON record. Times are minutes after ``NOON``."""
    if isinstance(value, int):
        value = json.dumps(
            {"id": value, "created_at": f"{at(created):%Y-%m-%d %H:%M:%S.%f}", **fields}
        ).encode()
    position = {"topic": topic, "partition_id": 0, "msg_offset": next(_offsets)}
    return {**position, "arrived_at": at(arrived), "msg_value": value}


def messages(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a batch DataFrame of messages."""
    return make_df(spark, MESSAGE_COLUMNS, list(rows))


def status(status_id, author=1, **fields) -> dict:
    """Build a status in the feed file format, created at ``NOON``."""
    return {
        "id": status_id,
        "created_at": FEED_DATE,
        "user": {"id": author, "created_at": FEED_DATE},
        **fields,
    }


def lines(spark: SparkSession, *contents: dict | str) -> DataFrame:
    """Build a DataFrame of numbered lines for a single feed file."""
    texts = map(_to_json_line, contents)
    rows = [
        {"file_name": "a", "line_no": n, "file_time": NOON, "line": text}
        for n, text in enumerate(texts, start=1)
    ]
    return make_df(spark, FEED_LINE_COLUMNS, rows)


def write_feed_file(path: Path, *contents: dict | str) -> None:
    """Write a JSON Lines file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{_to_json_line(content)}\n" for content in contents))


def _to_json_line(content: dict | str) -> str:
    return content if isinstance(content, str) else json.dumps(content)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars if exactly one column is given."""
    tuples = sorted(
        as_tuples(rows.select(*columns or "*")),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [value for value, in tuples] if len(columns) == 1 else tuples


def delete_last_commit(run: Run) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = Path(run.checkpoint) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


class MessageStream:
    """A Parquet-backed streaming source that tests append messages to between runs."""

    def __init__(self, spark: SparkSession, source_dir: Path):
        source_dir.mkdir()
        self._spark, self._folder = spark, str(source_dir)
        self.stream = spark.readStream.schema(to_schema_ddl(MESSAGE_COLUMNS)).parquet(
            self._folder
        )

    def deliver(self, *rows: dict) -> None:
        """Append messages to the source, split across several files."""
        messages(self._spark, *rows).repartition(3).write.mode("append").parquet(
            self._folder
        )
