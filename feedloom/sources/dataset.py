"""A common input interface for all stages of the feed, and an implementation backed by Parquet extracts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from feedloom.schemas import (
    FEED_LINE_COLUMNS,
    MESSAGE_COLUMNS,
    RETWEET,
    TWEET,
    USERS,
    WINDOW_LOG_COLUMNS,
    Columns,
    TableSpec,
    to_schema_ddl,
)
from feedloom.sources.tables import Source

_STORED_TABLES = {
    USERS.name: "stored_users",
    TWEET.name: "stored_tweets",
    RETWEET.name: "stored_retweets",
}


@dataclass(frozen=True)
class Extract:
    """A Parquet file or folder with an explicit schema."""

    spark: SparkSession
    location: str
    columns: Columns

    def read(self) -> DataFrame:
        """Read the extract as a batch DataFrame."""
        return self.spark.read.schema(to_schema_ddl(self.columns)).parquet(
            self.location
        )

    def stream(self) -> DataFrame:
        """Read the extract as a stream. Uses a glob because the file stream source rejects a single-file path."""
        folder, _, name = self.location.rpartition("/")
        return self.spark.readStream.schema(to_schema_ddl(self.columns)).parquet(
            f"{folder}/{{{name}}}"
        )


class FeedData(ABC):
    """Interface to each stage of the feed: raw lines, messages, the three stored tables and the logged counts."""

    @abstractmethod
    def feed_lines(self) -> DataFrame:
        """Return the raw feed lines with their line numbers."""

    @abstractmethod
    def feed_line_stream(self) -> DataFrame:
        """Return ``feed_lines`` as a stream."""

    @abstractmethod
    def messages(self, topic: str | None = None) -> DataFrame:
        """Return the messages for ``topic``, or for all topics if it is omitted."""

    @abstractmethod
    def message_stream(self) -> DataFrame:
        """Return the messages for all topics as a stream."""

    @abstractmethod
    def table(self, spec: TableSpec) -> Source:
        """Return the source for a topic's stored table."""

    @abstractmethod
    def tweet_backup(self) -> DataFrame:
        """Return the backup of the tweet table."""

    @abstractmethod
    def window_log(self) -> DataFrame:
        """Return the logged window totals for all topics."""

    def users(self) -> DataFrame:
        """Read the stored users table."""
        return self.table(USERS.table).read()

    def tweets(self) -> DataFrame:
        """Read the stored tweet table."""
        return self.table(TWEET.table).read()

    def retweets(self) -> DataFrame:
        """Read the stored retweet table."""
        return self.table(RETWEET.table).read()


@dataclass(frozen=True)
class Dataset(FeedData):
    """Feed data backed by a folder with a ``<name>.parquet`` extract for each stage."""

    spark: SparkSession
    root: str

    def feed_lines(self) -> DataFrame:
        return self._extract("feed_lines", FEED_LINE_COLUMNS).read()

    def feed_line_stream(self) -> DataFrame:
        return self._extract("feed_lines", FEED_LINE_COLUMNS).stream()

    def messages(self, topic: str | None = None) -> DataFrame:
        messages = self._extract("topic_messages", MESSAGE_COLUMNS).read()
        return messages.filter(messages["topic"] == topic) if topic else messages

    def message_stream(self) -> DataFrame:
        return self._extract("topic_messages", MESSAGE_COLUMNS).stream()

    def table(self, spec: TableSpec) -> Extract:
        return self._extract(_STORED_TABLES[spec.name], spec.columns)

    def tweet_backup(self) -> DataFrame:
        return self._extract("backup_tweets", TWEET.table.columns).read()

    def window_log(self) -> DataFrame:
        return self._extract("window_log", WINDOW_LOG_COLUMNS).read()

    def _extract(self, name: str, columns: Columns) -> Extract:
        return Extract(self.spark, f"{self.root.rstrip('/')}/{name}.parquet", columns)


Inputs = str | PathLike | FeedData


def open_inputs(spark: SparkSession, inputs: Inputs) -> FeedData:
    """Return ``inputs`` if it is already a ``FeedData``; otherwise open the dataset at that path."""
    return inputs if isinstance(inputs, FeedData) else Dataset(spark, fspath(inputs))
