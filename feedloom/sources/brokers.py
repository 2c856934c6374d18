"""Message brokers backed by Kafka or a folder. Both return rows with the ``MESSAGE_COLUMNS`` schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.errors import UsageError
from feedloom.schemas import MESSAGE_COLUMNS, Columns, to_schema_ddl
from feedloom.sources.files import Folder, write_parquet

# Maps each message column to its name in Spark's Kafka connector.
_KAFKA_COLUMN_NAMES = {
    "topic": "topic",
    "partition_id": "partition",
    "msg_offset": "offset",
    "arrived_at": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
    "headers": "headers",
}
_FILE_RATE_LIMIT_OPTIONS = {"maxfilespertrigger", "maxbytespertrigger"}


class Broker(Protocol):
    """Interface for reading from and publishing to topics."""

    def subscribe(self, topics: Iterable[str]) -> DataFrame:
        """Stream messages from the given topics, starting at the earliest retained message."""

    def read(self, topics: Iterable[str]) -> DataFrame:
        """Read all messages currently retained in the given topics as a batch."""

    def publish(self, messages: DataFrame, load: str | None = None) -> None:
        """Publish each message to its ``topic``. ``load`` is an idempotency key used to detect retries."""


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by Spark's Kafka connector. ``options`` are passed through to the connector.

    Kafka cannot detect a retried load, so its messages are delivered twice and consumers deduplicate them by id.
    ``maxOffsetsPerTrigger`` rate-limits each partition independently, so a later duplicate may be read before the
    original in another partition. ``start_in_spans`` bounds micro-batches without this reordering.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def subscribe(self, topics: Iterable[str]) -> DataFrame:
        return self._as_messages(
            self.spark.readStream.load(
                format=self.connector, **self._subscription(topics)
            )
        )

    def read(self, topics: Iterable[str]) -> DataFrame:
        return self._as_messages(
            self.spark.read.load(format=self.connector, **self._subscription(topics))
        )

    def publish(self, messages: DataFrame, load: str | None = None) -> None:
        records = messages.select(
            "topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.save(format=self.connector, mode="append", **self._connection())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self, topics: Iterable[str]) -> dict[str, str]:
        # The default is one task per Kafka partition; ``minPartitions`` splits a hot partition across tasks.
        return {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self._connection(),
        }

    @staticmethod
    def _as_messages(records: DataFrame) -> DataFrame:
        columns = MESSAGE_COLUMNS.items()
        return records.select(
            *(
                F.col(_KAFKA_COLUMN_NAMES[name]).cast(dtype).alias(name)
                for name, dtype in columns
            )
        )


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by Parquet files under ``<root>/<topic>/<load>/``, for backfills and deployments without Kafka.

    Messages keep their publisher-assigned position and any additional columns, but only the additional columns listed
    in ``extra_columns`` are read back. ``options`` are passed to Spark's file source. Retrying a load is idempotent.
    """

    spark: SparkSession
    root: str
    options: Mapping[str, str] = field(default_factory=dict)
    extra_columns: Columns = field(default_factory=dict)

    def subscribe(self, topics: Iterable[str]) -> DataFrame:
        if _FILE_RATE_LIMIT_OPTIONS & set(map(str.lower, self.options)):
            raise UsageError(
                "pacing by files would read messages out of order; pace the job by a span of time instead"
            )
        return self.spark.readStream.load(**self._scan(topics))

    def read(self, topics: Iterable[str]) -> DataFrame:
        return self.spark.read.load(**self._scan(topics))

    def publish(self, messages: DataFrame, load: str | None = None) -> None:
        root = Folder(self.spark, self.root)
        with root.staging() as staging:
            write_parquet(
                messages.withColumn("to", F.col("topic")), staging.path, by="to"
            )
            for partition_dir in staging.names("to="):
                target = (
                    root / partition_dir.removeprefix("to=") / (load or uuid4().hex)
                )
                if not target.exists():
                    (staging / partition_dir).move_to(target)

    def _scan(self, topics: Iterable[str]) -> dict[str, str]:
        topic_names = list(topics)
        for name in topic_names:
            (Folder(self.spark, self.root) / name).create()
        return {
            "path": f"{self.root.rstrip('/')}/{{{','.join(topic_names)}}}",
            "format": "parquet",
            "schema": to_schema_ddl({**MESSAGE_COLUMNS, **self.extra_columns}),
            "recursiveFileLookup": "true",
            **self.options,
        }
