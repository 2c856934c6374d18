import json

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from feedloom.schemas import MESSAGE_COLUMNS, TWEET
from feedloom.sources.brokers import FolderBroker, KafkaBroker
from feedloom.streaming.ingest import start_ingest
from feedloom.streaming.runner import Run
from tests.builders import NOON, make_df, message, messages, values

KAFKA_COLUMNS = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key: string, value: binary>>"
)


def test_folder_broker_separates_topics_and_publishes_idempotently(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path))
    for _ in range(2):
        broker.publish(
            messages(spark, message("users", b"u"), message("tweet", b"t")),
            load="first",
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["tweet", "users"]
    assert values(broker.read(["tweet"]), "msg_value") == [b"t"]
    assert values(broker.read(["users", "tweet", "retweet"]), "topic") == [
        "tweet",
        "users",
    ]


def test_kafka_broker_passes_options_and_maps_columns(spark, tmp_path):
    """Use a fake data source with the Kafka schema that echoes its options and records writes."""
    sent_path = tmp_path / "sent"

    class OptionsEchoReader(DataSourceReader):
        def __init__(self, options):
            self.options = json.dumps(dict(options)).encode()

        def read(self, partition):
            yield b"key", self.options, "tweet", 2, 30, None, 0, [("relay", b"r1")]

    class RecordingWriter(DataSourceWriter):
        def write(self, rows):
            for row in rows:
                sent_path.write_text(repr(row))
            return WriterCommitMessage()

    class StandIn(DataSource):
        def schema(self):
            return KAFKA_COLUMNS

        def reader(self, schema):
            return OptionsEchoReader(self.options)

        def writer(self, schema, overwrite):
            return RecordingWriter()

    spark.dataSource.register(StandIn)
    broker = KafkaBroker(
        spark, "broker.example:9092", {"maxOffsetsPerTrigger": "5"}, connector="StandIn"
    )

    received_df = broker.read(["users", "tweet"])
    assert received_df.dtypes == make_df(spark, MESSAGE_COLUMNS, []).dtypes
    row = received_df.first()
    assert (row.topic, row.partition_id, row.msg_offset, row.msg_key) == (
        "tweet",
        2,
        30,
        b"key",
    )
    options = json.loads(row.msg_value)
    assert options["kafka.bootstrap.servers"] == "broker.example:9092"
    assert (options["subscribe"], options["maxoffsetspertrigger"]) == (
        "users,tweet",
        "5",
    )

    broker.publish(messages(spark, message("users", b"{}")))
    assert sent_path.read_text() == "Row(topic='users', key=None, value=b'{}')"


def test_kafka_subscription_ingests_from_earliest_offsets_without_rate_limit(
    spark, tmp_path, warehouse
):
    """Use a fake streaming source that emits the same tweet twice, with the source options as its text."""

    class DuplicateTweetReader(DataSourceStreamReader):
        def __init__(self, options):
            self.value = json.dumps(
                {"id": 1, "text": json.dumps(dict(options))}
            ).encode()

        def initialOffset(self):
            return {"offset": 0}

        def latestOffset(self):
            return {"offset": 2}

        def partitions(self, start, end):
            return [
                InputPartition(offset)
                for offset in range(start["offset"], end["offset"])
            ]

        def read(self, partition):
            yield None, self.value, "tweet", 0, partition.value, NOON, 0, None

    class StreamStandIn(DataSource):
        def schema(self):
            return KAFKA_COLUMNS

        def streamReader(self, schema):
            return DuplicateTweetReader(self.options)

    spark.dataSource.register(StreamStandIn)
    stream_df = KafkaBroker(
        spark, "broker.example:9092", connector="StreamStandIn"
    ).subscribe(["tweet"])
    query = start_ingest(
        stream_df,
        "tweet",
        warehouse,
        Run(str(tmp_path / "checkpoint"), interval="0 seconds"),
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    [options] = map(json.loads, values(warehouse.table(TWEET.table).read(), "text"))
    assert (options["subscribe"], options["startingoffsets"]) == ("tweet", "earliest")
    assert "maxoffsetspertrigger" not in options
