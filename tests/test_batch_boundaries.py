"""Tests that streaming results across multiple micro-batches match the reference SQL over the full dataset."""

from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedloom.errors import UsageError
from feedloom.plans import counts, ingest, live
from feedloom.schemas import RETWEET, TWEET, USERS
from feedloom.sources.brokers import FolderBroker
from feedloom.sources.dataset import Dataset
from feedloom.sources.tables import ParquetTable
from feedloom.streaming.alerts import VIRAL_ALERTS, start_alerts
from feedloom.streaming.backlog import start_in_spans
from feedloom.streaming.counts import author_kind_totals, start_author_kind_counts
from feedloom.streaming.ingest import (
    INGEST_LEDGER,
    ingest_totals,
    start_ingest,
    start_ingest_all,
)
from feedloom.streaming.matching import RETWEET_MATCHES, start_matching
from feedloom.streaming.replay import Replay
from feedloom.streaming.runner import follow
from feedloom.streaming.sessions import current_sessions, start_sessions
from feedloom.streaming.trends import current_trends, start_trends
from tests.builders import values
from tests.oracle import assert_matches, get_data_dir

SPAN = timedelta(hours=6)


@pytest.fixture
def replay(spark, odd_dir):
    return Replay.by_period(Dataset(spark, odd_dir).messages(), "arrived_at", SPAN)


def test_ingest_all_topics(replay, warehouse, odd_dir):
    assert (
        replay.play(start_ingest_all(replay.stream, warehouse, replay.run)).batches == 3
    )
    assert_matches(ingest_totals(warehouse), odd_dir, ingest.INGEST_ALL_TOPICS_SQL)
    assert_matches(
        warehouse.table(USERS.table).read(), odd_dir, ingest.INGEST_USERS_SQL
    )
    assert_matches(
        warehouse.table(TWEET.table).read(), odd_dir, ingest.INGEST_TWEETS_SQL
    )
    assert_matches(
        warehouse.table(RETWEET.table).read(), odd_dir, ingest.INGEST_RETWEETS_SQL
    )


def test_counts_by_author_kind(spark, replay, warehouse, odd_dir):
    replay.play(
        start_author_kind_counts(
            replay.stream, Dataset(spark, odd_dir).users(), warehouse, replay.run
        )
    )
    assert_matches(
        author_kind_totals(warehouse), odd_dir, counts.COUNT_BY_AUTHOR_KIND_STREAM_SQL
    )


def test_sessions(replay, warehouse, odd_dir):
    replay.play(start_sessions(replay.stream, warehouse, replay.run))
    assert_matches(
        current_sessions(warehouse), odd_dir, live.RETWEET_SESSIONS_STREAM_SQL
    )


def test_retweet_matching(replay, warehouse, odd_dir):
    replay.play(start_matching(replay.stream, replay.stream, warehouse, replay.run))
    assert_matches(
        warehouse.table(RETWEET_MATCHES).read(),
        odd_dir,
        live.MATCH_RETWEETS_TO_TWEETS_STREAM_SQL,
    )


def test_alerts(replay, warehouse, odd_dir):
    replay.play(start_alerts(replay.stream, warehouse, replay.run))
    assert_matches(
        warehouse.table(VIRAL_ALERTS).read(), odd_dir, live.VIRAL_ALERTS_STREAM_SQL
    )


def test_trends(spark, warehouse):
    data_dir = get_data_dir("sf0.01")
    replay = Replay(
        Dataset(spark, data_dir).feed_lines(),
        F.floor(F.unix_seconds("file_time") / (18 * 3600)),
    )
    replay.play(start_trends(replay.stream, warehouse, replay.run))
    assert_matches(
        current_trends(warehouse), data_dir, live.TRENDING_HASHTAGS_STREAM_SQL
    )


def test_partitioned_backlog_matches_single_batch_result_after_crash_recovery(
    spark, odd_dir, tmp_path, warehouse, run, monkeypatch
):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    tweets_df = Dataset(spark, odd_dir).messages("tweet")
    for partition in values(
        tweets_df.select("partition_id").distinct(), "partition_id"
    ):
        broker.publish(tweets_df.filter(F.col("partition_id") == partition))
    original_append = ParquetTable.append
    call_counter = count(1)

    def fail_in_second_span(table, *args):
        if table.spec is INGEST_LEDGER and next(call_counter) == 2:
            raise OSError("made to fail")
        original_append(table, *args)

    def process_backlog(span):
        messages_df = broker.subscribe(["tweet"])
        follow(
            start_in_spans(
                messages_df,
                lambda stream, span_run: start_ingest(
                    stream, "tweet", warehouse, span_run
                ),
                run,
                span,
            )
        )

    monkeypatch.setattr(ParquetTable, "append", fail_in_second_span)
    with pytest.raises(Exception, match="made to fail"):
        process_backlog(SPAN)
    assert len(list(Path(run.checkpoint, "released").iterdir())) == 1
    process_backlog(SPAN)

    assert_matches(
        warehouse.table(TWEET.table).read(), odd_dir, ingest.INGEST_TWEETS_SQL
    )
    batch_sizes = values(warehouse.table(INGEST_LEDGER).read(), "messages")
    assert len(batch_sizes) == 3 and sum(batch_sizes) == tweets_df.count()
    with pytest.raises(UsageError, match="started with a span"):
        process_backlog(None)


def test_rejects_rate_limit_that_would_reorder_messages(spark, tmp_path):
    with pytest.raises(UsageError, match="span of time"):
        FolderBroker(spark, str(tmp_path), {"maxFilesPerTrigger": "1"}).subscribe(
            ["tweet"]
        )
