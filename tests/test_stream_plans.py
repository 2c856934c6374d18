"""Tests for the query plans of the streaming jobs."""

import pytest
from pyspark.sql import functions as F

from feedloom.schemas import TWEET
from feedloom.session import default_settings
from feedloom.sources.dataset import Dataset
from feedloom.streaming.alerts import start_alerts
from feedloom.streaming.bounded import start_closed_counts, start_horizon_dedupe
from feedloom.streaming.counts import (
    start_author_kind_counts,
    start_counts,
    start_snapshots,
)
from feedloom.streaming.ingest import start_ingest_all
from feedloom.streaming.matching import start_matching
from feedloom.streaming.runner import follow
from feedloom.streaming.sessions import start_sessions
from feedloom.streaming.trends import start_trends

JOBS = {
    "alerts": lambda data, *args: start_alerts(data.message_stream(), *args),
    "author kinds": lambda data, *args: start_author_kind_counts(
        data.message_stream(), data.users(), *args
    ),
    "closed counts": lambda data, *args: start_closed_counts(
        data.message_stream(), "tweet", *args
    ),
    "counts": lambda data, *args: start_counts(data.message_stream(), "tweet", *args),
    "horizon": lambda data, *args: start_horizon_dedupe(
        data.message_stream(), "tweet", *args
    ),
    "ingest": lambda data, *args: start_ingest_all(data.message_stream(), *args),
    "matching": lambda data, *args: start_matching(
        data.message_stream(), data.message_stream(), *args
    ),
    "sessions": lambda data, *args: start_sessions(data.message_stream(), *args),
    "snapshots": lambda data, *args: start_snapshots(
        data.table(TWEET.table).stream(), "tweet", *args
    ),
    "trends": lambda data, *args: start_trends(data.feed_line_stream(), *args),
}


@pytest.mark.parametrize(
    ("name", "shuffles"), [("ingest", 1), ("horizon", 1), ("counts", 2)]
)
def test_dedupe_runs_in_jvm_before_and_after_single_shuffle(
    spark, odd_dir, warehouse, run, capsys, name, shuffles
):
    with default_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        follow(query := JOBS[name](Dataset(spark, odd_dir), warehouse, run))
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == shuffles and plan.count("FileScan") == 1
    assert "Arrow" not in plan and "Python" not in plan
    assert "1, Partial" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize("name", JOBS)
def test_jobs_pass_unsupported_operation_check_without_per_batch_steps(
    spark, odd_dir, warehouse, run, monkeypatch, name
):
    monkeypatch.setattr("feedloom.streaming.dedupe.first_per_key", lambda df, *_: df)
    monkeypatch.setattr(F, "monotonically_increasing_id", lambda: F.lit(0))
    with default_settings(
        spark, {"spark.sql.streaming.unsupportedOperationCheck": "true"}
    ):
        follow(JOBS[name](Dataset(spark, odd_dir), warehouse, run))
