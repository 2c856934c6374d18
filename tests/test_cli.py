import json
from uuid import uuid4

import pytest

from feedloom.audits.messages import failure_table_spec
from feedloom.cli import PASSWORD_ENV_VAR, execute, open_broker, open_warehouse
from feedloom.commands import COMMANDS
from feedloom.feed.entities import TWEET_ENTITIES
from feedloom.maintenance.history import PROFILE_HISTORY
from feedloom.maintenance.merge import USER_PROFILES
from feedloom.maintenance.window_totals import WindowTotals
from feedloom.schemas import RETWEET, TWEET, USERS
from feedloom.sources.brokers import FolderBroker, KafkaBroker
from feedloom.streaming.bounded import deduplicated_records_spec
from feedloom.streaming.counts import (
    get_current_totals,
    window_log,
    window_snapshot_spec,
)
from feedloom.streaming.matching import RETWEET_MATCHES
from tests.builders import at, message, messages, status, values, write_feed_file


@pytest.fixture
def feedloom(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temporary directory containing a feed file."""
    write_feed_file(
        tmp_path / "feed/a.jsonl",
        status(11),
        status(20, retweeted_status=status(10)),
        "junk",
    )
    return lambda command: execute(command.replace("~", str(tmp_path)).split(), spark)


@pytest.fixture
def shown(spark, feedloom, tmp_path):
    """Return a helper that runs a CLI command and collects the given columns from its output."""

    def run(command, *columns):
        output_path = str(tmp_path / uuid4().hex)
        feedloom(f"{command} --output {output_path}")
        return values(spark.read.parquet(output_path), *columns)

    return run


def test_backfill_and_republish_to_second_warehouse(
    spark, feedloom, tmp_path, warehouse
):
    feedloom("backfill --feed ~/feed --tables ~/first")
    feedloom("republish --topic retweet --tables ~/first --broker ~/topics")
    feedloom(f"merge --topic retweet --broker ~/topics --tables {warehouse.root}")
    feedloom(f"compact --topic tweet --tables ~/first --to {warehouse.root}")
    feedloom(f"count-stored --topic tweet --tables {warehouse.root} --output ~/counts")
    feedloom(
        f"archive --topic tweet --tables {warehouse.root} --output ~/archive --load-no 1"
    )
    assert values(warehouse.table(RETWEET.table).read(), "id", "original_id") == [
        (20, 10)
    ]
    assert values(warehouse.table(TWEET.table).read(), "id") == [10, 11]
    assert values(spark.read.parquet(str(tmp_path / "counts")), "topic", "count") == [
        ("tweet", 2)
    ]
    assert (tmp_path / "archive/day=2020-02-27").is_dir()


def test_topic_streaming_commands(feedloom, shown, warehouse):
    location_args = f"--broker ~/topics --tables {warehouse.root}"
    feedloom(f"split --feed ~/feed {location_args} --checkpoint ~/split")
    for command in ("ingest", "count-author-kinds", "sessions", "alerts", "match"):
        feedloom(f"{command} {location_args} --checkpoint ~/{command}")
    for command in ("count", "count-closed", "dedupe"):
        feedloom(f"{command} --topic tweet {location_args} --checkpoint ~/{command}")

    current_cmd = f"current --tables {warehouse.root} --name"
    assert shown(f"{current_cmd} ingest", "topic", "stored") == [
        ("retweet", 1),
        ("tweet", 2),
        ("users", 1),
    ]
    assert shown(f"{current_cmd} tweet-counts", "count") == [2]
    assert shown(f"{current_cmd} author-kinds", "author_kind", "count") == [
        ("unknown", 2)
    ]
    assert shown(f"{current_cmd} sessions", "user_id", "retweets") == [(1, 1)]
    assert values(warehouse.table(RETWEET_MATCHES).read(), "id", "original_id") == [
        (20, 10)
    ]
    assert values(warehouse.table(deduplicated_records_spec("tweet")).read(), "id") == [
        10,
        11,
    ]


def test_malformed_message_is_displayed_reported_and_repaired(
    spark, feedloom, shown, tmp_path, warehouse
):
    # Synthetic malformed message: a Python dict repr instead of JSON.
    dict_repr = "{'id': 5, 'verified': False}"
    FolderBroker(spark, str(tmp_path / "topics")).publish(
        messages(spark, message("users", dict_repr.encode()))
    )
    location_args = f"--broker ~/topics --tables {warehouse.root}"
    feedloom("tail --name users --broker ~/topics --checkpoint ~/tail")
    feedloom(f"monitor --topic users {location_args} --checkpoint ~/monitor")
    assert shown("check --topic users --broker ~/topics", "content") == [dict_repr]
    assert values(warehouse.table(failure_table_spec("users")).read(), "content") == [
        dict_repr
    ]

    for command in (
        "ingest --checkpoint ~/ingest",
        "repair",
        "ingest --checkpoint ~/ingest",
    ):
        feedloom(f"{command} {location_args}")
    assert values(warehouse.table(USERS.table).read(), "id", "verified") == [(5, False)]


def test_file_streams_resume_from_checkpoint(feedloom, shown, tmp_path):
    def run_streams():
        feedloom("count-files --feed ~/feed --tables ~/tables --checkpoint ~/count")
        feedloom("land --feed ~/feed --tables ~/tables --checkpoint ~/land")
        feedloom("trends --tables ~/tables --checkpoint ~/trends")

    run_streams()
    write_feed_file(
        tmp_path / "feed/b.jsonl",
        status(11),
        status(12, entities={"hashtags": [{"text": "Spark"}]}),
    )
    run_streams()
    counts = shown("current --name file-counts --tables ~/tables", "topic", "count")
    assert counts == [("retweet", 1), ("tweet", 3), ("users", 1)]
    assert shown("current --name trends --tables ~/tables", "hashtag", "statuses") == [
        ("spark", 1)
    ]
    assert shown(
        "report --name trending_hashtags_stream --feed ~/feed", "hashtag", "statuses"
    ) == [("spark", 1)]


def test_end_to_end_pipeline_in_bounded_batches(
    feedloom, shown, tmp_path, warehouse, capsys
):
    tables_arg = f"--tables {warehouse.root}"
    write_feed_file(
        tmp_path / "feed/b.jsonl",
        status(12, entities={"hashtags": [{"text": "Spark"}]}),
    )
    feedloom(
        f"catch-up --feed ~/feed --broker ~/topics {tables_arg} --checkpoint ~/chain --batch-bytes 1"
    )
    assert len(list((tmp_path / "topics/tweet").iterdir())) == 2
    for topic in ("users", "tweet", "retweet"):
        feedloom(f"copy --topic {topic} {tables_arg}")
    assert shown(
        f"current --name backups {tables_arg}", "stream_count", "batch_count"
    ) == [(1, 1), (1, 1), (3, 3)]

    feedloom(
        f"count --topic tweet --broker ~/topics {tables_arg} --checkpoint ~/hours --minutes 60 --batch-minutes 5"
    )
    assert shown(
        f"current --name tweet-counts --minutes 60 {tables_arg}", "count", "window_end"
    ) == [(3, at(60))]
    feedloom(f"entities --feed ~/feed {tables_arg}")
    assert values(warehouse.table(TWEET_ENTITIES).read(), "value") == ["Spark"]
    feedloom(f"expire --day 2999-01-01 {tables_arg}")
    assert warehouse.table(TWEET.table).read().isEmpty()

    capsys.readouterr()
    feedloom("follow --name retweet --broker ~/topics --checkpoint ~/follow")
    assert json.loads(capsys.readouterr().out)["id"] == 20


def test_maintenance_commands_on_backfilled_tables(
    feedloom, shown, tmp_path, warehouse
):
    tables_arg = f"--tables {warehouse.root}"
    write_feed_file(
        tmp_path / "later/b.jsonl",
        status(21, 2, retweeted_status=status(10, 3, retweet_count=7)),
    )
    feedloom(f"backfill --feed ~/feed {tables_arg}")
    feedloom(f"copy --topic tweet {tables_arg}")
    assert shown(f"verify-copy --topic tweet {tables_arg}", "is_equal") == [True]

    feedloom(f"split --feed ~/later --broker ~/topics {tables_arg}")
    for command in (
        "update-counters --feed ~/later",
        "recover-authors --feed ~/later",
        "update-totals --topic tweet",
    ):
        feedloom(f"{command} {tables_arg}")
    for command in (
        "update-profiles",
        "profile-history",
        "update-totals --topic tweet",
    ):
        feedloom(f"{command} --broker ~/topics {tables_arg}")
    feedloom(f"snapshot --topic tweet {tables_arg} --checkpoint ~/snapshot")

    assert shown(f"verify-copy --topic tweet {tables_arg}", "is_equal") == [False]
    assert values(warehouse.table(TWEET.table).read(), "id", "retweet_count") == [
        (10, 7),
        (11, None),
    ]
    assert values(warehouse.table(USER_PROFILES).read(), "id") == [1, 2, 3]
    assert values(warehouse.table(PROFILE_HISTORY).read(), "id", "version") == [(2, 1)]
    assert values(WindowTotals(warehouse, "tweet").read(), "count", "added") == [(2, 0)]
    assert values(warehouse.table(window_snapshot_spec("tweet")).read(), "count") == [2]


def test_reports_read_job_outputs(feedloom, shown):
    feedloom("backfill --feed ~/feed --tables ~/tables")
    feedloom("split --feed ~/feed --broker ~/topics --tables ~/tables")
    assert shown(
        "report --name feed_file_report --feed ~/feed", "file_name", "unusable"
    ) == [("a.jsonl", 1)]
    assert shown(
        "report --name retweet_spread --tables ~/tables", "original_id", "retweets"
    ) == [(10, 1)]
    assert (
        shown(
            "report --name reconcile_topics_with_tables --broker ~/topics --tables ~/tables",
            "missing",
        )
        == [0] * 3
    )
    assert (
        sum(
            shown(
                "report --name forecast_window_counts --tables ~/tables --day 2020-02-27",
                "actual",
            )
        )
        == 1
    )
    with pytest.raises(ValueError, match="needs the broker"):
        feedloom("report --name arrival_lateness --tables ~/tables")
    with pytest.raises(ValueError, match="needs a day"):
        feedloom("report --name forecast_window_counts --tables ~/tables")


def test_report_runs_by_name(spark, feedloom, tmp_path, odd_dir):
    feedloom(f"report --name stored_table_health --data {odd_dir} --output ~/health")
    assert values(spark.read.parquet(str(tmp_path / "health")), "topic") == [
        "retweet",
        "tweet",
        "users",
    ]
    with pytest.raises(ValueError, match="unknown plan"):
        feedloom(f"report --name nothing --data {odd_dir}")


def test_argument_parser_rejects_unknown_topics(feedloom, capsys):
    with pytest.raises(SystemExit):
        feedloom("copy --topic tweets --tables ~/tables")
    assert "invalid choice" in capsys.readouterr().err


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        execute([command, "--help"])
    assert f"usage: feedloom {command}" in capsys.readouterr().out


def test_plans_are_listed_with_descriptions(capsys):
    execute(["plans"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "retweet_spread" in descriptions and all(
        description.endswith(".") for description in descriptions.values()
    )


def test_url_scheme_selects_connector(spark, monkeypatch):
    # The hosts and credentials are fake; no connection is opened.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up")
    assert open_broker(spark, "kafka://a.example:9092", {}) == KafkaBroker(
        spark, "a.example:9092"
    )
    jdbc_warehouse = open_warehouse(
        spark, "jdbc:mysql://db.example/feed", {"user": "feed"}
    )
    assert jdbc_warehouse.options == {"user": "feed", "password": "made-up"}
