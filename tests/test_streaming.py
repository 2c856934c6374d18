import json

import pytest
from pyspark.sql import functions as F

from feedloom.audits.messages import failure_table_spec
from feedloom.functions.dates import HOUR, QUARTER_HOUR
from feedloom.operators.messages import MESSAGE_QUARANTINE
from feedloom.plans.workspace import create_jdbc_warehouse
from feedloom.schemas import TWEET
from feedloom.streaming.alerts import VIRAL_ALERTS, start_alerts
from feedloom.streaming.bounded import (
    closed_windows_spec,
    deduplicated_records_spec,
    start_closed_counts,
    start_horizon_dedupe,
)
from feedloom.streaming.counts import get_current_totals, start_counts, window_log
from feedloom.streaming.ingest import ingest_totals, start_ingest
from feedloom.streaming.matching import RETWEET_MATCHES, start_matching
from feedloom.streaming.replay import Replay
from feedloom.streaming.runner import Run, follow, start
from feedloom.streaming.sessions import current_sessions, start_sessions
from feedloom.streaming.tail import (
    SHOWN_MESSAGES,
    start_following,
    start_parse_check,
    start_showing,
)
from tests.builders import MessageStream, at, delete_last_commit, message, values


@pytest.fixture
def inbox(spark, tmp_path):
    return MessageStream(spark, tmp_path / "inbox")


def get_state_row_counts(query):
    return [operator.numRowsTotal for operator in query.lastProgress.stateOperators]


@pytest.mark.parametrize(
    "start_job", [start_ingest, start_counts, start_closed_counts, start_horizon_dedupe]
)
def test_rejects_unknown_topic(inbox, warehouse, run, start_job):
    with pytest.raises(ValueError, match="unknown topic 'Tweet'"):
        start_job(inbox.stream, "Tweet", warehouse, run)


def test_ingest_keeps_earliest_duplicate_within_micro_batch(inbox, warehouse, run):
    inbox.deliver(
        *(
            message("tweet", 1, arrived=abs(n - 700), retweet_count=n)
            for n in range(2000)
        )
    )
    follow(start_ingest(inbox.stream, "tweet", warehouse, run))
    assert values(warehouse.table(TWEET.table).read(), "id", "retweet_count") == [
        (1, 700)
    ]


def test_ingest_writes_exactly_once_after_crash(inbox, warehouse, run):
    inbox.deliver(
        message("tweet", 1, text="first"),
        message("tweet", b"junk"),
        message("tweet", b"junk"),
    )
    follow(start_ingest(inbox.stream, "tweet", warehouse, run))
    delete_last_commit(run)
    inbox.deliver(
        message("tweet", 1, text="again"),
        message("tweet", 2),
        message("users", 3),
        message("tweet", None),
    )
    follow(start_ingest(inbox.stream, "tweet", warehouse, run))

    assert values(warehouse.table(TWEET.table).read(), "id", "text") == [
        (1, "first"),
        (2, None),
    ]
    assert values(warehouse.table(MESSAGE_QUARANTINE).read(), "reason") == [
        "empty",
        "not_object",
        "not_object",
    ]
    assert values(ingest_totals(warehouse)) == [("tweet", 6, 3, 2, 1)]


def test_parse_check_reports_each_failure_once_and_continues(inbox, warehouse, run):
    # The malformed messages are synthetic.
    for batch in ([b"{'id': 1}", b'{"id": 2', b'{"name": "it\'s"}'], [b"\xff", 3]):
        inbox.deliver(*(message("users", value) for value in batch))
        follow(start_parse_check(inbox.stream, "users", warehouse, run))
        delete_last_commit(run)
    assert values(warehouse.table(failure_table_spec("users")).read(), "content") == [
        '{"id": 2',
        "\ufffd",
    ]


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path, warehouse):
    for tweet_id in (1, 2):
        inbox = MessageStream(spark, tmp_path / f"inbox-{tweet_id}")
        inbox.deliver(message("tweet", tweet_id))
        follow(
            start_ingest(
                inbox.stream,
                "tweet",
                warehouse,
                Run(str(tmp_path / f"checkpoint-{tweet_id}")),
            )
        )
    assert values(warehouse.table(TWEET.table).read(), "id") == [1, 2]


def test_counts_log_only_changed_windows_and_include_late_records(
    inbox, warehouse, run
):
    batches = [
        [
            message("tweet", 1, 1),
            message("tweet", 2, 14.99),
            message("tweet", 9, created_at="unreadable"),
        ],
        [
            message("tweet", 1, 1),
            message("tweet", 3, 15),
            message("tweet", 9, 1),
            message("tweet", 4, 6000),
        ],
        [message("tweet", 5, 3)],
    ]
    for batch in batches:
        inbox.deliver(*batch)
        follow(start_counts(inbox.stream, "tweet", warehouse, run))
        delete_last_commit(run)

    log_table = warehouse.table(window_log("tweet"))
    log_rows = values(log_table.read(), "batch_id", "window_start", "count")
    assert log_rows == [(0, at(0), 2), (1, at(15), 1), (1, at(6000), 1), (2, at(0), 3)]
    assert values(get_current_totals(log_table), "window_start", "count") == [
        (at(0), 3),
        (at(15), 1),
        (at(6000), 1),
    ]


@pytest.mark.parametrize("in_database", [False, True])
def test_reprocessing_from_new_checkpoint_replaces_old_totals(
    spark, inbox, warehouse, run, in_database
):
    target_warehouse = create_jdbc_warehouse(spark) if in_database else warehouse
    for ids, checkpoint in [([1], "old"), ([2], "old"), ([3, 4, 5], "new")]:
        inbox.deliver(*(message("tweet", tweet_id) for tweet_id in ids))
        follow(
            start_counts(inbox.stream, "tweet", target_warehouse, run.step(checkpoint))
        )
    log_table = target_warehouse.table(window_log("tweet"))
    assert values(log_table.read(), "run_no", "batch_id", "count") == [
        (1, 0, 1),
        (1, 1, 2),
        (2, 0, 5),
    ]
    assert values(get_current_totals(log_table), "count") == [5]


def test_sliding_and_tumbling_window_counts_are_independent(inbox, warehouse, run):
    inbox.deliver(message("tweet", 1, 0), message("tweet", 2, 15))
    follow(start_counts(inbox.stream, "tweet", warehouse, run.step("tumbling")))
    follow(
        start_counts(
            inbox.stream, "tweet", warehouse, run.step("sliding"), HOUR, QUARTER_HOUR
        )
    )
    assert values(
        get_current_totals(warehouse.table(window_log("tweet"))), "count"
    ) == [1, 1]
    assert values(
        get_current_totals(warehouse.table(window_log("tweet", HOUR, QUARTER_HOUR))),
        "count",
    ) == [1, 1, 2, 2, 2]


def test_each_new_message_is_shown_once_across_restarts(inbox, warehouse, run):
    output = []
    for batch in (
        [message("tweet", b"[2]", arrived=2), message("tweet", b"{'n':1}")],
        [message("tweet", b"[3")],
        [],
    ):
        inbox.deliver(*batch)
        follow(start_showing(inbox.stream, run.step("screen"), output.append))
        follow(start_following(inbox.stream, ["tweet"], warehouse, run.step("table")))
        delete_last_commit(run.step("table"))
    expected_json = [json.dumps(value, indent=2) for value in ({"n": 1}, [2])]
    assert (
        output[:2] == expected_json and len(output) == 3 and "not readable" in output[2]
    )
    assert values(warehouse.table(SHOWN_MESSAGES).read(), "pretty") == [
        None,
        *sorted(expected_json),
    ]


def test_closed_windows_are_emitted_once_and_evicted_from_state(inbox, warehouse, run):
    windows_table = warehouse.table(closed_windows_spec("retweet"))
    inbox.deliver(
        message("retweet", 1, 1), message("retweet", 1, 2), message("retweet", 2, 24.99)
    )
    follow(start_closed_counts(inbox.stream, "retweet", warehouse, run))
    assert windows_table.read().count() == 0

    inbox.deliver(
        message("retweet", 3, 14), message("retweet", 2, 20), message("retweet", 2, 25)
    )
    follow(start_closed_counts(inbox.stream, "retweet", warehouse, run))
    assert values(windows_table.read(), "window_start", "count") == [(at(0), 2)]

    inbox.deliver(
        message("retweet", 4, 5), message("retweet", 4, 5), message("retweet", 5, 100)
    )
    query = start_closed_counts(inbox.stream, "retweet", warehouse, run)
    assert follow(query).late_rows == 2
    assert values(windows_table.read(), "window_start", "count") == [
        (at(0), 2),
        (at(15), 1),
    ]
    assert get_state_row_counts(query) == [1, 1, 1]


def test_windows_before_unix_epoch_close_normally(inbox, warehouse, run):
    offset_to_1962 = -30_000_000
    inbox.deliver(
        message("retweet", 1, offset_to_1962),
        message("retweet", 2, offset_to_1962 + 25, arrived=1),
    )
    follow(start_closed_counts(inbox.stream, "retweet", warehouse, run))
    assert values(warehouse.table(closed_windows_spec("retweet")).read()) == [
        (1, at(offset_to_1962), at(offset_to_1962 + 15))
    ]


def test_dedupe_state_expires_after_horizon(inbox, warehouse, run):
    old_event_offset = -(10**6)
    for batch in [[(1, 0), (1, 5)], [(1, 60), (2, 200)], [(1, 201)]]:
        inbox.deliver(
            *(
                message("tweet", tweet_id, old_event_offset, arrived)
                for tweet_id, arrived in batch
            )
        )
        follow(start_horizon_dedupe(inbox.stream, "tweet", warehouse, run))
    emitted = values(
        warehouse.table(deduplicated_records_spec("tweet")).read(), "id", "arrived_at"
    )
    assert emitted == [(1, at(0)), (1, at(201)), (2, at(200))]


def test_late_retweet_merges_two_sessions(inbox, warehouse, run):
    inbox.deliver(
        *(
            message("retweet", n, minutes, user={"id": 7})
            for n, minutes in enumerate([0, 60, 90.01])
        )
    )
    follow(start_sessions(inbox.stream, warehouse, run))
    assert values(current_sessions(warehouse), "retweets") == [1, 1, 1]

    inbox.deliver(message("retweet", 3, 30, user={"id": 7}))
    follow(start_sessions(inbox.stream, warehouse, run))
    assert values(current_sessions(warehouse)) == [
        (7, at(0), at(60), 3),
        (7, at(90.01), at(90.01), 1),
    ]


def test_retweets_match_original_regardless_of_arrival_order(inbox, warehouse, run):
    def create_retweet(retweet_id, minutes):
        return message("retweet", retweet_id, minutes, retweeted_status={"id": 1})

    before_original = [create_retweet(10, 0), create_retweet(11, -1)]
    after_original = [
        create_retweet(12, 24 * 60),
        create_retweet(13, 24 * 60 + 0.01),
        message("tweet", 1, 5),
    ]
    for batch in (
        before_original,
        [message("tweet", 1, user={"id": 7})],
        after_original,
    ):
        inbox.deliver(*batch)
        follow(start_matching(inbox.stream, inbox.stream, warehouse, run))
    matches = values(
        warehouse.table(RETWEET_MATCHES).read(), "id", "author_id", "delay_seconds"
    )
    assert matches == [(10, 7, 0), (12, 7, 86_400)]


def test_matching_distributes_hot_key_across_tasks(inbox, warehouse, run):
    inbox.deliver(
        message("tweet", 1),
        *(message("retweet", n, 1, retweeted_status={"id": 1}) for n in range(2000)),
    )
    follow(start_matching(inbox.stream, inbox.stream, warehouse, run))
    rows_per_task = values(
        warehouse.table(RETWEET_MATCHES).read().groupBy(F.input_file_name()).count(),
        "count",
    )
    assert sum(rows_per_task) == 2000 and max(rows_per_task) < 1000


def test_alerts_fire_once_in_micro_batch_that_reaches_milestone(inbox, warehouse, run):
    alerts = []
    for ids in (range(1, 5), range(3, 6), range(6, 601)):
        inbox.deliver(
            *(
                message("retweet", n, arrived=n, retweeted_status={"id": 1})
                for n in reversed(ids)
            )
        )
        follow(start_alerts(inbox.stream, warehouse, run))
        delete_last_commit(run)
        alerts.append(
            values(warehouse.table(VIRAL_ALERTS).read(), "milestone", "retweet_id")
        )
    assert alerts == [[], [(5, 5)], [(5, 5), (50, 50), (500, 500)]]


def test_alert_state_contains_only_ids_and_totals(inbox, warehouse, run, monkeypatch):
    monkeypatch.setattr("feedloom.streaming.alerts._CLOCK_ALLOWANCE", "0 seconds")
    inbox.deliver(
        *(message("retweet", n, retweeted_status={"id": n % 2}) for n in range(20))
    )
    query = start_alerts(inbox.stream, warehouse, run)
    follow(query)
    assert get_state_row_counts(query) == [2, 20]


def test_replay_emits_one_micro_batch_per_group_in_order(spark):
    replay = Replay(spark.range(-20, 120, numPartitions=5), F.floor(F.col("id") / 10))
    batches = []
    progress = replay.play(
        start(
            replay.stream,
            lambda batch: batches.append(values(batch.rows, "id")),
            replay.run,
        )
    )
    assert batches == [
        list(range(first_id, first_id + 10)) for first_id in range(-20, 120, 10)
    ]
    assert (progress.batches, progress.input_rows) == (14, 140)
