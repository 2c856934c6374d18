"""Tests that check each plan against its reference SQL, or with bounds and round-trip checks if it has none."""

import inspect
import json

import pytest
from feedloom.plans import counts, feed, ingest, messages, sql
from feedloom.plans.catalog import discover_plans
from tests.builders import values
from tests.oracle import query_rows, assert_matches

PLANS = discover_plans()
SQL_BY_PLAN = {
    name: getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None)
    for name, plan in PLANS.items()
}


@pytest.mark.parametrize(
    "name", [name for name, statement in SQL_BY_PLAN.items() if statement]
)
def test_plan_matches_reference_sql(spark, any_dir, name):
    assert_matches(PLANS[name](spark, any_dir), any_dir, SQL_BY_PLAN[name])


def test_topic_previews_pretty_print_first_messages_in_full(spark, any_dir):
    expected_sql = f"""{sql.WITH_MESSAGES}
        SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY {sql.ARRIVAL_ORDER}) AS n,
               partition_id, msg_offset, id, doc
        FROM valid WHERE topic <> 'users' QUALIFY n <= 20 ORDER BY ALL"""
    actual = values(messages.preview_topics(spark, any_dir))
    expected = query_rows(any_dir, expected_sql)
    assert [(*row, json.loads(text)) for *row, text in actual] == [
        (*row, json.loads(text)) for *row, text in expected
    ]
    assert all(text.startswith('{\n  "') for *_, text in actual)


def test_file_previews_show_first_status_in_full(spark, any_dir):
    expected_sql = f"""{sql.WITH_FEED}
        SELECT DISTINCT ON (file_name) file_name, line_no, status_id, line FROM statuses ORDER BY file_name, line_no"""
    actual = values(feed.preview_feed_files(spark, any_dir))
    expected = query_rows(any_dir, expected_sql)
    assert [(*row, json.loads(text)) for *row, text in actual] == [
        (*row, json.loads(text)) for *row, text in expected
    ]


def test_closed_windows_include_all_on_time_retweets(spark, any_dir):
    bounds_sql = f"""{sql.WITH_MESSAGES},
        timed AS (
            SELECT id, {sql.time_bucket("created_at")} AS window_start, max(created_at) OVER () AS newest,
                   created_at > max(created_at) OVER (ORDER BY arrived_at) - INTERVAL 10 MINUTE AS punctual
            FROM valid WHERE topic = 'retweet' AND created_at IS NOT NULL)
        SELECT window_start, count(DISTINCT id) FILTER (punctual), count(DISTINCT id)
        FROM timed WHERE window_start + INTERVAL 25 MINUTE <= newest GROUP BY ALL"""
    emitted = values(
        counts.count_closed_windows(spark, any_dir), "window_start", "count"
    )
    counts_by_window = dict(emitted)
    assert len(counts_by_window) == len(emitted) > 0
    for window_start, min_count, max_count in query_rows(any_dir, bounds_sql):
        assert min_count <= counts_by_window.pop(window_start, 0) <= max_count
    assert counts_by_window == {}


def test_horizon_dedupe_emits_each_id_at_most_once_per_hour(spark, any_dir):
    bounds_sql = f"""{sql.WITH_MESSAGES}
        SELECT id, count(*), 1 + floor((epoch(max(arrived_at)) - epoch(min(arrived_at))) / 3600)
        FROM valid WHERE topic = 'tweet' GROUP BY ALL ORDER BY id"""
    actual = values(ingest.dedupe_within_horizon(spark, any_dir))
    expected = query_rows(any_dir, bounds_sql)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        1 <= emitted <= min(sent, max_count)
        for (_, sent, emitted), (*_, max_count) in zip(actual, expected)
    )
