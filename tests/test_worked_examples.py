"""Test the batch reports against hand-calculated results on a small synthetic dataset."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from feedloom.plans.catalog import get_plan
from feedloom.schemas import RETWEET, TWEET, USERS, WINDOW_LOG_COLUMNS
from tests.builders import (
    NOON,
    at,
    make_df,
    lines,
    message,
    messages,
    status,
    stored,
    values,
)

MINUTES_PER_DAY = 24 * 60
JANUARY = datetime(2020, 1, 31, 23, 59, tzinfo=UTC)
MONDAY = date(2020, 2, 24)


def table(spark, topic, columns, *rows):
    return stored(spark, topic, *(dict(zip(columns.split(), row)) for row in rows))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the input datasets as Parquet and return their directory.

    Ann (1) and Bo (2) retweet each other. Cy (3) has a profile but no activity, and account 4 has no profile.
    """
    users_df = table(
        spark,
        USERS,
        "id screen_name verified followers_count created_at inserted_at",
        (1, "ann", False, 10, JANUARY, at(0)),
        (1, "anne", True, 50, JANUARY, at(60)),
        (2, "bo", False, 7, JANUARY, at(0)),
        (3, "cy", None, None, JANUARY, at(0)),
    )
    tweets_df = table(
        spark,
        TWEET,
        "id user_id text lang created_at inserted_at",
        (10, 1, "hello", "en", at(0), at(1)),
        (10, 1, "edited", "de", at(0), at(16)),
        (11, 2, "hi", None, at(14), at(16)),
        (None, None, None, None, None, at(16)),
    )
    retweets_df = table(
        spark,
        RETWEET,
        "id user_id original_id lang created_at inserted_at",
        *[(20, 2, 10, "en", at(5), at(6))] * 2,
        (21, 4, 10, "en", at(10), at(11)),
        (22, 2, 10, "en", at(60), at(61)),
        (23, 1, 11, "und", at(20), at(21)),
        (24, 1, 99, "en", None, at(61)),
    )
    window_counts = [(1, 0, 5), (2, 0, 3), (2, 0, 3), (2, 15, 4), (3, 60, 4)]
    window_log_rows = [
        {
            "topic": "tweet",
            "batch_id": batch_id,
            "count": count,
            "window_start": at(start),
            "window_end": at(start + 15),
        }
        for batch_id, start, count in window_counts
    ]
    topic_messages = [
        message("tweet", 10, 0, 20, text="hello") | {"msg_offset": 1},
        message("tweet", 12, 0, 100, text=5) | {"msg_offset": 4},
        message("tweet", b"junk", arrived=101) | {"msg_offset": 9, "partition_id": 1},
        message("users", 2, -2 * MINUTES_PER_DAY, 30, followers_count=9)
        | {"msg_offset": 0},
    ]

    def make_hashtags(*texts):
        return {"hashtags": [{"text": text} for text in texts]}

    feed_df = lines(
        spark,
        status(
            1,
            text="cut…",
            entities=make_hashtags("A", "b"),
            extended_tweet={"full_text": "uncut", "entities": make_hashtags("Z")},
        ),
        status(
            2,
            2,
            in_reply_to_status_id=1,
            in_reply_to_user_id=1,
            entities=make_hashtags("a", "B"),
            source="<a>App</a>",
        ),
        status(
            3,
            in_reply_to_status_id=2,
            entities=make_hashtags("c")
            | {"user_mentions": [7, {"id": 2, "screen_name": "bo"}]},
        ),
        status(4, 2, retweeted_status=status(1), source="App"),
        json.dumps(status(4)),
        "junk",
    )
    input_dir = tmp_path_factory.mktemp("examples")
    datasets = {
        "stored_users": users_df,
        "stored_tweets": tweets_df,
        "stored_retweets": retweets_df,
        "feed_lines": feed_df,
    }
    datasets |= {
        "window_log": make_df(spark, WINDOW_LOG_COLUMNS, window_log_rows),
        "topic_messages": messages(spark, *topic_messages),
    }
    truncated_df = tweets_df.filter("id = 10").withColumn(
        "text", F.substring("text", 1, 5)
    )
    datasets["backup_tweets"] = truncated_df.union(
        truncated_df.filter("lang = 'en'")
    ).union(stored(spark, TWEET, {"id": 12}))
    for name, df in datasets.items():
        df.coalesce(1).write.parquet(str(input_dir / f"{name}.parquet"))
    return input_dir


# Maps each plan name to the columns to select and the expected rows.
EXAMPLES = {
    "account_activity": (
        "user_id has_profile tweets retweets_made retweets_received active_days",
        [
            (1, True, 1, 2, 3, 1),
            (2, True, 1, 2, 1, 1),
            (3, True, 0, 0, 0, 0),
            (4, False, 0, 1, 0, 1),
        ],
    ),
    "arrival_lateness": (
        "topic wait_minutes late",
        [
            ("tweet", 0, 2),
            ("tweet", 10, 1),
            ("tweet", 60, 1),
            ("tweet", 360, 0),
            ("tweet", 1440, 0),
        ]
        + [("users", wait_minutes, 1) for wait_minutes in (0, 10, 60, 360, 1440)],
    ),
    "audience_at_retweet_time": ("*", [(10, 2, 1, 7), (11, 1, 0, 10), (99, 1, 0, 50)]),
    "client_apps": ("*", [("App", 2, 1, 1), ("unknown", 2, 0, 1)]),
    "cohort_activity": ("*", [(date(2020, 1, 1), MONDAY, 5, 2, 3, 2 / 3)]),
    "count_stored_windows": (
        "topic window_start count",
        [
            ("retweet", at(0), 3),
            ("retweet", at(15), 1),
            ("retweet", at(60), 1),
            ("tweet", at(0), 3),
        ]
        + [("users", JANUARY.replace(minute=45), 4)],
    ),
    "dangling_references": (
        "*",
        [("retweet_original", 99, 1, at(61)), ("retweet_user", 4, 1, at(11))],
    ),
    "enrich_retweets": (
        "id retweeter_name original_text author_name delay_seconds",
        [
            (20, "bo", "hello", "anne", 300),
            (21, None, "hello", "anne", 600),
            (22, "bo", "hello", "anne", 3600),
        ]
        + [(23, "anne", "hi", "bo", 360), (24, "anne", None, None, None)],
    ),
    "extract_tweet_entities": (
        "*",
        [
            (1, "hashtag", 1, "Z", None),
            (2, "hashtag", 1, "a", None),
            (2, "hashtag", 2, "B", None),
        ]
        + [
            (3, "hashtag", 1, "c", None),
            (3, "mention", 1, None, None),
            (3, "mention", 2, "bo", 2),
        ],
    ),
    "feed_file_report": ("*", [("a", 6, 1, 1, 1, 3, NOON, NOON)]),
    "follower_growth": (
        "*",
        [(1, at(0), at(60), 10, 50, 40), (2, at(0), at(30), 7, 9, 2)],
    ),
    "hashtag_pairs": ("*", [("a", "b", 2, 1.5)]),
    "ingest_outages": (
        "*",
        [("retweet", at(30), at(60), 2), ("users", at(15), at(60), 3)],
    ),
    "interaction_edges": (
        "*",
        [(1, 2, "mention", 1), (2, 1, "reply", 1), (2, 1, "retweet", 1)],
    ),
    "language_mix": (
        "*",
        [
            (at(0), "en", 1, 2, 0.75),
            (at(0), "und", 1, 0, 0.25),
            (at(15), "und", 0, 1, 1),
            (at(60), "en", 0, 1, 1),
        ],
    ),
    "mutual_retweeters": ("*", [(1, 2, 1, 2)]),
    "quarantine_feed_lines": ("*", [("a", 6, "not_object", "junk")]),
    "quarantine_messages": ("*", [("tweet", 1, 9, "not_object", b"junk")]),
    "reconcile_topics_with_tables": (
        "*",
        [
            ("tweet", at(0), 1, 1, 0),
            ("tweet", at(60), 1, 0, 1),
            ("users", at(0), 1, 1, 0),
        ],
    ),
    "reply_threads": ("*", [(1, 1, 0, 3), (2, 1, 1, 3), (3, 1, 2, 3)]),
    "restore_full_text": (
        "*",
        [
            (1, "uncut", True, 5),
            *((tweet_id, None, False, None) for tweet_id in (2, 3, 4)),
        ],
    ),
    "retweet_spread": (
        "*",
        [
            (10, 3, 2, at(5), at(10), at(60), 2),
            (11, 1, 1, *[at(20)] * 3, 1),
            (99, 1, 1, None, None, None, None),
        ],
    ),
    "stored_table_health": (
        "*",
        [("retweet", 6, 0, 1, 5, 1, 0, at(61)), ("tweet", 4, 1, 1, 2, 0, 1, at(16))]
        + [("users", 4, 0, 0, 3, 0, 1, at(60))],
    ),
    "top_originals_per_hour": (
        "*",
        [(at(0), 1, 10, 2, 2 / 3), (at(0), 2, 11, 1, 1 / 3), (at(60), 1, 10, 1, 1)],
    ),
    "topic_offset_gaps": ("*", [("tweet", 0, 2, 3, 2, at(100))]),
    "topic_partition_load": (
        "topic partition_id messages peak_hour_messages share",
        [("tweet", 0, 2, 1, 2 / 3), ("tweet", 1, 1, 1, 1 / 3), ("users", 0, 1, 1, 1)],
    ),
    "tweet_backup_differences": (
        "id table_rows backup_rows changed difference",
        [
            (None, 1, 0, "", "missing"),
            (10, 1, 1, "text", "changed"),
            (10, 1, 2, "", "miscounted"),
        ]
        + [(11, 1, 0, "", "missing"), (12, 0, 1, "", "extra")],
    ),
    "window_bursts": (
        "*",
        [(at(0), 2, 0, False), (at(15), 1, 2 / 96, True), (at(60), 1, 3 / 96, True)],
    ),
    "window_log_latest": (
        "window_start count batch_id versions",
        [(at(0), 3, 2, 2), (at(15), 4, 2, 1), (at(60), 4, 3, 1)],
    ),
    "window_log_resets": ("*", [("tweet", at(0), 2, 3, 1, 5)]),
    "window_rollup": (
        "grain period_start total windows peak_count peak_start",
        [
            ("day", at(-720), 11, 3, 4, at(15)),
            ("hour", at(0), 7, 2, 4, at(15)),
            ("hour", at(60), 4, 1, 4, at(60)),
        ]
        + [("month", at(-720 - 26 * MINUTES_PER_DAY), 11, 3, 4, at(15))],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_returns_expected_rows(spark, folder, name):
    columns, expected = EXAMPLES[name]
    assert values(get_plan(name)(spark, folder).select(*columns.split())) == expected
