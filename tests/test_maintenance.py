import pytest

from feedloom.feed.recover import append_original_authors, refresh_counters
from feedloom.maintenance.archive import DailyArchive
from feedloom.maintenance.compact import compact_table
from feedloom.maintenance.expire import expire_rows, archive_table_spec
from feedloom.maintenance.merge import (
    USER_PROFILES,
    merge_new_records,
    seed_profiles,
    upsert_profiles,
)
from feedloom.maintenance.window_totals import WindowTotals
from feedloom.schemas import RETWEET, TWEET, USERS
from feedloom.sources.tables import ParquetTable
from tests.builders import NOON, at, lines, message, messages, status, stored, values


@pytest.fixture
def crash_writing(monkeypatch):
    """Return a helper that runs a job with a write failure injected for the given table."""

    def run(table_name, method_name, job):
        original_write = getattr(ParquetTable, method_name)

        def failing_write(table, *args):
            if table.spec.name == table_name:
                raise OSError("made to fail")
            original_write(table, *args)

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made to fail"
        ):
            patch.setattr(ParquetTable, method_name, failing_write)
            job()

    return run


@pytest.mark.parametrize("job", [compact_table])
def test_unknown_topics_are_rejected(warehouse, job):
    with pytest.raises(ValueError, match="unknown topic"):
        job(warehouse, "tweets", warehouse)


def test_in_place_compaction_quarantines_null_ids_exactly_once(
    spark, warehouse, crash_writing
):
    tweets_df = stored(
        spark,
        TWEET,
        {"id": 1},
        {"id": 1},
        {"id": 1, "text": "later", "inserted_at": at(1)},
        {},
        {},
    )
    warehouse.table(TWEET.table).append(tweets_df)
    crash_writing(
        "tweet", "replace", lambda: compact_table(warehouse, "tweet", warehouse)
    )
    for _ in range(2):
        assert values(
            compact_table(warehouse, "tweet", warehouse).read(), "id", "text"
        ) == [(1, None)]
    assert warehouse.table(TWEET.table.sibling("quarantine")).read().count() == 2


def test_merge_is_idempotent(spark, warehouse):
    table = warehouse.table(RETWEET.table)
    table.append(stored(spark, RETWEET, {"id": 1, "text": "stored"}))
    messages_df = messages(
        spark, message("retweet", 1, text="newer"), message("retweet", 2, text="new")
    )
    assert values(merge_new_records(messages_df, "retweet", warehouse), "id") == [2]
    merged = values(table.read())
    assert merge_new_records(messages_df, "retweet", warehouse).count() == 0
    assert values(table.read()) == merged
    assert values(table.read(), "text") == ["new", "stored"]


def test_upsert_applies_only_newer_profiles_and_is_idempotent(spark, warehouse):
    seed_profiles(
        stored(spark, USERS, {"id": 1, "name": "old"}, {"id": 2, "name": "old"}),
        warehouse,
    )
    updates = [
        message("users", 1, name="tie"),
        message("users", 2, arrived=1),
        message("users", 3, name="new"),
    ]
    messages_df = messages(spark, *updates)
    assert values(upsert_profiles(messages_df, warehouse), "id", "action") == [
        (2, "updated"),
        (3, "inserted"),
    ]
    assert upsert_profiles(messages_df, warehouse).count() == 0
    assert values(warehouse.table(USER_PROFILES).read(), "id", "name") == [
        (1, "old"),
        (2, None),
        (3, "new"),
    ]


def test_refresh_only_increases_counters_and_preserves_other_columns(spark, warehouse):
    table = warehouse.table(TWEET.table)
    rows = [
        {"id": 1, "retweet_count": 5, "favorite_count": 5},
        {"id": 2, "retweet_count": 5},
    ]
    table.append(stored(spark, TWEET, *rows))
    originals = [
        status(1, text="seen", retweet_count=9, favorite_count=1),
        status(2),
        status(3, text="new"),
    ]
    feed_df = lines(
        spark,
        *(
            status(20 + n, retweeted_status=original)
            for n, original in enumerate(originals)
        ),
    )
    assert values(refresh_counters(feed_df, table), "id", "action") == [
        (1, "updated"),
        (3, "inserted"),
    ]
    assert refresh_counters(feed_df, table).count() == 0
    refreshed = values(table.read(), "id", "text", "retweet_count", "favorite_count")
    assert refreshed == [(1, None, 9, 5), (2, None, 5, None), (3, "new", None, None)]
    assert values(table.read(), "inserted_at")[:2] == [NOON, NOON]


def test_recovered_authors_are_appended_once(spark, warehouse):
    table = warehouse.table(USERS.table)
    table.append(stored(spark, USERS, {"id": 8}, {}))
    feed_df = lines(
        spark,
        *(
            status(20, retweeted_status=status(None, author=author))
            for author in (8, 9, 9)
        ),
    )
    assert [append_original_authors(feed_df, table).count() for _ in range(2)] == [1, 0]
    assert values(table.read(), "id") == [None, 8, 9]


def test_window_totals_count_each_id_exactly_once_after_crash(
    spark, warehouse, crash_writing
):
    totals = WindowTotals(warehouse, "tweet")
    totals.add_stored(stored(spark, TWEET, {"id": 1, "created_at": NOON}, {"id": 2}))
    messages_df = messages(
        spark,
        *(message("tweet", tweet_id) for tweet_id in (1, 2, 3)),
        message("tweet", 4, 15),
    )
    crash_writing(
        "tweet_window_total", "replace", lambda: totals.add_messages(messages_df)
    )
    totals.add_messages(messages_df)
    assert values(totals.read(), "window_start", "count", "added") == [
        (at(0), 2, 1),
        (at(15), 1, 1),
    ]
    totals.add_messages(messages_df)
    assert values(totals.read(), "window_start", "count", "added") == [
        (at(0), 2, 0),
        (at(15), 1, 0),
    ]


def test_archive_load_writes_only_partitions_with_new_rows(spark, tmp_path):
    def get_file_mtimes(day):
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / f"day={day}").iterdir()
        }

    archive = DailyArchive(spark, str(tmp_path), "retweet")
    archive.load(
        stored(spark, RETWEET, {"id": 1, "created_at": NOON}, {"id": 2}), load_no=1
    )
    mtimes_before = get_file_mtimes("2020-02-27")
    late_df = stored(
        spark,
        RETWEET,
        {"id": 2, "created_at": NOON},
        {"id": 3},
        {"id": 4, "created_at": at(12 * 60)},
    )
    for _ in range(2):
        archive.load(late_df, load_no=2)
    assert get_file_mtimes("2020-02-27") == mtimes_before
    daily_counts = values(archive.summary(2), "day", "rows", "added")
    assert daily_counts == [
        ("2020-02-27", 1, 0),
        ("2020-02-28", 1, 1),
        ("unknown", 2, 1),
    ]


def test_expiry_retains_referenced_rows_and_archives_exactly_once_after_crash(
    spark, warehouse, crash_writing
):
    recent = {"inserted_at": at(1)}
    tables = [
        (
            RETWEET,
            [
                {"id": 20, "original_id": 10, "user_id": 2, **recent},
                {"id": 21, "original_id": 11},
                recent,
            ],
        ),
        (
            TWEET,
            [
                {"id": 10, "user_id": 1},
                {"id": 11, "user_id": 3},
                {"id": 11, "user_id": 3},
                {},
            ],
        ),
        (USERS, [{"id": 1}, {"id": 2}, {"id": 3}, {}]),
    ]
    for topic, rows in tables:
        warehouse.table(topic.table).append(stored(spark, topic, *rows))
    crash_writing("tweet", "replace", lambda: expire_rows(warehouse, warehouse, at(1)))
    for _ in range(2):
        expire_rows(warehouse, warehouse, at(1))

    retained_ids = [
        values(warehouse.table(topic.table).read(), "id") for topic, _ in tables
    ]
    archived_ids = [
        values(warehouse.table(archive_table_spec(topic)).read(), "id")
        for topic, _ in tables
    ]
    assert (retained_ids, archived_ids) == (
        [[None, 20], [10], [1, 2]],
        [[21], [None, 11, 11], [None, 3]],
    )
