import gzip
import json
import os
import time
from unittest.mock import ANY

import pytest

from feedloom.feed.split import (
    FEED_MANIFEST,
    LINEAGE_COLUMNS,
    backfill_tables,
    publish_feed,
    publish_folder,
    start_publishing,
)
from feedloom.maintenance.republish import republish_table
from feedloom.operators.statuses import FEED_QUARANTINE
from feedloom.plans import sql
from feedloom.schemas import RETWEET, TOPICS, TWEET, USERS
from feedloom.session import default_settings
from feedloom.sources.brokers import FolderBroker
from feedloom.sources.dataset import Dataset
from feedloom.sources.feed_files import (
    numbered,
    read_feed_files,
    scan_feed_files,
    stream_feed_files,
)
from feedloom.sources.files import Folder
from feedloom.sources.hidden_files import list_hidden_files, read_blocks
from feedloom.streaming.bounded import deduplicated_records_spec, start_horizon_dedupe
from feedloom.streaming.counts import (
    FEED_WINDOW_LOG,
    get_current_totals,
    start_feed_counts,
)
from feedloom.streaming.runner import Run, follow
from tests.builders import (
    NOON,
    delete_last_commit,
    lines,
    status,
    stored,
    values,
    write_feed_file,
)
from tests.oracle import query_rows


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, str(tmp_path / "topics"), extra_columns=LINEAGE_COLUMNS)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    feed_dir = tmp_path / "feed files"
    files = {
        "long.jsonl": [str(n) * (n % 7) for n in range(3000)],
        "sub/é +%.jsonl": ["x", "", "y"],
        "short": ["z"],
    }
    for name, content in files.items():
        write_feed_file(feed_dir / name, *content)
    (feed_dir / "packed.gz").write_bytes(gzip.compress(b"first\r\nlast"))
    files["packed.gz"] = ["first", "last"]

    with default_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = values(
            read_feed_files(spark, str(feed_dir)), "file_name", "line_no", "line"
        )
    assert actual == sorted(
        (name, n, line) for name in files for n, line in enumerate(files[name], start=1)
    )


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path):
    """Losing an executor can change the split size between jobs, since it depends on the number of cores."""
    content = [str(n) for n in range(1, 3001)]
    write_feed_file(tmp_path / "long.jsonl", *content)
    with default_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        feed_df = read_feed_files(spark, str(tmp_path))
        with numbered(scan_feed_files(spark, str(tmp_path))) as numbered_df:
            spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
            assert values(numbered_df, "line_no", "line") == list(
                enumerate(content, start=1)
            )
            assert values(feed_df, "line_no", "line") == list(
                enumerate(content, start=1)
            )


def test_status_is_split_into_topic_records(spark, broker, warehouse):
    retweet = status(
        20,
        author=2,
        text="RT é",
        retweeted_status=status(10, author=9, retweet_count="100+"),
    )
    publish_feed(
        lines(spark, status(11, retweeted_status=None), retweet), broker, warehouse
    )

    published_df = broker.read(TOPICS)
    assert values(published_df, "line_no", "topic", "id") == [
        *[(1, "tweet", 11), (1, "users", 1)],
        *[(2, "retweet", 20), (2, "tweet", 10), (2, "users", 2)],
    ]
    assert set(values(published_df, "msg_key")) == {None}
    assert json.loads(published_df.filter("topic = 'retweet'").first().msg_value) == {
        **dict.fromkeys(RETWEET.members),
        **{"id": 20, "user": {"id": 2}, "retweeted_status": {"id": 10}},
        **{"text": "RT é", "created_at": "2020-02-27 12:00:00.000000"},
    }


def test_full_records_match_feed_except_for_dates(spark, any_dir, broker, warehouse):
    expected_sql = f"""{sql.WITH_FEED}
        SELECT file_name, line_no, topic, doc, {sql.format_message_date("created_at")} FROM records"""
    expected = {
        tuple(key): {**json.loads(doc), "created_at": date}
        for *key, doc, date in query_rows(any_dir, expected_sql)
    }
    for file_name, line_no, topic in expected:
        if topic == "retweet":
            original = expected.get((file_name, line_no, "tweet"), ANY)
            expected[file_name, line_no, topic]["retweeted_status"] = original

    publish_feed(Dataset(spark, any_dir).feed_lines(), broker, warehouse, whole=True)
    published = values(
        broker.read(TOPICS), "file_name", "line_no", "topic", "msg_value"
    )
    assert {tuple(key): json.loads(value) for *key, value in published} == expected


def test_status_with_duplicate_json_key_is_published(spark, broker, warehouse):
    publish_feed(
        lines(spark, '{"id": 1, "text": "a", "text": "b"}'),
        broker,
        warehouse,
        whole=True,
    )
    assert [
        json.loads(value)["text"] for value in values(broker.read(TOPICS), "msg_value")
    ] == ["b"]


def test_invalid_lines_are_quarantined_and_their_valid_records_published(
    spark, broker, warehouse
):
    bad_lines = {
        "blank": " \t",
        "not_object": '{"id": 1',
        "bad_id": status("3"),
        "bad_user": status(4, author=None),
        "bad_original": status(5, retweeted_status={}),
        "bad_date": status(6, created_at="yesterday"),
    }
    publish_feed(lines(spark, *bad_lines.values()), broker, warehouse)
    assert values(warehouse.table(FEED_QUARANTINE).read(), "line_no", "reason") == list(
        enumerate(bad_lines, start=1)
    )
    assert values(broker.read(["tweet", "retweet"]), "id", "topic") == [
        (4, "tweet"),
        (5, "retweet"),
        (6, "tweet"),
    ]


def test_backfill_keeps_first_record_per_id_and_is_idempotent(spark, warehouse):
    retweets = [
        status(20 + n, retweeted_status=status(10, retweet_count=n)) for n in range(3)
    ]
    for _ in range(2):
        backfill_tables(lines(spark, *retweets, "junk"), warehouse)
    assert values(warehouse.table(USERS.table).read(), "id", "created_at") == [
        (1, NOON)
    ]
    assert values(warehouse.table(TWEET.table).read(), "id", "retweet_count") == [
        (10, 0)
    ]
    assert values(
        warehouse.table(RETWEET.table).read().filter("inserted_at IS NOT NULL"), "id"
    ) == [20, 21, 22]
    assert values(warehouse.table(FEED_QUARANTINE).read(), "line") == ["junk"]


def test_streamed_files_are_published_and_counted_exactly_once_after_crash(
    spark, tmp_path, broker, warehouse, run
):
    feed_dir = tmp_path / "feed"

    def run_streams():
        follow(
            start_publishing(
                stream_feed_files(spark, str(feed_dir)), broker, warehouse, run
            )
        )
        follow(
            start_feed_counts(
                broker.subscribe(TOPICS), warehouse, Run(str(tmp_path / "counting"))
            )
        )

    write_feed_file(feed_dir / "1.jsonl", status(10), "junk")
    run_streams()
    delete_last_commit(run)
    write_feed_file(feed_dir / "2.jsonl", status(11), status(10))
    run_streams()

    published = values(broker.read(["tweet"]), "file_name", "line_no", "id")
    assert published == [("1.jsonl", 1, 10), ("2.jsonl", 1, 11), ("2.jsonl", 2, 10)]
    assert values(warehouse.table(FEED_QUARANTINE).read(), "file_name", "line_no") == [
        ("1.jsonl", 2)
    ]
    assert values(
        get_current_totals(warehouse.table(FEED_WINDOW_LOG)), "topic", "count"
    ) == [("tweet", 2), ("users", 1)]


def test_late_arriving_file_with_old_mtime_is_published(
    spark, tmp_path, broker, warehouse, run
):
    feed_dir = tmp_path / "feed"
    for status_id, mtime in [(11, time.time()), (10, NOON.timestamp())]:
        write_feed_file(feed_dir / f"{status_id}.jsonl", status(status_id))
        os.utime(feed_dir / f"{status_id}.jsonl", (mtime, mtime))
        follow(
            start_publishing(
                stream_feed_files(spark, str(feed_dir)), broker, warehouse, run
            )
        )
    assert values(broker.read(["tweet"]), "id") == [10, 11]


def test_horizon_dedupe_keeps_late_and_republished_records_in_file_order(
    spark, tmp_path, broker, warehouse, run
):
    def deduplicate():
        follow(
            start_horizon_dedupe(
                broker.subscribe(["tweet"]), "tweet", warehouse, run.step("dedupe")
            )
        )

    for mtime, files in [
        (time.time(), {"z": [1, 2]}),
        (NOON.timestamp(), dict.fromkeys("abcdef", [2, 3, 4])),
    ]:
        for name, ids in files.items():
            write_feed_file(
                tmp_path / "feed" / name,
                *(status(status_id, text=name) for status_id in ids),
            )
            os.utime(tmp_path / "feed" / name, (mtime, mtime))
        follow(
            start_publishing(
                stream_feed_files(spark, str(tmp_path / "feed")),
                broker,
                warehouse,
                run.step("split"),
            )
        )
        deduplicate()
    warehouse.table(TWEET.table).append(
        stored(spark, TWEET, {"id": 5, "text": "stored"})
    )
    republish_table(warehouse, "tweet", broker)
    deduplicate()
    deduplicated = values(
        warehouse.table(deduplicated_records_spec("tweet")).read(), "id", "text"
    )
    assert deduplicated == [(1, "z"), (2, "z"), (3, "a"), (4, "a"), (5, "stored")]


def test_all_files_are_published_and_added_to_manifest_regardless_of_name(
    spark, tmp_path, broker, warehouse, caplog
):
    feed_dir = tmp_path / "feed"
    names = [".2", "3", "_1", "_day=1/4", "_sub/5", "x._COPYING_"]
    for status_id, name in enumerate(names):
        write_feed_file(feed_dir / name, status(status_id), "")
    write_feed_file(feed_dir / "_SUCCESS")
    publish_folder(spark, str(feed_dir), broker, warehouse)

    assert values(broker.read(["tweet"]), "id", "file_name") == list(enumerate(names))
    expected = [
        (name, (feed_dir / name).stat().st_size, 2, 1, 1, 0) for name in names
    ] + [("_SUCCESS", 0, 0, 0, 0, 0)]
    assert values(warehouse.table(FEED_MANIFEST).read().drop("published_at")) == sorted(
        expected
    )
    stream_feed_files(spark, str(feed_dir))
    assert sorted(record.args[0] for record in caplog.records) == [
        ".2",
        "_1",
        "_sub/5",
        "x._COPYING_",
    ]


def test_hidden_files_yield_same_lines_as_regular_files(spark, tmp_path):
    content = "\ufeffé\r\n\nb\rc\n".encode() + b"long" * 9 + b"\n123456\n\n\nlast"
    for name, data in {
        "plain": content,
        "_plain": content,
        ".packed.gz": gzip.compress(content),
    }.items():
        (tmp_path / name).write_bytes(data)
    expected = values(
        read_feed_files(spark, str(tmp_path)).filter("file_name = 'plain'"),
        "line_no",
        "line",
    )
    folder = Folder(spark, str(tmp_path))
    for block_bytes in (1, 7):
        with numbered(
            read_blocks(folder, list_hidden_files(folder), block_bytes)
        ) as numbered_df:
            assert values(numbered_df, "line_no", "line") == sorted(expected * 2)
