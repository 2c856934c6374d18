"""Tests for the audits on inputs with known results. The malformed documents are synthetic."""

import tracemalloc

from pyspark.sql import functions as F

from feedloom.analytics.conversations import compute_hashtag_lift, count_interactions
from feedloom.audits.feed import profile_json_fields
from feedloom.audits.messages import check_field_quality, preview
from feedloom.audits.tables import compare_with_copy
from feedloom.feed.entities import tweet_entities
from feedloom.schemas import TWEET
from tests.builders import at, lines, message, messages, stored, values


def test_field_profile_distinguishes_json_types_and_skips_non_objects(spark):
    all_types_json = '{"a": 7, "b": 7.0, "c": "7", "d": null, "e": true, "f": [], "g": 1e999, "user": {"k": 1, "k": {}}}'
    profile_df = profile_json_fields(
        lines(spark, all_types_json, '{"a": NaN}', '{"a": 1} x', "[1]", "", '{"a": 8}')
    )
    assert values(profile_df, "parent", "member", "json_type", "lines") == [
        ("status", "a", "number", 2),
        ("status", "b", "number", 1),
        ("status", "c", "string", 1),
        ("status", "d", "null", 1),
        ("status", "e", "boolean", 1),
        ("status", "f", "array", 1),
        ("status", "g", "number", 1),
        ("status", "user", "object", 1),
        ("user", "k", "object", 1),
    ]


def test_field_profile_task_uses_bounded_memory(spark, monkeypatch):
    status = F.to_json(F.struct("id", F.repeat(F.lit("wide 🧵 "), 400).alias("text")))
    lines_40mb_df = spark.range(10_000, numPartitions=1).select(
        F.lit("a").alias("file_name"), status.alias("line")
    )
    map_in_arrow = type(lines_40mb_df).mapInArrow
    peak_accumulator = spark.sparkContext.accumulator(0)

    def map_with_memory_tracing(df, func, schema):
        def trace_memory(batches):
            tracemalloc.start()
            yield from func(batches)
            current_bytes, peak_bytes = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            peak_accumulator.add(peak_bytes - current_bytes)

        return map_in_arrow(df, trace_memory, schema)

    monkeypatch.setattr(type(lines_40mb_df), "mapInArrow", map_with_memory_tracing)
    profile_rows = profile_json_fields(lines_40mb_df).collect()
    assert {row.member: row.lines for row in profile_rows} == {
        "id": 10_000,
        "text": 10_000,
    }
    assert 0 < peak_accumulator.value < 10 << 20


def test_preview_skips_long_run_of_invalid_messages(spark):
    invalid = [message("tweet", b"junk", arrived=minutes) for minutes in range(1, 100)]
    valid = [
        message("tweet", tweet_id, arrived=minutes)
        for tweet_id, minutes in [(1, 0), (2, 200), (3, 300)]
    ]
    assert values(
        preview(messages(spark, *invalid, *valid), "tweet", size=2), "position", "id"
    ) == [(1, 1), (2, 2)]


def test_compare_with_copy_flags_only_days_with_mismatched_rows(spark):
    days = [
        ([{"id": 1}, {"id": 1}, {}], [{}, {"id": 1}, {"id": 1}], True),
        ([{"id": 1, "text": "a"}], [{"id": 1, "text": "b"}], False),
        ([{"id": 1, "text": ""}], [{"id": 1}], False),
        ([{"retweet_count": 5}], [{"favorite_count": 5}], False),
        ([{"id": 1}, {"id": 1}], [{"id": 2}, {"id": 2}], False),
        ([], [{"id": 1}], False),
    ]
    source_df, copy_df = (
        stored(
            spark,
            TWEET,
            *(
                {**row, "inserted_at": at(n * 1440)}
                for n, day in enumerate(days)
                for row in day[side]
            ),
        )
        for side in (0, 1)
    )
    actual = [row[1:] for row in values(compare_with_copy(source_df, copy_df))]
    assert actual == [
        (len(source_rows), len(copy_rows), is_equal)
        for source_rows, copy_rows, is_equal in days
    ]


def test_malformed_entity_does_not_affect_other_entities(spark):
    tags = r'[{"text":"a","i":1,"i":2}, 5, {"x":{"i":1,"i":2},"text":"b"}, {"text":7}]'
    duplicate_keys_json = f'{{"entities":{{"hashtags":{tags},"user_mentions":[{{"id":8,"i":1,"i":2}}]}},"id":1,"user":{{"id":9}}}}'
    double_encoded_json = r'{"id":2,"entities":{"hashtags":["{\"text\":\"c\"}",{"text":"d"}],"urls":"[{}]"}}'
    feed_df = lines(spark, duplicate_keys_json, double_encoded_json)
    assert values(
        compute_hashtag_lift(feed_df, min_statuses=1), "hashtag_a", "hashtag_b"
    ) == [("a", "b")]
    assert values(count_interactions(feed_df)) == [(9, 8, "mention", 1)]
    entities = values(
        tweet_entities(feed_df).filter("kind <> 'mention'"),
        "tweet_id",
        "position",
        "value",
    )
    assert entities == [
        (1, 1, "a"),
        (1, 2, None),
        (1, 3, "b"),
        (1, 4, None),
        (2, 1, None),
        (2, 2, "d"),
    ]


def test_field_quality_distinguishes_strings_from_other_json_types(spark):
    valid = ['"{}"', '"12"', '"true"', '""']
    invalid = ['{"a":1,"a":2}', '[{"a":1,"a":2}]', "12", "-1.5e400", "true"]
    tweets = (
        message("tweet", f'{{"text":{text},"id":1,"lang":"1"}}'.encode())
        for text in [*valid, *invalid, "null"]
    )
    quality_df = check_field_quality(messages(spark, *tweets), "tweet").filter(
        "member IN ('text', 'lang')"
    )
    assert values(quality_df, "member", "messages", "missing", "unreadable") == [
        ("lang", 10, 0, 0),
        ("text", 10, 1, 5),
    ]
