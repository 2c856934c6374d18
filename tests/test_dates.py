from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from feedloom.functions import dates
from tests.oracle import as_tuples


def apply_column_function(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [value for value, in as_tuples(df.select(function(F.col("value"))))]


def test_parse_feed_date_applies_offset_and_ignores_weekday(spark):
    texts = [
        "Sat Feb 29 08:05:00 +0530 2020",
        "Mon Feb 29 08:05:00 -0800 2020",
        "Wed Dec 31 23:59:00 +0000 1969",
    ]
    assert apply_column_function(spark, dates.parse_feed_date, texts) == [
        datetime(2020, 2, 29, 2, 35, tzinfo=UTC),
        datetime(2020, 2, 29, 16, 5, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]


def test_invalid_dates_parse_to_null(spark):
    invalid = [
        None,
        "",
        "yesterday",
        "Sun Feb 30 10:00:00 +0000 2020",
        "Sat Feb 29 24:00:00 +0000 2020",
    ]
    invalid += [
        "Sat Feb 29 08:05:00 +9900 2020",
        "Sat Feb 29 08:05:00 +0000 2020\n",
        "2020-02-30 10:00:00.000000",
    ]
    invalid += [
        "2020-02-29 10:00:00",
        "2020-02-29 10:00:60.000000",
        "2020-02-29T10:00:00.000000",
    ]
    assert set(
        apply_column_function(
            spark, dates.parse_feed_date, [*invalid, "2020-02-29 10:00:00.000000"]
        )
    ) == {None}
    assert set(
        apply_column_function(
            spark,
            dates.parse_message_date,
            [*invalid, "Sat Feb 29 08:05:00 +0000 2020"],
        )
    ) == {None}


def test_message_dates_round_trip(spark):
    dst_gap = "2019-03-10 02:30:00.000000"
    dst_overlap = "2019-11-03 04:00:00.000001"
    texts = [dst_gap, dst_overlap]
    texts += ["1969-12-31 23:59:59.999999", "0001-01-01 00:00:00.500000"]
    assert (
        apply_column_function(
            spark,
            lambda text: dates.format_message_date(dates.parse_message_date(text)),
            texts,
        )
        == texts
    )


def test_time_buckets_are_start_inclusive_and_handle_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
    ]
    bucket_starts = apply_column_function(
        spark,
        lambda ts: dates.floor_time(ts, dates.QUARTER_HOUR),
        timestamps,
        "timestamp",
    )
    assert bucket_starts == [datetime(1969, 12, 31, 23, 45, tzinfo=UTC), timestamps[1]]
    assert apply_column_function(spark, dates.utc_day, timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]
