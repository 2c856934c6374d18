from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedloom.plans.workspace import create_jdbc_warehouse
from feedloom.schemas import TWEET
from feedloom.session import default_settings
from tests.builders import at, stored, values


@pytest.fixture(scope="module")
def database(spark):
    return create_jdbc_warehouse(spark)


@pytest.fixture(params=["parquet", "database"])
def reopen(request, warehouse, database):
    """Return a factory that reopens the same table on each call, simulating a job restart."""
    backend = warehouse if request.param == "parquet" else database
    return lambda: backend.table(TWEET.table.sibling(request.function.__name__))


def tweets(spark, *ids):
    return stored(spark, TWEET, *({"id": tweet_id} for tweet_id in ids))


def test_round_trip_preserves_types_and_values(spark, reopen):
    tweets_df = stored(
        spark,
        TWEET,
        {
            "id": 2**63 - 1,
            "text": "🙂é\n" * 20_000,
            "lang": "",
            "retweeted": True,
            "created_at": at(seconds=0.000001),
        },
        {"id": -(2**63), "text": " padded "},
        {},
        {},
    )
    reopen().append(tweets_df)
    assert reopen().read().dtypes == tweets_df.dtypes
    assert values(reopen().read()) == values(tweets_df)


def test_create_starts_empty_and_preserves_existing_rows(spark, reopen):
    assert reopen().create().read().count() == 0
    reopen().append(tweets(spark, 1))
    assert reopen().create().read().count() == 1


def test_append_is_idempotent_only_with_load_id(spark, reopen):
    for _ in range(2):
        reopen().append(tweets(spark, 1), load="first")
        reopen().append(tweets(spark, 2))
    assert values(reopen().read(), "id") == [1, 2, 2]


def test_replace_accepts_rows_derived_from_same_table(spark, reopen):
    table = reopen()
    table.append(tweets(spark, 1, 2, 3))
    table.replace(table.read().filter("id > 1"))
    table.append(tweets(spark, 4))
    assert values(reopen().read(), "id") == [2, 3, 4]


def test_failed_replace_leaves_table_unchanged(spark, reopen):
    reopen().append(tweets(spark, 1))
    failing_df = tweets(spark, 2, 3).withColumn(
        "text", F.when(F.col("id") == 3, F.raise_error("made to fail"))
    )
    with pytest.raises(Exception, match="made to fail"):
        reopen().replace(failing_df.withColumn("text", F.col("text").cast("string")))
    assert values(reopen().read(), "id") == [1]


def test_retry_completes_partial_jdbc_load(spark, database):
    spec = TWEET.table.sibling("partial")
    database.table(spec).append(tweets(spark, 1), load="interrupted")
    database.table(spec).append(tweets(spark, 1, 2), load="interrupted")
    assert values(database.table(spec).read(), "id") == [1, 2]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("even", range(800)),
        ("clustered", [*range(30), *range(2**60, 2**60 + 770 * 4096, 4096)]),
    ],
)
def test_jdbc_read_uses_balanced_range_partitions(spark, database, name, ids):
    table = database.table(TWEET.table.sibling(name))
    table.append(tweets(spark, None, *ids))
    partition_sizes = values(
        table.read().groupBy(F.spark_partition_id()).count(), "count"
    )
    assert (
        len(partition_sizes) == 8
        and sum(partition_sizes) == 801
        and max(partition_sizes) < 1.2 * min(partition_sizes)
    )


def test_jdbc_warehouse_uses_session_config_and_omits_password_from_repr(spark):
    # The URL and password are dummy values; no connection is opened.
    settings = {
        "spark.feedloom.jdbc.url": "jdbc:mysql://db.example/feed",
        "spark.feedloom.jdbc.password": "made-up",
    }
    with default_settings(spark, settings):
        database = create_jdbc_warehouse(spark)
    assert (database.url, database.options) == (
        "jdbc:mysql://db.example/feed",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        warehouse.table(TWEET.table).read()


def test_existing_reader_keeps_snapshot_after_replace(spark, warehouse):
    table = warehouse.table(TWEET.table)
    table.append(tweets(spark, 1))
    snapshot_df = table.read()
    table.replace(tweets(spark, 2))
    assert values(snapshot_df, "id") == [1]
    assert not list(Path(table.location).glob("_staging*"))
