import random
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedloom.operators.bloom import build_filter, probe_filter
from feedloom.operators.dedupe import get_earliest_records, get_latest_records
from feedloom.operators.deltas import prefilter_by_delta
from feedloom.operators.gaps import find_gaps
from feedloom.operators.ordered import slice_ordered_groups
from feedloom.operators.ranking import get_top_n_per_group
from feedloom.operators.skew import SALT, HotKeys, join_skewed
from feedloom.schemas import TWEET
from feedloom.sources.dataset import Dataset
from tests.builders import at, stored, values


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows, of which a third have key 7 and a sixth have a null key."""
    id_col = F.col("id")
    return spark.range(60_000).withColumn(
        "key", F.when(id_col % 3 == 0, 7).when(id_col % 6 != 1, id_col % 1000)
    )


def test_dedupe_takes_all_columns_from_the_same_row(spark):
    earliest = {"id": 1, "lang": "en"}
    df = stored(
        spark,
        TWEET,
        earliest,
        earliest,
        {"id": 1, "text": "later", "inserted_at": at(1)},
        {"text": "no id"},
    )
    assert values(get_earliest_records(df, "text", "lang")) == [(1, None, "en")]
    assert values(get_latest_records(df, "text", "lang")) == [(1, "later", None)]


def test_dedupe_drops_duplicates_before_shuffle_and_prunes_columns(
    spark, odd_dir, capsys
):
    get_earliest_records(
        Dataset(spark, odd_dir).retweets(), "user_id"
    ).dropna().explain("formatted")
    plan = capsys.readouterr().out
    assert "row_number(), 1, Partial" in plan
    assert "ReadSchema: struct<id:bigint,inserted_at:timestamp,user_id:bigint>" in plan


def test_hot_keys_are_salted_into_small_buckets(skewed):
    hot_keys = HotKeys.of(skewed, "key")
    assert set(hot_keys.pieces) == {7, None}
    assert (
        max(
            values(
                hot_keys.scatter(skewed, "key").groupBy("key", SALT).count(), "count"
            )
        )
        < 60_000 / 12
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, skewed, how):
    dim_df = spark.createDataFrame(
        [(7, "hot"), (7, "twice"), (8, "cold"), (None, "none")],
        "key bigint, note string",
    )
    assert values(join_skewed(skewed, dim_df, "key", how)) == values(
        skewed.join(dim_df, "key", how)
    )


@pytest.mark.parametrize(
    ("key", "hot_keys"), [("key", {7}), ("even_key", set()), ("only_key", {"all"})]
)
def test_ordered_groups_match_window_functions(skewed, key, hot_keys):
    id_col = F.col("id")
    key_columns = {"even_key": id_col % 500, "only_key": F.lit("all")}
    df = skewed.dropna().withColumns(
        {"rare": F.when(id_col % 25_000 == 3, id_col), **key_columns}
    )
    window = Window.partitionBy(key).orderBy("id")
    expected_df = df.withColumns(
        {
            "so_far": F.sum("id").over(window),
            "total": F.sum("id").over(Window.partitionBy(key)),
            "before": F.last("rare", ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": F.lead("id").over(window),
        }
    )
    groups = slice_ordered_groups(df, key, ["id"])
    with_totals = groups.with_running_total("so_far", id_col).with_total(
        "total", id_col
    )
    actual_df = (
        with_totals.with_previous("before", F.col("rare"))
        .with_next("after", id_col)
        .rows
    )
    assert set(HotKeys.of(df, key).pieces) == hot_keys
    assert values(actual_df, *expected_df.columns) == values(expected_df)


@pytest.mark.parametrize(("limit", "kept"), [(2, 20_060), (1, 60_000)])
def test_prefilter_applies_only_when_delta_is_within_broadcast_limit(
    spark, skewed, monkeypatch, limit, kept
):
    monkeypatch.setattr("feedloom.operators.deltas.MAX_BROADCAST_KEYS", limit)
    df = skewed.withColumn(
        "key", F.when(F.col("id") < 20_000, 7).when(F.col("id") < 20_060, 8)
    )
    filtered_df, delta_df = prefilter_by_delta(
        df, spark.range(7, 9).toDF("key"), ["key"]
    )
    assert (filtered_df.count(), filtered_df.join(delta_df, "key").count()) == (
        kept,
        20_060,
    )


@pytest.mark.parametrize("block_bits", [0, 3, 18])
def test_finds_gaps_within_and_between_blocks(spark, block_bits):
    numbers = sorted(random.Random(2).sample(range(-100, 100), 120)) + [10**15]
    df = spark.createDataFrame(
        [("a", n) for n in numbers] + [("b", 5)], "key string, n bigint"
    )
    gaps = values(
        find_gaps(df, ["key"], "n", block_bits),
        "key",
        "first_missing",
        "last_missing",
        "missing",
    )
    assert gaps == [
        ("a", a + 1, b - 1, b - a - 1) for a, b in pairwise(numbers) if b - a > 1
    ]


def test_top_n_limits_rows_before_shuffle(skewed, capsys):
    top_df = get_top_n_per_group(skewed, ["key"], [F.desc("id")], 2)
    assert values(top_df.filter("key = 7"), "position", "id") == [
        (1, 59_997),
        (2, 59_994),
    ]
    top_df.explain()
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in capsys.readouterr().out.splitlines()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_df = build_filter(spark.range(0, 200_000, 2), "id")
    matched_df = probe_filter(spark.range(200_000), "id", bloom_df, "maybe").filter(
        "maybe"
    )
    assert matched_df.filter("id % 2 = 0").count() == 100_000
    assert matched_df.filter("id % 2 = 1").count() < 500
    assert bloom_df.count() < 100_000 / 30


def test_empty_bloom_filter_matches_nothing(spark):
    bloom_df = build_filter(spark.range(0), "id")
    assert (
        values(probe_filter(spark.range(2), "id", bloom_df, "maybe"), "maybe")
        == [False] * 2
    )
