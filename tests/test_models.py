"""Tests for the models, using held-out data and synthetic rows with known results."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedloom.analytics.network import find_account_communities
from feedloom.models import retweet_odds
from feedloom.models.automation import compute_automation_scores
from feedloom.models.forecast import forecast_day
from feedloom.models.profiles import PROFILE_COUNTERS
from feedloom.models.recommendations import recommend
from feedloom.models.segments import segment_accounts
from feedloom.plans import models, network, sql
from feedloom.schemas import RETWEET, TWEET, USERS
from feedloom.sources.dataset import Dataset
from tests.builders import NOON, at, stored, values
from tests.oracle import query_rows, assert_matches, get_data_dir
from tests.test_network import LINKS_SQL, create_edges_df


def test_forecast_beats_constant_baseline(spark):
    data_dir = get_data_dir("sf0.1")
    windows = query_rows(
        data_dir, f"WITH {sql.STORED_CTES} {sql.build_window_count_query('retweets')}"
    )
    counts = {start: count for count, start, _ in windows}
    starts, actual, forecast = map(
        np.array, zip(*values(models.forecast_window_counts(spark, data_dir)))
    )
    assert len(set(starts)) == 96 and list(actual) == [
        counts.get(start, 0) for start in starts
    ]

    baseline = sum(
        count for start, count in counts.items() if -14 <= (start - starts[0]).days < 0
    ) / (14 * 96)
    assert forecast.min() >= 0
    assert np.linalg.norm(forecast - actual) <= 0.9 * np.linalg.norm(baseline - actual)


def test_forecast_ignores_data_from_target_day(spark):
    rows = [{"id": n, "created_at": at(-15 * n)} for n in range(2000)]
    spike = [{"id": -n, "created_at": NOON} for n in range(1, 500)]
    for retweets_df in (
        stored(spark, RETWEET, *rows),
        stored(spark, RETWEET, *rows, *spike),
    ):
        assert (
            values(forecast_day(retweets_df, date(2020, 2, 27)), "forecast")
            == [1.0] * 96
        )


def test_retweet_prediction_beats_random_baseline(spark):
    data_dir = get_data_dir("sf0.01")
    result_df = models.predict_retweeted(spark, data_dir)
    holdout_sql = f"""WITH {sql.STORED_CTES}
        SELECT id, EXISTS (FROM stored_retweets r WHERE r.original_id = tweets.id) AS was_retweeted
        FROM tweets WHERE created_at >= TIMESTAMPTZ '2020-02-22 00:00:00+00'"""
    assert_matches(result_df.drop("probability"), data_dir, holdout_sql)

    scored = pd.DataFrame(values(result_df), columns=result_df.columns)
    positives = scored.was_retweeted.sum()
    rank_sum = scored.probability.rank()[scored.was_retweeted].sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(scored) - positives)
    )
    assert scored.probability.between(0, 1).all() and auc >= 0.65


def test_features_do_not_leak_future_data(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    later_tweets = data.tweets().withColumns(
        dict.fromkeys(["retweet_count", "favorite_count"], F.lit(999))
    )
    later_users = data.users().withColumns(
        {"followers_count": F.lit(999), "inserted_at": F.current_timestamp()}
    )
    before = retweet_odds.build_labelled_tweets(
        data.tweets(), data.retweets(), data.users()
    )
    after = retweet_odds.build_labelled_tweets(
        later_tweets, data.retweets().limit(0), data.users().unionByName(later_users)
    )
    assert values(before.drop("was_retweeted")) == values(after.drop("was_retweeted"))


def test_segments_are_compact_and_report_centroid_distances(spark, any_dir):
    features_sql = ", ".join(
        f"ln(1 + greatest({counter}, 0))" for counter in PROFILE_COUNTERS
    )
    accounts = query_rows(
        any_dir,
        f"WITH {sql.STORED_CTES} SELECT id, {features_sql} FROM users ORDER BY id",
    )
    ids, segments, distances = map(
        np.array, zip(*values(models.account_segments(spark, any_dir)))
    )
    assert list(ids) == [row[0] for row in accounts] and set(segments) == set(range(8))

    points = np.array([row[1:] for row in accounts])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), segments], abs=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.9
    assert np.sum(distances**2) <= 0.5 * np.sum((points - points.mean(axis=0)) ** 2)


@pytest.mark.parametrize("accounts", [0, 1, 3])
def test_fewer_accounts_than_segments(spark, accounts):
    segmentation = segment_accounts(
        stored(spark, USERS, *({"id": n, "listed_count": -n} for n in range(accounts)))
    )
    assert values(segmentation.members) == [(n, 0, 0.0) for n in range(accounts)]
    assert sum(values(segmentation.segments, "accounts")) == accounts


def test_fewer_distinct_profiles_than_segments(spark):
    segmentation = segment_accounts(
        stored(spark, USERS, *({"id": n, "listed_count": n % 2} for n in range(20)))
    )
    assert values(segmentation.segments, "accounts") == [10, 10]
    assert values(segmentation.members, "distance") == pytest.approx([0] * 20)


def test_recommendations_beat_popularity_baseline_on_held_out_edges(spark):
    rng = random.Random(5)
    edges = query_rows(get_data_dir("sf0.01"), LINKS_SQL)
    held_out = {edge[:2] for edge in rng.sample(edges, len(edges) // 5)}
    train_edges = [edge for edge in edges if edge[:2] not in held_out]
    known = defaultdict(set)
    for account, author, _ in train_edges:
        known[account] |= {account, author}

    edges_df = create_edges_df(spark, train_edges)
    recommended = values(
        recommend(edges_df.select(F.col("source").alias("user_id")), edges_df),
        "user_id",
        "author_id",
    )
    popular = [
        author
        for author, _ in Counter(author for _, author, _ in train_edges).most_common()
    ]
    baseline = {
        (a, author)
        for a in known
        for author in [other for other in popular if other not in known[a]][:10]
    }
    assert Counter(account for account, _ in recommended) == dict.fromkeys(known, 10)
    assert not any(author in known[account] for account, author in recommended)
    assert len(held_out & set(recommended)) > 1.3 * len(held_out & baseline)


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(9)
    pairs = {
        (a, a // 60 * 60 + min(rng.randrange(60), rng.randrange(60)))
        for a in range(180)
        for _ in range(6)
    }
    edges = {
        (a, b) for a, b in pairs | {(0, author) for author in range(150)} if a != b
    }
    edges_df = create_edges_df(spark, [(*edge, 1) for edge in edges])
    community = {
        account: community_id
        for account, community_id, _ in values(find_account_communities(edges_df))
    }
    in_degree = Counter(author for _, author in edges)
    sizes = Counter(community.values())
    local_in_degree = Counter((community[account], author) for account, author in edges)

    def get_top_authors(account):
        group = community.get(account)
        candidates = [
            author
            for author in in_degree
            if author != account and (account, author) not in edges
        ]
        scores = {
            author: max(
                in_degree[author] / 181,
                local_in_degree[group, author] / max(sizes[group], 1),
            )
            for author in candidates
        }
        return sorted(candidates, key=lambda author: (-scores[author], author))[:10]

    expected = [
        (account, *entry)
        for account in range(181)
        for entry in enumerate(get_top_authors(account), start=1)
    ]
    assert (
        values(recommend(spark.range(181).toDF("user_id"), edges_df).drop("score"))
        == expected
    )


def test_recommends_all_unseen_authors_in_small_network(spark, odd_dir):
    edges = {edge[:2] for edge in query_rows(odd_dir, LINKS_SQL)}
    accounts_sql = "SELECT user_id FROM stored_tweets UNION SELECT user_id FROM stored_retweets EXCEPT SELECT NULL"
    account_ids = [account for (account,) in query_rows(odd_dir, accounts_sql)]
    candidates = {
        (account, author)
        for account in account_ids
        for _, author in edges
        if author != account
    }
    assert values(
        network.recommend_authors(spark, odd_dir), "user_id", "author_id"
    ) == sorted(candidates - edges)


def test_retweet_bot_scores_far_above_human(spark):
    rng = random.Random(6)
    bot = {
        "id": 1,
        "created_at": at(-10 * 1440),
        "statuses_count": 9000,
        "friends_count": 900,
        "followers_count": 3,
    }
    human = {"id": 2, "created_at": at(-3000 * 1440), "statuses_count": 4000}
    human |= {"friends_count": 200, "followers_count": 250}
    retweets = [{"id": n, "user_id": 1, "created_at": at(20 * n)} for n in range(500)]
    tweets = [
        {"id": n, "user_id": 2, "created_at": at(n // 3 * 1440 + rng.uniform(0, 600))}
        for n in range(60)
    ]
    users_df = stored(spark, USERS, bot, human, {"id": 3})
    tables = users_df, stored(spark, TWEET, *tweets), stored(spark, RETWEET, *retweets)
    scores = dict(values(compute_automation_scores(*tables), "user_id", "score"))
    assert scores[1] > 0.8 and scores[2] < 0.2 and scores[3] == 0


def test_different_bot_types_rank_above_humans(spark):
    rng, days = random.Random(7), range(10)

    def generate_human():
        start_hour = rng.uniform(0, 24)
        hours = rng.uniform(6, 16)
        daily_posts = rng.choice([1, 1, 2, 4, 8, 15])
        times = [
            day * 1440 + 60 * (start_hour + rng.uniform(0, hours))
            for day in days
            for _ in range(daily_posts)
        ]
        age = rng.choice([20, 200, 1000, 4000])
        return (
            times,
            rng.random(),
            age,
            age * daily_posts,
            rng.randrange(20, 900),
            rng.randrange(20, 2000),
        )

    def generate_post_times(count, hours):
        return [
            day * 1440 + rng.uniform(0, 60 * hours)
            for day in days
            for _ in range(count)
        ]

    # Fields: post times in minutes, retweet ratio, account age in days, lifetime statuses, friends, followers.
    bots = [
        (range(0, 14_400, 60), 0, 3000, 72_000, 0, 9000),
        (generate_post_times(40, 24), 1, 900, 36_000, 300, 300),
        (
            [day * 1440 + 10 * n for day in days for n in range(48)],
            0.5,
            1500,
            72_000,
            500,
            400,
        ),
        (generate_post_times(60, 12), 0.9, 12, 700, 2000, 5),
    ]
    users, tweets, retweets = [], [], []
    for account, (times, retweet_ratio, age, *counters) in enumerate(
        bots + [generate_human() for _ in range(150)]
    ):
        profile = dict(
            zip(["statuses_count", "friends_count", "followers_count"], counters)
        )
        users.append({"id": account, "created_at": at(-age * 1440), **profile})
        for minutes in times:
            posts = retweets if rng.random() < retweet_ratio else tweets
            posts.append(
                {"id": len(posts), "user_id": account, "created_at": at(minutes)}
            )
    tables = (
        stored(spark, USERS, *users),
        stored(spark, TWEET, *tweets),
        stored(spark, RETWEET, *retweets),
    )
    ranked = values(compute_automation_scores(*tables), "score", "user_id")
    assert {account for _, account in ranked[-len(bots) :]} == set(range(len(bots)))


def test_every_account_gets_a_score_between_0_and_1(spark, any_dir):
    accounts_sql = f"""WITH {sql.STORED_CTES}
        SELECT id FROM users UNION SELECT user_id FROM tweets UNION SELECT user_id FROM retweets EXCEPT SELECT NULL"""
    scores = values(models.score_automated_accounts(spark, any_dir).drop("posts"))
    assert [row[:1] for row in scores] == sorted(query_rows(any_dir, accounts_sql))
    assert all(0 <= signal <= 1 for _, *signals in scores for signal in signals)
