"""Compare each approximate result with the exact result."""

from bisect import bisect_left, bisect_right

import pytest

from feedloom.plans import estimates, sql
from tests.builders import values
from tests.oracle import query_rows, get_data_dir


@pytest.fixture(params=["sf0.1", "odd rows"])
def folder(request, odd_dir):
    """Return the dataset directory. The larger dataset's cardinality exceeds the range where sketches are exact."""
    return odd_dir if request.param == "odd rows" else get_data_dir(request.param)


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_active_accounts(spark, folder):
    exact_sql = f"""
        SELECT {sql.time_bucket("created_at")} AS start, start + INTERVAL 15 MINUTE, count(DISTINCT user_id)
        FROM (FROM stored_tweets UNION ALL BY NAME FROM stored_retweets)
        WHERE id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    expected = [
        (start, end, approx_count(accounts))
        for start, end, accounts in query_rows(folder, exact_sql)
    ]
    assert values(estimates.approx_active_accounts(spark, folder)) == expected


def test_weekly_retweeters(spark, folder):
    exact_sql = f"""
        WITH seen AS (
            SELECT DISTINCT coalesce(lang, 'und') AS lang, {sql.day("created_at")} AS day, user_id
            FROM stored_retweets WHERE id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL)
        SELECT d.lang, d.day, count(*) FILTER (s.day = d.day), count(DISTINCT user_id)
        FROM (SELECT DISTINCT lang, day FROM seen) d JOIN seen s ON s.lang = d.lang AND d.day - s.day BETWEEN 0 AND 6
        GROUP BY ALL ORDER BY ALL"""
    expected = [
        (lang, day, approx_count(daily), approx_count(weekly))
        for lang, day, daily, weekly in query_rows(folder, exact_sql)
    ]
    assert values(estimates.approx_weekly_retweeters(spark, folder)) == expected


def test_delay_quantiles(spark, folder):
    exact_sql = f"""WITH {sql.STORED_CTES},
        delays AS (
            SELECT {sql.day("r.created_at")} AS day, floor(epoch(r.created_at)) - floor(epoch(t.created_at)) AS delay
            FROM retweets r JOIN tweets t ON t.id = r.original_id)
        SELECT day, list(delay ORDER BY delay) FROM delays WHERE delay >= 0 GROUP BY day ORDER BY day"""
    actual = values(estimates.approx_retweet_delay_quantiles(spark, folder))
    expected = query_rows(folder, exact_sql)
    assert [row[:2] for row in actual] == [
        (day, len(delays)) for day, delays in expected
    ]
    for (_, count, *quantiles), (_, delays) in zip(actual, expected):
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in delays
            assert bisect_left(delays, estimate) / count - 0.005 <= probability
            assert probability <= bisect_right(delays, estimate) / count + 0.005


def test_heavy_hitter_originals(spark, folder):
    exact_sql = "SELECT original_id, count(id) FROM stored_retweets WHERE original_id IS NOT NULL GROUP BY ALL"
    exact_counts = dict(query_rows(folder, exact_sql))
    error_bound = sum(exact_counts.values()) / 1000
    approx_counts = dict(values(estimates.approx_heavy_originals(spark, folder)))
    assert {key for key in exact_counts if exact_counts[key] >= 2 * error_bound} <= set(
        approx_counts
    )
    assert all(
        exact_counts[key] >= error_bound
        and abs(exact_counts[key] - approx_counts[key]) <= error_bound
        for key in approx_counts
    )


def test_seen_tweet_filter(spark, folder):
    exact_sql = f"{sql.WITH_MESSAGES}, {sql.STORED_CTES} SELECT id, id IN (SELECT id FROM tweets) FROM new_tweets ORDER BY id"
    is_stored = dict(query_rows(folder, exact_sql))
    actual = values(estimates.approx_seen_tweet_filter(spark, folder))
    assert [tweet_id for tweet_id, _ in actual] == list(is_stored)
    assert all(
        might_contain for tweet_id, might_contain in actual if is_stored[tweet_id]
    )
    false_positive_flags = [
        might_contain for tweet_id, might_contain in actual if not is_stored[tweet_id]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3
