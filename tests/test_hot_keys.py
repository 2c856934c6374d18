"""Check that salting and slicing preserve results. A lowered skew threshold makes most edge-case dataset keys hot."""

import pytest

from feedloom.plans import network
from tests.builders import values
from tests.oracle import query_rows, assert_matches
from tests.test_network import (
    LINKS_SQL,
    reference_connected_components,
    reference_page_rank,
)
from tests.test_plans import PLANS, SQL_BY_PLAN

SALTED_PLANS = [
    "audience_at_retweet_time",
    "coordinated_retweeters",
    "enrich_retweets",
    "hashtag_pairs",
    "reply_threads",
    "retweet_spread",
    "user_profile_history",
    "viral_alerts_stream",
]


def lower_skew_threshold(monkeypatch):
    monkeypatch.setattr("feedloom.operators.skew._MIN_ROWS_PER_PIECE", 1)
    monkeypatch.setattr("feedloom.operators.skew._PIECES_PER_TASK", 16)


@pytest.mark.parametrize("name", SALTED_PLANS)
def test_salted_plan_matches_reference_sql(spark, odd_dir, monkeypatch, name):
    lower_skew_threshold(monkeypatch)
    assert_matches(PLANS[name](spark, odd_dir), odd_dir, SQL_BY_PLAN[name])


def test_graph_plans_match_brute_force(spark, odd_dir, monkeypatch):
    lower_skew_threshold(monkeypatch)
    edges = query_rows(odd_dir, LINKS_SQL)
    assert values(
        network.retweet_components(spark, odd_dir)
    ) == reference_connected_components(edges)
    assert dict(values(network.influence_rank(spark, odd_dir))) == pytest.approx(
        reference_page_rank(edges, 20), rel=1e-9
    )


def test_salting_does_not_change_recommendations(spark, odd_dir, monkeypatch):
    unsalted = values(network.recommend_authors(spark, odd_dir))
    lower_skew_threshold(monkeypatch)
    assert values(network.recommend_authors(spark, odd_dir)) == unsalted != []
