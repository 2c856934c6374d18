"""Graph analytics on the retweet network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.analytics.spread import join_originals
from feedloom.graph.communities import find_communities
from feedloom.graph.components import connected_components
from feedloom.graph.pagerank import page_rank


def build_retweet_edges(retweets: DataFrame, tweets: DataFrame) -> DataFrame:
    """Build retweeter-to-author edges weighted by retweet count, excluding self-retweets."""
    with_authors = join_originals(retweets, tweets, "user_id", author_id="user_id")
    non_self_retweets = with_authors.filter(F.col("user_id") != F.col("author_id"))
    pairs = non_self_retweets.groupBy(
        F.col("user_id").alias("source"), F.col("author_id").alias("target")
    )
    return pairs.agg(F.count("*").alias("weight"))


def find_mutual_edges(edges: DataFrame) -> DataFrame:
    """Find pairs of accounts that retweeted each other, with the retweet count in each direction."""
    pairs = edges.groupBy(
        F.least("source", "target").alias("user_a"),
        F.greatest("source", "target").alias("user_b"),
    )
    return pairs.agg(
        F.expr("sum(weight) FILTER (WHERE source < target) AS by_a"),
        F.expr("sum(weight) FILTER (WHERE source > target) AS by_b"),
    ).dropna()


def compute_influence_scores(edges: DataFrame) -> DataFrame:
    """Compute PageRank for each account in the graph. Retweets from widely retweeted accounts count for more."""
    return page_rank(edges).toDF("user_id", "score")


def find_account_components(edges: DataFrame) -> DataFrame:
    """Label each account in the graph with its connected component's smallest account id and size."""
    return connected_components(edges).toDF("user_id", "component_id", "accounts")


def find_account_communities(edges: DataFrame) -> DataFrame:
    """Label each account in the graph with its community's smallest account id and size.

    A community is a group of accounts that mostly retweet each other.
    """
    return find_communities(edges).toDF("user_id", "community_id", "accounts")
