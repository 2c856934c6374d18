"""Plans for analyzing the dataset's retweet graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.analytics import network
from feedloom.models.recommendations import recommend
from feedloom.plans import sql
from feedloom.sources.dataset import FeedData, Inputs, open_inputs


def mutual_retweeters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find pairs of accounts that retweet each other, such as friends or members of a retweet exchange."""
    return network.find_mutual_edges(_load_retweet_edges(open_inputs(spark, inputs)))


MUTUAL_RETWEETERS_SQL = f"""WITH {sql.STORED_CTES},
links AS (
    SELECT r.user_id AS fan, t.user_id AS author, count(*) AS retweets
    FROM retweets r JOIN tweets t ON t.id = r.original_id GROUP BY ALL)
SELECT a.fan AS user_a, b.fan AS user_b, a.retweets AS by_a, b.retweets AS by_b
FROM links a JOIN links b ON b.fan = a.author AND b.author = a.fan WHERE a.fan < b.fan"""


def influence_rank(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each account's PageRank using 20 iterations."""
    return network.compute_influence_scores(
        _load_retweet_edges(open_inputs(spark, inputs))
    )


def retweet_components(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the retweet graph's connected components, separating isolated groups from the main network."""
    return network.find_account_components(
        _load_retweet_edges(open_inputs(spark, inputs))
    )


def retweet_communities(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect communities of accounts that mostly retweet one another."""
    return network.find_account_communities(
        _load_retweet_edges(open_inputs(spark, inputs))
    )


def recommend_authors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """For each account that has posted or retweeted, recommend ten authors it has not retweeted yet."""
    data = open_inputs(spark, inputs)
    return recommend(
        data.tweets().select("user_id").union(data.retweets().select("user_id")),
        _load_retweet_edges(data),
    )


def _load_retweet_edges(data: FeedData) -> DataFrame:
    return network.build_retweet_edges(data.retweets(), data.tweets())
