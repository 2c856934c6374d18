"""Union several stored tables into one DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.dedupe import get_earliest_records
from feedloom.schemas import TOPICS, get_topic
from feedloom.sources.tables import Catalog


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_per_topic(
    catalog: Catalog,
    transform: Callable[[DataFrame], DataFrame],
    topics: Iterable[str] = TOPICS,
) -> DataFrame:
    """Apply ``transform`` to each topic's table and union the results, with ``topic`` as the first column."""
    return union_all(
        transform(catalog.table(get_topic(name).table).read()).select(
            F.lit(name).alias("topic"), "*"
        )
        for name in topics
    )


def union_posts(tweets: DataFrame, retweets: DataFrame, *columns: str) -> DataFrame:
    """Return ``id``, ``columns`` and ``is_retweet`` from the earliest-inserted row of each stored tweet and retweet."""
    return union_all(
        get_earliest_records(df, *columns).withColumn("is_retweet", F.lit(is_retweet))
        for df, is_retweet in ((tweets, False), (retweets, True))
    )
