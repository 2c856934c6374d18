"""Recommend authors that an account has not retweeted yet, but similar accounts have.

An author's score for an account is the share of the account's community that retweeted the author, or the share
of the whole network if that is greater. The latter also covers cold-start accounts with no retweets. Each community
therefore has a single author ranking, and an account's top N new authors are within the first N ranks plus the
number it has already retweeted. The cost of the exact top N thus scales with the number of edges, whereas scoring
every author for every account would require a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.analytics.network import find_account_communities
from feedloom.operators.ordered import slice_ordered_groups
from feedloom.operators.ranking import get_top_n_per_group
from feedloom.operators.skew import HotKeys, join_skewed, materialize_with_hot_keys
from feedloom.operators.stored import union_all
from feedloom.sources.scratch import materialize

_GLOBAL_GROUP = "everyone"
_AUTHORS_PER_PAGE = 16


def recommend(accounts: DataFrame, edges: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` new authors for each ``user_id`` in ``accounts``, with their ``position`` and ``score``."""
    edges, hot_accounts = materialize_with_hot_keys(edges, "source")
    retweeted_authors = edges.selectExpr("source AS user_id", "target AS author_id")
    memberships, hot_groups = materialize_with_hot_keys(
        _build_group_memberships(accounts, edges), "crowd"
    )

    retweeter_counts = (
        join_skewed(retweeted_authors, memberships, "user_id", "inner", hot_accounts)
        .groupBy("crowd", "author_id")
        .count()
    )
    pages = materialize(_build_ranking_pages(retweeter_counts))
    requests, hot_pages = materialize_with_hot_keys(
        _build_page_requests(memberships, hot_groups, pages, retweeted_authors, top_n),
        "page",
    )
    requested_pages = join_skewed(
        requests, pages.select("page", "authors"), "page", "inner", hot_pages
    )
    ranked_authors = requested_pages.select(
        "user_id", "members", "depth", F.inline("authors")
    ).filter("place <= depth")

    # Already-retweeted authors are added with a null score, which excludes them from the account's recommendations.
    candidates = union_all(
        [
            ranked_authors.selectExpr(
                "user_id", "author_id", "count / members AS score"
            ),
            retweeted_authors,
        ]
    )
    scored = candidates.groupBy("user_id", "author_id").agg(
        F.max("score").alias("score"), F.every(F.isnotnull("score")).alias("is_new")
    )
    new_authors = scored.filter("is_new AND user_id <> author_id")
    top_authors = get_top_n_per_group(
        new_authors, ["user_id"], [F.desc("score"), "author_id"], top_n
    )
    return top_authors.select("user_id", "position", "author_id", "score")


def _build_group_memberships(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each account to its community, if any, and the global group. Flag requested accounts as ``wanted``."""
    requested_accounts = (
        accounts.select("user_id").dropna().distinct().withColumn("wanted", F.lit(True))
    )
    groups = F.array_compact(
        F.array(F.col("community_id").cast("string"), F.lit(_GLOBAL_GROUP))
    )
    members = find_account_communities(edges).join(
        requested_accounts, "user_id", "full"
    )
    return members.select("user_id", "wanted", F.explode(groups).alias("crowd"))


def _build_ranking_pages(retweeter_counts: DataFrame) -> DataFrame:
    """Rank each group's authors (``place``) by descending retweeter ``count`` and split them into fixed-size pages."""
    ordered_groups = slice_ordered_groups(
        retweeter_counts.withColumn("falling", -F.col("count")),
        "crowd",
        ["falling", "author_id"],
    )
    ranked = ordered_groups.with_running_total("place", F.lit(1)).rows
    page = F.concat_ws(":", "crowd", F.ceil(F.col("place") / _AUTHORS_PER_PAGE)).alias(
        "page"
    )
    return ranked.groupBy("crowd", page).agg(
        F.collect_list(F.struct("place", "author_id", "count")).alias("authors")
    )


def _build_page_requests(
    memberships: DataFrame,
    hot_groups: HotKeys,
    pages: DataFrame,
    retweeted_authors: DataFrame,
    top_n: int,
) -> DataFrame:
    """List the ranking pages each account needs, to a ``depth`` that allows excluding itself and retweeted authors."""
    page_counts = pages.groupBy("crowd").agg(F.count("*").alias("pages"))
    group_stats = (
        memberships.groupBy("crowd")
        .agg(F.count("*").alias("members"))
        .join(page_counts, "crowd")
    )
    requested_memberships = join_skewed(
        memberships.filter("wanted"), group_stats, "crowd", "inner", hot_groups
    )
    with_author_counts = requested_memberships.join(
        retweeted_authors.groupBy("user_id").count(), "user_id", "left"
    )
    depth = F.zeroifnull("count") + top_n + 1
    page_numbers = F.sequence(
        F.lit(1), F.least("pages", F.ceil(depth / _AUTHORS_PER_PAGE))
    )
    return with_author_counts.withColumn("number", F.explode(page_numbers)).select(
        "user_id",
        "members",
        depth.alias("depth"),
        F.concat_ws(":", "crowd", "number").alias("page"),
    )
