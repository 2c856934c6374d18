"""Interaction, client, hashtag and thread reports, built from raw feed fields that the tables do not store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.graph.forest import find_roots
from feedloom.operators.dedupe import first_per_key
from feedloom.operators.skew import HotKeys, join_skewed, materialize_with_hot_keys
from feedloom.operators.statuses import (
    ENTITY_LIST,
    HASHTAG_FIELDS,
    parse_entities,
    hashtags,
    statuses,
)
from feedloom.schemas import FEED_ORDER, ID_STRUCT, Columns, to_struct_ddl

_INTERACTION_FIELDS = {
    "user": ID_STRUCT,
    "retweeted_status": to_struct_ddl({"user": ID_STRUCT}),
    "in_reply_to_user_id": "bigint",
    "entities": to_struct_ddl({"user_mentions": ENTITY_LIST}),
}


def count_interactions(lines: DataFrame) -> DataFrame:
    """Count retweets, replies and mentions per source and target account. Retweets never count as replies or mentions."""

    def build_edge(kind: str, target: Column) -> Column:
        return F.struct(target.alias("target_id"), F.lit(kind).alias("kind"))

    mentioned_users = parse_entities(
        F.col("status.entities.user_mentions"),
        F.lit("$.entities.user_mentions"),
        {"id": "bigint"},
    )
    mention_edges = F.transform(
        mentioned_users, lambda user: build_edge("mention", user["id"])
    )
    post_edges = F.array_union(
        F.array(build_edge("reply", F.col("status.in_reply_to_user_id"))), mention_edges
    )
    original = F.col("status.retweeted_status")
    edges = F.when(
        original.isNotNull(), F.array(build_edge("retweet", original["user"]["id"]))
    ).otherwise(post_edges)

    deduped = _deduplicate_statuses(
        lines, _INTERACTION_FIELDS, source_id=F.col("status.user.id"), edges=edges
    )
    interactions = deduped.select("source_id", F.inline("edges")).dropna()
    return interactions.groupBy("source_id", "target_id", "kind").agg(
        F.count("*").alias("statuses")
    )


def summarize_client_usage(lines: DataFrame) -> DataFrame:
    """Count statuses, retweets and distinct accounts per client ``app``.

    The app name comes from ``source``, usually as the text of an HTML link, and defaults to ``unknown``.
    """
    app_name = F.trim(F.regexp_replace("status.source", "<[^<>]*>", ""))
    deduped = _deduplicate_statuses(
        lines,
        {"source": "string", "user": ID_STRUCT, "retweeted_status": ID_STRUCT},
        app=F.coalesce(F.nullif(app_name, F.lit("")), F.lit("unknown")),
        user_id=F.col("status.user.id"),
        is_retweet=F.isnotnull("status.retweeted_status"),
    )
    return deduped.groupBy("app").agg(
        F.count("*").alias("statuses"),
        F.count_if("is_retweet").alias("retweets"),
        F.count_distinct("user_id").alias("accounts"),
    )


def compute_hashtag_lift(lines: DataFrame, min_statuses: int = 2) -> DataFrame:
    """Compute ``lift`` for hashtag pairs that co-occur in at least ``min_statuses`` statuses.

    Pairs are generated once per distinct hashtag set, however many retweets repeat it, and only from hashtags
    that individually meet the threshold.
    """
    tagged = _deduplicate_statuses(
        lines, HASHTAG_FIELDS, tags=hashtags(F.col("status"))
    ).filter(F.size("tags") > 0)
    tag_sets = tagged.groupBy("tags").agg(
        F.min("id").alias("set_id"), F.count("*").alias("statuses")
    )
    exploded_tags = F.posexplode("tags").alias("place", "hashtag")
    tag_rows, hot_tags = materialize_with_hot_keys(
        tag_sets.select("set_id", "statuses", exploded_tags), "hashtag"
    )
    tagged_count = tag_rows.filter(F.col("place") == 0).agg(F.sum("statuses")).scalar()

    tag_totals = (
        tag_rows.groupBy("hashtag")
        .agg(F.sum("statuses").alias("total"))
        .filter(F.col("total") >= min_statuses)
    )
    frequent_by_set = join_skewed(
        tag_rows, tag_totals, "hashtag", "inner", hot_tags
    ).groupBy("set_id", "statuses")
    pairs = (
        frequent_by_set.agg(
            F.sort_array(F.collect_list(F.struct("hashtag", "total"))).alias("tags")
        )
        .select("statuses", "tags", F.posexplode("tags").alias("place", "a"))
        .select(
            "statuses",
            "a",
            F.explode(F.slice("tags", F.col("place") + 2, F.size("tags"))).alias("b"),
        )
    )
    expected_count = F.col("a.total").cast("double") * F.col("b.total") / tagged_count
    return (
        pairs.withColumn("chance", expected_count)
        .groupBy(
            F.col("a.hashtag").alias("hashtag_a"), F.col("b.hashtag").alias("hashtag_b")
        )
        .agg(
            F.sum("statuses").alias("statuses"),
            (F.sum("statuses") / F.max("chance")).alias("lift"),
        )
        .filter(F.col("statuses") >= min_statuses)
    )


def build_reply_threads(lines: DataFrame) -> DataFrame:
    """Return each post's thread root, depth and thread size.

    A reply is linked to its parent only if the parent is in the input and has a smaller id, which prevents cycles.
    """
    parent_id = F.col("status.in_reply_to_status_id")
    deduped = _deduplicate_statuses(
        lines,
        {"in_reply_to_status_id": "bigint", "retweeted_status": ID_STRUCT},
        parent=F.when(parent_id < F.col("status.id"), parent_id),
        is_post=F.col("status.retweeted_status").isNull(),
    )
    posts, hot_parents = materialize_with_hot_keys(
        deduped.filter("is_post").selectExpr("id AS node", "parent"), "parent"
    )
    replies = find_roots(
        join_skewed(
            posts.dropna(),
            posts.selectExpr("node AS parent"),
            "parent",
            "inner",
            hot_parents,
        )
    )

    threaded_posts = posts.join(replies, "node", "left").select(
        "node",
        F.coalesce("root", "node").alias("root"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )
    with_reply_counts = join_skewed(
        threaded_posts,
        replies.groupBy("root").count(),
        "root",
        hot=HotKeys.of(replies, "root"),
    )
    return with_reply_counts.select(
        F.col("node").alias("id"),
        F.col("root").alias("root_id"),
        "depth",
        (F.coalesce("count", F.lit(0)) + 1).alias("thread_size"),
    )


def _deduplicate_statuses(
    lines: DataFrame, fields: Columns, **columns: Column
) -> DataFrame:
    """Return ``id`` and ``columns`` for the first status per id, in feed order."""
    aliased_columns = (value.alias(name) for name, value in columns.items())
    return first_per_key(
        statuses(lines, fields).select(*FEED_ORDER, "status.id", *aliased_columns),
        ["id"],
        FEED_ORDER,
    )
