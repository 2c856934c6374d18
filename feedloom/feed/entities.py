"""Extract each tweet's hashtags, mentions and URLs into a child table of the tweet table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.dedupe import first_per_key
from feedloom.operators.statuses import ENTITY_LIST, parse_entities, statuses
from feedloom.schemas import FEED_ORDER, TableSpec, to_struct_ddl

TWEET_ENTITIES = TableSpec(
    "tweet_entity",
    {
        "tweet_id": "bigint",
        "kind": "string",
        "position": "int",
        "value": "string",
        "account_id": "bigint",
    },
    key=("tweet_id", "kind", "position"),
)

# Maps each entity kind to its (array field, value field).
_ENTITY_KINDS = {
    "hashtag": ("hashtags", "text"),
    "mention": ("user_mentions", "screen_name"),
    "url": ("urls", "expanded_url"),
}

_ENTITY_FIELDS = {
    "entities": to_struct_ddl(
        {array_field: ENTITY_LIST for array_field, _ in _ENTITY_KINDS.values()}
    )
}
_TWEET_FIELDS = {
    "id": "bigint",
    **_ENTITY_FIELDS,
    "extended_tweet": to_struct_ddl(_ENTITY_FIELDS),
}


def tweet_entities(lines: DataFrame) -> DataFrame:
    """Return one ``TWEET_ENTITIES`` row per entity from each tweet's first occurrence, embedded or standalone.

    Entities in ``extended_tweet`` take precedence over those of the truncated text. A malformed entity keeps its
    position and has a null value.
    """
    status = F.col("status")
    tweet = F.coalesce(
        status["retweeted_status"], status.dropFields("retweeted_status")
    )
    extended_entities = tweet["extended_tweet"]["entities"]
    json_path = F.concat_ws(
        ".",
        F.lit("$"),
        F.when(status["retweeted_status"].isNotNull(), "retweeted_status"),
        F.when(extended_entities.isNotNull(), "extended_tweet"),
        F.lit("entities."),
    )

    def extract_entities(kind: str, array_field: str, value_field: str) -> Column:
        raw_entities = F.coalesce(extended_entities, tweet["entities"])[array_field]
        return F.transform(
            parse_entities(
                raw_entities,
                F.concat(json_path, F.lit(array_field)),
                {value_field: "string", "id": "bigint"},
            ),
            lambda entity, index: F.struct(
                F.lit(kind).alias("kind"),
                (index + 1).alias("position"),
                entity[value_field].alias("value"),
                F.when(F.lit(kind == "mention"), entity["id"]).alias("account_id"),
            ),
        )

    tweets = statuses(
        lines, {**_TWEET_FIELDS, "retweeted_status": to_struct_ddl(_TWEET_FIELDS)}
    ).select(
        *FEED_ORDER,
        tweet["id"].alias("tweet_id"),
        F.concat(
            *(extract_entities(kind, *fields) for kind, fields in _ENTITY_KINDS.items())
        ).alias("entities"),
    )
    deduplicated = first_per_key(
        tweets.filter(F.isnotnull("tweet_id")), ["tweet_id"], FEED_ORDER
    )
    return deduplicated.select("tweet_id", F.inline("entities"))
