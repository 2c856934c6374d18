"""Predict the probability that a tweet is retweeted, using only features available when it is posted.

A tweet's own counters and its author's later profiles are never read, as they would leak the label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import HOUR, period_of_day
from feedloom.models.profiles import PROFILE_COUNTERS, log_count
from feedloom.operators.dedupe import get_earliest_records
from feedloom.operators.skew import HotKeys, join_skewed

_CATEGORY_HASH_BUCKETS = 256

# Boolean text features and the LIKE pattern that detects each.
_TEXT_FEATURE_PATTERNS = {
    "is_reply": "@%",
    "has_mention": "%@%",
    "has_hashtag": "%#%",
    "has_link": "%://%",
}
_NUMERIC_FEATURES = [
    "log_length",
    *_TEXT_FEATURE_PATTERNS,
    "has_profile",
    "verified",
    *PROFILE_COUNTERS,
]


def build_labelled_tweets(
    tweets: DataFrame, retweets: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the ``id``, ``created_at``, features and ``was_retweeted`` label of each tweet with a timestamp."""
    text_features = {
        name: F.col("text").like(pattern)
        for name, pattern in _TEXT_FEATURE_PATTERNS.items()
    }
    text_features["log_length"] = F.log1p(F.length("text"))
    # Extract the text features first to avoid shuffling the full text.
    tweet_features = get_earliest_records(
        tweets.withColumns(text_features),
        "created_at",
        "user_id",
        "lang",
        *text_features,
    )
    retweeted_ids = (
        retweets.select(F.col("original_id").alias("id"))
        .distinct()
        .withColumn("was_retweeted", F.lit(True))
    )
    labelled = tweet_features.filter(F.col("created_at").isNotNull()).join(
        retweeted_ids, "id", "left"
    )

    author_features = get_earliest_records(users).select(
        F.col("id").alias("user_id"),
        F.lit(True).alias("has_profile"),
        "verified",
        *(log_count(counter).alias(counter) for counter in PROFILE_COUNTERS),
    )
    return join_skewed(
        labelled, author_features, "user_id", hot=HotKeys.of(tweets, "user_id")
    ).select(
        "id",
        "created_at",
        F.col("was_retweeted").isNotNull().alias("was_retweeted"),
        "lang",
        period_of_day("created_at", HOUR).cast("string").alias("hour"),
        *(
            F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name)
            for name in _NUMERIC_FEATURES
        ),
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the output of ``build_labelled_tweets`` and save it to a new directory."""
    if examples.isEmpty():
        raise ValueError("there are no tweets to learn from")
    stages = [
        FeatureHasher(
            inputCols=["lang", "hour"],
            outputCol="categories",
            numFeatures=_CATEGORY_HASH_BUCKETS,
        ),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, "categories"], outputCol="features"
        ),
        LogisticRegression(family="binomial", regParam=0.001, maxIter=30, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(
        examples.withColumn("label", F.col("was_retweeted").cast("double"))
    ).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Return ``id``, ``was_retweeted`` and the saved model's ``probability`` for ``build_labelled_tweets`` rows."""
    scored = PipelineModel.load(model_path).transform(examples)
    return scored.select(
        "id",
        "was_retweeted",
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )
