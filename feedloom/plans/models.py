"""Plans for model training and scoring on the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.dates import start_of_day
from feedloom.models import retweet_odds
from feedloom.models.automation import compute_automation_scores
from feedloom.models.forecast import forecast_day
from feedloom.models.segments import segment_accounts
from feedloom.plans.workspace import create_warehouse
from feedloom.sources.dataset import Inputs, open_inputs
from feedloom.sources.scratch import materialize, make_scratch_path
from feedloom.sources.tables import save


def forecast_window_counts(
    spark: SparkSession, inputs: Inputs, day: date = date(2020, 2, 26)
) -> DataFrame:
    """Return forecast and actual retweet counts for each 15-minute window of ``day``."""
    return forecast_day(open_inputs(spark, inputs).retweets(), day)


def predict_retweeted(
    spark: SparkSession, inputs: Inputs, day: date = date(2020, 2, 22)
) -> DataFrame:
    """Train on tweets created before ``day`` and predict the retweet probability of those created on or after it."""
    data = open_inputs(spark, inputs)
    model_path = make_scratch_path(spark, "model")
    labelled_tweets = materialize(
        retweet_odds.build_labelled_tweets(data.tweets(), data.retweets(), data.users())
    )
    is_training_row = F.col("created_at") < start_of_day(F.lit(day))
    retweet_odds.train(labelled_tweets.filter(is_training_row), model_path)
    return retweet_odds.score(labelled_tweets.filter(~is_training_row), model_path)


def account_segments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign each account to one of eight segments and save the segment centroids and sizes to a table."""
    segmentation = segment_accounts(open_inputs(spark, inputs).users())
    save(create_warehouse(spark), "account_segment", segmentation.segments)
    return segmentation.members


def score_automated_accounts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each account's automation score, from 0 to 1, with its contributing signals."""
    data = open_inputs(spark, inputs)
    return compute_automation_scores(data.users(), data.tweets(), data.retweets())
