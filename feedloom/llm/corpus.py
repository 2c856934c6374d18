"""Table access and preprocessing configuration for the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.mixing import OTHER, Domain
from feedloom.llm.toxicity import ToxicityModel, train_toxicity_model

# URL filter rules as (host, path, action).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Gambling, pharmacy, adult, spam and tracking sites, under each top-level domain they use.
BLOCKED_DOMAINS = [
    f"{site}.example.{tld}"
    for site in (
        "casino-win",
        "free-bets",
        "cheap-pills",
        "adult-x",
        "spam-farm",
        "ads-track",
    )
    for tld in ("com", "net", "org")
]

# The target data mixture. Sources not listed under any domain are treated as web text.
_LANGUAGES = {"en": 50, "de": 17, "fr": 17, "es": 15, OTHER: 1}
RECIPE = {
    "web": Domain(
        40, _LANGUAGES, {"src0": 3, **{f"src{n}": 1 for n in range(1, 8)}, OTHER: 1}
    ),
    "books": Domain(30, _LANGUAGES, {f"src{n}": 1 for n in range(8, 12)}),
    "news": Domain(20, _LANGUAGES, {f"src{n}": 1 for n in range(12, 16)}),
    "forums": Domain(10, _LANGUAGES, {f"src{n}": 1 for n in range(16, 20)}),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def held_out_for_language() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return _fold(4) == 2


def held_out_for_toxicity() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from toxicity model training."""
    return _fold(5) == 0


def corpus_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labelled documents, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~held_out_for_toxicity())
    return train_toxicity_model(read_table(spark, folder, "documents"), labels)


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
