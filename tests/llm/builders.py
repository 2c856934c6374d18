"""Builders for small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = [
    "key",
    "doc",
    "bytes",
    "count",
    "position",
    "leaf",
    "order",
    "node",
    "digest",
    "_salt",
    "a.b",
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouéü"]


def generate_text(seed: object, num_words: int) -> str:
    """Generate a text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build a DataFrame of documents from ``texts``, numbered from 0 unless ``ids`` are given."""
    rows = [
        (doc_id, text, "en", "src0", text and len(text) or 0)
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_COLUMNS).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with collision-prone names that operators must tolerate and leave unchanged."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def assert_extra_columns_unchanged(df: DataFrame) -> None:
    """Assert that each column added by ``with_clashing_columns`` appears exactly once with its original value."""
    extra_columns_df = df.select(*(f"`{name}`" for name in CLASHING_NAMES))
    assert {tuple(row) for row in extra_columns_df.collect()} == {tuple(CLASHING_NAMES)}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
