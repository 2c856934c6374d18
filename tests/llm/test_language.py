from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedloom.errors import UsageError
from feedloom.llm.corpus import read_table
from feedloom.llm.language import identify_languages, train_language_model
from feedloom.llm.ngrams import CharNgrams
from feedloom.llm.queries import document_languages
from tests.builders import values
from tests.llm.builders import (
    assert_extra_columns_unchanged,
    documents,
    get_physical_plan,
    with_clashing_columns,
)
from tests.oracle import get_data_dir


def train_model(spark, *examples):
    return train_language_model(
        spark.createDataFrame(examples, "lang string, text string").coalesce(2)
    )


def test_predicts_language_of_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    predictions_df = (
        document_languages(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "documents"), "doc_id")
    )
    count, accuracy, min_score, max_score = predictions_df.selectExpr(
        "count(*)", "avg(int(lang_pred = lang))", "min(score)", "max(score)"
    ).first()
    assert count > 200 and accuracy >= 0.98 and 0 <= min_score <= max_score <= 1


def test_char_ngrams_stay_within_words_and_include_boundary_markers():
    ngrams = CharNgrams(1, 3, bits=20)
    words = ["<éa>", "<b7>", "<éa>", "<日>"]
    expected_counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del expected_counts["<"], expected_counts[">"]
    buckets, counts = ngrams.bag("Éa, b7 -- éA\n日")
    assert sorted(counts) == sorted(expected_counts.values())

    texts = pa.array([None, "Éa, b7 -- éA\n日 " * 100_000, "", "日"])
    assert ngrams.count(texts[:3])[buckets].tolist() == (100_000 * counts).tolist()
    weights = np.sign(np.arange(ngrams.buckets))[:, None]
    assert ngrams.multiply(texts, weights).ravel().tolist() == [
        0,
        100_000 * counts.sum(),
        0,
        4,
    ]


def test_handles_edge_case_texts_and_does_not_truncate_long_texts(spark):
    model = train_model(
        spark,
        ("en", "the water"),
        ("ru", "вода и хлеб"),
        (None, "the вода"),
        ("en", None),
        ("ru", ""),
    )
    texts = [
        None,
        "",
        "12 + 3!",
        "Water",
        "ВОДА",
        "the water " * 100_000 + "вода и хлеб " * 200_000,
    ]
    docs_df = with_clashing_columns(documents(spark, texts)).withColumn(
        "lang_pred", F.lit(1)
    )
    predictions_df = identify_languages(docs_df, model)
    assert [lang for _, lang in values(predictions_df, "doc_id", "lang_pred")] == [
        "und"
    ] * 3 + ["en", "ru", "ru"]
    assert values(predictions_df.filter("doc_id < 3"), "lang_score") == [0] * 3
    assert "Exchange" not in get_physical_plan(predictions_df)
    assert_extra_columns_unchanged(predictions_df)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs_df = documents(spark, ["same", "same"], [1, 1])
    tied_df = identify_languages(
        docs_df, train_model(spark, ("b", "same"), ("a", "same"))
    )
    assert values(tied_df, "lang_pred", "lang_score") == [("a", 0.5)] * 2
    assert (
        values(identify_languages(docs_df, train_model(spark)), "lang_pred")
        == ["und"] * 2
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(UsageError, match="256 languages"):
        train_language_model(spark.range(257).selectExpr("id AS lang", "'a' AS text"))
