"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.errors import UsageError
from feedloom.llm.arrays import softmax
from feedloom.llm.frames import share, temp_column_name
from feedloom.llm.ngrams import CharNgrams

UNDETERMINED = "und"
NGRAMS = CharNgrams(shortest=1, longest=4, bits=16)
# Limit on languages * buckets. Caps the data collected and broadcast: 256 languages and 64 MB by default.
MAX_MODEL_CELLS = 1 << 24


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model holding the sorted languages, their log priors and per-bucket log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: CharNgrams

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of the most likely ``language`` and its posterior ``probability`` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages:
            log_joint = (
                self.log_priors
                + self.ngrams.multiply(texts, self.log_probabilities)[has_letter]
            )
            labels[has_letter] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_letter] = softmax(log_joint).max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["language", "probability"]
        )


def train_language_model(
    examples: DataFrame, ngrams: CharNgrams = NGRAMS, smoothing: float = 0.05
) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    Counts are pre-aggregated per task, so a dominant language shuffles no more data than a rare one.
    ``smoothing`` is the interpolation weight of the mean distribution over all languages. It keeps an n-gram unseen
    in one language from ruling that language out, and an n-gram unseen in all of them from favouring any.
    """
    examples = examples.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), "text"
    )
    max_languages = MAX_MODEL_CELLS // ngrams.buckets
    docs_per_language = dict(
        examples.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(docs_per_language) > max_languages:
        raise UsageError(
            f"{ngrams.buckets} buckets allow for {max_languages} languages; choose n-grams with fewer bits"
        )
    languages = list(docs_per_language)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                totals[lang] = totals.get(lang, 0) + ngrams.count(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
        for lang, counts in totals.items():
            nonzero_buckets = np.flatnonzero(counts)
            cells = (nonzero_buckets * len(languages) + languages.index(lang)).astype(
                np.int32
            )
            yield pa.record_batch({"cell": cells, "count": counts[nonzero_buckets]})

    counts_df = (
        examples.mapInArrow(count_ngrams, "cell int, count bigint")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    cells = counts_df.toArrow()
    counts = np.zeros((ngrams.buckets, len(languages)), np.float32)
    counts.flat[cells["cell"].to_numpy()] = cells["count"].to_numpy()

    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    background = (frequencies.sum(axis=1, keepdims=True) + 1 / ngrams.buckets) / (
        len(languages) + 1
    )
    log_probabilities = np.log((1 - smoothing) * frequencies + smoothing * background)
    log_probabilities[0] = 0
    doc_counts = np.array(list(docs_per_language.values()), float)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities, ngrams
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its posterior probability ``lang_score``, using only each row's full ``text``.

    Texts that are null or contain no letters get ``und`` and a score of 0, as do all texts if the model has no
    languages. Ties go to the language whose name sorts first.
    """
    get_model = share(docs.sparkSession, model)
    result_col = temp_column_name()
    predict_udf = F.arrow_udf(
        lambda texts: get_model().predict(texts), "language string, probability double"
    )
    columns = {
        "lang_pred": F.col(result_col)["language"],
        "lang_score": F.col(result_col)["probability"],
    }
    return (
        docs.withColumn(result_col, predict_udf("text"))
        .withColumns(columns)
        .drop(result_col)
    )
