"""A fastText-style toxicity classifier: mean-pooled subword embeddings and a linear softmax (Joulin et al., 2017).

Subwords are character n-grams, so a misspelling unseen in training still shares embeddings with the original word.
The model is trained on a bounded sample and scores full texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.arrays import softmax
from feedloom.llm.frames import bounded_sample, share
from feedloom.llm.memory import releases_memory
from feedloom.llm.ngrams import CharNgrams
from feedloom.operators.stored import union_all
from feedloom.sources.scratch import materialize

SUBWORDS = CharNgrams(shortest=4, longest=6, bits=20)
THRESHOLD = 0.5
MAX_EXAMPLES_PER_LABEL = 20_000
MAX_BYTES_PER_LABEL = 8 << 20

_LABELS = (0, 1)
# Number of zero vectors included in every mean, so that one spurious subword cannot dominate a short text.
_PADDING = 200
_BATCH_SIZE = 32
_MIN_STEPS = 150
# Each embedding is averaged with thousands of others, so it needs a much higher learning rate than the output layer.
_EMBEDDING_RATE = 300.0
_OUTPUT_RATE = 0.1
_BIAS_RATE = 0.2
_TESTED_OCCURRENCES = 3
_STRONG_EVIDENCE = 30
_NEGLIGIBLE_RATE = 1e-3
_BUCKETS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class ToxicityModel:
    """One embedding per ``subwords`` hash bucket, plus the weights and biases of the clean/toxic softmax layer."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    subwords: CharNgrams


@releases_memory
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_label: int = MAX_EXAMPLES_PER_LABEL,
    max_bytes_per_label: int = MAX_BYTES_PER_LABEL,
) -> ToxicityModel:
    """Train a model on the full texts in ``docs``, joined on ``doc_id`` to the 0/1 ``toxic`` column of ``labels``.

    Each class is sampled deterministically within both limits, so the majority class does not dominate. Null or
    invalid labels are ignored, as are labels whose text is missing, null or larger than 1/16 of the byte limit.
    Texts are deduplicated so that a heavily repeated one cannot make its incidental words look predictive.
    """
    labels = (
        labels.select("doc_id", F.col("toxic").try_cast("int").alias("toxic"))
        .dropna()
        .distinct()
    )
    class_counts = dict(
        labels.filter(F.col("toxic").isin(*_LABELS)).groupBy("toxic").count().collect()
    )
    sampled = union_all(
        bounded_sample(
            labels.filter(F.col("toxic") == label),
            class_counts.get(label, 0),
            max_examples_per_label,
        )
        for label in _LABELS
    )
    texts = docs.select("doc_id", "text").filter(
        F.octet_length("text") <= max_bytes_per_label // 16
    )
    examples = materialize(
        texts.join(F.broadcast(sampled), "doc_id")
        .drop("doc_id")
        .withColumn("draw", F.xxhash64("*"))
    )

    # Apply the byte limit using only the text sizes, so that text beyond the limit is never shuffled or collected.
    text_sizes = examples.select(
        "toxic", "draw", F.octet_length("text").alias("size")
    ).distinct()
    running_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
    selected = (
        text_sizes.withColumn("total", running_bytes)
        .filter(F.col("total") <= max_bytes_per_label)
        .select("draw")
    )
    return fit_toxicity_model(
        *_collect_sample(
            examples.join(F.broadcast(selected), "draw", "left_semi").distinct()
        )
    )


def fit_toxicity_model(
    texts: Sequence[str],
    labels: np.ndarray,
    subwords: CharNgrams = SUBWORDS,
    dimensions: int = 8,
    epochs: int = 3,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer with AdaGrad, using balanced class weights.

    If either class has no examples, the model predicts a constant score, which is high only if all examples are toxic.
    """
    rng = np.random.default_rng(0)
    output = rng.normal(size=(dimensions, len(_LABELS))).astype(np.float32)
    output /= np.linalg.norm(np.diff(output))
    model = ToxicityModel(
        np.zeros((subwords.buckets, dimensions), np.float32),
        output,
        np.zeros(2),
        subwords,
    )
    class_counts = np.bincount(labels, minlength=len(_LABELS))
    if not class_counts.all():
        model.bias[class_counts.argmax()] = np.log(class_counts.sum() + 2)
        return model

    trainer = _AdaGradTrainer(model, texts, labels)
    batch_size = min(_BATCH_SIZE, len(labels))
    num_steps = max(epochs * len(labels) // batch_size, _MIN_STEPS)
    order = np.concatenate(
        [
            rng.permutation(len(labels))
            for _ in range(num_steps * batch_size // len(labels) + 1)
        ]
    )
    for rows in order[: num_steps * batch_size].reshape(num_steps, batch_size):
        trainer.step(rows)
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "toxicity"
) -> DataFrame:
    """Add or replace column ``name`` with the probability that the full ``text`` is toxic.

    Rows are scored independently. A text that is null or has no subwords is scored from the biases alone.
    """
    return docs.withColumn(name, _score(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(_score(docs, model) < threshold)


@releases_memory
def _collect_sample(sample: DataFrame) -> tuple[list[str], np.ndarray]:
    """Collect the texts and labels of a bounded sample to the driver, sorted by ``draw``."""
    rows = sample.toArrow()
    texts = rows["text"].to_pylist()
    order = np.argsort(rows["draw"].to_numpy(), kind="stable")
    return [texts[i] for i in order], rows["toxic"].to_numpy()[order]


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    # Both layers are linear, so each embedding's projection can be precomputed. The last column counts subwords.
    lookup = np.column_stack(
        [model.embeddings @ model.output, np.ones(len(model.embeddings), np.float32)]
    )
    lookup[0] = 0
    get_lookup = share(docs.sparkSession, lookup)
    subwords = model.subwords
    bias = model.bias

    def score(texts: pa.Array) -> pa.Array:
        sums = subwords.multiply(texts, get_lookup())
        return pa.array(softmax(sums[:, :-1] / (sums[:, -1:] + _PADDING) + bias)[:, 1])

    return F.arrow_udf(score, "double")("text")


class _AdaGradTrainer:
    """Holds the sparse training examples and AdaGrad's squared-gradient accumulators. Updates the model in place."""

    def __init__(self, model: ToxicityModel, texts: Sequence[str], labels: np.ndarray):
        self._model, self._toxic = model, labels
        self._rates = _EMBEDDING_RATE * self._evidence(texts)
        self._moving = np.flatnonzero(self._rates).astype(np.uint32)
        self._bags = [self._packed_bag(text) for text in texts]
        self._weights = (len(labels) / len(_LABELS) / np.bincount(labels))[labels]
        self._embedding_squares = np.full(model.subwords.buckets, 1e-30, np.float32)
        self._output_squares = self._bias_squares = 1e-12

    def step(self, rows: np.ndarray) -> None:
        """Take one gradient step on the cross-entropy loss of the mini-batch indexed by ``rows``."""
        model = self._model
        bags = [self._bags[row] for row in rows]
        buckets = self._moving[np.concatenate([indices for indices, _, _ in bags])]
        freqs = np.concatenate(
            [counts / divisor for _, counts, divisor in bags]
        ).astype(np.float32)
        row_ids = np.repeat(
            np.arange(len(rows)), [len(indices) for indices, _, _ in bags]
        )
        active, inverse = np.unique(buckets, return_inverse=True)
        vectors = model.embeddings[active]

        projected = (vectors @ model.output).T
        logits = np.column_stack(
            [
                np.bincount(row_ids, freqs * column[inverse], len(rows))
                for column in projected
            ]
        )
        errors = (
            softmax(logits + model.bias) - np.eye(len(_LABELS))[self._toxic[rows]]
        ) * self._weights[rows, None]
        proj_grad = np.column_stack(
            [
                np.bincount(inverse, freqs * column[row_ids], len(active))
                for column in errors.T
            ]
        )
        emb_grad = proj_grad @ model.output.T
        output_grad = vectors.T @ proj_grad
        bias_grad = errors.sum(axis=0)

        self._embedding_squares[active] += np.square(emb_grad).sum(axis=1)
        self._output_squares += np.square(output_grad).sum()
        self._bias_squares += np.square(bias_grad).sum()
        model.embeddings[active] -= (
            self._rates[active] / np.sqrt(self._embedding_squares[active])
        )[:, None] * emb_grad
        model.output[:] -= _OUTPUT_RATE * output_grad / np.sqrt(self._output_squares)
        model.bias[:] -= _BIAS_RATE * bias_grad / np.sqrt(self._bias_squares)

    def _packed_bag(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Encode a text as indices into the trainable buckets, their counts, and the mean-pooling divisor.

        Buckets whose embeddings are frozen at zero are omitted.
        """
        buckets, counts = self._model.subwords.bag(text)
        is_trainable = self._rates[buckets] > 0
        indices = np.searchsorted(self._moving, buckets[is_trainable])
        return (
            _downcast_unsigned(indices),
            _downcast_unsigned(counts[is_trainable]),
            counts.sum() + _PADDING,
        )

    def _evidence(self, texts: Sequence[str]) -> np.ndarray:
        """Score each bucket from 0 to 1 by the evidence that toxic texts more often contain it 1+, 2+ or 3+ times.

        The score scales the bucket's learning rate. Without it, the many rare subwords would overfit before the few
        predictive ones were learned. Repeats matter because abuse tends to recur within a text, unlike a mere mention.
        Subwords associated with clean texts score zero, or a language with few toxic examples would be a clean signal.
        """
        subwords = self._model.subwords
        doc_freqs = np.zeros(
            (_TESTED_OCCURRENCES, subwords.buckets, len(_LABELS)),
            np.min_scalar_type(len(texts)),
        )
        for (buckets, counts), label in zip(map(subwords.bag, texts), self._toxic):
            for threshold, freqs in enumerate(doc_freqs):
                freqs[buckets[counts > threshold], label] += 1
        class_counts = np.bincount(self._toxic)
        chunks = np.split(
            doc_freqs,
            range(_BUCKETS_PER_STEP, subwords.buckets, _BUCKETS_PER_STEP),
            axis=1,
        )
        statistic = np.concatenate(
            [
                sum(_one_sided_g_test(freqs, class_counts) for freqs in chunk)
                for chunk in chunks
            ]
        )
        strength = (statistic / (statistic + _STRONG_EVIDENCE)) ** 3
        strength /= max(strength.max(), 1e-9)
        return strength * (strength > _NEGLIGIBLE_RATE)


def _downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits them all."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _one_sided_g_test(doc_freqs: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Compute the G statistic for each row of (clean, toxic) document frequencies, or zero unless it skews toxic."""
    statistic = np.zeros(len(doc_freqs), np.float32)
    enriched = np.flatnonzero(
        doc_freqs[:, 1] * class_counts[0] > doc_freqs[:, 0] * class_counts[1]
    )
    for observed in (doc_freqs[enriched], class_counts - doc_freqs[enriched]):
        expected = (
            observed.sum(axis=1, keepdims=True) * class_counts / class_counts.sum()
        )
        statistic[enriched] += 2 * (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=1)
    return statistic
