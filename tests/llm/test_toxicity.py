import re
import tracemalloc
from pathlib import Path

import numpy as np
import pytest

from feedloom.llm import toxicity
from feedloom.llm.corpus import read_table
from feedloom.llm.queries import toxicity_scores
from feedloom.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    train_toxicity_model,
)
from tests.builders import values
from tests.llm.builders import (
    assert_extra_columns_unchanged,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)
from tests.oracle import get_data_dir

# A synthetic insult and its misspellings.
INSULT = "snorgwaffle"
MISSPELLINGS = ["snorgwafle", "SNORGWAFFL3", "znorgwaffles"]
LABEL_COLUMNS = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model():
    labels = (np.arange(300) % 6 == 0).astype(int)
    return fit_toxicity_model(
        [f"{generate_text(n, 30)} {INSULT * label}" for n, label in enumerate(labels)],
        labels,
    )


def test_precision_and_recall_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    eval_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    precision, recall = eval_df.selectExpr(
        "sum(toxic * predicted) / sum(predicted)", "sum(toxic * predicted) / sum(toxic)"
    ).first()
    assert precision >= 0.9 and recall >= 0.9


def test_precision_and_recall_with_small_training_set(spark):
    docs_df, labels_df = (
        read_table(spark, get_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    scored_df = score_toxicity(
        docs_df,
        train_toxicity_model(
            docs_df, labels_df.filter("pmod(xxhash64(doc_id), 10) = 0")
        ),
    )
    eval_df = scored_df.join(
        labels_df.filter("pmod(xxhash64(doc_id), 10) > 0"), "doc_id"
    )
    precision, recall = eval_df.selectExpr(
        "avg(toxic) FILTER (WHERE toxicity >= 0.5)",
        "avg(int(toxicity >= 0.5)) FILTER (WHERE toxic = 1)",
    ).first()
    assert precision >= 0.9 and recall >= 0.85


def test_words_only_in_non_toxic_examples_have_zero_embeddings():
    labels = (np.arange(120) % 6 == 0).astype(int)
    model = fit_toxicity_model(
        [
            f"{generate_text(n, 30)} {INSULT if is_toxic else 'qxqxqx'}"
            for n, is_toxic in enumerate(labels)
        ],
        labels,
    )
    assert model.embeddings[model.subwords.bag(INSULT)[0]].any()
    assert not model.embeddings[model.subwords.bag("qxqxqx")[0]].any()


def test_subword_embeddings_generalize_to_unseen_misspellings(spark, model):
    texts = [
        f"{generate_text('new', 20)} {word}" for word in ["", INSULT, *MISSPELLINGS]
    ]
    scores = [
        score
        for _, score in values(
            score_toxicity(documents(spark, texts), model), "doc_id", "toxicity"
        )
    ]
    assert scores[0] < 0.5 <= min(scores[1:])


def test_drop_toxic_keeps_edge_case_rows_and_scores_long_texts_in_full(spark, model):
    texts = [
        None,
        "",
        "?!",
        generate_text(1, 9),
        generate_text(1, 9),
        generate_text(2, 200_000),
        generate_text(2, 200_000) + f" {INSULT}" * 10_000,
    ]
    docs_df = with_clashing_columns(documents(spark, texts, [None, 1, 2, 3, 3, 4, 5]))
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        None,
        1,
        2,
        3,
        3,
        4,
    ]
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert_extra_columns_unchanged(filtered_df)


@pytest.mark.parametrize(
    ("labels", "flagged"),
    [([], 0), ([(0, 0), (1, None), (1, 7), (2, 1), (9, 1)], 0), ([(0, 1)], 3)],
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, flagged):
    docs_df = documents(spark, ["some words", "other words", None])
    scored_df = score_toxicity(
        docs_df,
        train_toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_COLUMNS)),
    )
    scores = values(scored_df, "toxicity")
    assert len(set(scores)) == 1 and sum(score >= 0.5 for score in scores) == flagged


@pytest.mark.parametrize(
    ("bound", "sizes"),
    [
        ({"max_examples_per_label": 30}, [30, 20]),
        ({"max_bytes_per_label": 250}, [25, 20]),
    ],
)
def test_sampling_respects_limits_and_preserves_minority_class(
    spark, monkeypatch, bound, sizes
):
    monkeypatch.setattr(
        toxicity, "fit_toxicity_model", lambda texts, toxic: np.bincount(toxic).tolist()
    )
    docs_df = documents(spark, [f"{n:010}" for n in range(1000)])
    labels_df = docs_df.selectExpr("doc_id", "doc_id % 50 = 0 AS toxic")
    assert (
        train_toxicity_model(
            docs_df.union(docs_df), labels_df.union(labels_df), **bound
        )
        == sizes
    )


def test_uninformative_examples_produce_zero_embeddings():
    model = fit_toxicity_model(
        ["same words", "same words", "", ""], np.array([0, 1, 0, 1])
    )
    assert not model.embeddings.any() and np.isfinite(model.bias).all()


def test_peak_memory_fitting_small_dataset_is_under_twice_model_size():
    labels = (np.arange(300) % 6 == 0).astype(int)
    texts = [
        f"{generate_text(n, 30)} {INSULT * label}" for n, label in enumerate(labels)
    ]
    tracemalloc.start()
    try:
        model = fit_toxicity_model(texts, labels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * model.embeddings.nbytes


def test_memory_retained_after_training_is_close_to_model_size(spark):
    def get_rss_bytes():
        return 1024 * int(
            re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
        )

    words_expr = "array_join(transform(sequence(1, 400), n -> hex(pmod(xxhash64(id, n), 5000) * 7919)), ' ')"
    labels_df = spark.range(4000).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    docs_df = spark.range(4000).selectExpr(
        "id AS doc_id", f"{words_expr} || repeat(' {INSULT}', id % 2) AS text"
    )
    rss_before = get_rss_bytes()
    model = train_toxicity_model(docs_df, labels_df)
    assert get_rss_bytes() - rss_before < 1.5 * model.embeddings.nbytes
    assert model.embeddings[model.subwords.bag(INSULT)[0]].any()
