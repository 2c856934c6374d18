from string import ascii_letters

import pytest

import corpus_pipeline
from feedloom.llm.__main__ import JOBS, main
from feedloom.llm.corpus import read_table
from feedloom.sources.scratch import materialize
from tests.builders import values
from tests.llm.builders import (
    assert_extra_columns_unchanged,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)
from tests.oracle import get_data_dir

# A made-up insult that stands in for toxic content.
TOXIC_WORD = "snorgwaffle"


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    passage = generate_text("passage", 100)
    item = generate_text("item", 30)
    clean = {n: generate_text(n, 100) for n in range(200)} | {
        200: generate_text("long", 3000),
        None: generate_text("no id", 100),
    }
    toxic = {
        n: f"{generate_text(n, 100)} {TOXIC_WORD} {TOXIC_WORD}" for n in range(300, 340)
    }
    injected = {
        400: clean[0],
        401: f"{clean[200]} end",
        402: None,
        403: "",
        600: f"{generate_text(600, 90)} {item}",
    }
    injected |= {
        500: f"{generate_text(500, 100)}<{passage}>",
        501: f"[{passage}]{generate_text(501, 100)}",
    }
    ids, texts = zip(*(clean | toxic | injected).items(), (1, clean[1]))
    tables = {
        "documents": with_clashing_columns(documents(spark, texts, ids)),
        "labels": spark.createDataFrame(
            [(n, int(n in toxic)) for n in range(20, 330)], "doc_id bigint, toxic int"
        ),
        "benchmark": spark.createDataFrame([(1, item)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    docs_df, removed_ids = tables["documents"], []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids.append(
            values(
                docs_df.select("doc_id").exceptAll(output_df.select("doc_id")), "doc_id"
            )
        )
        docs_df = output_df
    assert removed_ids == [list(toxic), [1, 400, 401, 403], [], [600]]
    expected = clean | {
        402: None,
        500: f"{generate_text(500, 100)}<>",
        501: f"[]{generate_text(501, 100)}",
    }
    assert dict(values(docs_df, "doc_id", "text")) == expected
    assert docs_df.filter("n_chars <> length(text)").isEmpty()

    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert values(mixed_df, "doc_id", "text") == values(docs_df, "doc_id", "text")
    assert_extra_columns_unchanged(mixed_df)


def test_near_duplicate_removal_does_not_broadcast_retained_keys(spark, tmp_path):
    docs_df = materialize(
        documents(spark, [generate_text(n % 3, 50) for n in range(6)])
    )
    deduplicated_df = corpus_pipeline.without_near_duplicates(
        spark, docs_df, str(tmp_path)
    )
    assert "Broadcast" not in get_physical_plan(deduplicated_df)
    assert values(deduplicated_df, "doc_id") == [0, 1, 2]


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(
    spark, tmp_path
):
    typical_words = generate_text("usual", 51)
    fifty_words = generate_text("fifty", 50)
    short_words = " ".join(ascii_letters[:51])
    long_words = " ".join(generate_text(n, 12).replace(" ", "") for n in range(10))
    assert len(short_words) == 101 and len(typical_words.encode()) < 400 < len(
        long_words.encode()
    )
    passages = {typical_words: "", short_words: "", fifty_words: fifty_words}
    texts = [
        f"{n}{copy} {passage} {copy}{n}"
        for n, passage in enumerate(passages)
        for copy in "xy"
    ]
    expected = [
        f"{n}{copy} {remainder} {copy}{n}"
        for n, remainder in enumerate(passages.values())
        for copy in "xy"
    ]
    texts += [
        "\tä " + typical_words.replace(" ", "\r\n") + " é",
        f"<{long_words}> {short_words}",
        f"[{long_words}]",
        None,
        "",
        short_words,
    ]
    expected += ["\tä  é", "<> ", "[]", None, ""]
    deduplicated_df = corpus_pipeline.without_repeated_passages(
        spark, documents(spark, texts), str(tmp_path)
    )
    assert values(deduplicated_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text or "")) for n, text in enumerate(expected)
    ]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in (
        "documents",
        "embeddings",
        "pages",
        "benchmark",
        "labels",
        "conversations",
    ):
        read_table(spark, get_data_dir("sf0.001"), name).limit(0).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


@pytest.mark.parametrize("job", JOBS)
def test_job_writes_empty_output_for_empty_corpus(spark, empty_corpus, tmp_path, job):
    main([job, "--corpus", empty_corpus, "--output", str(tmp_path / "output")], spark)
    assert spark.read.parquet(str(tmp_path / "output")).isEmpty()


def test_pipeline_writes_empty_output_for_empty_corpus(spark, empty_corpus, tmp_path):
    corpus_pipeline.main(
        ["--corpus", empty_corpus, "--output", str(tmp_path / "output")], spark
    )
    assert spark.read.parquet(str(tmp_path / "output")).isEmpty()
