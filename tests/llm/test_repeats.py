import hashlib
import random

import pytest
from pyspark.sql import functions as F

from feedloom.llm import repeats
from feedloom.llm.corpus import read_table
from feedloom.llm.queries import repeated_bytes
from feedloom.llm.repeats import (
    mark_repeated_passages,
    mark_repeats,
    remaining_text,
    remove_repeated_passages,
    remove_repeats,
)
from feedloom.session import default_settings
from feedloom.sources import scratch
from tests.builders import values
from tests.llm.brute_force import (
    find_repeated_word_runs,
    find_repeated_spans,
    remove_spans,
)
from tests.llm.builders import (
    assert_extra_columns_unchanged,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)
from tests.oracle import get_data_dir


def collect_spans(marked_df):
    return [
        [tuple(span) for span in row.repeats]
        for row in marked_df.orderBy("doc_id").collect()
    ]


def test_repeated_bytes_matches_brute_force_on_corpus(spark):
    data_dir = get_data_dir("sf0.01")
    ids, texts = zip(
        *values(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    expected = []
    for doc_id, text, spans, runs in zip(
        ids, texts, find_repeated_spans(texts, 400), find_repeated_word_runs(texts, 51)
    ):
        remaining = bytearray(text.encode())
        size = len(remaining)
        for start, end in reversed(spans):
            del remaining[start:end]
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                digest,
                remove_spans(text, spans, runs),
            )
        )
    assert values(repeated_bytes(spark, data_dir)) == expected


def test_51_word_passage_under_400_bytes_is_removed_but_not_counted_as_byte_repeat(
    spark, tmp_path
):
    passage, too_short = (
        " ".join(f"{prefix}{n}" for n in range(words))
        for prefix, words in (("a", 51), ("b", 50))
    )
    texts = [
        f"< {passage} >",
        "[ " + passage.replace(" ", "\n") + " ]",
        f"1 {too_short} 2",
        f"3 {too_short} 4",
        "",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for n, (text, cleaned_text) in enumerate(
        zip(texts, ["<  >", "[  ]", *texts[2:5], ""])
    ):
        data = (text or "").encode()
        expected.append(
            (n, len(data), 0, 0, hashlib.sha256(data).hexdigest(), cleaned_text)
        )
    result_df = repeated_bytes(spark, str(tmp_path))
    assert values(result_df) == expected
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
    ]
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("words, length", [(1, 400), (12, 90)])
def test_word_runs_overlapping_repeated_bytes_match_brute_force(
    spark, monkeypatch, words, length
):
    monkeypatch.setattr(repeats, "MAX_PIECES_PER_KEY", 2)
    rng = random.Random(words)
    # Synthetic words that differ only in a null byte, a byte near the end or the order of their halves.
    vocabulary = [
        "a",
        "a\0",
        "\0a",
        "a\x1ca",
        "é",
        "x" * 8,
        "x" * 9,
        "x" * 8 + "y" * 8,
        "y" * 8 + "x" * 8,
    ]
    blocks = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 9))) for _ in range(12)]
    texts = [
        rng.choice([" ", "\r\n", "\t\v\f"]).join(rng.choices(blocks, k=n % 12))
        for n in range(80)
    ]
    duplicate = generate_text("copied", 60)
    texts += [
        duplicate,
        duplicate,
        duplicate.replace(" ", "\n"),
        "a b " * 12 + "end",
        "x" * 40 + "1",
        "x" * 40 + "2",
        " ",
        None,
    ]
    matches = zip(
        texts, find_repeated_spans(texts, length), find_repeated_word_runs(texts, words)
    )
    expected = [
        text and remove_spans(text, spans, runs) for text, spans, runs in matches
    ]
    marked_df = mark_repeated_passages(documents(spark, texts), words, length)
    cleaned_df = marked_df.withColumn(
        "text", remaining_text(F.col("text"), F.col("repeats"), F.col("runs"))
    )
    assert values(cleaned_df, "doc_id", "text") == list(enumerate(expected))


@pytest.mark.parametrize("length", [1, 9, 50])
def test_small_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    blocks = ["".join(rng.choices("ab\0é", k=rng.randint(1, 40))) for _ in range(12)]
    texts = ["".join(rng.choices(blocks, k=rng.randint(0, 9))) for _ in range(60)] + [
        None,
        "z",
    ]
    assert collect_spans(
        mark_repeats(documents(spark, texts), length, max_pieces=3)
    ) == find_repeated_spans(texts, length)


def test_min_length_is_exact_and_matches_do_not_cross_documents(spark):
    passage, other = (
        generate_text(seed, 200).encode("ascii", "ignore").decode()
        for seed in ("one", "other")
    )
    texts = [
        f"1{passage[:400]}2",
        f"34{passage[:400]}5",
        f"6{other[:399]}7",
        f"8{other[:399]}",
        "7",
    ]
    texts += ["x" * 401, "y" * 400]
    assert collect_spans(mark_repeats(documents(spark, texts))) == [
        [(1, 401)],
        [(2, 402)],
        [],
        [],
        [],
        [(0, 401)],
        [],
    ]


def test_splits_skewed_keys_from_frequently_repeated_passage(spark, monkeypatch):
    passage = generate_text("notice", 120)
    texts = [
        f"{generate_text(n, 70)} {passage if n % 3 == 0 else ''} {generate_text(-n - 1, 70)}"
        for n in range(150)
    ]
    original_spread = repeats._spread_crowded_keys
    max_key_sizes = []

    def record_max_key_size(*args):
        pieces_df, levels = original_spread(*args)
        max_key_sizes.append(
            max(
                values(
                    pieces_df.groupBy("key").agg(
                        F.count_distinct("digest").alias("size")
                    ),
                    "size",
                )
            )
        )
        return pieces_df, levels

    monkeypatch.setattr(repeats, "_spread_crowded_keys", record_max_key_size)
    assert collect_spans(
        mark_repeats(documents(spark, texts), max_pieces=8)
    ) == find_repeated_spans(texts, 400)
    assert max_key_sizes[0] <= 8


def test_matches_long_texts_across_chunk_boundaries(spark):
    long_text = generate_text("long", 60_000)
    texts = [
        long_text,
        long_text[15_000:50_000],
        "ab" * 20_000 + generate_text("tail", 300),
        long_text[-500:],
        "ab" * 200,
    ]
    assert collect_spans(mark_repeats(documents(spark, texts))) == find_repeated_spans(
        texts, 400
    )


def test_edge_case_rows_preserve_columns_and_utf8_boundaries(spark):
    passage = generate_text("passage", 100)
    duplicate = generate_text("twice", 100)
    unique = generate_text("alone", 100)
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    texts = [f"<ä{passage}é>", f"[Ĥ{passage}è]", duplicate, duplicate, unique, None, ""]
    cleaned_df = remove_repeats(
        with_clashing_columns(documents(spark, texts, [None, 1, 2, 2, 2, 3, 4]))
    )
    assert values(cleaned_df, "doc_id", "text") == [
        (None, "<>"),
        (1, "[]"),
        (2, unique),
        (3, None),
        (4, ""),
    ]
    assert_extra_columns_unchanged(cleaned_df)


def test_spans_are_unchanged_when_matches_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr("feedloom.operators.deltas.MAX_BROADCAST_BYTES", 0)
    texts = [
        f"{generate_text(n, 5)} {generate_text('notice', 6)} {generate_text(-n - 1, 5)}"
        for n in range(40)
    ]
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        marked_df = mark_repeats(
            documents(spark, texts, [None, *range(39)]), 20, max_pieces=8
        )
        assert "Broadcast" not in get_physical_plan(marked_df) and collect_spans(
            marked_df
        ) == find_repeated_spans(texts, 20)


def test_finds_word_runs_across_chunks_with_one_python_worker_per_task(
    spark, monkeypatch
):
    plans, original_write = [], scratch.write_parquet

    def record_plan_and_write(df, path):
        plans.append(get_physical_plan(df))
        original_write(df, path)

    monkeypatch.setattr(scratch, "write_parquet", record_plan_and_write)
    chunk_size = repeats._WINDOWS_PER_CHUNK // repeats._CODE_BYTES
    passage = " ".join(map(str, range(51)))
    prefixes = [
        f"{generate_text(n, n - 1)} end{n} "
        for n in (chunk_size - 25, chunk_size - 1, chunk_size, 2 * chunk_size + 1)
    ]
    cleaned_df = remove_repeated_passages(
        documents(spark, [*(prefix + passage for prefix in prefixes), "short", None])
    )
    assert values(cleaned_df, "doc_id", "text") == list(
        enumerate([*prefixes, "short", None])
    )
    assert max(plan.count("MapInArrow") for plan in plans) == 1
