import hashlib
import random
from os.path import commonprefix

import pytest

from feedloom.llm.corpus import read_table
from feedloom.llm.decontamination import (
    decontaminate,
    find_longest_matches,
    mark_contamination,
)
from feedloom.llm.queries import benchmark_overlap
from tests.builders import values
from tests.llm.brute_force import overlap, words_of
from tests.llm.builders import (
    assert_extra_columns_unchanged,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)
from tests.oracle import get_data_dir


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


@pytest.fixture(scope="module")
def babble():
    """Generate texts and benchmark items from a tiny vocabulary to produce overlapping matches of all lengths."""
    rng = random.Random(0)

    def make_text(max_words):
        return "".join(
            rng.choices(
                ["a ", "B,", "b\n", "é-", "É_", "7 "], k=rng.randint(0, max_words)
            )
        )

    items = [(item_id, make_text(9)) for item_id in range(7, 19)] + [
        (None, "7 7 7 7"),
        (9, "a é"),
        (20, None),
        (21, "?!"),
    ]
    return [make_text(40) for _ in range(40)] + [None, "", "..."], items + items[:2]


def test_benchmark_overlap_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.01")
    items = values(read_table(spark, data_dir, "benchmark"))
    expected = []
    for doc_id, text in values(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        num_words, num_matched, item_ids, contaminated = overlap(text, items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (doc_id, num_words, num_matched, len(item_ids), digest, contaminated)
        )
    assert [row[:6] for row in values(benchmark_overlap(spark, data_dir))] == expected
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("max_bytes", [1 << 20, 60])
def test_dense_matches_are_independent_of_benchmark_sharding(spark, babble, max_bytes):
    texts, items = babble
    marked_df = mark_contamination(
        documents(spark, texts),
        benchmark(spark, items),
        4,
        max_broadcast_bytes=max_bytes,
    )
    for text, actual in marked_df.select("text", "overlap").collect():
        assert (
            actual.n_words,
            actual.n_hit,
            actual.item_ids,
            actual.contaminated,
        ) == overlap(text, items, 4)
        matches = [
            (-length, doc_start)
            for item in (words_of(item) for _, item in items)
            for item_start in range(len(item))
            for doc_start in range(actual.n_words)
            if (
                length := len(
                    commonprefix([item[item_start:], words_of(text)[doc_start:]])
                )
            )
            >= min(4, len(item))
        ]
        assert (
            actual.longest and (-actual.longest.n_words, actual.longest.doc_word)
        ) == min(matches, default=None)


def test_finds_longest_match_and_offset_for_each_item_suffix(spark, babble):
    texts = babble[0]
    items = {str(item_id): words_of(text) for item_id, text in babble[1][:12]}
    matches = values(
        find_longest_matches(
            documents(spark, texts),
            benchmark(spark, babble[1][:12]),
            max_broadcast_bytes=80,
        )
    )
    assert len(matches) == sum(map(len, items.values()))
    suffixes = [words[i:] for words in map(words_of, texts) for i in range(len(words))]
    for item_id, item_start, length, doc_id, doc_start in matches:
        assert length == max(
            len(commonprefix([items[item_id][item_start:], suffix]))
            for suffix in suffixes
        )
        assert (
            words_of(texts[doc_id])[doc_start : doc_start + length]
            == items[item_id][item_start : item_start + length]
        )


def test_locates_match_at_end_of_very_long_text(spark):
    item = generate_text("item", 30)
    docs_df = documents(spark, ["no " * 2_000_000 + item.title(), item])
    marked_df = mark_contamination(docs_df, benchmark(spark, [(5, item)]))
    assert [
        tuple(row.overlap)
        for row in marked_df.orderBy("doc_id").select("overlap").collect()
    ] == [
        (2_000_030, 30, ["5"], (30, 2_000_000, "5", 0), False),
        (30, 30, ["5"], (30, 0, "5", 0), True),
    ]


def test_drops_documents_with_at_least_five_percent_overlap_without_shuffle(spark):
    item = generate_text("item", 13)
    texts = [
        item + " x" * 247,
        item + " x" * 248,
        item.partition(" ")[2],
        None,
        "x",
        "x",
        item,
    ]
    docs_df = with_clashing_columns(documents(spark, texts, [0, 1, 2, None, 4, 4, 4]))
    clean_df = decontaminate(docs_df, benchmark(spark, [(1, item)]))
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )
    assert clean_df.columns == docs_df.columns and values(clean_df, "doc_id") == [
        None,
        1,
        2,
        4,
        4,
    ]
    assert_extra_columns_unchanged(clean_df)
    assert decontaminate(docs_df, benchmark(spark, [])).count() == len(texts)
