import random
import struct
from collections import Counter

import pytest
import tiktoken
import xxhash

from feedloom.errors import UsageError
from feedloom.llm.corpus import RECIPE
from feedloom.llm.mixing import (
    OTHER,
    Domain,
    allocate_budget,
    flatten_recipe,
    mix_documents,
    plan_mixture,
)
from feedloom.llm.queries import source_mixture
from feedloom.llm.tokens import SPLIT_PATTERN, count_tokens, read_ranks
from tests.builders import values
from tests.llm.builders import (
    DOCUMENT_COLUMNS,
    assert_extra_columns_unchanged,
    documents,
    get_physical_plan,
    with_clashing_columns,
)
from tests.oracle import get_data_dir

DOMAIN_TREE = {
    "web": Domain(3, {"en": 2, OTHER: 1}, {"crawl": 1, OTHER: 1}),
    "books": Domain(1, {"en": 1}, {"library": 1, "scans": 0}),
}
AMPLE_SUPPLY = 10**6


@pytest.mark.parametrize(
    ("capacities", "expected"),
    [
        pytest.param([AMPLE_SUPPLY] * 6, [300, 300, 150, 150, 300, 0], id="by weight"),
        pytest.param(
            [100, *[AMPLE_SUPPLY] * 5],
            [100, 500, 150, 150, 300, 0],
            id="a source's shortage goes to its sibling",
        ),
        pytest.param(
            [100, 200, *[AMPLE_SUPPLY] * 4],
            [100, 200, 300, 300, 300, 0],
            id="then to the other language",
        ),
        pytest.param(
            [100, 200, 0, 50, AMPLE_SUPPLY, AMPLE_SUPPLY],
            [100, 200, 0, 50, 850, 0],
            id="then to the other domain",
        ),
        pytest.param([1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 5, 0], id="all are short"),
    ],
)
def test_allocates_budget_by_weight_and_redistributes_shortfalls(capacities, expected):
    leaves = flatten_recipe(DOMAIN_TREE)
    allocations = allocate_budget(1200, dict(zip(leaves, capacities)))
    assert [allocations.get(leaf, 0) for leaf in leaves] == expected


def test_budget_allocation_loses_no_tokens_to_rounding():
    rng = random.Random(0)
    for _ in range(200):
        capacities, budget = {
            leaf: rng.choice([0, 1, 7, 50]) for leaf in flatten_recipe(RECIPE)
        }, rng.randint(0, 2000)
        allocations = allocate_budget(budget, capacities)
        assert sum(allocations.values()) == min(budget, sum(capacities.values()))
        assert all(
            0 <= num_tokens <= capacities[leaf]
            for leaf, num_tokens in allocations.items()
        )


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(spark):
    def compute_sort_key(epoch, doc_id):
        hash_value = 42
        for field_bytes in (
            struct.pack("<q", 7),
            struct.pack("<i", epoch),
            struct.pack("<q", doc_id),
        ):
            hash_value = xxhash.xxh64_intdigest(field_bytes, hash_value)
        return hash_value ^ 1 << 63

    rng = random.Random(1)
    strata = [
        ("en", "crawl"),
        ("en", None),
        ("de", "crawl"),
        (None, "x"),
        ("en", "library"),
    ]
    rows = [
        (n, *rng.choices(strata, [60, 2, 9, 9, 9])[0], rng.randint(1, 300))
        for n in range(6000)
    ]
    token_counts_df = spark.createDataFrame(
        rows, "doc_id bigint, lang string, source string, n_tokens bigint"
    ).coalesce(2)
    mixture = plan_mixture(token_counts_df, DOMAIN_TREE, max_epochs=3, seed=7)
    expected = []
    for stratum, remaining_budget in zip(strata, mixture.budgets):
        stratum_docs = [
            (n, num_tokens)
            for n, *doc_stratum, num_tokens in rows
            if tuple(doc_stratum) == stratum
        ]
        candidates = [
            (epoch, compute_sort_key(epoch, n), n, num_tokens)
            for epoch in range(3)
            for n, num_tokens in stratum_docs
        ]
        for epoch, _, doc_id, num_tokens in sorted(candidates):
            if (remaining_budget := remaining_budget - num_tokens) < 0:
                break
            expected.append((doc_id, epoch))
    assert values(mixture.select(token_counts_df), "doc_id", "epoch") == sorted(
        expected
    )
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_mixture_matches_target_domain_weights(spark):
    domain_tokens = Counter()
    for domain, num_tokens in values(
        source_mixture(spark, get_data_dir("sf0.1")), "domain", "n_tokens"
    ):
        domain_tokens[domain] += num_tokens
    percentages = {
        name: 100 * num_tokens / domain_tokens.total()
        for name, num_tokens in domain_tokens.items()
    }
    assert percentages == pytest.approx(
        {name: domain.weight for name, domain in RECIPE.items()}, abs=1
    )


def test_mixes_edge_case_rows_without_shuffle(spark):
    rows = [(1, "a b", "en", "crawl", 3)] * 2 + [
        (None, "c", None, None, None),
        (2, None, "en", "crawl", 0),
    ]
    rows += [(3, "no weight", "en", "scans", 9), (4, "no leaf", "de", "library", 7)]
    mixed_df = mix_documents(
        with_clashing_columns(
            spark.createDataFrame(rows, DOCUMENT_COLUMNS).coalesce(1)
        ),
        DOMAIN_TREE,
        budget=1000,
    )
    assert values(mixed_df, "doc_id", "epoch") == [
        (None, 0),
        (None, 1),
        (1, 0),
        (1, 0),
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
    ]
    assert "Exchange" not in get_physical_plan(mixed_df)
    assert_extra_columns_unchanged(mixed_df)


def test_rejects_source_in_multiple_domains():
    with pytest.raises(UsageError):
        flatten_recipe({**DOMAIN_TREE, "again": DOMAIN_TREE["books"]})


def test_token_counts_match_full_text_encoding(spark):
    rng = random.Random(2)
    fragments = [
        " ",
        " ",
        "\n",
        "\xa0",
        "\u3000",
        "\x85",
        "'s",
        "the",
        "é",
        "日本",
        "12",
        "!",
        "—",
        "\x1c",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(500)
    ] + ["<|endoftext|> word" * 50_000]
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )
    token_counts = values(
        count_tokens(documents(spark, [*texts, None])), "doc_id", "n_tokens"
    )
    assert [num_tokens for _, num_tokens in token_counts] == [
        *(len(encoding.encode_ordinary(text)) for text in texts),
        0,
    ]


def test_long_whitespace_runs_are_tokenized_in_chunks(spark):
    short_count, long_count = values(
        count_tokens(documents(spark, [" " * 100_000, " " * 1_500_000])), "n_tokens"
    )
    assert long_count == 15 * short_count > 0
