import random
from itertools import combinations

import pytest

from feedloom.llm.corpus import read_table
from feedloom.llm.queries import simhash_groups
from feedloom.llm.simhash import (
    _build_near_duplicate_edges,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from feedloom.sources.scratch import materialize
from tests.builders import values
from tests.llm.brute_force import find_connected_components, simhash
from tests.llm.builders import (
    assert_extra_columns_unchanged,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)
from tests.oracle import get_data_dir


def groups_of(fingerprints, distance=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]
    return find_connected_components(fingerprints, edges)


def test_simhash_groups_match_brute_force_on_corpus(spark):
    data_dir = get_data_dir("sf0.001")
    fingerprints = {
        n: simhash(text)
        for n, text in values(
            read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    }
    groups = groups_of(fingerprints)
    assert values(simhash_groups(spark, data_dir)) == [
        (n, f"{fingerprints[n]:016x}", groups[n]) for n in fingerprints
    ]


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_grouping_is_exact_regardless_of_differing_bit_positions(spark, distance):
    rng, fingerprints = random.Random(distance), [0, 1 << 63, 2**64 - 1, 2**63 - 1]

    def flip_bits(value, num_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    for _ in range(300):
        fingerprints += [
            base := rng.getrandbits(64),
            variant := flip_bits(base, rng.randint(0, 5)),
            flip_bits(variant, 3),
        ]
    cluster_center = rng.getrandbits(64)
    fingerprints += [
        flip_bits(cluster_center, rng.randint(3, 7), bit_width=34) for _ in range(300)
    ]

    signed_rows = [
        (n, value - (value >> 63 << 64)) for n, value in enumerate(fingerprints)
    ]
    grouped_df = group_fingerprints(
        spark.createDataFrame(signed_rows, "doc_id bigint, fingerprint bigint"),
        distance,
        16,
    )
    assert dict(values(grouped_df, "doc_id", "component_id")) == groups_of(
        dict(enumerate(fingerprints)), distance
    )


def test_computes_fingerprints_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "one\nTWO",
        "É \x1c\xa0é\x85",
        "a b c d",
        generate_text("long", 70_000),
    ]
    rows = values(find_near_duplicate_groups(documents(spark, texts)))
    assert [fingerprint % 2**64 for _, fingerprint, _ in rows] == list(
        map(simhash, texts)
    )
    assert [group for *_, group in rows] == [0, 0, 0, 3, 4, 5, 6, 7]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    first, second, third = (generate_text(n, 2000) for n in range(3))
    texts = [
        first,
        f"{first} end",
        first.title(),
        second,
        second,
        third,
        generate_text(3, 50),
        None,
        "",
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, [3, 1, 2, 4, 4, 4, None, 8, 9])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and values(
        deduplicated_df, "doc_id"
    ) == [None, 1, 4, 4, 8]
    assert_extra_columns_unchanged(deduplicated_df)


def test_grouping_handles_heavily_duplicated_fingerprint(spark):
    fingerprints_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "xxhash64(if(id % 3 = 1, -1, id)) AS fingerprint"
    )
    assert (
        group_fingerprints(fingerprints_df)
        .filter("component_id = if(doc_id % 3 = 1, 1, doc_id)")
        .count()
        == 30_000
    )


def test_variants_and_blocks_are_not_broadcast_despite_small_size_estimate(spark):
    fingerprints_df = materialize(
        spark.range(1000).selectExpr("xxhash64(id) AS fingerprint")
    )
    assert "Broadcast" not in get_physical_plan(
        _build_near_duplicate_edges(fingerprints_df, 3, 16)
    )
