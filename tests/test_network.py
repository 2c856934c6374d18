"""Tests that compare the graph jobs with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from feedloom.analytics import coordination
from feedloom.analytics.coordination import find_coordinated_pairs
from feedloom.graph.communities import find_communities
from feedloom.graph.components import connected_components
from feedloom.graph.forest import find_roots
from feedloom.graph.pagerank import page_rank
from feedloom.plans import network, sql
from feedloom.schemas import RETWEET
from feedloom.session import default_settings
from tests.builders import NOON, at, stored, values
from tests.oracle import query_rows, get_data_dir

LINKS_SQL = f"""WITH {sql.STORED_CTES}
    SELECT r.user_id, t.user_id, count(*) FROM retweets r JOIN tweets t ON t.id = r.original_id
    WHERE r.user_id <> t.user_id GROUP BY ALL ORDER BY ALL"""


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "source bigint, target bigint, weight bigint")


def reference_page_rank(edges, iterations):
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(out_weights)) / len(nodes)
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge[:2]}
    for source, target, _ in edges:
        small, large = sorted([components[source], components[target]], key=len)
        if small is not large:
            large |= small
            components |= dict.fromkeys(small, large)
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def modularity(edges, community):
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for source, target, weight in edges:
        volumes[community[source]] += weight
        volumes[community[target]] += weight
    internal_weight = sum(
        weight
        for source, target, weight in edges
        if community[source] == community[target]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def test_influence_rank_matches_reference(spark, any_dir):
    expected = reference_page_rank(query_rows(any_dir, LINKS_SQL), 20)
    assert dict(values(network.influence_rank(spark, any_dir))) == pytest.approx(
        expected, rel=1e-9
    )


def test_page_rank_with_a_hub(spark):
    edges = [(0, n, 1 + n % 3) for n in range(1, 6000)] + [
        (n, n // 7, 1) for n in range(1, 6000, 2)
    ]
    scores = dict(values(page_rank(create_edges_df(spark, edges), iterations=3)))
    assert scores == pytest.approx(reference_page_rank(edges, 3), rel=1e-9)


def test_components_match_reference(spark, any_dir):
    assert values(
        network.retweet_components(spark, any_dir)
    ) == reference_connected_components(query_rows(any_dir, LINKS_SQL))


def test_components_of_a_long_chain_a_star_and_a_pair(spark):
    edges = (
        [(a, b, 1) for a, b in pairwise(range(300))]
        + [(9000, n, 1) for n in range(1000, 4000)]
        + [(-1, -2, 1)]
    )
    assert values(
        connected_components(create_edges_df(spark, edges))
    ) == reference_connected_components(edges)


def test_components_spanning_multiple_partitions(spark):
    rng = random.Random(8)
    chain = [(a, b, 1) for a, b in pairwise([-(2**63), *range(3000), 2**63 - 1])]
    edges = chain + [
        (rng.randrange(5000, 9000), rng.randrange(9000, 12_000), 1) for _ in range(4000)
    ]
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    with default_settings(spark, small_batch_conf):
        assert values(
            connected_components(create_edges_df(spark, edges))
        ) == reference_connected_components(edges)


def test_finds_roots_of_deep_and_wide_trees(spark):
    children = [(n, n - 1) for n in range(1, 300)] + [
        (n, 1000) for n in range(1001, 4000)
    ]
    expected = [(n, 0, n) for n in range(1, 300)] + [
        (n, 1000, 1) for n in range(1001, 4000)
    ]
    assert (
        values(
            find_roots(spark.createDataFrame(children, "node bigint, parent bigint"))
        )
        == expected
    )


def test_finds_planted_communities_despite_a_hub(spark):
    rng = random.Random(3)
    edges = [
        (a, b, 1)
        for a, b in combinations(range(200), 2)
        if rng.random() < (0.4 if a // 40 == b // 40 else 0.01)
    ]
    communities_df = find_communities(
        create_edges_df(spark, edges + [(n, 999, 1) for n in range(200)])
    )
    assert values(communities_df.filter("node < 999"), "node", "group") == [
        (n, n // 40 * 40) for n in range(200)
    ]


def test_finds_large_sparse_communities(spark):
    rng = random.Random(1)

    def sample_neighbour(account):
        return (
            account // 4000 * 4000 + rng.randrange(4000)
            if rng.random() < 0.97
            else rng.randrange(20_000)
        )

    edges = [
        (account, sample_neighbour(account), 1)
        for account in range(20_000)
        for _ in range(2)
    ]
    community = dict(
        values(find_communities(create_edges_df(spark, edges)), "node", "group")
    )
    assert len(set(community.values())) <= 10 and modularity(edges, community) >= 0.72


def test_retweet_communities_have_high_modularity_and_correct_sizes(spark):
    data_dir = get_data_dir("sf0.01")
    rows = values(network.retweet_communities(spark, data_dir))
    community = {account: community_id for account, community_id, _ in rows}
    assert modularity(query_rows(data_dir, LINKS_SQL), community) > 0.5
    assert {(community_id, size) for _, community_id, size in rows} == set(
        Counter(community.values()).items()
    )


@pytest.mark.parametrize("min_originals", [1, 2, 3, 4])
def test_coordinated_pairs_match_brute_force(spark, min_originals):
    rng = random.Random(4)
    events = [
        (rng.randrange(30), min(rng.randrange(8), rng.randrange(8)), rng.randrange(400))
        for _ in range(500)
    ]
    events += [
        (rng.randrange(20, 220), rng.randrange(6), rng.randrange(-40, 40))
        for _ in range(1000)
    ]
    shared = defaultdict(set)
    for (a, original_a, time_a), (b, original_b, time_b) in combinations(
        sorted(events), 2
    ):
        if a != b and original_a == original_b and abs(time_a - time_b) <= 10:
            shared[a, b].add(original_a)

    rows = [
        {"id": n, "user_id": u, "original_id": o, "created_at": at(0, s)}
        for n, (u, o, s) in enumerate(events)
    ]
    expected = sorted(
        (*pair, len(originals))
        for pair, originals in shared.items()
        if len(originals) >= min_originals
    )
    assert (
        values(
            find_coordinated_pairs(
                stored(spark, RETWEET, *rows), min_originals=min_originals
            )
        )
        == expected
        != []
    )


def test_viral_originals_are_counted_without_pair_explosion(spark):
    """200,000 accounts retweet two originals in the same second, so a naive self-join would yield 40 billion pairs."""
    id_col = F.col("id")
    base_df = spark.range(400_002).withColumns(
        {"user_id": id_col % 200_000, "original_id": F.floor(id_col / 200_000)}
    )
    retweets_df = base_df.withColumns(
        dict.fromkeys(["created_at", "inserted_at"], F.lit(NOON))
    )
    assert values(find_coordinated_pairs(retweets_df)) == [(0, 1, 3)]


def test_random_co_retweets_of_viral_originals_yield_few_candidates(spark, monkeypatch):
    """10,000 accounts retweet six originals at random times within one hour."""
    find_candidates = coordination._candidates
    candidate_dfs = []
    monkeypatch.setattr(
        coordination,
        "_candidates",
        lambda *args: candidate_dfs.append(find_candidates(*args)) or candidate_dfs[-1],
    )
    retweets_df = spark.range(60_000).selectExpr(
        "*",
        "id % 10000 AS user_id",
        "id DIV 10000 AS original_id",
        "timestamp(pmod(xxhash64(id), 3600)) AS created_at",
    )
    retweets_df = retweets_df.withColumn("inserted_at", F.lit(NOON))
    pairs = values(find_coordinated_pairs(retweets_df))
    monkeypatch.setattr(coordination, "_MAX_PAIRED_VISITS", 0)
    assert pairs == values(find_coordinated_pairs(retweets_df)) != []
    paired_visit_candidates, single_visit_candidates = (
        df.count() for df in candidate_dfs
    )
    assert 10 * paired_visit_candidates <= single_visit_candidates
