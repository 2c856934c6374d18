import math

import numpy as np
import pytest

from feedloom.llm import embeddings
from feedloom.llm.corpus import read_table
from feedloom.llm.embeddings import near_duplicate_vectors, spherical_kmeans
from feedloom.llm.queries import embedding_groups
from feedloom.session import default_settings
from tests.builders import values
from tests.llm.brute_force import find_connected_components
from tests.llm.builders import with_clashing_columns
from tests.oracle import get_data_dir

COLUMNS = "vec_id bigint, embedding array<double>, label int"


def deduplicate_brute_force(rows, threshold=0.98):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


def test_embedding_groups_match_brute_force(spark):
    data_dir = get_data_dir("sf0.1")
    assert values(embedding_groups(spark, data_dir)) == deduplicate_brute_force(
        values(read_table(spark, data_dir, "embeddings"))
    )


def test_full_recall_when_many_pairs_cross_cells_and_blocks(spark):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(900, 4))
    clustered = 1 + rng.normal(size=(300, 4)) * 0.1
    vectors = np.concatenate(
        [scattered, clustered, scattered[:50], [clustered[0]] * 200]
    )
    rows = [
        (vec_id, vector, int(vector[0] * 1000) % 2)
        for vec_id, vector in enumerate(rng.permutation(vectors).tolist())
    ]
    result_df = near_duplicate_vectors(
        spark.createDataFrame(rows, COLUMNS), cell_size=15, block_size=20
    )
    assert values(result_df) == deduplicate_brute_force(rows)


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_skewed_cell_is_split_into_tiles_spanning_arrow_batches(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(embeddings, "MAX_BROADCAST_KEYS", broadcast_keys)
    rng = np.random.default_rng(2)
    vectors = np.concatenate(
        [1 + rng.normal(size=(700, 8)) * 0.12, rng.normal(size=(300, 8))]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        result_df = near_duplicate_vectors(
            spark.createDataFrame(rows, COLUMNS), cell_size=400, block_size=8
        )
    assert values(result_df) == deduplicate_brute_force(rows)


def test_narrow_cell_borders_keep_high_recall_in_high_dimensions(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(1000, 64))
    vectors = np.concatenate(
        [originals, originals + rng.normal(size=originals.shape) * 0.18]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = near_duplicate_vectors(
        spark.createDataFrame(rows, COLUMNS), cell_size=20, border_share=0.4
    )
    assert (
        0.99
        <= sum(values(result_df, "n_links"))
        / sum(degree for _, degree, *_ in deduplicate_brute_force(rows))
        <= 1
    )


def test_invalid_vectors_match_nothing_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (31, [1e-300, 1e-300], 1),
        (None, [1.0, 1.0], 1),
    ]
    rows += [(40, [0.0, 0.0, 1.0], 1), (41, [0.0, 0.1, 1.0], 1)]
    result_df = near_duplicate_vectors(
        with_clashing_columns(spark.createDataFrame(rows, COLUMNS)), cell_size=2
    )
    expected_matches = [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (31, 2, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert values(result_df) == [
        (None, 0, None, True),
        *expected_singletons,
        *expected_matches,
    ]


def test_spherical_kmeans_centroids_converge_to_mean_directions(spark):
    points = [
        [norm * math.cos(angle), norm * math.sin(angle)]
        for norm, angle in enumerate([0.3, 0.1, -0.4, 2.0, 2.2], start=1)
    ]
    centroids = spherical_kmeans(
        spark.createDataFrame(zip(points), "vector array<float>").coalesce(2), 5, 2
    )
    assert sorted(np.arctan2(centroids[:, 1], centroids[:, 0])) == pytest.approx(
        [0, 2.1], abs=0.01
    )
