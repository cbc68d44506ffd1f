"""Tests for near-duplicate vector detection, verified against the full cosine similarity matrix."""

import math

import numpy as np
import pytest

from floorsmith.llm.embedding_dedup import HashTables, near_duplicate_vectors
from tests.llm.corpus import find_connected_components, table
from tests.support import to_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("large", [False, True])
def test_neighbor_counts_and_components_match_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("everything_is_large")
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((60, 24))[np.maximum(rng.integers(-30, 60, 300), 0)]
    vectors = centroids + rng.standard_normal((300, 24)) * rng.choice(
        [0, 0.1, 0.3], (300, 1)
    )
    labels = rng.integers(0, 2, 300)
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = find_connected_components(range(300), np.argwhere(adjacency).tolist())

    vectors_df = table(
        spark, zip(range(300), vectors.tolist(), labels.tolist()), SCHEMA
    )
    result_df = near_duplicate_vectors(vectors_df, 0.93, "label", recall=0.99999)
    assert to_sorted_rows(result_df) == [
        (i, adjacency[i].sum() - 1, roots[i], roots[i] == i) for i in range(300)
    ]


@pytest.mark.parametrize("vectors", [100, 10**6])
def test_lsh_meets_target_recall_at_similarity_threshold(vectors):
    rng = np.random.default_rng(1)
    anchors, unrelated = (
        normalize_vectors(rng.standard_normal((2000, 64))) for _ in range(2)
    )
    orthogonal = normalize_vectors(
        unrelated - anchors * (anchors * unrelated).sum(axis=1, keepdims=True)
    )
    neighbors = 0.93 * anchors + math.sqrt(1 - 0.93**2) * orthogonal
    hash_tables = HashTables.sized_for(vectors, 0.93, recall=0.99, seed=0)
    assert (hash_tables.codes(anchors) == hash_tables.codes(neighbors)).any(
        axis=1
    ).mean() > 0.975
    assert (
        hash_tables.codes(anchors) == hash_tables.codes(unrelated)
    ).mean() * vectors < 200


def test_invalid_vectors_are_singletons_and_duplicates_are_clustered(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (None, [1.0, 2.0], 1)]
    rows += [(30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (31, [1e300, 2e300], 1)]
    rows += [(32, [1e-300, 2e-300], 1), (40, [1.0, 2.0, 0.0], 1), (41, [1.0, 2.0], 2)]
    singleton_ids = [None, *range(12), 20, 21, 40, 41]
    cluster_rows = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]
    result_df = near_duplicate_vectors(table(spark, rows, SCHEMA), 0.93, "label")
    assert to_sorted_rows(result_df) == to_sorted_rows(
        [(vec_id, 0, vec_id, True) for vec_id in singleton_ids] + cluster_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, [], SCHEMA), 0.93).count() == 0
