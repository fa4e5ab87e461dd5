"""Tests for embedding deduplication, checked against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from feedwright.llm.cells import fit_centroids
from feedwright.llm.embedding_dedup import (
    assign_cell_tiles,
    group_similar_embeddings,
    sample_vectors,
    with_cells,
)
from tests.compare import assert_rows
from tests.llm.corpus import min_component_ids

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, node int, cells int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def create_vectors_df(frame, pairs):
    return frame(VECTORS_SCHEMA, [(*pair, 0, 0) for pair in pairs])


@pytest.mark.parametrize("noise", [0.025, 0.035])
def test_counts_are_exact_when_one_cluster_has_a_third_of_rows(frame, noise):
    rng = np.random.default_rng(0)
    cluster = l2_normalize(rng.normal(size=32)) + noise * rng.normal(size=(200, 32))
    vectors = np.concatenate((rng.normal(size=(400, 32)), cluster, cluster[:20]))
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    component_ids = min_component_ids(range(len(vectors)), zip(*np.nonzero(adjacency)))
    expected = [
        (n, int(adjacency[n].sum()) - 1, component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]

    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [None] * 32,
        [float("nan")] * 32,
        [float("inf")] * 32,
    ] * 2
    edge_cases = [
        (2000, [1e300, 1e300]),
        (2000, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
        (2001, [1, 0]),
    ]
    expected += [(n, 0, n, True) for n, _ in enumerate(invalid_vectors, 1000)]
    expected += [(2000, 2, 2000, True)] * 2 + [
        (None, 2, 2000, False),
        (2001, 0, 2001, True),
    ]
    vectors_df = create_vectors_df(
        frame,
        [*enumerate(vectors.tolist()), *enumerate(invalid_vectors, 1000), *edge_cases],
    )
    assert_rows(group_similar_embeddings(vectors_df, block_rows=50), expected)


def test_dense_cluster_avoids_self_join(frame):
    rng = np.random.default_rng(2)
    cluster = l2_normalize(rng.normal(size=32)) + 0.01 * rng.normal(size=(3000, 32))
    vectors = l2_normalize(np.concatenate((cluster, rng.normal(size=(6000, 32)))))
    centroids = fit_centroids(rng.permutation(vectors).astype(np.float32), 300, 0.95)
    vectors_df = frame(
        "node bigint, embedding array<double>", enumerate(vectors.tolist())
    )
    tiles = assign_cell_tiles(
        with_cells(vectors_df, {32: centroids}, 5, 0.95), block_rows=100
    )
    # Self-joining the cluster's 30 blocks would replicate each member to at least 30 tiles.
    assert tiles.filter("node < 3000").count() <= 3 * len(cluster)


def test_finds_pairs_just_above_threshold(frame):
    rng = np.random.default_rng(1)
    base, orthogonal = l2_normalize(rng.normal(size=(2, 4000, 64)))
    orthogonal = l2_normalize(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.9501, 0.9499], [3500, 500])[:, None]
    vectors = np.concatenate(
        (base, base * cosines + orthogonal * np.sqrt(1 - cosines**2))
    )
    groups = group_similar_embeddings(
        create_vectors_df(frame, enumerate(vectors.tolist()))
    )
    duplicates = groups.filter("NOT kept").collect()
    assert all(row.vec_id - 4000 == row.component_id < 3500 for row in duplicates)
    assert len(duplicates) >= 0.97 * 3500


@pytest.mark.parametrize(("usual", "least"), [(100, 100), (4000, 450)])
def test_sample_size_stays_within_bounds_with_oversized_vector(frame, usual, least):
    vectors = [[1.0] * 5000, *([1.0] * 8 for _ in range(usual))]
    vectors_df = frame("node bigint, embedding array<double>", enumerate(vectors))
    sample = sample_vectors(vectors_df, len(vectors), sample_values=4000)
    assert len(sample) >= least and len(sample.flatten()) <= 4000


def test_empty_input_returns_no_rows(frame):
    assert group_similar_embeddings(create_vectors_df(frame, [])).collect() == []
