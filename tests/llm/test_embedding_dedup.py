from __future__ import annotations

import numpy as np
import pytest

from bidtrail.llm import cover_tree, jobs
from bidtrail.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpus import label_connected_components, table
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(seed: int, n_vectors: int, n_dims: int) -> np.ndarray:
    """Generate exact duplicates, tight clusters, clusters near the similarity threshold, and outliers."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(6, n_dims))[rng.integers(0, 6, n_vectors)]
    return centroids + rng.normal(size=(n_vectors, n_dims)) * rng.choice(
        [0, 0.02, 0.33, 3], (n_vectors, 1)
    )


def build_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms) >= 0.9


def expected_rows(vectors: np.ndarray) -> list[tuple]:
    adjacency = build_adjacency_matrix(vectors)
    component_ids = label_connected_components(
        len(vectors), zip(*np.nonzero(adjacency))
    )
    return [
        (n, adjacency[n].sum() - 1, component_id, component_id == n)
        for n, component_id in enumerate(component_ids)
    ]


def build_cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, cover_tree.CoverTree]:
    order, nodes = cover_tree.build(vectors, 0.9)
    return vectors[order], cover_tree.CoverTree(vectors[order], nodes)


@pytest.mark.parametrize("width", [2, 5, 64])
def test_traversal_covers_each_similar_pair_once(width):
    vectors, tree = build_cover_tree(generate_clustered_vectors(width, 700, width))
    pair_counts = np.zeros((700, 700), int)
    for left_nodes, right_nodes in cover_tree.find_similar_node_pairs(tree, tree, 0.9):
        for left, right in zip(left_nodes, right_nodes):
            pair_counts[
                left["start"] : left["stop"], right["start"] : right["stop"]
            ] += 1
    assert (pair_counts == build_adjacency_matrix(vectors)).all()


def test_tight_cluster_yields_single_node_pair():
    _, tree = build_cover_tree(
        1 + np.random.default_rng(0).normal(size=(2000, 64)) * 0.05
    )
    assert (
        sum(
            len(left_nodes)
            for left_nodes, _ in cover_tree.find_similar_node_pairs(tree, tree, 0.9)
        )
        == 1
    )


@pytest.mark.parametrize("width", [3, 64])
def test_edge_counts_and_components_across_cells_match_brute_force(spark, width):
    vectors = generate_clustered_vectors(1, 600, width)
    result_df = find_near_duplicate_vectors(
        table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())), cell_size=40
    )
    assert collect_sorted_rows(result_df) == expected_rows(vectors)


def test_embedding_dedup_job_matches_brute_force(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert collect_sorted_rows(
        jobs.embedding_near_duplicates(spark, small_dir)
    ) == expected_rows(vectors)


def test_invalid_vectors_are_singletons_and_extreme_magnitudes_still_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    extreme_vectors = [[1e300, 1e300], [1e-310, 1e-310], [1.0, 1.0]]
    boundary_vectors = [
        [1.0, 0.0, 0.0, 0.0],
        [9.0, 3.0, 3.0, 1.0],
        [9.0, -3.0, -3.0, -1.000001],
    ]
    vectors = [*invalid_vectors, *extreme_vectors, [1.0, 1.0, 0.0], *boundary_vectors]
    result_df = find_near_duplicate_vectors(
        table(spark, VECTORS_SCHEMA, enumerate(vectors))
    )
    assert collect_sorted_rows(result_df, "vec_id", "n_links", "component_id") == [
        *((n, 0, n) for n in range(12)),
        *((n, 2, 12) for n in (12, 13, 14)),
        (15, 0, 15),
        (16, 1, 16),
        (17, 1, 16),
        (18, 0, 18),
    ]


def test_handles_null_ids_duplicate_rows_and_conflicting_column_names(spark):
    rows = [
        (None, [1.0], "a", "b"),
        (4, [2.0], "a", "b"),
        (4, [2.0], "a", "b"),
        (None, [-1.0], "a", "b"),
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, f"{VECTORS_SCHEMA}, kept string, vector string", rows)
    )
    assert collect_sorted_rows(
        result_df, "vec_id", "n_links", "component_id", "kept", "vector"
    ) == [
        (None, 0, None, True, "b"),
        (None, 2, 4, False, "b"),
        (4, 2, 4, False, "b"),
        (4, 2, 4, True, "b"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA, [])).collect() == []
