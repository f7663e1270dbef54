"""Tests that the embedding range join finds the same near-duplicate pairs as a brute-force comparison."""

import math

import numpy as np
import pytest

from flagfall.llm import queries
from flagfall.llm.embeddings import cells_of, find_near_duplicate_vectors
from tests.compare import assert_same_rows, to_rows
from tests.llm.corpus import (
    assert_query_matches_sql,
    brute_force_components,
    table,
    add_conflicting_columns,
)
from tests.records import INF, NAN

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def unit_vector(radians: float) -> list[float]:
    return [math.cos(radians), math.sin(radians)]


@pytest.mark.parametrize(
    ("width", "cell_rows", "slice_rows"), [(3, 10, 500), (5, 60, 12)]
)
def test_link_counts_and_components_match_brute_force(
    spark, without_broadcasts, width, cell_rows, slice_rows
):
    rng = np.random.default_rng(width)
    base = rng.normal(size=(30 * width, width))
    points = np.vstack(
        [base, base[0] + rng.normal(0, 0.1, (80, width)), [base[1]] * 40, 7 * base[2:9]]
    )
    adjacency = unit(points) @ unit(points).T >= 0.95
    components = brute_force_components(points, lambda i, j: adjacency[i, j])

    vectors = table(spark, enumerate(points.tolist()), EMBEDDING_SCHEMA)
    result = find_near_duplicate_vectors(
        vectors, cell_rows=cell_rows, slice_values=slice_rows * width
    )

    expected = [
        (n, adjacency[n].sum() - 1, min(members), n == min(members))
        for n, members in enumerate(components)
    ]
    assert sorted(to_rows(result)) == expected


def test_clustered_vectors_map_to_few_cells_without_missing_pairs():
    rng = np.random.default_rng(0)
    points = unit(
        rng.normal(size=(40, 16)).repeat(25, axis=0) + rng.normal(0, 0.2, (1_000, 16))
    )
    pivots = points[rng.choice(1_000, 100, replace=False)]
    pivot_distances = np.linalg.norm(pivots[:, None] - pivots, axis=2)

    cells = cells_of(points, pivots, pivot_distances, math.sqrt(2 - 2 * 0.95))

    assert np.mean([len(cell_ids) for cell_ids in cells]) < 8
    assert all(
        cells[a][0] in cells[b] or cells[b][0] in cells[a]
        for a, b in np.argwhere(points @ points.T >= 0.95)
    )


def test_uniform_vectors_map_to_small_fraction_of_cells_without_missing_pairs_at_threshold():
    rng = np.random.default_rng(0)
    pivots, points, tangents = (
        unit(rng.normal(size=(count, 64))) for count in (1_000, 2_000, 2_000)
    )
    tangents = unit(tangents - (tangents * points).sum(axis=1, keepdims=True) * points)
    neighbours = 0.95 * points + math.sqrt(1 - 0.95**2) * tangents
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))

    point_cells, neighbour_cells = (
        cells_of(vectors, pivots, pivot_distances, math.sqrt(2 - 2 * 0.95))
        for vectors in (points, neighbours)
    )

    assert np.mean([len(cell_ids) for cell_ids in point_cells]) < 100
    assert all(
        left[0] in right or right[0] in left
        for left, right in zip(point_cells, neighbour_cells)
    )


def test_handles_edge_case_vectors_ids_and_threshold_boundary(spark):
    max_angle = math.acos(0.95)
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, NAN],
        [INF, 0.0],
    ]
    cases = {
        **{
            (100 + n, n): (vector, 0, 100 + n)
            for n, vector in enumerate(invalid_vectors)
        },
        (1, 0): (unit_vector(0), 1, 1),
        (None, 0): (unit_vector(max_angle - 1e-12), 3, 1),
        (2, 0): (unit_vector(2 * max_angle - 1e-9), 2, 1),
        (2, 1): (unit_vector(2 * max_angle - 1e-9), 2, 1),
        (3, 0): (unit_vector(-max_angle - 1e-12), 0, 3),
        (4, 0): ([1.0, 0.0, 0.0], 2, 4),
        (5, 0): ([1e300, 0.0, 1e290], 2, 4),
        (6, 0): ([1e-300, 0.0, 0.0], 2, 4),
        (None, 1): ([0.0, 0.0, 1.0], 0, None),
    }
    vectors = table(
        spark,
        [(vec_id, vector) for (vec_id, _), (vector, *_) in cases.items()],
        EMBEDDING_SCHEMA,
    )

    result = find_near_duplicate_vectors(
        add_conflicting_columns(vectors, "vector", "n_links", "component_id", "kept"),
        cell_rows=2,
    )

    expected = [
        (vec_id, n_links, component_id, vec_id == component_id)
        for (vec_id, _), (_, n_links, component_id) in cases.items()
    ]
    assert_same_rows(to_rows(result), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [], EMBEDDING_SCHEMA)).count() == 0


def test_query_matches_sql(spark, large_dir):
    assert_query_matches_sql(spark, queries.embedding_duplicates, large_dir)
