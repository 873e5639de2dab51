"""Test similarity search and connected components against brute-force all-pairs results."""

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType

from quoteloom.operators.components import connected_components
from quoteloom.operators.similarity import (
    find_nearest_neighbours,
    measure_edge_search_cost,
    find_spanning_edges,
)
from quoteloom.schemas import DOUBLE, STRING, build_schema
from quoteloom.session import get_shared_dir
from tests.brute_force import find_connected_components, find_similar_pairs
from tests.builders import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def points() -> dict[str, np.ndarray]:
    """Return unit vectors: loose clusters, a long chain, outliers and one-third duplicates."""
    rng = np.random.default_rng(4)
    clusters = np.repeat(rng.normal(size=(8, 16)), 30, 0) + rng.normal(
        0, 0.45, (240, 16)
    )
    angles = np.arange(10) * 0.5
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14)))
    duplicates = np.repeat(rng.normal(size=(1, 16)), 200, 0)
    matrix = np.vstack([clusters, chain, rng.normal(size=(150, 16)), duplicates])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return {f"T{i:03}": vector for i, vector in enumerate(rng.permutation(matrix))}


def make_vectors_df(spark, points: dict):
    rows = [(vector_id, list(vector)) for vector_id, vector in points.items()]
    return make_df(spark, build_schema(id=STRING, vector=ArrayType(DOUBLE)), rows)


def make_unclustered_vectors(count: int) -> dict[str, np.ndarray]:
    """Generate unclustered unit vectors, so the search can prune almost no cells."""
    matrix = np.random.default_rng(count).normal(size=(count, 128))
    matrix[-20:] = matrix[:20] + 0.6 * matrix[-20:]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return {f"T{i:04}": vector for i, vector in enumerate(matrix)}


def count_stored_rows(spark) -> int:
    files = Path(get_shared_dir(spark)).glob("checkpoint-*/part-*")
    return sum(pq.read_metadata(path).num_rows for path in files)


@pytest.mark.parametrize("tile_size", [16, 2048])
def test_spanning_edges_give_same_components_as_all_pairs(spark, points, tile_size):
    edges = collect_sorted_rows(
        find_spanning_edges(make_vectors_df(spark, points), 0.85, tile_size)
    )
    pairs = find_similar_pairs(points, 0.85)
    assert find_connected_components(points, edges) == find_connected_components(
        points, pairs
    )
    assert len(edges) < len(pairs) / 4


@pytest.mark.parametrize("tile_size", [16, 2048])
def test_nearest_neighbours_are_within_tolerance(spark, points, tile_size):
    neighbours = collect_sorted_rows(
        find_nearest_neighbours(make_vectors_df(spark, points), tile_size=tile_size)
    )
    assert [row[0] for row in neighbours] == list(points)
    matrix = np.array(list(points.values()))
    max_similarity = (matrix @ matrix.T - 3 * np.eye(len(matrix))).max(axis=1)
    for vector_id, neighbour_id, similarity in neighbours:
        assert vector_id != neighbour_id and similarity == pytest.approx(
            points[vector_id] @ points[neighbour_id]
        )
    assert np.all([row[2] for row in neighbours] >= max_similarity - 0.05 - 1e-9)


def test_neighbour_search_does_not_checkpoint_unclustered_vectors_per_cell(spark):
    points = make_unclustered_vectors(1500)
    rows_before = count_stored_rows(spark)
    neighbours = collect_sorted_rows(
        find_nearest_neighbours(
            make_vectors_df(spark, points), tolerance=0.0, tile_size=64
        )
    )
    assert count_stored_rows(spark) - rows_before < 8 * len(points)
    ids = np.array(list(points))
    matrix = np.array(list(points.values()))
    similarity = matrix @ matrix.T - 3 * np.eye(len(matrix))
    assert [row[:2] for row in neighbours] == list(
        zip(ids, ids[similarity.argmax(axis=1)])
    )
    assert [row[2] for row in neighbours] == pytest.approx(similarity.max(axis=1))


def test_edge_search_does_not_checkpoint_unclustered_vectors_per_cell(spark):
    points = make_unclustered_vectors(1500)
    rows_before = count_stored_rows(spark)
    edges = collect_sorted_rows(
        find_spanning_edges(make_vectors_df(spark, points), 0.85, tile_size=64)
    )
    assert count_stored_rows(spark) - rows_before < 8 * len(points)
    assert edges
    assert find_connected_components(points, edges) == find_connected_components(
        points, find_similar_pairs(points, 0.85)
    )


def test_edge_search_cost_scales_subquadratically(spark):
    def measure_cost(num_sectors: int) -> np.ndarray:
        rng = np.random.default_rng(num_sectors)
        matrix = np.repeat(rng.normal(size=(num_sectors, 64)), 40, 0)
        matrix += rng.normal(0, 0.4, matrix.shape)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        vectors_df = make_vectors_df(
            spark, {f"T{i}": row for i, row in enumerate(matrix)}
        )
        return np.array(
            measure_edge_search_cost(vectors_df, 0.85, tile_size=100).first()
        )

    small_cost = measure_cost(10)
    large_cost = measure_cost(100)
    replication_ratio, bound_check_ratio, comparison_ratio = large_cost / small_cost
    assert replication_ratio < 20 and bound_check_ratio < 30 and comparison_ratio < 20
    assert large_cost[0] < 4 * 4000


def test_single_vector_has_no_neighbour_and_opposite_vectors_match(spark):
    assert (
        collect_sorted_rows(
            find_nearest_neighbours(make_vectors_df(spark, {"A": [1.0, 0.0]}))
        )
        == []
    )
    opposites_df = make_vectors_df(spark, {"A": [1.0, 0.0], "B": [-1.0, 0.0]})
    assert collect_sorted_rows(find_nearest_neighbours(opposites_df)) == [
        ("A", "B", -1.0),
        ("B", "A", -1.0),
    ]


@pytest.mark.parametrize("links_per_hand", [25, 1000])
def test_connected_components_of_chain_star_and_isolated_nodes(spark, links_per_hand):
    ids = [f"N{i}" for i in range(120)] + ["Ａ", "a"]
    random.Random(1).shuffle(ids)
    chain = list(zip(ids[:60], ids[1:60]))
    star = [(ids[60], n) for n in ids[60:110]]
    edges = chain + star + chain[:5]
    nodes_df = make_df(spark, build_schema(id=STRING), [(node_id,) for node_id in ids])
    components_df = connected_components(
        nodes_df,
        make_df(spark, build_schema(a=STRING, b=STRING), edges),
        links_per_hand,
    )
    label_by_id = find_connected_components(ids, edges)
    labels = list(label_by_id.values())
    assert collect_sorted_rows(components_df) == sorted(
        (n, label_by_id[n], labels.count(label_by_id[n])) for n in ids
    )
