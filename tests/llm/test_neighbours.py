"""Tests comparing approximate nearest neighbour search with a brute-force reference."""

import numpy as np
import pytest

from quoteloom.llm import queries
from quoteloom.llm.kmeans_tree import KMeansTree
from quoteloom.llm.neighbours import (
    build_index,
    calibrate,
    find_nearest_neighbours,
    search,
)
from quoteloom.llm.tables import read_embeddings
from tests.builders import collect_sorted_rows
from tests.llm.corpus import table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_stride: int, k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in sorted(ids[ids % query_stride == 0].tolist()):
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        rows += [(query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly matching scores."""
    actual, expected = (
        {(query_id, *rest) for query_id, _, *rest in rows}
        for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


@pytest.fixture(scope="module")
def clustered() -> dict[int, list[float]]:
    """Return clustered vectors with varying norms, a third of which duplicate a single vector."""
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(40, 16)), 25, 0) + rng.normal(
        0, 0.3, (1000, 16)
    )
    matrix = np.vstack(
        [matrix * rng.uniform(0.8, 1.2, (1000, 1)), np.tile(matrix[0], (500, 1))]
    )
    return dict(enumerate(rng.permutation(matrix).tolist(), start=-100))


@pytest.fixture(scope="module")
def indexed(spark, clustered):
    vectors = table(spark, EMBEDDING_SCHEMA, clustered.items())
    index = build_index(vectors, sample_values=16 * 900, branching=8, leaf_size=12)
    return index, vectors.filter("vec_id % 20 = 0")


def test_best_bins_yields_each_leaf_once(clustered):
    matrix = np.array(list(clustered.values()))
    tree = KMeansTree(matrix, branching=4, leaf_size=10)
    assert sorted(tree.best_bins(matrix[3])) == list(range(tree.leaf_count))
    assert tree.leaf_count >= 100 and set(tree.leaves_of(matrix)) <= set(
        range(tree.leaf_count)
    )


def test_calibration_reaches_target_recall_with_few_leaf_visits(indexed, clustered):
    index, query_df = indexed
    calibration = calibrate(index, query_df, 10, 0.95)
    assert index.leaf_sizes.sum() == len(clustered)
    assert calibration.visits < len(index.leaf_sizes) / 3
    actual = collect_sorted_rows(search(index, query_df, 10, calibration.visits))
    assert recall(actual, brute_force_neighbours(clustered, 20, 10)) == pytest.approx(
        calibration.recall
    )
    assert calibration.recall >= 0.95


def test_exhaustive_sharded_search_matches_brute_force_including_ties(
    indexed, clustered
):
    index, query_df = indexed
    neighbours_df = search(
        index, query_df, 10, len(index.leaf_sizes), shard_rows=200, lane_queries=40
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(
        clustered, 20, 10
    )


@pytest.mark.parametrize("precision", ["float", "double"])
def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, precision
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = table(
        spark,
        EMBEDDING_SCHEMA.replace("double", precision),
        [*rows, *enumerate(invalid_vectors, 10)],
    )
    vectors = vectors.selectExpr("*", "'a' AS vector", "'b' AS leaf", "'c' AS score")
    assert collect_sorted_rows(
        find_nearest_neighbours(vectors, vectors.filter("vec_id != 3"))
    ) == [
        *((1, 1, 2, 3.0), (1, 2, 3, -1.0)),
        *((2, 1, 1, 3.0), (2, 2, 3, -3.0)),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, EMBEDDING_SCHEMA, [])
    assert collect_sorted_rows(find_nearest_neighbours(empty_df, empty_df)) == []


def test_recall_on_sample(spark, sample_dir):
    expected = brute_force_neighbours(
        dict(collect_sorted_rows(read_embeddings(spark, sample_dir))), 20, 20
    )
    actual = collect_sorted_rows(queries.embedding_neighbours(spark, sample_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.95
