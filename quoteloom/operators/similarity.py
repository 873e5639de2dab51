"""Similarity search over unit vectors (`id`, `vector`), pruned only by exact bounds.

Each vector is indexed in one cell of a tree (see `cells`) and probes the cells that may contain a
match. Query vectors (`visitors`) and indexed vectors (`residents`) are compared by matrix
multiplication in tiles of bounded size, and a tile emits at most one row per vector.

Vectors very close to their centroid form the cell's core and are known to match each other without
comparison. One representative probes the cell for all of them, so duplicates take linear time.
"""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, struct, when

from quoteloom.operators.cells import EPSILON, TILE_SIZE, TileFunction, build_cell_tree
from quoteloom.operators.components import label_components
from quoteloom.operators.dedup import first_per_key
from quoteloom.operators.vectors import to_matrix
from quoteloom.session import checkpointed, register_pickle_by_value

register_pickle_by_value(__name__)

_PEER_SCHEMA = "id string, peer string, similarity double"
# Pairs are prefiltered on the top principal components, reducing dimensionality by this factor.
_DIM_REDUCTION_FACTOR = 4


def find_spanning_edges(
    vectors: DataFrame, threshold: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) that span the similarity graph.

    They form exactly the same connected components as all pairs with similarity >= `threshold`.
    """

    def build_star_edges(visitors: pa.Table, residents: pa.Table) -> pa.Table:
        left = to_matrix(visitors["vector"])
        right = to_matrix(residents["vector"])
        adjacency = _candidate_pair_mask(left, right, threshold)
        for row in np.flatnonzero(adjacency.any(axis=1)):
            columns = np.flatnonzero(adjacency[row])
            adjacency[row, columns] = right[columns] @ left[row] >= threshold
        ids, node_idx = np.unique(
            np.append(visitors["id"], residents["id"]), return_inverse=True
        )
        rows, columns = np.nonzero(adjacency)
        roots = label_components(
            len(ids), node_idx[rows], node_idx[len(visitors) + columns]
        )
        non_root = roots != np.arange(len(ids))
        return pa.table(
            {
                "a": _to_string_array(ids[non_root]),
                "b": _to_string_array(ids[roots[non_root]]),
            }
        )

    return _apply_to_candidate_tiles(
        vectors, threshold, tile_size, build_star_edges, "a string, b string"
    )


def measure_edge_search_cost(
    vectors: DataFrame, threshold: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return one row of cost metrics for `find_spanning_edges`, for sizing a run.

    It counts the vectors sent to tiles (`copies`), the pairs prefiltered on the top principal
    components (`bounded`), and the pairs compared in full (`compared`).
    """

    def measure_tile(visitors: pa.Table, residents: pa.Table) -> pa.Table:
        left = to_matrix(visitors["vector"])
        right = to_matrix(residents["vector"])
        candidates = _candidate_pair_mask(left, right, threshold)
        return pa.table(
            [[sum(candidates.shape)], [candidates.size], [candidates.sum()]],
            metric_names,
        )

    metric_names = ["copies", "bounded", "compared"]
    schema = ", ".join(f"{name} long" for name in metric_names)
    tile_metrics = _apply_to_candidate_tiles(
        vectors, threshold, tile_size, measure_tile, schema
    )
    return tile_metrics.select(*(F.sum(name).alias(name) for name in metric_names))


def find_nearest_neighbours(
    vectors: DataFrame, tolerance: float = 0.05, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find a `peer` for each `id` whose exact `similarity` is within `tolerance` of the maximum.

    Each vector searches its own cell first. The best local match bounds the rest of its search: it
    probes only the cells that could improve on that match by more than `tolerance`.
    """
    tree = build_cell_tree(vectors, tile_size)
    local_probes = _with_core_representatives(
        tree.residents.withColumn("home", col("cell")), 1 - tolerance
    )
    local_best = checkpointed(
        _best_peer_per_id(tree.compare(local_probes, _find_tile_peers, _PEER_SCHEMA))
    )
    tree = replace(
        tree, residents=tree.residents.join(local_best.drop("peer"), "id", "left")
    )
    min_similarity = coalesce(col("similarity") + tolerance, lit(-1.0))
    queries = tree.residents.filter(min_similarity < 1)
    cross_cell_probes = tree.visits(queries, sqrt(2 - 2 * min_similarity)).filter(
        "cell != home"
    )
    return _best_peer_per_id(
        local_best.union(
            tree.compare(cross_cell_probes, _find_tile_peers, _PEER_SCHEMA)
        )
    )


def _apply_to_candidate_tiles(
    vectors: DataFrame,
    threshold: float,
    tile_size: int,
    tile_func: TileFunction,
    schema: str,
) -> DataFrame:
    """Apply `tile_func` to the tiles that may contain pairs with similarity >= `threshold`.

    No pair is missed: if a cell boundary separates two vectors, one of them is within half their
    distance of that boundary.
    """
    tree = build_cell_tree(vectors, tile_size)
    distance = math.sqrt(2 - 2 * threshold)
    radius = when(col("home").startswith(col("cell")), distance / 2).otherwise(distance)
    probes = _with_core_representatives(tree.visits(tree.residents, radius), threshold)
    return tree.compare(probes, tile_func, schema)


def _with_core_representatives(probes: DataFrame, threshold: float) -> DataFrame:
    """Keep only one representative of each core among the probes of its own cell.

    Any two members of a core have a similarity above `threshold`.
    """
    near_centre = col("to_centre") >= math.cos(math.acos(threshold) / 2) + EPSILON
    in_core = near_centre & (col("cell") == col("home"))
    representatives = first_per_key(probes.filter(in_core), ["cell"], ["id"])
    return probes.filter(~in_core).union(representatives)


def _candidate_pair_mask(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the pairs whose similarity upper bound reaches `threshold`.

    The bound uses the top principal components and assumes the residuals are perfectly aligned.
    """
    dimensions = left.shape[1]
    eigenvectors = np.linalg.eigh(left.T @ left + right.T @ right)[1]
    top_components = eigenvectors[:, dimensions - dimensions // _DIM_REDUCTION_FACTOR :]

    def project(matrix: np.ndarray) -> np.ndarray:
        reduced = matrix @ top_components
        return np.column_stack(
            [reduced, np.sqrt(np.maximum(1 - (reduced**2).sum(axis=1), 0))]
        )

    return project(left) @ project(right).T >= threshold - EPSILON


def _find_tile_peers(visitors: pa.Table, residents: pa.Table) -> pa.Table:
    """Find each vector's best match on the opposite side of a tile, in both directions."""
    similarity = to_matrix(visitors["vector"]) @ to_matrix(residents["vector"]).T
    self_idx = pc.index_in(visitors["id"], residents["id"])
    similarity[self_idx.is_valid().to_numpy(), self_idx.drop_null().to_numpy()] = (
        -np.inf
    )
    sides = (visitors, residents, similarity), (residents, visitors, similarity.T)
    return pa.concat_tables(_best_peer_per_row(*side) for side in sides)


def _best_peer_per_row(
    queries: pa.Table, candidates: pa.Table, similarity: np.ndarray
) -> pa.Table:
    """Return each query's best candidate, unless the query already has a higher `similarity`."""
    best = similarity.max(axis=1)
    previous_best = (
        queries["similarity"].to_numpy()
        if "similarity" in queries.column_names
        else np.nan
    )
    rows = np.flatnonzero(np.isfinite(best) & ~(best < previous_best))
    peers = candidates["id"].take(similarity[rows].argmax(axis=1))
    return pa.table(
        {"id": queries["id"].take(rows), "peer": peers, "similarity": best[rows]}
    )


def _best_peer_per_id(peers: DataFrame) -> DataFrame:
    best = F.max(struct("similarity", "peer")).alias("best")
    return peers.groupBy("id").agg(best).select("id", "best.peer", "best.similarity")


def _to_string_array(values: np.ndarray) -> pa.Array:
    return pa.array(values, pa.string())
