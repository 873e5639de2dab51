"""Approximate nearest neighbours by inner product, using a k-means tree with calibrated recall.

The tree (`kmeans_tree`) is fitted on a bounded sample, and every vector is assigned to a leaf.
Ground truth for a bounded sample of queries is computed by brute force, and the number of leaves
visited per query is increased until that sample reaches the target recall. Each query is then
routed to the shards that hold its leaves and compared only with the vectors in those leaves.

Each shard's queries are split into hash buckets called lanes. Shards and lanes are bounded in
size, even when many vectors are identical.

Input tables have the columns `vec_id` and `embedding`. Rows are dropped if the id is null, or the
vector is null, zero, or has a null or non-finite component. Shorter vectors are zero-padded, and
rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns are
ignored.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from quoteloom.llm.batches import slice_by_weight, expand_ranges, find_run_starts
from quoteloom.llm.kmeans_tree import KMeansTree
from quoteloom.session import checkpointed, broadcast_value

log = logging.getLogger(__name__)

_MATCH_SPARK_SCHEMA = "query_id long, vec_id long, leaf int, score double"
_MATCH_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "leaf": pa.int32(),
        "score": pa.float64(),
    }
)
_QUERIES_PER_MATMUL = 128
_VISITS_PER_BATCH = 1 << 18
_VISIT_GROWTH_FACTOR = 1.1


@dataclass(frozen=True)
class TreeIndex:
    """A broadcast k-means tree and the indexed `rows` (`vec_id`, `vector`, `leaf`)."""

    tree: Broadcast
    rows: DataFrame
    dimensions: int
    leaf_sizes: np.ndarray


@dataclass(frozen=True)
class Calibration:
    """The number of leaf `visits` per query and the `recall` measured against brute force."""

    visits: int
    recall: float


def find_nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
) -> DataFrame:
    """Index `vectors_df`, calibrate, log the measured recall, and run `search`."""
    index = build_index(vectors_df)
    queries_df = checkpointed(queries_df.select("vec_id", "embedding"))
    calibration = calibrate(index, queries_df, k, target_recall)
    log.info("searching %d leaves with %s", len(index.leaf_sizes), calibration)
    return search(index, queries_df, k, calibration.visits)


def build_index(
    vectors_df: DataFrame,
    sample_values: int = 1 << 22,
    branching: int = 32,
    leaf_size: int = 32,
) -> TreeIndex:
    """Index all vectors, fitting the tree on a sample of about `sample_values` total components."""
    rows_df = checkpointed(_filter_valid_vectors(vectors_df))
    dimensions = rows_df.select(F.max(F.size("vector"))).first()[0] or 1
    sample = _sample_by_hash(rows_df, max(sample_values // dimensions, 1))
    tree = KMeansTree(_to_matrix(sample["vector"], dimensions), branching, leaf_size)
    tree_bc = broadcast_value(rows_df.sparkSession, tree)

    def assign_leaves(batch: pa.Array) -> pa.Array:
        return pa.array(tree_bc.value.leaves_of(_to_matrix(batch, dimensions)))

    rows_df = checkpointed(
        rows_df.withColumn("leaf", arrow_udf(assign_leaves, "int")("vector"))
    )
    counts = rows_df.groupBy("leaf").count().toArrow()
    leaf_sizes = np.bincount(
        counts["leaf"].to_numpy(), counts["count"].to_numpy(), tree.leaf_count
    )
    return TreeIndex(tree_bc, rows_df, dimensions, leaf_sizes.astype(np.int64))


def calibrate(
    index: TreeIndex,
    queries_df: DataFrame,
    k: int,
    target_recall: float,
    sample_size: int = 256,
) -> Calibration:
    """Increase leaf visits until a sample's mean recall is two standard errors above the target."""
    query_sample = _sample_by_hash(_filter_valid_vectors(queries_df), sample_size)
    dimensions = index.dimensions

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_matches(
                query_sample, pa.Table.from_batches([batch]), dimensions, k
            )

    ground_truth = _rank_top_k(
        index.rows.mapInArrow(search_brute_force, _MATCH_SPARK_SCHEMA), k
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    leaf_ids = ground_truth["leaf"].to_numpy()
    required_visits = [
        np.argsort(list(index.tree.value.best_bins(vector)))[
            leaf_ids[query_ids == query_id]
        ]
        + 1
        for query_id, vector in zip(
            query_sample["vec_id"].to_numpy(),
            _to_matrix(query_sample["vector"], dimensions),
        )
        if query_id in query_ids
    ]
    visits = 1
    while required_visits and visits < len(index.leaf_sizes):
        recalls = np.array(
            [np.mean(required <= visits) for required in required_visits]
        )
        if recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls)) >= target_recall:
            return Calibration(visits, float(recalls.mean()))
        visits = int(visits * _VISIT_GROWTH_FACTOR) + 1
    return Calibration(len(index.leaf_sizes), 1.0)


def search(
    index: TreeIndex,
    queries_df: DataFrame,
    k: int,
    visits: int,
    shard_rows: int = 8192,
    lane_queries: int = 2048,
) -> DataFrame:
    """Return each query's top `k` in its visited leaves: `query_id`, `rank`, `vec_id`, `score`.

    Self-matches (same id) are excluded. The score is the inner product, summed in double precision
    in component order; ties go to the smaller id. A query visits additional leaves while it has
    fewer than `k` candidates. Empty input returns no rows.
    """
    first_shard, shard_count = _plan_shards(index.leaf_sizes, shard_rows)
    tree_bc = index.tree
    dimensions = index.dimensions
    leaf_sizes = index.leaf_sizes

    def select_leaves(vector: np.ndarray) -> list[int]:
        ranked_leaves = tree_bc.value.best_bins(vector)
        leaves = list(islice(ranked_leaves, visits))
        while leaf_sizes[leaves].sum() <= k and len(leaves) < len(leaf_sizes):
            leaves.append(next(ranked_leaves))
        return sorted(leaves)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for rows in slice_by_weight(
                np.full(len(input_batch), visits), _VISITS_PER_BATCH
            ):
                batch = input_batch[rows]
                query_leaves = [
                    select_leaves(vector)
                    for vector in _to_matrix(batch["vector"], dimensions)
                ]
                leaf_ids = np.concatenate(query_leaves).astype(np.int32)
                visit_idx, shard_ids = expand_ranges(
                    first_shard[leaf_ids], shard_count[leaf_ids]
                )
                query_idx = np.repeat(
                    np.arange(len(batch)), list(map(len, query_leaves))
                )[visit_idx]
                run_starts = find_run_starts(query_idx, shard_ids)
                leaves = pa.ListArray.from_arrays(
                    np.append(run_starts, len(visit_idx)), leaf_ids[visit_idx]
                )
                routed = batch.take(query_idx[run_starts]).append_column(
                    "shard", pa.array(shard_ids[run_starts])
                )
                yield routed.append_column("leaves", leaves)

    def assign_shards(leaves: pa.Array, id_hashes: pa.Array) -> pa.Array:
        return pa.array(
            first_shard[leaves] + id_hashes.to_numpy() % shard_count[leaves]
        )

    def search_shard(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _find_top_k_matches(queries, candidates, dimensions, k), _MATCH_ARROW_SCHEMA
        )

    # Tree traversal costs far more than a query's size suggests, so partitions must not be coalesced.
    num_partitions = int(
        queries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    queries_df = _filter_valid_vectors(queries_df).repartition(
        num_partitions, xxhash64("vec_id")
    )
    routed_schema = f"{queries_df.schema.toDDL()}, shard long, leaves array<int>"
    routed_df = checkpointed(queries_df.mapInArrow(route_queries, routed_schema))
    lane_counts_df = checkpointed(
        routed_df.groupBy("shard").agg(ceil(count("*") / lane_queries).alias("lanes"))
    )
    id_hash = xxhash64("vec_id")
    salted_df = (
        routed_df.join(lane_counts_df, "shard")
        .withColumn("lane", pmod(id_hash, "lanes"))
        .drop("lanes")
    )
    shards_df = (
        index.rows.withColumn(
            "shard", arrow_udf(assign_shards, "long")("leaf", id_hash)
        )
        .join(lane_counts_df, "shard")
        .withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
        .drop("lanes")
    )
    cogrouped = salted_df.groupBy("shard", "lane").cogroup(
        shards_df.groupBy("shard", "lane")
    )
    matches_df = _rank_top_k(
        cogrouped.applyInArrow(search_shard, _MATCH_SPARK_SCHEMA), k
    )
    return matches_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by `vec_id`.

    Single-precision vectors are not upcast until a task computes with them, halving shuffle size.
    """
    is_float32 = dict(vectors_df.dtypes)["embedding"] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return (
        vectors_df.filter(
            col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
    )


def _sample_by_hash(df: DataFrame, size: int) -> pa.Table:
    """Collect the `size` rows with the smallest id hashes, prefiltering to limit task output."""
    sample_key = xxhash64("vec_id", lit("sample")) / 2.0**64 + 0.5
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(sample_key <= fraction)
        .orderBy(sample_key, "vec_id")
        .limit(size)
        .toArrow()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padded or truncated to `dimensions` columns.

    Truncation is safe because all indexed vectors are zero beyond `dimensions`.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _plan_shards(
    leaf_sizes: np.ndarray, shard_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first shard and shard count, packing small leaves and splitting large ones."""
    first_shard = np.zeros_like(leaf_sizes)
    shard_count = np.ones_like(leaf_sizes)
    next_shard = 0
    for leaves in slice_by_weight(leaf_sizes, shard_rows):
        first_shard[leaves] = next_shard
        shard_count[leaves] = max(-(-leaf_sizes[leaves].sum() // shard_rows), 1)
        next_shard += shard_count[leaves.start]
    return first_shard, shard_count


def _find_top_k_matches(
    queries: pa.Table, candidates: pa.Table, dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` candidates per query, restricted to its `leaves` if that column exists."""
    if not len(candidates):
        return
    candidates = candidates.sort_by("leaf")
    vec_ids = candidates["vec_id"].to_numpy()
    leaf_ids = candidates["leaf"].to_numpy()
    vectors = _to_matrix(candidates["vector"], dimensions)
    for batch in queries.to_batches(_QUERIES_PER_MATMUL):
        query_ids, query_vectors = batch["vec_id"].to_numpy(), _to_matrix(
            batch["vector"], dimensions
        )
        if "leaves" in batch.column_names:
            scores = _score_visited_leaves(
                query_vectors, batch["leaves"], vectors, leaf_ids
            )
        else:
            scores = query_vectors @ vectors.T
        scores[query_ids[:, None] == vec_ids] = -np.inf
        # Matmul rounding varies, so rescore candidates in or near the top k in a fixed summation order.
        tolerance = 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
        kth = max(len(vec_ids) - k, 0)
        threshold = np.partition(scores, kth, axis=1)[:, kth] - tolerance
        query_idx, row_idx = np.nonzero(
            (scores >= threshold[:, None]) & (scores > -np.inf)
        )
        exact_scores = sum(
            left[query_idx] * right[row_idx]
            for left, right in zip(query_vectors.T, vectors.T)
        )
        order = np.lexsort((vec_ids[row_idx], -exact_scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        columns = (
            query_ids[query_idx[top_k]],
            vec_ids[row_idx[top_k]],
            leaf_ids[row_idx[top_k]],
            exact_scores[top_k],
        )
        yield pa.record_batch(list(columns), _MATCH_ARROW_SCHEMA)


def _score_visited_leaves(
    query_vectors: np.ndarray,
    query_leaves: pa.ListArray,
    vectors: np.ndarray,
    leaf_ids: np.ndarray,
) -> np.ndarray:
    """Score queries against their visited leaves, one matmul per leaf. Other pairs score -inf."""
    scores = np.full((len(query_vectors), len(vectors)), -np.inf)
    visited = query_leaves.flatten().to_numpy()
    order = np.argsort(visited)
    visited = visited[order]
    query_idx = np.repeat(np.arange(len(query_vectors)), query_leaves.value_lengths())
    run_starts = find_run_starts(visited)
    for leaf_id, leaf_queries in zip(
        visited[run_starts], np.split(query_idx[order], run_starts[1:])
    ):
        leaf_rows = slice(*np.searchsorted(leaf_ids, [leaf_id, leaf_id + 1]))
        scores[leaf_queries, leaf_rows] = (
            query_vectors[leaf_queries] @ vectors[leaf_rows].T
        )
    return scores


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
