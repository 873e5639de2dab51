"""Ticker co-movement analysis: nearest peers, correlation clusters and common factors.

All three use the vectors from `build_return_vectors`, whose dot product is the correlation of two
tickers' returns.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    row_number,
    size,
    struct,
)

from quoteloom.operators.bars import MIN_RETURNS, compute_daily_returns
from quoteloom.operators.components import connected_components
from quoteloom.operators.similarity import find_nearest_neighbours, find_spanning_edges
from quoteloom.operators.vectors import to_list_array, to_matrix, matrix_sum
from quoteloom.schemas import DOUBLE, INT, STRING, build_schema
from quoteloom.session import checkpointed, register_pickle_by_value
from quoteloom.sources.tables import no_rows

register_pickle_by_value(__name__)

SIMILARITY_THRESHOLD = 0.85

_LOADING_SCHEMA = build_schema(
    ticker=STRING, factor=INT, loading=DOUBLE, explained_share=DOUBLE
)
# Components below this explained variance ratio are floating-point noise, not factors.
_MIN_EXPLAINED_SHARE = 1e-12


def build_return_vectors(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Build a unit `vector` per ticker (`id`) with enough returns and nonzero return variance.

    Each vector has one entry per date: the mean-centred return, or 0 if the return is missing.
    Its dimension is therefore bounded by the number of dates.
    """
    dates = bars.select("date_only").distinct()
    calendar = dates.select(
        "date_only",
        row_number().over(Window.orderBy("date_only")).alias("day_no"),
        F.count("*").over(Window.partitionBy()).cast("int").alias("days"),
    )
    daily_return = col("daily_return")
    return_series = (
        compute_daily_returns(bars)
        .join(broadcast(calendar), "date_only")
        .groupBy("ticker", "days")
        .agg(
            collect_list(struct("day_no", daily_return)).alias("returns"),
            (F.min(daily_return) < F.max(daily_return)).alias("varies"),
        )
        .filter(col("varies") & (size("returns") >= min_returns))
    )
    vector = arrow_udf(_to_unit_vectors, "array<double>")("returns", "days")
    return checkpointed(
        return_series.select(col("ticker").alias("id"), vector.alias("vector"))
    )


def find_ticker_peers(vectors: DataFrame) -> DataFrame:
    """Find each ticker's approximate nearest neighbour by return correlation."""
    return find_nearest_neighbours(vectors).withColumnRenamed("id", "ticker")


def cluster_tickers(
    vectors: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Cluster tickers into connected components, linking pairs with similarity >= `threshold`."""
    components = connected_components(vectors, find_spanning_edges(vectors, threshold))
    return components.select("id", "component", "size").toDF(
        "ticker", "group_id", "group_size"
    )


def compute_factor_loadings(vectors: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute each ticker's loadings on the top principal components of the return vectors.

    Tasks aggregate a date-by-date moment matrix, and only that matrix is decomposed. Each factor's
    sign is chosen so that its loadings have a non-negative sum. Fewer factors are returned if the
    rank is below `num_factors`.
    """
    moments = matrix_sum(vectors, _compute_moment_matrix)
    if not moments.size:
        return no_rows(vectors.sparkSession, _LOADING_SCHEMA)
    gram_matrix = moments[:-1, :-1]
    sums = moments[-1, :-1]
    count = moments[-1, -1]
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix / count)
    top_indices = [
        i
        for i in np.argsort(-eigenvalues)[:num_factors]
        if eigenvalues[i] > _MIN_EXPLAINED_SHARE
    ]
    basis = eigenvectors[:, top_indices] * np.where(
        sums @ eigenvectors[:, top_indices] < 0, -1, 1
    )

    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        return to_list_array(to_matrix(batch) @ basis)

    loadings = vectors.select(
        "id", posexplode(project("vector")).alias("at", "loading")
    )
    explained_share = get(lit(eigenvalues[top_indices].tolist()), "at")
    return loadings.select("id", col("at") + 1, "loading", explained_share).toDF(
        *_LOADING_SCHEMA.names
    )


def _to_unit_vectors(returns: pa.Array, days: pa.Array) -> pa.Array:
    num_days = days[0].as_py()
    entries = returns.flatten()
    row_indices = np.repeat(np.arange(len(returns)), returns.value_lengths())
    matrix = np.full((len(returns), num_days), np.nan)
    matrix[row_indices, entries.field("day_no").to_numpy() - 1] = entries.field(
        "daily_return"
    )
    centred = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
    return to_list_array(centred / np.linalg.norm(centred, axis=1, keepdims=True))


def _compute_moment_matrix(matrix: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix, appending a column of ones to also get column sums and row count."""
    augmented = np.column_stack([matrix, np.ones(len(matrix))])
    return augmented.T @ augmented
