"""Linear algebra on DataFrames with a `vector` column of equal-length arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix, one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array, one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def matrix_sum(
    vectors: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `batch_fn` to each batch of vectors as a matrix and sum its fixed-shape results.

    Each task emits one partial sum and only the total is collected. Empty input gives an empty matrix.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_fn(to_matrix(batch["vector"])) for batch in batches)
        if isinstance(total, np.ndarray):
            row_idx, col_idx = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch(
                {"row": row_idx, "column": col_idx, "value": total.ravel()}
            )

    entries = (
        vectors.select("vector")
        .mapInArrow(sum_partition, "row long, column long, value double")
        .groupBy("row", "column")
        .agg(F.sum("value"))
        .toArrow()
    )
    row_idx, col_idx, values = (column.to_numpy() for column in entries.columns)
    result = np.zeros((row_idx.max(initial=-1) + 1, col_idx.max(initial=-1) + 1))
    result[row_idx, col_idx] = values
    return result
