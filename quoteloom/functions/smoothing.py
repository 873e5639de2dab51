"""Exponential smoothing as a UDF, since no built-in window function expresses the recurrence."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)


def exponential_moving_average(series: Column, alpha: float) -> Column:
    """Compute the EMA of a double array with smoothing factor `alpha`, seeded by its first value."""

    @arrow_udf("array<double>")
    def compute_ema(batch: pa.Array) -> pa.Array:
        return _compute_ema_batch(batch, alpha)

    return compute_ema(series)


def _compute_ema_batch(batch: pa.ListArray, alpha: float) -> pa.ListArray:
    """Compute the EMA one position at a time, vectorized across all lists in the batch."""
    values = batch.flatten().to_numpy(zero_copy_only=False).copy()
    lengths = batch.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    for position in range(1, lengths.max(initial=0)):
        indices = offsets[:-1][lengths > position] + position
        values[indices] = values[indices - 1] + alpha * (
            values[indices] - values[indices - 1]
        )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
