"""Fit one GARCH(1,1) volatility model per ticker.

The variance is initialized to the mean squared return `m` and updated after each return `r` to
`(1 - alpha - beta) * m + alpha * r**2 + beta * variance`. Spark collects each ticker's returns
into an array, bounded by the number of dates, and tasks fit tickers in vectorized batches.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, collect_list, size, sort_array, struct

from quoteloom.operators.bars import MIN_RETURNS, compute_daily_returns
from quoteloom.schemas import DOUBLE, LONG, STRING, build_schema
from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_PERSISTENCE = 0.999

_MODEL_SCHEMA = build_schema(
    ticker=STRING,
    observations=LONG,
    alpha=DOUBLE,
    beta=DOUBLE,
    log_likelihood=DOUBLE,
    next_variance=DOUBLE,
)
_GRID_STEPS = 20
_REFINEMENT_STEPS = 12
_SHRINK_FACTOR = 0.7
_TICKERS_PER_BATCH = 256


def fit_volatility(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Fit `alpha` and `beta` per ticker by maximum likelihood and forecast next-day variance.

    Tickers with fewer than `min_returns` returns, or only zero returns, are skipped.
    """
    squared_return = (col("daily_return") * col("daily_return")).alias("square")
    squares_by_date = sort_array(collect_list(struct("date_only", squared_return)))[
        "square"
    ]
    return (
        compute_daily_returns(bars)
        .groupBy("ticker")
        .agg(squares_by_date.alias("squares"))
        .filter((size("squares") >= min_returns) & (array_max("squares") > 0))
        .mapInArrow(_fit_batches, _MODEL_SCHEMA)
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _TICKERS_PER_BATCH):
            tickers, squared_returns = batch.slice(start, _TICKERS_PER_BATCH).columns
            lengths = squared_returns.value_lengths().to_numpy().astype(np.int64)
            padded = np.zeros((len(lengths), lengths.max()))
            padded[np.arange(lengths.max()) < lengths[:, None]] = (
                squared_returns.flatten().to_numpy()
            )
            yield pa.record_batch(
                [tickers, lengths, *_fit(padded, lengths)], _MODEL_SCHEMA.names
            )


def _fit(squared_returns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Run a full grid search, as the likelihood can be multimodal, then refine the best point."""
    steps = range(_GRID_STEPS)
    grid = np.array([pair for pair in product(steps, steps) if sum(pair) < _GRID_STEPS])
    offsets = np.array(list(product((0, -1, 1), repeat=2)))
    candidates = np.tile(grid / _GRID_STEPS, (len(squared_returns), 1, 1))
    step_size = 1 / _GRID_STEPS
    for _ in range(1 + _REFINEMENT_STEPS):
        log_likelihood, variance = _evaluate_likelihood(
            squared_returns, lengths, candidates[..., 0], candidates[..., 1]
        )
        best_index = np.arange(len(squared_returns)), log_likelihood.argmax(axis=1)
        best_params = candidates[best_index]
        step_size *= _SHRINK_FACTOR
        neighbours = np.maximum(best_params[:, None] + step_size * offsets, 0)
        is_feasible = neighbours.sum(axis=2, keepdims=True) <= MAX_PERSISTENCE
        candidates = np.where(is_feasible, neighbours, best_params[:, None])
    return (
        best_params[:, 0],
        best_params[:, 1],
        log_likelihood[best_index],
        variance[best_index],
    )


def _evaluate_likelihood(
    squared_returns: np.ndarray,
    lengths: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood and final variance per ticker (row) and candidate (column)."""
    mean_square = (squared_returns.sum(axis=1) / lengths)[:, None]
    omega = (1 - alpha - beta) * mean_square
    variance = np.broadcast_to(mean_square, alpha.shape)
    loss = np.zeros(alpha.shape)
    for day in range(squared_returns.shape[1]):
        squared_return = squared_returns[:, [day]]
        is_observed = (day < lengths)[:, None]
        loss += is_observed * (np.log(variance) + squared_return / variance)
        variance = np.where(
            is_observed, omega + alpha * squared_return + beta * variance, variance
        )
    return -loss / 2, variance
