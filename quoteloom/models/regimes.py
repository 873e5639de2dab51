"""Detect calm and turbulent market regimes with a two-state hidden Markov model.

Spark aggregates all bars into a few features per market day. The model is fitted to that series,
whose length is bounded by the number of dates regardless of the number of tickers.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, log, signum, when

from quoteloom.functions.times import is_weekday
from quoteloom.operators.bars import with_clipped_returns

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-6
# Variance floor to stop a state from collapsing onto a few days; features have unit variance.
_MIN_VARIANCE = 0.05
# Pseudocounts added to the transition counts, encoding the prior that regimes persist.
_PRIOR_TRANSITIONS = np.array([[9.5, 0.5], [0.5, 9.5]])


def compute_market_features(bars: DataFrame) -> DataFrame:
    """Compute market-wide features for each weekday, over the `tickers` that have a return.

    - `mean_return`: the mean clipped return.
    - `mean_move`: the mean absolute clipped return.
    - `breadth`: the fraction of tickers advancing minus the fraction declining.
    - `relative_volume`: the mean log volume in excess of each ticker's own average.
    """
    clipped_return = col("move")
    log_volume = log("volume")
    excess_volume = log_volume - avg(log_volume).over(Window.partitionBy("ticker"))
    return (
        with_clipped_returns(bars)
        .withColumn("excess_volume", excess_volume)
        .filter(clipped_return.isNotNull() & is_weekday(col("date_only")))
        .groupBy("date_only")
        .agg(
            count("*").alias("tickers"),
            avg(clipped_return).alias("mean_return"),
            avg(F.abs(clipped_return)).alias("mean_move"),
            avg(signum(clipped_return)).alias("breadth"),
            coalesce(avg("excess_volume"), lit(0.0)).alias("relative_volume"),
        )
    )


def label_regimes(bars: DataFrame) -> DataFrame:
    """Return the daily market features with `p_turbulent` and the most likely `regime`.

    `p_turbulent` is a smoothed probability, so it also depends on later days.
    """
    daily_features = compute_market_features(bars).toArrow().sort_by("date_only")
    feature_cols = ("mean_move", "mean_return", "breadth", "relative_volume")
    p_turbulent = estimate_turbulence_probability(
        np.column_stack([daily_features[name].to_numpy() for name in feature_cols])
    )
    scored = daily_features.append_column("p_turbulent", pa.array(p_turbulent))
    regime = when(col("p_turbulent") > 0.5, "turbulent").otherwise("calm")
    return bars.sparkSession.createDataFrame(scored).withColumn("regime", regime)


def estimate_turbulence_probability(features: np.ndarray) -> np.ndarray:
    """Fit the model with Baum-Welch and return each day's probability of the turbulent state.

    The turbulent state is the one with the higher mean for the first feature.
    """
    if len(np.unique(features[:, 0])) < 2:
        return np.zeros(len(features))
    stddev = features.std(axis=0)
    z_scores = (features - features.mean(axis=0)) / np.where(stddev > 0, stddev, 1)
    posteriors = np.where(z_scores[:, [0]] > 0, [0.1, 0.9], [0.9, 0.1])
    transition_counts = np.zeros((2, 2))
    for _ in range(_MAX_ITERATIONS):
        weights = (posteriors + 1e-12) / (posteriors + 1e-12).sum(axis=0)
        means = weights.T @ z_scores
        variances = np.maximum(weights.T @ z_scores**2 - means**2, _MIN_VARIANCE)
        neg_log_likelihood = (
            (z_scores[:, None] - means) ** 2 / variances + np.log(variances)
        ).sum(axis=2) / 2
        emissions = np.exp(
            neg_log_likelihood.min(axis=1, keepdims=True) - neg_log_likelihood
        )
        prev_posteriors = posteriors
        posteriors, transition_counts = _forward_backward(
            emissions, _normalize(transition_counts + _PRIOR_TRANSITIONS)
        )
        if np.abs(posteriors - prev_posteriors).max() < _CONVERGENCE_TOLERANCE:
            break
    return posteriors[:, means[:, 0].argmax()]


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's posterior state probabilities and the expected transition counts."""
    forward = _normalize(emissions)
    backward = np.ones_like(emissions)
    for day in range(1, len(emissions)):
        forward[day] = _normalize(forward[day - 1] @ transitions * emissions[day])
    for day in reversed(range(len(emissions) - 1)):
        backward[day] = _normalize(
            transitions @ (emissions[day + 1] * backward[day + 1])
        )
    joint_probs = (
        forward[:-1, :, None] * transitions * (emissions * backward)[1:, None, :]
    )
    transition_counts = (joint_probs / joint_probs.sum(axis=(1, 2), keepdims=True)).sum(
        axis=0
    )
    return _normalize(forward * backward), transition_counts


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
