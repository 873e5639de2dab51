"""Brute-force reference implementations of the model computations."""

import math
from collections.abc import Iterable, Mapping
from itertools import combinations

import numpy as np
import pandas as pd

from quoteloom.catalog import prepend_shared_ctes
from tests.comparison import run_sql


def load_daily_bars(data_dir: str) -> pd.DataFrame:
    statement = prepend_shared_ctes("SELECT * FROM daily_bars")
    return run_sql(statement, data_dir).to_pandas().sort_values(["ticker", "date_only"])


def compute_return_vectors(bars: pd.DataFrame) -> dict[str, np.ndarray]:
    returns = bars.pivot(index="ticker", columns="date_only", values="daily_return")
    returns = returns[(returns.count(axis=1) >= 60) & (returns.nunique(axis=1) > 1)]
    centred = returns.sub(returns.mean(axis=1), axis=0).fillna(0)
    return {
        ticker: row.to_numpy() / np.linalg.norm(row)
        for ticker, row in centred.iterrows()
    }


def find_similar_pairs(
    vectors: Mapping[str, np.ndarray], threshold: float
) -> list[tuple[str, str]]:
    return [
        (a, b)
        for a, b in combinations(vectors, 2)
        if vectors[a] @ vectors[b] >= threshold
    ]


def find_connected_components(
    nodes: Iterable[str], edges: Iterable[tuple[str, str]]
) -> dict[str, str]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def evaluate_garch(
    returns: Iterable[float], alpha: float, beta: float
) -> tuple[float, float]:
    """Return the GARCH(1,1) log-likelihood and the one-step-ahead variance forecast."""
    squared_returns = [value * value for value in returns]
    long_run_variance = variance = sum(squared_returns) / len(squared_returns)
    log_likelihood = 0.0
    for squared_return in squared_returns:
        log_likelihood -= (math.log(variance) + squared_return / variance) / 2
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * squared_return
            + beta * variance
        )
    return log_likelihood, variance


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
