"""Fit a sparse rule ensemble (RuleFit) to a sample of numeric features.

Follows Friedman and Popescu, "Predictive learning via rule ensembles" (2008). Shallow trees are
grown by gradient boosting, and the path to each of their nodes becomes a rule. A logistic
regression with an L1 (lasso) penalty then fits the rule weights, shrinking most to zero.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 1.0
_SUBSAMPLE_RATE = 0.7
_NEWTON_STEPS = 30
_MAX_COORDINATE_UPDATES = 2000
_MIN_GAIN = 1e-10
_MIN_CURVATURE = 1e-3

Statistics = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    statistic: str
    comparison: str
    threshold: float


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, statistics: Statistics) -> np.ndarray:
    """Return a Boolean mask of the examples that satisfy every condition of `rule`."""
    condition_masks = [
        (statistics[name] > threshold) == (comparison == ">")
        for name, comparison, threshold in rule
    ]
    return np.logical_and.reduce(condition_masks)


def generate_candidate_rules(
    statistics: Statistics, labels: np.ndarray, trees: int, depth: int
) -> list[Rule]:
    """Fit gradient-boosted trees and return the distinct paths to their nodes, shortest first."""
    rng = np.random.default_rng(0)
    logits = np.zeros(len(labels))
    paths = set()
    for _ in range(trees):
        residuals = labels - _sigmoid(logits)
        sample_mask = rng.random(len(labels)) < _SUBSAMPLE_RATE
        for path, is_leaf in _grow_tree((), statistics, residuals, sample_mask, depth):
            paths.add(path)
            node_mask = evaluate_rule(path, statistics)
            if is_leaf and sample_mask.any():
                logits += (
                    node_mask
                    * _LEARNING_RATE
                    * residuals[node_mask & sample_mask].mean()
                )
    return sorted(paths - {()}, key=lambda path: (len(path), path))


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Return the intercept and weights that minimize mean log loss + `l1_penalty` * ||weights||_1.

    Features and labels are Boolean. Each Newton step is solved by greedy coordinate descent, which
    updates the weight with the largest gain, so among equivalent rules only the first gets a
    nonzero weight.
    """
    table = np.column_stack([np.ones_like(labels), features, labels])
    packed_rows = np.packbits(table, axis=1)
    _, unique_idx, counts = np.unique(
        packed_rows, return_index=True, return_counts=True, axis=0
    )
    design = table[unique_idx, :-1].astype(float)
    labels = labels[unique_idx]
    sample_weights = counts / counts.sum()
    weights = np.zeros(design.shape[1])
    penalty = np.append(0, np.full(features.shape[1], l1_penalty))
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(design @ weights)
        gradient = design.T @ (sample_weights * (probabilities - labels))
        variance = np.maximum(probabilities * (1 - probabilities), _MIN_CURVATURE)
        hessian = (design.T * (sample_weights * variance)) @ design
        new_weights = _run_coordinate_descent(weights, gradient, hessian, penalty)
        if np.array_equal(new_weights, weights):
            break
        weights = new_weights
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _grow_tree(
    path: Rule,
    statistics: Statistics,
    residuals: np.ndarray,
    sample_mask: np.ndarray,
    depth: int,
) -> Iterator[tuple[Rule, bool]]:
    """Grow a regression tree from `path`, yielding each node's path and whether it is a leaf."""
    node_mask = sample_mask & evaluate_rule(path, statistics)
    splits = (
        (*_find_best_split(statistics[name][node_mask], residuals[node_mask]), name)
        for name in statistics
    )
    gain, threshold, name = max(splits) if depth else (0, 0, "")
    yield path, gain <= _MIN_GAIN
    if gain > _MIN_GAIN:
        for comparison in ("<=", ">"):
            # Replace any earlier bound on the same side of this statistic; the new one is tighter.
            other_conditions = [
                condition for condition in path if condition[:2] != (name, comparison)
            ]
            child_path = tuple(
                sorted([*other_conditions, Condition(name, comparison, threshold)])
            )
            yield from _grow_tree(
                child_path, statistics, residuals, sample_mask, depth - 1
            )


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the largest squared-error reduction and its threshold, midway between two values."""
    order = np.argsort(values, kind="stable")
    values, n_samples = values[order], len(values)
    left_counts = np.flatnonzero(values[1:] > values[:-1]) + 1
    if not len(left_counts):
        return 0.0, 0.0
    left_sums = np.cumsum(residuals[order] - residuals.mean())[left_counts - 1]
    gains = left_sums**2 * n_samples / (left_counts * (n_samples - left_counts))
    split_idx = left_counts[gains.argmax()]
    return float(gains.max()), float(values[split_idx - 1] + values[split_idx]) / 2


def _run_coordinate_descent(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Minimize an L1-penalized quadratic with the given gradient and Hessian at `weights`."""
    weights = weights.copy()
    diagonal = np.maximum(hessian.diagonal(), _MIN_GAIN)
    for _ in range(_MAX_COORDINATE_UPDATES):
        unpenalized = weights - gradient / diagonal
        deltas = (
            np.sign(unpenalized)
            * np.maximum(np.abs(unpenalized) - penalty / diagonal, 0)
            - weights
        )
        gains = diagonal * deltas**2
        best_idx = gains.argmax()
        if gains[best_idx] < _MIN_GAIN:
            break
        weights[best_idx] += deltas[best_idx]
        gradient = gradient + deltas[best_idx] * hessian[best_idx]
    return weights
