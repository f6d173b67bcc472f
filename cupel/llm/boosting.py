"""Gradient-boosted trees, trained on a bounded sample and evaluated as a single SQL expression."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 1e-3


class Split(NamedTuple):
    """An internal tree node. Rows whose ``feature`` is at most ``value`` go to ``low``. Leaves are plain floats."""

    feature: int
    value: float
    low: "Split | float"
    high: "Split | float"


class BoostedTrees(NamedTuple):
    """A tree ensemble. A row's log-odds are ``slope`` times the sum of its leaf values, plus ``intercept``."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of ``features``."""
        return (
            self.slope * sum(_predict_tree(tree, features) for tree in self.trees)
            + self.intercept
        )

    def probability_sql(self, features: Sequence[str]) -> str:
        """Build a SQL expression for the predicted probability from the SQL expressions in ``features``."""

        def to_sql(tree: Split | float) -> str:
            if not isinstance(tree, Split):
                return f"{tree!r}D"
            return f"IF({features[tree.feature]} <= {tree.value!r}D, {to_sql(tree.low)}, {to_sql(tree.high)})"

        return f"1 / (1 + exp(-({self.slope!r}D * ({' + '.join(map(to_sql, self.trees))}) + {self.intercept!r}D)))"


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert ``log_odds`` to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Train an ensemble by Newton boosting: fit each tree to the Newton step on the current logistic loss."""
    columns = [np.unique(column, return_inverse=True) for column in features.T]
    ensemble, log_odds = [], np.zeros(len(labels))
    for _ in range(trees):
        probs = sigmoid(log_odds)
        ensemble.append(
            _grow_tree(
                columns,
                np.arange(len(labels)),
                labels - probs,
                probs * (1 - probs),
                max_depth,
                learning_rate,
            )
        )
        log_odds += _predict_tree(ensemble[-1], features)
    return BoostedTrees(tuple(ensemble))


def calibrate(
    model: BoostedTrees, features: np.ndarray, labels: np.ndarray
) -> BoostedTrees:
    """Calibrate the log-odds on held-out data, using Platt scaling with smoothed targets."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    inputs = np.column_stack([model.log_odds(features), np.ones(len(labels))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return BoostedTrees(model.trees, *coefficients.tolist())


def find_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the lowest-cost decision threshold, where one false negative costs ``miss_cost`` false positives.

    Ties go to the threshold closest to the optimum for a perfectly calibrated model.
    """

    def cost(threshold: float) -> tuple[float, float]:
        predicted = probs >= threshold
        return miss_cost * (labels & ~predicted).sum() + (
            predicted & ~labels
        ).sum(), abs(threshold - 1 / (1 + miss_cost))

    return min((step / 20 for step in range(1, 20)), key=cost)


def _grow_tree(
    columns: list,
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    total_residual = residuals[rows].sum()
    total_hessian = hessians[rows].sum()
    best_gain = (
        total_residual**2 / (total_hessian + _L2_REGULARIZATION) + _MIN_SPLIT_GAIN
    )
    best_split = None
    for feature, (_, codes) in enumerate(columns if depth and len(rows) else []):
        low_residual, low_hessian = (
            np.bincount(codes[rows], stat[rows]).cumsum()
            for stat in (residuals, hessians)
        )
        gains = low_residual**2 / (low_hessian + _L2_REGULARIZATION)
        gains += (total_residual - low_residual) ** 2 / (
            total_hessian - low_hessian + _L2_REGULARIZATION
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, gains.argmax())
    if best_split is None:
        return float(
            learning_rate * total_residual / (total_hessian + _L2_REGULARIZATION)
        )
    feature, code = best_split
    values, codes = columns[feature]
    is_low = codes[rows] <= code
    low, high = (
        _grow_tree(columns, rows[mask], residuals, hessians, depth - 1, learning_rate)
        for mask in (is_low, ~is_low)
    )
    return Split(feature, float(values[code]), low, high)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    return np.where(
        features[:, tree.feature] <= tree.value,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )
