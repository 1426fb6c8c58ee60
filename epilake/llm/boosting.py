"""Gradient-boosted trees that are fitted on a small sample and evaluated as one SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SplitNode:
    """Rows whose feature is at most ``limit`` go to ``low``. A leaf is a number."""

    feature: int
    limit: int
    low: SplitNode | float
    high: SplitNode | float


@dataclass(frozen=True)
class BoostedTrees:
    """The sum of the trees estimates the log-odds of the label 1."""

    trees: tuple[SplitNode | float, ...]

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def margin(self, features: str) -> Column:
        """The same as :meth:`margins`, for the integer array in the named column."""
        # Inside a lambda the trees are walked, not compiled into one oversized JVM method.
        leaves = ", ".join(_tree_to_sql(tree) for tree in self.trees)
        total = f"aggregate(array({leaves}), 0D, (sum, leaf) -> sum + leaf)"
        return F.expr(f"transform(array(`{features}`), x -> {total})[0]")


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    rounds: int = 60,
    depth: int = 4,
    rate: float = 0.4,
) -> BoostedTrees:
    """Newton boosting of the logistic loss, on integer features."""
    tests = [
        (feature, int(limit))
        for feature, column in enumerate(features.T)
        for limit in np.unique(column)[:-1]
    ]
    passed = np.zeros((len(labels), len(tests)))
    for place, (feature, limit) in enumerate(tests):
        passed[:, place] = features[:, feature] <= limit

    def grow(rows: np.ndarray, slopes: np.ndarray, levels: int) -> SplitNode | float:
        total = slopes[:, rows].sum(axis=1)
        if levels and tests:
            low = slopes[:, rows] @ passed[rows]
            gains = _gain(low) + _gain(total[:, None] - low) - _gain(total)
            if gains.max() > 0.1:
                goes_low = passed[rows, gains.argmax()] > 0
                sides = (
                    grow(rows[side], slopes, levels - 1)
                    for side in (goes_low, ~goes_low)
                )
                return SplitNode(*tests[gains.argmax()], *sides)
        return round(float(rate * total[0] / (total[1] + 1)), 5)

    trees, margins = [], np.zeros(len(labels))
    for _ in range(rounds):
        fitted = logistic(margins)
        slopes = np.array([labels - fitted, fitted * (1 - fitted)])
        trees.append(grow(np.arange(len(labels)), slopes, depth))
        margins += _predict_tree(trees[-1], features)
    return BoostedTrees(tuple(trees))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn held-out margins into log-odds (Platt, 1999)."""
    positives = labels.sum()
    softened = np.where(
        labels, 1 - 1 / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    inputs = np.array([margins, np.ones(len(margins))])
    line = np.zeros(2)
    for _ in range(30):
        fitted = logistic(line @ inputs)
        curvature = (inputs * fitted * (1 - fitted)) @ inputs.T + 1e-3 * np.eye(2)
        line += np.linalg.solve(curvature, inputs @ (softened - fitted))
    return float(line[0]), float(line[1])


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + 1)


def _predict_tree(tree: SplitNode | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, SplitNode):
        return tree
    low = _predict_tree(tree.low, features)
    high = _predict_tree(tree.high, features)
    return np.where(features[:, tree.feature] <= tree.limit, low, high)


def _tree_to_sql(tree: SplitNode | float) -> str:
    if not isinstance(tree, SplitNode):
        return f"{tree:.5f}D"
    return f"if(x[{tree.feature}] <= {tree.limit}, {_tree_to_sql(tree.low)}, {_tree_to_sql(tree.high)})"
