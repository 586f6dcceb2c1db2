"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64


@dataclass(frozen=True)
class TreeEnsemble:
    """A trained ensemble, with the nodes of all trees stored in parallel arrays.

    A row moves to child ``left`` if its ``feature`` is at most ``threshold``, and to ``left + 1``
    otherwise. Leaves point to themselves, so all rows can be traversed in ``depth`` vectorized steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of ``features``."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class GradientBoostingTrainer:
    """Trains a ``TreeEnsemble`` on binned features using Newton steps on the logistic loss."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    min_leaf_rows: int = 5
    l2: float = 1.0

    def fit(
        self, features: np.ndarray, labels: np.ndarray, directions: Sequence[int]
    ) -> TreeEnsemble:
        """Fit 0/1 labels with monotonic ``directions``: 1 increasing, -1 decreasing, 0 none."""
        edges = np.array([_compute_bin_edges(column) for column in features.T])
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, features.T)], np.uint8
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins = np.full(len(labels), bias)
        nodes = []
        roots = []
        for _ in range(self.trees):
            roots.append(len(nodes))
            margins += self._grow(
                nodes, binned, edges, np.array(directions), labels, margins
            )
        return TreeEnsemble(
            bias, self.depth, np.array(roots), *map(np.array, zip(*nodes))
        )

    def _grow(self, nodes, binned, edges, directions, labels, margins) -> np.ndarray:
        """Append one tree to ``nodes`` and return its output for every training row.

        A split on a constrained feature also bounds both subtrees at the midpoint of the child
        values, so that deeper splits cannot violate monotonicity.
        """
        predicted = sigmoid(margins)
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        margin_updates = np.zeros(len(labels))
        nodes.append(None)
        stack = [(len(nodes) - 1, np.arange(len(labels)), (-np.inf, np.inf), 0)]
        while stack:
            node, rows, bounds, depth = stack.pop()
            split = depth < self.depth and self._best_split(
                binned[:, rows], residuals[rows], hessians[rows], directions, bounds
            )
            if not split:
                value = self._value(residuals[rows].sum(), hessians[rows].sum(), bounds)
                margin_updates[rows] = self.learning_rate * value
                nodes[node] = (0, np.inf, node, self.learning_rate * value)
                continue
            feature, split_bin, midpoint = split
            child = len(nodes)
            nodes[node] = (feature, edges[feature, split_bin], child, 0.0)
            nodes += [None, None]
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}
            left_bounds, right_bounds = child_bounds[directions[feature]]
            left_mask = binned[feature, rows] <= split_bin
            stack.append((child, rows[left_mask], left_bounds, depth + 1))
            stack.append((child + 1, rows[~left_mask], right_bounds, depth + 1))
        return margin_updates

    def _best_split(
        self, binned, residuals, hessians, directions, bounds
    ) -> tuple | None:
        """Return the best split as (feature, last left bin, midpoint of child values), or None."""
        histograms = [
            [np.bincount(column, weights, _NUM_BINS) for column in binned]
            for weights in (residuals, hessians, None)
        ]
        left = np.cumsum(histograms, axis=2)
        total = left[:, :, -1:]
        right = total - left
        left_value = self._value(*left[:2], bounds)
        right_value = self._value(*right[:2], bounds)
        is_valid = np.minimum(left[2], right[2]) >= self.min_leaf_rows
        is_valid &= directions[:, None] * (right_value - left_value) >= 0
        gains = self._gain(*left[:2], bounds) + self._gain(*right[:2], bounds)
        gains = np.where(is_valid, gains - self._gain(*total[:2], bounds), 0)
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-6
            else None
        )

    def _value(self, residual_sum, hessian_sum, bounds):
        return np.clip(residual_sum / (hessian_sum + self.l2), *bounds)

    def _gain(self, residual_sum, hessian_sum, bounds):
        value = self._value(residual_sum, hessian_sum, bounds)
        return value * (2 * residual_sum - (hessian_sum + self.l2) * value)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(margins / 2))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return approximate quantile bin edges, each centered in the widest nearby gap in values."""
    edges = np.full(_NUM_BINS - 1, np.inf)
    sorted_values = np.sort(column)
    gaps = np.diff(sorted_values)
    chunks = [
        chunk
        for chunk in np.array_split(np.arange(len(gaps)), _NUM_BINS - 1)
        if chunk.size
    ]
    gap_indices = np.array([chunk[gaps[chunk].argmax()] for chunk in chunks], np.int64)
    gap_indices = gap_indices[gaps[gap_indices] > 0]
    edges[: len(gap_indices)] = sorted_values[gap_indices] + gaps[gap_indices] / 2
    return edges
