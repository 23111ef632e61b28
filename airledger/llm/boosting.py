"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np

_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_LEAF_HESSIAN = 0.5


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees, one per array row. Node n has children 2n+1 and 2n+2.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite
    threshold, so every sample reaches the same depth and traversal can be vectorized.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of the feature matrix."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), dtype=np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.bias + self.leaves[trees, nodes - n_splits].sum(axis=1))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Fit with one Newton step on the logistic loss per tree. With no samples, all scores are 0.5."""
    edges = _compute_bin_edges(samples)
    bins = np.array(
        [np.searchsorted(bounds, column) for bounds, column in zip(edges, samples.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    trees = []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        nodes = np.zeros(len(labels), dtype=np.int64)
        levels = []
        for level in range(depth):
            features, split_bins = _find_best_splits(
                bins, nodes, 2**level, gradients, hessians
            )
            levels.append((features, edges[features, split_bins]))
            nodes = 2 * nodes + (
                bins[features[nodes], np.arange(len(labels))] > split_bins[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, x, 2**depth) for x in (gradients, hessians)
        )
        leaves = -learning_rate * grad_sum / (hess_sum + _L2_REGULARIZATION)
        margins += leaves[nodes]
        trees.append((*map(np.concatenate, zip(*levels)), leaves))
    return BoostedTrees(*map(np.array, zip(*trees)), bias)


def _compute_bin_edges(samples: np.ndarray) -> np.ndarray:
    """Return the upper edges of each feature's quantile bins, midway between observed values."""
    edges = np.full((samples.shape[1], _BINS), np.inf)
    for bounds, column in zip(edges, np.sort(samples.T) if len(samples) else []):
        below = column[np.arange(1, _BINS) * len(column) // _BINS]
        above = column.take(np.searchsorted(column, below, side="right"), mode="clip")
        bounds[:-1] = (below + above) / 2
    return edges


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    hist_indices = nodes * _BINS + bins

    def compute_left_sums(weights: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [np.bincount(idx, weights, n_nodes * _BINS) for idx in hist_indices]
        )
        return (
            histograms.reshape(len(bins), n_nodes, _BINS).swapaxes(0, 1).cumsum(axis=2)
        )

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + _L2_REGULARIZATION)

    left = compute_left_sums(gradients), compute_left_sums(hessians)
    parent = left[0][..., -1:], left[1][..., -1:]
    right = parent[0] - left[0], parent[1] - left[1]
    gains = score_leaf(*left) + score_leaf(*right) - score_leaf(*parent)
    gains[np.minimum(left[1], right[1]) < _MIN_LEAF_HESSIAN] = 0
    gains = gains.reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), _BINS)
    return features, np.where(gains.max(axis=1) > 0, split_bins, _BINS - 1)
