"""Histogram gradient-boosted trees for binary classification, stored and evaluated as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. The L2 ``penalty`` shrinks leaf values, more so for small leaves."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    penalty: float = 1.0
    min_gain: float = 0.5


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. Node ``i`` has the children ``2i+1`` and ``2i+2``.

    A sample goes right if its ``feature`` exceeds the ``threshold``, which is infinite where a node
    does not split. ``leaf`` holds the leaf values, which are added to the log-odds ``bias``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of class 1, vectorised over samples and trees."""
        num_trees, num_internal_nodes = self.feature.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            value = np.take_along_axis(samples, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (value > self.threshold[tree, node])
        return _sigmoid(
            self.bias + self.leaf[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by Newton steps on the logistic loss. With no samples, it always predicts 0.5."""
    edges = _compute_bin_edges(samples, params.bins)
    binned = np.stack(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, samples.T)
        ]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    num_leaves = 1 << params.depth
    sample_indices = np.arange(len(samples))
    feature = np.zeros((params.trees, num_leaves - 1), np.intp)
    last_left_bin = np.zeros_like(feature)
    leaf_values = np.zeros((params.trees, num_leaves))

    log_odds = np.full(len(samples), bias)
    for tree in range(params.trees):
        probabilities = _sigmoid(log_odds)
        gradient = labels - probabilities
        hessian = probabilities * (1 - probabilities)
        node = np.zeros(len(samples), np.intp)
        for num_nodes in (1 << level for level in range(params.depth)):
            split_feature, split_bin = _find_best_splits(
                binned, node, num_nodes, gradient, hessian, params
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            feature[tree, level], last_left_bin[tree, level] = split_feature, split_bin
            node = 2 * node + (
                binned[split_feature[node], sample_indices] > split_bin[node]
            )
        regularized_hessian = np.bincount(node, hessian, num_leaves) + params.penalty
        leaf_values[tree] = (
            params.learning_rate
            * np.bincount(node, gradient, num_leaves)
            / regularized_hessian
        )
        log_odds += leaf_values[tree, node]
    return Forest(feature, edges[feature, last_left_bin], leaf_values, bias)


def _compute_bin_edges(samples: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each feature's upper bin edges, midway between each quantile and the next larger value."""
    edges = np.full((samples.shape[1], num_bins), np.inf)
    for feature_edges, column in zip(edges, np.sort(samples.T) if len(samples) else ()):
        quantiles = column[np.arange(1, num_bins) * len(column) // num_bins]
        next_values = np.append(column, np.inf)[
            np.searchsorted(column, quantiles, "right")
        ]
        feature_edges[:-1] = (quantiles + next_values) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and the last bin that goes left for each node of a level."""
    num_bins = params.bins
    histogram_indices = node * num_bins + binned

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, num_nodes * num_bins).reshape(
                num_nodes, num_bins
            )
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score(gradient_sums: np.ndarray, hessian_sums: np.ndarray) -> np.ndarray:
        return gradient_sums**2 / (hessian_sums + params.penalty)

    left = build_cumulative_histograms(gradient), build_cumulative_histograms(hessian)
    total = left[0][..., -1:], left[1][..., -1:]
    gain = score(*left) + score(total[0] - left[0], total[1] - left[1]) - score(*total)
    gain = gain.reshape(num_nodes, -1)
    split_feature, split_bin = np.divmod(gain.argmax(axis=1), num_bins)
    return split_feature, np.where(
        gain.max(axis=1) > params.min_gain, split_bin, num_bins - 1
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
