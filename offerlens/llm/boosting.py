"""Histogram gradient boosting for binary labels (Ke et al., NIPS 2017), with trees as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `feature_share` is the fraction of features sampled per tree."""

    trees: int = 120
    depth: int = 4
    learning_rate: float = 0.1
    bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 2
    min_leaf_share: float = 0.002
    feature_share: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row, where node i has children 2i+1 and 2i+2.

    A sample goes right if its value of `features[tree, node]` exceeds `thresholds[tree, node]`.
    A node that does not split has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, with a vectorized level-by-level tree traversal."""
        n_trees, n_internal_nodes = self.features.shape
        tree_indices = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return _sigmoid(
            self.bias + self.leaves[tree_indices, nodes - n_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> Forest:
    """Fit trees by Newton boosting on log loss. The model is constant if either class is missing."""
    n_positives = int(labels.sum())
    bias = float(np.log((n_positives + 0.5) / (len(labels) - n_positives + 0.5)))
    n_internal_nodes = 2**params.depth - 1
    forest = Forest(
        bias,
        np.zeros((params.trees, n_internal_nodes), np.int64),
        np.full((params.trees, n_internal_nodes), np.inf),
        np.zeros((params.trees, n_internal_nodes + 1)),
    )
    if not 0 < n_positives < len(labels):
        return forest

    bin_edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(labels), bias)
    row_indices = np.arange(len(labels))
    rng = np.random.default_rng(params.seed)
    n_sampled_features = max(round(params.feature_share * len(bin_edges)), 1)
    for tree in range(params.trees):
        probabilities = _sigmoid(margins)
        gradient, hessian = probabilities - labels, probabilities * (1 - probabilities)
        sampled_features = rng.choice(len(bin_edges), n_sampled_features, replace=False)
        columns = binned[sampled_features]
        node_indices = np.zeros(len(labels), np.int64)
        for level in range(params.depth):
            n_nodes = 2**level
            best_columns, split_bins = _find_best_splits(
                columns, node_indices, n_nodes, gradient, hessian, params
            )
            features = sampled_features[best_columns]
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                features, split_bins
            ]
            node_indices = 2 * node_indices + (
                binned[features[node_indices], row_indices] > split_bins[node_indices]
            )
        gradient_sums, hessian_sums = (
            np.bincount(node_indices, values, n_internal_nodes + 1)
            for values in (gradient, hessian)
        )
        forest.leaves[tree] = (
            -params.learning_rate * gradient_sums / (hessian_sums + params.l2)
        )
        margins += forest.leaves[tree, node_indices]
    return forest


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute upper edges of quantile bins, midway between distinct values. The last is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (
        quantiles + distinct[np.searchsorted(distinct, quantiles, side="right")]
    ) / 2


def _find_best_splits(
    columns: np.ndarray,
    node_indices: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split column and the left child's last bin for each node in a level."""
    histograms = np.empty((3, len(columns), n_nodes * params.bins))
    for column_index, column in enumerate(columns):
        flat_bins = node_indices * params.bins + column
        for stat_index, values in enumerate((gradient, hessian, None)):
            histograms[stat_index, column_index] = np.bincount(
                flat_bins, values, n_nodes * params.bins
            )
    left = (
        histograms.reshape(3, len(columns), n_nodes, params.bins)
        .swapaxes(1, 2)
        .cumsum(axis=3)
    )
    total = left[..., -1:]
    right = total - left

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2)

    min_leaf_size = max(params.min_leaf_rows, params.min_leaf_share * len(node_indices))
    is_valid = np.minimum(left[2], right[2]) >= min_leaf_size
    gains = np.where(
        is_valid, leaf_score(left) + leaf_score(right) - leaf_score(total), 0
    ).reshape(n_nodes, -1)
    best_columns, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return best_columns, np.where(gains.max(axis=1) > 0, split_bins, params.bins - 1)
