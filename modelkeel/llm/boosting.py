"""Histogram gradient-boosted trees for binary classification (Friedman 2001; Ke et al. 2017)."""

from typing import NamedTuple

import numpy as np


class BoostingConfig(NamedTuple):
    """Hyperparameters for gradient boosting."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    shrinkage: float = 5.0
    """L2 penalty on leaf values, which keeps a few mislabelled samples from forming a leaf."""
    min_gain: float = 1.0


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees, stored as flat arrays with one row per tree.

    Node ``n`` has children ``2n + 1`` and ``2n + 2``; values above the threshold go to the right
    child. A node that does not split has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1, vectorized over samples and trees at each level."""
        num_trees, num_internal = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - num_internal].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> BoostedTrees:
    """Fit trees by minimizing logistic loss. Empty input gives no trees and always predicts 0.5."""
    num_positives = labels.sum()
    num_internal = 2**config.depth - 1
    num_trees = config.trees if len(labels) else 0
    model = BoostedTrees(
        bias=float(
            np.log((num_positives + 0.25) / (len(labels) - num_positives + 0.25))
        ),
        features=np.zeros((num_trees, num_internal), np.int64),
        thresholds=np.full((num_trees, num_internal), np.inf),
        leaves=np.zeros((num_trees, num_internal + 1)),
    )
    if not num_trees:
        return model

    edges = np.array([_bin_edges(column, config.bins) for column in samples.T])
    binned = np.array(list(map(np.searchsorted, edges, samples.T)))
    margins = np.full(len(labels), model.bias)
    sample_indices = np.arange(len(labels))
    for tree in range(num_trees):
        predicted = _sigmoid(margins)
        derivatives = (labels - predicted, predicted * (1 - predicted))
        nodes = np.zeros(len(labels), np.int64)
        for num_nodes in (2**level for level in range(config.depth)):
            features, split_bins = _find_best_splits(
                binned, nodes, num_nodes, derivatives, config
            )
            model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = features
            model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], sample_indices] > split_bins[nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, d, num_internal + 1) for d in derivatives
        )
        model.leaves[tree] = (
            config.learning_rate * residual_sum / (hessian_sum + config.shrinkage)
        )
        margins += model.leaves[tree, nodes]
    return model


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, midway between observed values; the last is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    num_bins = config.bins
    cells = nodes * num_bins + binned
    histograms = [
        [np.bincount(c, d, num_nodes * num_bins) for c in cells] for d in derivatives
    ]
    left = (
        np.reshape(histograms, (2, -1, num_nodes, num_bins))
        .swapaxes(1, 2)
        .cumsum(axis=-1)
    )
    total = left[..., -1:]

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.shrinkage)

    gains = (leaf_score(left) + leaf_score(total - left) - leaf_score(total)).reshape(
        num_nodes, -1
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), num_bins)
    return features, np.where(
        gains.max(axis=1) >= config.min_gain, split_bins, num_bins - 1
    )
