"""Gradient-boosted trees for binary classification, and isotonic calibration of their margins."""

from dataclasses import dataclass

import numpy as np

from searchtide.llm.kernels.arrays import sigmoid

MAX_BINS = 32
LEARNING_RATE = 0.2

# L2 regularization of leaf values, in units of the loss's Hessian.
LEAF_RIDGE = 1.0

# A split must reduce the log loss by at least half this value.
MIN_GAIN = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of ``feature_matrix``."""
        tree_indices = np.arange(len(self.leaves))
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(feature_matrix), len(tree_indices)), dtype="int64")
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(
                feature_matrix, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return self.base + self.leaves[tree_indices, nodes - n_internal_nodes].sum(
            axis=1
        )


def fit_boosted_trees(
    feature_matrix: np.ndarray, labels: np.ndarray, trees: int, depth: int
) -> BoostedTrees:
    """Fit trees by Newton boosting on the log loss, with histogram splits (Friedman, 2001)."""
    bin_edges = np.stack([_compute_bin_edges(values) for values in feature_matrix.T])
    bins = np.stack(
        [
            edges.searchsorted(values)
            for edges, values in zip(bin_edges, feature_matrix.T)
        ]
    )
    base_margin = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    margins = np.full(len(feature_matrix), base_margin)
    row_indices = np.arange(len(feature_matrix))
    fitted_trees = []
    for _ in range(trees):
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes, splits = np.zeros(len(feature_matrix), dtype="int64"), []
        for level in range(depth):
            split_features, split_bins = _find_best_splits(
                bins + nodes * MAX_BINS, 2**level, residuals, hessians
            )
            splits.append((split_features, bin_edges[split_features, split_bins]))
            nodes = 2 * nodes + (
                bins[split_features[nodes], row_indices] > split_bins[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, weights, 2**depth) for weights in (residuals, hessians)
        )
        leaf_values = LEARNING_RATE * residual_sums / (hessian_sums + LEAF_RIDGE)
        margins += leaf_values[nodes]
        fitted_trees.append((*map(np.concatenate, zip(*splits)), leaf_values))
    return BoostedTrees(base_margin, *map(np.stack, zip(*fitted_trees)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges midway between observed values.

    The minimum, which often accounts for most rows, gets its own bin.
    """
    edges = np.full(MAX_BINS, np.inf)
    distinct = np.unique(values)
    if len(distinct) > 1:
        quantiles = np.linspace(0, 1, MAX_BINS - 1, endpoint=False)
        bin_starts = np.unique(
            np.quantile(values[values > distinct[0]], quantiles, method="lower")
        )
        edges[: len(bin_starts)] = (
            bin_starts + distinct[distinct.searchsorted(bin_starts) - 1]
        ) / 2
    return edges


def _find_best_splits(
    histogram_indices: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain feature and last left bin. The final bin means no split."""

    def cumulative_histogram(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, values, n_nodes * MAX_BINS).reshape(n_nodes, -1)
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_leaf(residual_sums: np.ndarray, hessian_sums: np.ndarray) -> np.ndarray:
        return residual_sums**2 / (hessian_sums + LEAF_RIDGE)

    left_residuals = cumulative_histogram(residuals)
    left_hessians = cumulative_histogram(hessians)
    gains = score_leaf(left_residuals, left_hessians) + score_leaf(
        left_residuals[..., -1:] - left_residuals,
        left_hessians[..., -1:] - left_hessians,
    )
    gains[..., -1] += MIN_GAIN
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), MAX_BINS)


@dataclass(frozen=True)
class Calibration:
    """A monotonically increasing, piecewise linear map from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit isotonic regression with pool adjacent violators, interpolating between pool centres.

    With no examples, every margin maps to 0.
    """
    distinct, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools = []
    for pool in np.stack(
        [counts, distinct * counts, np.bincount(inverse, labels)], axis=1
    ):
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, margin_sums, positives = np.array(pools or [(1, 0, 0)]).T
    return Calibration(margin_sums / sizes, positives / sizes)
