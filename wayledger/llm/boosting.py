"""Gradient-boosted trees with isotonic calibration, for bounded datasets with few dense features.

Spark ML runs a job for every level of every tree. This implementation fits a few thousand rows in
about a second, which is fast enough to calibrate on out-of-fold predictions for every row.
"""

from dataclasses import dataclass

import numpy as np

_MAX_DEPTH = 3
_NUM_BINS = 256
_LEARNING_RATE = 0.3
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 12.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. A node that doesn't split has an infinite threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        node_ids = np.zeros(len(samples), np.int64)
        row_ids = np.arange(len(samples))
        for _ in range(_MAX_DEPTH):
            node_ids = (
                2 * node_ids
                + 1
                + (
                    samples[row_ids, self.features[node_ids]]
                    > self.thresholds[node_ids]
                )
            )
        return self.values[node_ids - len(self.features)]


@dataclass(frozen=True)
class Ensemble:
    bias: float
    trees: list[Tree]

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each sample."""
        return sum(
            (tree.predict(samples) for tree in self.trees),
            np.full(len(samples), self.bias),
        )


@dataclass(frozen=True)
class CalibratedClassifier:
    """An ensemble with an isotonic calibration curve that maps margins to observed frequencies."""

    ensemble: Ensemble
    knots: np.ndarray
    frequencies: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, blending in 0.1% of the raw ones to break ties."""
        margins = self.ensemble.margins(samples)
        return 0.999 * np.interp(
            margins, self.knots, self.frequencies
        ) + 0.001 * _sigmoid(margins)


def fit_classifier(
    samples: np.ndarray, labels: np.ndarray, folds: np.ndarray, trees: int
) -> CalibratedClassifier:
    """Fit an ensemble on all samples and calibrate it on out-of-fold predictions."""
    oof_margins = np.zeros(len(samples))
    for fold in np.unique(folds):
        is_holdout = folds == fold
        oof_margins[is_holdout] = fit_ensemble(
            samples[~is_holdout], labels[~is_holdout], trees
        ).margins(samples[is_holdout])
    return CalibratedClassifier(
        fit_ensemble(samples, labels, trees), *fit_isotonic_curve(oof_margins, labels)
    )


def fit_ensemble(samples: np.ndarray, labels: np.ndarray, trees: int) -> Ensemble:
    """Fit an ensemble on binned features using Newton boosting with logistic loss."""
    bin_edges = np.stack([_compute_bin_thresholds(column) for column in samples.T])
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    ensemble = Ensemble(
        float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))), []
    )
    margins = ensemble.margins(samples)
    for _ in range(trees):
        probs = _sigmoid(margins)
        ensemble.trees.append(
            _grow_tree(bins, bin_edges, labels - probs, probs * (1 - probs))
        )
        margins += ensemble.trees[-1].predict(samples)
    return ensemble


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return thresholds between distinct values, padded to ``_NUM_BINS`` with infinity."""
    unique_values = np.unique(column)
    midpoints = ((unique_values[1:] + unique_values[:-1]) / 2)[
        :: len(unique_values) // (_NUM_BINS - 1) + 1
    ]
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray, bin_edges: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> Tree:
    """Grow a tree greedily, level by level, skipping low-gain splits to avoid fitting noise."""
    node_ids, row_ids = np.zeros(len(residuals), np.int64), np.arange(len(residuals))
    features, thresholds = [], []
    for num_nodes in 2 ** np.arange(_MAX_DEPTH):
        residual_sums, hessian_sums = (
            _build_cumulative_histograms(node_ids, num_nodes, bins, values)
            for values in (residuals, hessians)
        )
        left_scores = residual_sums**2 / (hessian_sums + _L2_REGULARIZATION)
        right_scores = (residual_sums[..., -1:] - residual_sums) ** 2 / (
            hessian_sums[..., -1:] - hessian_sums + _L2_REGULARIZATION
        )
        gains = (left_scores + right_scores - left_scores[..., -1:]).reshape(
            num_nodes, -1
        )
        split_features, split_bins = np.divmod(gains.argmax(axis=1), _NUM_BINS)
        split_bins[gains.max(axis=1) < _MIN_SPLIT_GAIN] = _NUM_BINS - 1
        features.append(split_features)
        thresholds.append(bin_edges[split_features, split_bins])
        node_ids = 2 * node_ids + (
            bins[split_features[node_ids], row_ids] > split_bins[node_ids]
        )
    residual_sums, hessian_sums = (
        np.bincount(node_ids, values, 2**_MAX_DEPTH) for values in (residuals, hessians)
    )
    leaf_values = _LEARNING_RATE * residual_sums / (hessian_sums + _L2_REGULARIZATION)
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaf_values)


def _build_cumulative_histograms(
    node_ids: np.ndarray, num_nodes: int, bins: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Build cumulative histograms indexed by ``[node, feature, bin]``."""
    histograms = [
        np.bincount(node_ids * _NUM_BINS + column, values, num_nodes * _NUM_BINS)
        for column in bins
    ]
    return (
        np.reshape(histograms, (len(bins), num_nodes, _NUM_BINS))
        .swapaxes(0, 1)
        .cumsum(axis=2)
    )


def fit_isotonic_curve(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression at each distinct margin using pool adjacent violators (PAVA)."""
    if not len(margins):
        return np.zeros(1), np.full(1, 0.5)
    knots, knot_ids, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [np.bincount(knot_ids, labels), counts, np.ones(len(knots))]
    ):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    positives, totals, widths = np.transpose(pools)
    return knots, np.repeat(positives / totals, widths.astype(np.int64))
