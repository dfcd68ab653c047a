"""Array-based histogram gradient-boosted trees for binary labels, with isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters; each tree uses a seeded sample of ``feature_share`` of features."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    l2: float = 1.0
    min_leaf_rows: int = 3
    feature_share: float = 0.5
    seed: int = 0


class GradientBoostedTrees(NamedTuple):
    """Complete binary trees, one per array row; node ``n`` has children ``2n+1`` and ``2n+2``.

    A sample goes right when its feature value exceeds the threshold. Nodes that do not split
    have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorized over samples and trees at each level."""
        trees = np.arange(len(self.features))
        nodes = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(self.features.shape[1].bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base + self.leaves[trees, nodes - self.features.shape[1]].sum(axis=1)
        )


class IsotonicCalibrator(NamedTuple):
    """A non-decreasing, piecewise linear mapping from scores to observed positive rates."""

    scores: np.ndarray
    shares: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.shares)


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> GradientBoostedTrees:
    """Fit trees that minimize log loss using Newton steps and histogram-based splits.

    With no samples, the model always predicts 0.5. With one class, it predicts close to that label.
    """
    num_internal_nodes = 2**params.depth - 1
    num_features = samples.shape[1]
    model = GradientBoostedTrees(
        np.zeros((params.trees, num_internal_nodes), np.int64),
        np.full((params.trees, num_internal_nodes), np.inf),
        np.zeros((params.trees, num_internal_nodes + 1)),
        float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
    )
    if not len(samples):
        return model
    edges = np.array([_compute_bin_edges(values, params.bins) for values in samples.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    margins = np.full(len(samples), model.base)
    rng = np.random.default_rng(params.seed)
    for tree in range(params.trees):
        predicted = _sigmoid(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        sampled_features = rng.permutation(num_features)[
            : max(round(num_features * params.feature_share), 1)
        ]
        nodes = np.zeros(len(samples), np.int64)
        for level in range(params.depth):
            histograms = _build_histograms(
                binned[sampled_features],
                nodes,
                2**level,
                gradients,
                hessians,
                params.bins,
            )
            best_indices, split_bins = _find_best_splits(histograms, params)
            features = sampled_features[best_indices]
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree, level_slice] = features
            model.thresholds[tree, level_slice] = edges[features, split_bins]
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(samples))] > split_bins[nodes]
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, weights, num_internal_nodes + 1)
            for weights in (gradients, hessians)
        )
        model.leaves[tree] = (
            -params.learning_rate * gradient_sums / (hessian_sums + params.l2)
        )
        margins += model.leaves[tree, nodes]
    return model


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
    """Fit a calibrator by pooling adjacent violators; with no samples, all scores map to zero."""
    if not len(scores):
        return IsotonicCalibrator(np.zeros(1), np.zeros(1))
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for score, positives, count in zip(
        unique_scores, np.bincount(inverse, labels), counts
    ):
        min_score = score
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            min_score, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((min_score, score, positives, count))
    table = np.array(pools)
    return IsotonicCalibrator(
        table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges: midpoints at quantiles and the widest gaps, padded with infinity."""
    distinct = np.unique(values)
    num_gaps = num_bins // 8
    quantiles = np.quantile(
        values, np.linspace(0, 1, num_bins - num_gaps)[:-1], method="lower"
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[:num_gaps]
    lower_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    edges = (distinct[lower_indices] + distinct[lower_indices + 1]) / 2
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _build_histograms(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    num_bins: int,
) -> np.ndarray:
    """Compute gradient sums, Hessian sums and sample counts by node, feature and bin."""
    flat_bins = binned + nodes * num_bins
    sample_weights = (gradients, hessians, None)
    histograms = [
        [np.bincount(indices, weights, num_nodes * num_bins) for indices in flat_bins]
        for weights in sample_weights
    ]
    return (
        np.array(histograms)
        .reshape(3, len(binned), num_nodes, num_bins)
        .transpose(0, 2, 1, 3)
    )


def _find_best_splits(
    histograms: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and last left bin (the final bin if no split has a gain)."""
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        s[0] ** 2 / (s[1] + params.l2) for s in (left, right, parent)
    )
    is_valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(is_valid, left_score + right_score - parent_score, 0).reshape(
        histograms.shape[1], -1
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, params.bins - 1)
