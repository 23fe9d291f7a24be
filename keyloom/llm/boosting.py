"""Gradient-boosted trees for binary classification, and isotonic calibration of their margins."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

import numpy as np

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of full binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        num_trees: int = 60,
        depth: int = 3,
        learning_rate: float = 0.15,
        l2_penalty: float = 2.0,
    ) -> Self:
        """Fit by Newton boosting on the logistic loss, with histogram-based splits and L2-regularized leaves."""
        bin_edges = np.array([_compute_bin_edges(column) for column in x.T])
        bins = np.array(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, x.T)]
        )
        base_margin = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        margin = np.full(len(y), base_margin)
        row_indices = np.arange(len(y))
        fitted_trees = []
        for _ in range(num_trees):
            probability = 1 / (1 + np.exp(-margin))
            residual = y - probability
            hessian = probability * (1 - probability)
            node, splits = np.zeros(len(y), np.int64), []
            for level in range(depth):
                feature, split_bin = _find_best_splits(
                    node * _BINS + bins, residual, hessian, 2**level, l2_penalty
                )
                splits.append((feature, bin_edges[feature, split_bin]))
                node = 2 * node + (bins[feature[node], row_indices] > split_bin[node])
            leaves = (
                learning_rate
                * np.bincount(node, residual, 2**depth)
                / (np.bincount(node, hessian, 2**depth) + l2_penalty)
            )
            margin += leaves[node]
            fitted_trees.append((*map(np.concatenate, zip(*splits)), leaves))
        return cls(base_margin, *map(np.array, zip(*fitted_trees)))

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(x), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    np.take_along_axis(x, self.features[tree, node], 1)
                    > self.thresholds[tree, node]
                )
            )
        return self.base + self.leaves[tree, node - num_internal_nodes].sum(axis=1)


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing, piecewise linear map from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, y: np.ndarray) -> Self:
        """Fit by least squares using pool adjacent violators (PAVA). With empty input, every margin maps to 0."""
        unique_margins, group_ids, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for high, positives, count in zip(
            unique_margins, np.bincount(group_ids, y), counts
        ):
            low = high
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                low, _, prev_positives, prev_count = pools.pop()
                positives, count = positives + prev_positives, count + prev_count
            pools.append((low, high, positives, count))
        knots = {
            bound: positives / count
            for low, high, positives, count in pools
            for bound in (low, high)
        } or {0.0: 0.0}
        return cls(np.array(list(knots)), np.array(list(knots.values())))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges between distinct values. The last is infinite, so splitting on it sends all rows left."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _BINS - 1)).astype(int)
    ]
    return np.append(edges, np.full(_BINS - len(edges), np.inf))


def _find_best_splits(
    histogram_indices: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    num_nodes: int,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain feature and bin. ``histogram_indices`` encodes (node, bin) per feature and row."""

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, num_nodes * _BINS).reshape(num_nodes, _BINS)
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_residual = build_cumulative_histograms(residual)
    left_hessian = build_cumulative_histograms(hessian)
    gain = left_residual**2 / (left_hessian + l2_penalty) + (
        left_residual[..., -1:] - left_residual
    ) ** 2 / (left_hessian[..., -1:] - left_hessian + l2_penalty)
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), _BINS)
