"""Isolation forest for anomaly detection: outliers take fewer random splits to isolate.

See Liu, Ting and Zhou, "Isolation forest" (ICDM 2008).
"""

from dataclasses import dataclass

import numpy as np

MAX_DEPTH = 8
SAMPLES_PER_TREE = 2**MAX_DEPTH


@dataclass(frozen=True)
class IsolationForest:
    """Binary trees stored as arrays, one per row, where node `n` has children `2n` and `2n + 1`.

    `lows` and `highs` hold the per-feature bounds of the samples in each node. `cuts` holds the
    split thresholds, which are infinite for leaves, and `rest` holds each leaf's expected remaining
    path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    rest: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sample_size: int

    @classmethod
    def grow(cls, points: np.ndarray, n_trees: int, seed: int = 1) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        sample_size = min(len(points), SAMPLES_PER_TREE)
        shape = (n_trees, 2 ** (MAX_DEPTH + 1))
        features = np.zeros(shape, dtype=int)
        thresholds = np.full(shape, np.inf)
        remaining_lengths = np.zeros(shape)
        lows, highs = np.zeros((2, *shape, points.shape[1]))
        for tree in range(n_trees if sample_size else 0):
            stack = [(1, points[rng.choice(len(points), sample_size, replace=False)])]
            while stack:
                node, node_points = stack.pop()
                low, high = lows[tree, node], highs[tree, node]
                low[:], high[:] = node_points.min(axis=0), node_points.max(axis=0)
                splittable_features = np.flatnonzero(low < high)
                if node >= 2 ** MAX_DEPTH or not len(splittable_features):
                    remaining_lengths[tree, node] = average_path_length(
                        len(node_points)
                    )
                    continue
                feature = features[tree, node] = splittable_features[
                    rng.integers(len(splittable_features))
                ]
                threshold = thresholds[tree, node] = rng.uniform(
                    low[feature], high[feature]
                )
                right_mask = node_points[:, feature] > min(
                    threshold, np.nextafter(high[feature], -np.inf)
                )
                stack += [
                    (2 * node, node_points[~right_mask]),
                    (2 * node + 1, node_points[right_mask]),
                ]
        return cls(features, thresholds, remaining_lengths, lows, highs, sample_size)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: close to 1 for outliers, and 0.5 or less for inliers."""
        n_trees = len(self.cuts)
        expected_length = average_path_length(self.sample_size)
        mean_lengths = (
            sum(self._path_lengths(tree, points) for tree in range(n_trees)) / n_trees
        )
        return (
            2 ** (-mean_lengths / expected_length)
            if expected_length
            else np.full(len(points), 0.5)
        )

    def _path_lengths(self, tree: int, points: np.ndarray) -> np.ndarray:
        """Return each point's expected path length as if it had been in the tree's sample.

        A point outside a node's range would have widened that range, and a split in the gap would
        have isolated it. Without this correction, even a distant outlier would score the same as
        the most extreme point in the sample.
        """
        thresholds = self.cuts[tree]
        features = self.features[tree]
        feature_values = points.T.copy()
        lows = self.lows[tree].T.copy()
        highs = self.highs[tree].T.copy()
        n_points = len(points)
        nodes = np.ones(n_points, dtype=int)
        path_lengths = np.zeros(n_points)
        survival_prob = np.ones(n_points)
        for _ in range(MAX_DEPTH):
            threshold = thresholds.take(nodes)
            low = lows.take(nodes, axis=1)
            high = highs.take(nodes, axis=1)
            is_split = threshold < np.inf
            widened_ranges = np.maximum(high, feature_values) - np.minimum(
                low, feature_values
            )
            range_ratio_sum = (
                (high - low) / np.maximum(widened_ranges, np.finfo(float).tiny)
            ).sum(axis=0)
            path_lengths += survival_prob * is_split
            np.divide(
                survival_prob * range_ratio_sum,
                (widened_ranges > 0).sum(axis=0),
                survival_prob,
                where=is_split,
            )
            values = feature_values.take(
                features.take(nodes) * n_points + np.arange(n_points)
            )
            nodes += nodes * is_split + (values > threshold)
        return path_lengths + survival_prob * self.rest[tree, nodes]


def average_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of `n_points` points."""
    return 2 * sum(1 / n for n in range(2, n_points + 1))
