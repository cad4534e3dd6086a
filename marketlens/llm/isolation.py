"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate.

As in random cut trees (Guha et al., 2016), splits are sampled uniformly over the sides of a node's
bounding box. A point outside the box extends it, and a split that falls in the gap isolates the
point immediately. The forest can therefore be trained on inliers only, which prevents large groups
of outliers from masking each other.
"""

import math

import numpy as np

_POINTS_PER_BATCH = 128


def average_path_length(n_points: int) -> float:
    """Return the mean number of random splits needed to isolate one of `n_points` points."""
    if n_points <= 2:
        return max(n_points - 1, 0)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points


class IsolationForest:
    """Isolation forest that fits each tree on its own sample of `tree_rows` points.

    With no training points, all inputs get the same score.

    Trees are complete and stored in heap layout, with the children of node `n` at `2n` and
    `2n + 1`, so a batch of points can traverse all trees at once. Points that reach a leaf continue
    left through padding nodes that add nothing to their path length.
    """

    def __init__(
        self, points: np.ndarray, trees: int, tree_rows: int, seed: int
    ) -> None:
        rng = np.random.default_rng(seed)
        sample_size = min(tree_rows, len(points))
        self._depth = max(sample_size - 1, 1).bit_length()
        self._usual_path = average_path_length(max(sample_size, 2))
        nodes_per_tree = 2 ** (self._depth + 1)
        self._bases = nodes_per_tree * np.arange(trees)
        self._features = np.zeros(trees * nodes_per_tree, np.intp)
        self._cuts = np.full(trees * nodes_per_tree, np.inf)
        self._steps = np.zeros(trees * nodes_per_tree)
        self._lows, self._highs = np.zeros((2, trees * nodes_per_tree, points.shape[1]))
        for tree_offset in self._bases:
            self._grow(
                tree_offset, 1, points[rng.permutation(len(points))[:sample_size]], rng
            )
        self._sides = (self._highs - self._lows).sum(axis=1)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: about 0.5 for average paths, higher for shorter ones."""
        batches = np.split(
            points, range(_POINTS_PER_BATCH, len(points), _POINTS_PER_BATCH)
        )
        mean_lengths = np.concatenate(
            [self.path_lengths(batch).mean(axis=1) for batch in batches]
        )
        return 2 ** (-mean_lengths / self._usual_path)

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return the expected number of splits needed to isolate each point in each tree."""
        nodes = np.ones((len(points), len(self._bases)), np.intp)
        lengths = np.zeros(nodes.shape)
        survival_prob = np.ones(nodes.shape)
        for _ in range(self._depth + 1):
            idx = self._bases + nodes
            lengths += survival_prob * self._steps[idx]
            clipped = np.minimum(
                np.maximum(points[:, None], self._lows[idx]), self._highs[idx]
            )
            gap = np.abs(clipped - points[:, None]).sum(axis=2)
            extent = self._sides[idx]
            survival_prob *= np.divide(
                extent, extent + gap, np.ones(gap.shape), where=gap > 0
            )
            values = np.take_along_axis(points, self._features[idx], axis=1)
            nodes = 2 * nodes + (values > self._cuts[idx])
        return lengths

    def _grow(
        self, tree_offset: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        if not len(points):
            return
        idx = tree_offset + node
        self._lows[idx], self._highs[idx] = points.min(axis=0), points.max(axis=0)
        ranges = self._highs[idx] - self._lows[idx]
        if node.bit_length() > self._depth or not ranges.any():
            self._steps[idx] = average_path_length(len(points))
            return
        feature = rng.choice(len(ranges), p=ranges / ranges.sum())
        threshold = self._lows[idx, feature] + rng.uniform(0, ranges[feature])
        self._features[idx], self._cuts[idx], self._steps[idx] = feature, threshold, 1
        self._grow(tree_offset, 2 * node, points[points[:, feature] <= threshold], rng)
        self._grow(
            tree_offset, 2 * node + 1, points[points[:, feature] > threshold], rng
        )
