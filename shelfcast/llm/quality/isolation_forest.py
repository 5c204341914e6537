"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def average_path_length(n_points: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / count for count in range(2, n_points + 1))


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as arrays with one row per tree. Node ``n`` has children ``2n`` and ``2n + 1``.

    Each node splits a ``feature`` at the threshold ``cut``, between the minimum (``low``) and
    maximum (``high``) of its samples. ``steps`` is the node's contribution to the path length: 1
    for an internal node, the expected remaining splits for a leaf, and 0 below a leaf.
    """

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    steps: np.ndarray
    points_per_tree: int

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return each point's expected path length, averaged over the trees.

        A point outside a node's range would have widened that range had it been in the training
        sample, so its path ends there with the probability that the split would fall in the gap.
        """
        n_trees, n_nodes = self.cut.shape
        row_indices = np.arange(len(points))
        total_length = np.zeros(len(points))
        for tree in range(n_trees):
            node = np.ones(len(points), np.int64)
            reach_probability = np.ones(len(points))
            for _ in range(n_nodes.bit_length() - 1):
                total_length += reach_probability * self.steps[tree][node]
                value = points[row_indices, self.feature[tree][node]]
                low = self.low[tree][node]
                high = self.high[tree][node]
                gap = np.maximum(np.maximum(low - value, value - high), 0)
                reach_probability /= 1 + gap / (high - low)
                node = 2 * node + (value >= self.cut[tree][node])
        return total_length / n_trees

    def anomaly_score(self, features: Column) -> Column:
        """Score a feature array from 0 to 1. Scores above about 0.5 indicate an anomaly."""
        expected_length = max(average_path_length(self.points_per_tree), 1.0)

        def score_batch(vectors: pa.Array) -> pa.Array:
            points = vectors.flatten().to_numpy().reshape(len(vectors), -1)
            return pa.array(2 ** (-self.path_lengths(points) / expected_length))

        return F.arrow_udf(score_batch, "double")(features)


def fit_isolation_forest(
    points: np.ndarray, trees: int, points_per_tree: int, seed: int
) -> IsolationForest:
    """Fit each tree on a random subsample of ``points``, which must not be empty."""
    rng = np.random.default_rng(seed)
    sample_size = min(points_per_tree, len(points))
    shape = (trees, 2 ** (math.ceil(math.log2(sample_size)) + 1))
    feature = np.zeros(shape, np.int64)
    cut = np.zeros(shape)
    steps = np.zeros(shape)
    low = np.full(shape, -np.inf)
    high = np.full(shape, np.inf)
    for tree in range(trees):
        stack = [(1, rng.choice(points, sample_size, replace=False))]
        while stack:
            node, samples = stack.pop()
            splittable_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
            if not len(splittable_features) or 2 * node >= shape[1]:
                steps[tree, node] = average_path_length(len(samples))
                continue
            index = tree, node
            feature[index], steps[index] = rng.choice(splittable_features), 1
            values = samples[:, feature[index]]
            low[index], high[index] = values.min(), values.max()
            cut[index] = rng.uniform(low[index], high[index])
            stack += [
                (2 * node, samples[values < cut[index]]),
                (2 * node + 1, samples[values >= cut[index]]),
            ]
    return IsolationForest(feature, cut, low, high, steps, sample_size)
