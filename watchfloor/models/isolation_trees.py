"""Isolation trees (Liu, Ting and Zhou, 2008) grown level by level. This module runs inside Spark tasks.

A random split needs only the min and max of each feature in its node. These statistics are mergeable,
so each task aggregates its own partition and no task needs the full dataset.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

_LEAF = -1


class Forest(NamedTuple):
    """Split features, split thresholds and point counts, indexed by tree and node.

    Nodes are stored in heap order: node n has children 2n + 1 and 2n + 2.
    """

    feature: np.ndarray
    threshold: np.ndarray
    size: np.ndarray


def init_forest(trees: int) -> Forest:
    """Create a forest in which each tree has only a root node."""
    return Forest(
        np.full((trees, 1), _LEAF, np.int16), np.zeros((trees, 1)), np.zeros((trees, 1))
    )


def compute_node_stats(
    forest: Forest, points: np.ndarray, weights: np.ndarray
) -> pd.DataFrame:
    """Aggregate weighted points into ``tree, node, size, low_0, ..., high_0, ...`` per node of the deepest level."""
    nodes = _find_leaf_nodes(forest, points)
    trees, rows = np.nonzero(nodes >= forest.size.shape[1] // 2)
    columns = {
        "tree": trees,
        "node": nodes[trees, rows],
        "size": weights[rows],
        **dict(enumerate(points[rows].T)),
    }
    bound_funcs = {"low": "min", "high": "max"}
    aggregations = {
        f"{bound}_{i}": (i, agg_func)
        for bound, agg_func in bound_funcs.items()
        for i in range(points.shape[1])
    }
    return (
        pd.DataFrame(columns)
        .groupby(["tree", "node"], as_index=False)
        .agg(size=("size", "sum"), **aggregations)
    )


def grow_level(
    forest: Forest, node_stats: pd.DataFrame, rng: np.random.Generator | None
) -> Forest:
    """Record the deepest level's node sizes and, if ``rng`` is given, split nodes that have a non-constant feature."""
    node_stats = node_stats.sort_values(["tree", "node"])
    trees = node_stats["tree"].to_numpy()
    nodes = node_stats["node"].to_numpy()
    pad_width = [(0, 0), (0, forest.size.shape[1] + 1 if rng else 0)]
    new_forest = Forest(
        *(
            np.pad(array, pad_width, constant_values=fill)
            for array, fill in zip(forest, (_LEAF, 0, 0))
        )
    )
    new_forest.size[trees, nodes] = node_stats["size"]
    if rng:
        low = node_stats.filter(like="low_").to_numpy()
        high = node_stats.filter(like="high_").to_numpy()
        rows = np.flatnonzero((low < high).any(axis=1))
        features = (rng.random(low.shape) * (low < high))[rows].argmax(axis=1)
        new_forest.feature[trees[rows], nodes[rows]] = features
        new_forest.threshold[trees[rows], nodes[rows]] = rng.uniform(
            low[rows, features], high[rows, features]
        )
    return new_forest


def compute_anomaly_scores(forest: Forest, points: np.ndarray) -> np.ndarray:
    """Return anomaly scores between 0 and 1: 0.5 at the expected path length, and higher for shorter paths."""
    nodes = _find_leaf_nodes(forest, points)
    path_lengths = np.floor(np.log2(nodes + 1)) + _average_path_length(
        np.take_along_axis(forest.size, nodes, axis=1)
    )
    expected_length = _average_path_length(forest.size[0, 0])
    return 2.0 ** -(
        path_lengths.mean(axis=0) / expected_length
        if expected_length
        else np.ones(len(points))
    )


def _average_path_length(size: np.ndarray) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of ``size`` points."""
    n_others = np.maximum(size - 1, 0)
    return np.where(
        size > 2,
        2
        * (
            np.log(np.maximum(n_others, 1)) + np.euler_gamma - n_others / (n_others + 1)
        ),
        n_others,
    )


def _find_leaf_nodes(forest: Forest, points: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each point reaches in each tree."""
    trees = np.arange(len(forest.size))[:, None]
    rows = np.arange(len(points))
    nodes = np.zeros((len(trees), len(points)), int)
    for _ in range(forest.size.shape[1].bit_length() - 1):
        features = forest.feature[trees, nodes]
        children = (
            2 * nodes + 1 + (points[rows, features] > forest.threshold[trees, nodes])
        )
        nodes = np.where(features == _LEAF, nodes, children)
    return nodes
