"""Array-backed binary tree of axis-aligned splits of the feature space."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class SplitTree(NamedTuple):
    """Binary tree stored as parallel arrays with one entry per node.

    Points at or below ``threshold`` go to ``left`` and the rest go to ``left + 1``. A leaf is its
    own left child and has an infinite threshold. ``size`` is the node's row count.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    size: np.ndarray

    @classmethod
    def leaves_only(cls, num_nodes: int, size: float = 0.0) -> SplitTree:
        """Allocate ``num_nodes`` unconnected leaves that can be split in place."""
        nodes = np.arange(num_nodes)
        return cls(
            np.zeros_like(nodes),
            np.full(num_nodes, np.inf),
            nodes,
            np.full(num_nodes, float(size)),
        )

    @property
    def is_leaf(self) -> np.ndarray:
        return self.left == np.arange(len(self.left))

    def first_nodes(self, num_nodes: int) -> SplitTree:
        return SplitTree(*(array[:num_nodes] for array in self))

    def route(self, points: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
        """Return each point's leaf, traversing from node 0 or its entry in each row of ``roots``."""
        num_points, num_features = points.shape
        roots = np.zeros(num_points, dtype=np.int64) if roots is None else roots
        values = points.ravel()
        leaves = roots.flatten()
        active = np.arange(roots.size)
        node = roots.ravel()
        offset = np.broadcast_to(
            np.arange(num_points) * num_features, roots.shape
        ).ravel()
        while len(active):
            for _ in range(4):
                value = values.take(
                    offset + self.feature.take(node, mode="wrap"), mode="wrap"
                )
                go_right = value > self.threshold.take(node, mode="wrap")
                node = self.left.take(node, mode="wrap") + go_right
            leaves[active] = node
            non_leaf = np.flatnonzero(self.left[node] != node)
            active = active[non_leaf]
            node = node[non_leaf]
            offset = offset[non_leaf]
        return leaves.reshape(roots.shape)

    def graft(self, subtrees: Mapping[int, SplitTree]) -> SplitTree:
        """Return a copy of the tree with the given leaves replaced by subtrees."""
        parts = [SplitTree(*(array.copy() for array in self))]
        num_nodes = len(self.left)
        for leaf, subtree in sorted(subtrees.items()):
            if len(subtree.left) > 1:
                reindexed = subtree._replace(left=subtree.left + num_nodes - 1)
                for array, subtree_array in zip(parts[0], reindexed):
                    array[leaf] = subtree_array[0]
                parts.append(SplitTree(*(array[1:] for array in reindexed)))
                num_nodes += len(reindexed.left) - 1
        return SplitTree(*map(np.concatenate, zip(*parts)))
