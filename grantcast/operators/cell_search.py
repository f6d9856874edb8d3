"""Executor-side nearest-neighbour search over the points of a single cell."""

from __future__ import annotations

import numpy as np

from grantcast.functions.arrow import group_indices_by_key
from grantcast.operators.split_tree import SplitTree

# Distances equal to nine decimal places are treated as ties.
TIE_SCALE = 1e9

_BLOCK_POINTS = 384
_QUERY_BATCH_SIZE = 4096
# Traversal branches at every threshold within a point's radius, so the path count can be very large.
_PATH_BATCH_SIZE = 16_384
# The initial radius of a query far from its own block can cover every point in the cell.
_PAIR_BATCH_SIZE = 65_536


def build_kd_tree(points: np.ndarray, max_leaf_size: float) -> SplitTree:
    """Build a k-d tree. A leaf exceeds ``max_leaf_size`` only if all its points are equal."""
    tree = SplitTree.leaves_only(2 * len(points))
    n_nodes = 1
    stack = [(0, points.T.copy())]
    while stack:
        node, columns = stack.pop()
        count = tree.size[node] = columns.shape[1]
        if count <= max_leaf_size:
            continue
        feature = int(np.argmax(columns.var(axis=1)))
        values = np.sort(columns[feature])
        # Maximise between-group variance, preferring at least 1/8 of the points on each side.
        n_left = np.arange(1, count)
        gain = np.cumsum(values - values.mean())[:-1] ** 2 / (n_left * (count - n_left))
        gain[np.minimum(n_left, count - n_left) < count / 8] *= 1e-9
        gain[values[:-1] == values[1:]] = -1
        best_idx = int(np.argmax(gain))
        if gain[best_idx] < 0:
            continue
        midpoint = values[best_idx] / 2 + values[best_idx + 1] / 2
        threshold = midpoint if midpoint < values[best_idx + 1] else values[best_idx]
        tree.feature[node], tree.threshold[node], tree.left[node] = (
            feature,
            threshold,
            n_nodes,
        )
        above = columns[feature] > threshold
        stack += [
            (n_nodes, columns.compress(~above, 1)),
            (n_nodes + 1, columns.compress(above, 1)),
        ]
        n_nodes += 2
    return tree.first_nodes(n_nodes)


def _squared_radius_with_ties(radius: np.ndarray) -> np.ndarray:
    """Return the squared radius, padded to include all distances tied with ``radius``."""
    return (radius * (1 + 1e-9) + 2 / TIE_SCALE) ** 2


def find_other_leaves_in_radius(
    tree: SplitTree, points: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point index, leaf) pairs for leaves within each point's radius, except its own."""
    sq_radius = _squared_radius_with_ties(radius)
    matches = [(np.zeros(0, np.int32),) * 2]
    point_idx = np.arange(len(points), dtype=np.int32)
    node = np.zeros(len(points), dtype=np.int64)
    _, stack = _descend(
        tree, points, sq_radius, point_idx, node, np.zeros(points.shape)
    )
    while stack:
        point_idx, node, sq_offsets = stack.pop()
        leaf, branches = _descend(tree, points, sq_radius, point_idx, node, sq_offsets)
        matches.append((point_idx, leaf.astype(np.int32)))
        stack += branches
    point_idx, leaf = map(np.concatenate, zip(*matches))
    return point_idx, leaf.astype(np.int64)


def _descend(
    tree: SplitTree,
    points: np.ndarray,
    sq_radius: np.ndarray,
    point_idx: np.ndarray,
    node: np.ndarray,
    sq_offsets: np.ndarray,
) -> tuple[np.ndarray, list[tuple]]:
    """Descend through the nearer children; return the leaves and the far branches still to search.

    ``sq_offsets`` holds the per-feature squared distances from each path's point to its node. They
    change only on the far side of a threshold, so only far branches need a copy.
    """
    width, branches = points.shape[1], []
    values = points.take(point_idx, axis=0)
    starts = np.arange(len(point_idx)) * width
    slack = sq_radius.take(point_idx) - sq_offsets.sum(axis=1)
    while (is_internal := (left := tree.left.take(node)) != node).any():
        feature = tree.feature.take(node)
        offset = values.take(starts + feature) - tree.threshold.take(node)
        idx = np.flatnonzero(
            is_internal & (offset**2 - sq_offsets.take(starts + feature) <= slack)
        )
        branches.append(
            (idx, left[idx] + (offset[idx] <= 0), feature[idx], offset[idx] ** 2)
        )
        node = left + (offset > 0)
    if not branches:
        return node, []
    path, far_child, feature, sq_offset = map(np.concatenate, zip(*branches))
    point_idx, sq_offsets = point_idx.take(path), sq_offsets.take(path, axis=0)
    sq_offsets[np.arange(len(path)), feature] = sq_offset
    batches = (
        slice(start, start + _PATH_BATCH_SIZE)
        for start in range(0, len(path), _PATH_BATCH_SIZE)
    )
    return node, [
        (point_idx[batch], far_child[batch], sq_offsets[batch]) for batch in batches
    ]


class CellSearch:
    """Partitions a cell into small blocks and scans only those within a query's radius.

    With ``shrink`` below 1, the search is approximate: it prunes blocks beyond ``shrink * radius``.
    """

    def __init__(self, points: np.ndarray, k: int, shrink: float = 1.0):
        self.points = points
        self.k = k
        self.shrink = shrink
        block_size = max(_BLOCK_POINTS, 16 * k)
        candidate_idx = limit_duplicate_points(points, k)
        self.tree = build_kd_tree(points[candidate_idx], block_size)
        self.blocks = {
            leaf: _Block(candidate_idx[members], points[candidate_idx[members]])
            for leaf, members in group_indices_by_key(
                self.tree.route(points[candidate_idx])
            )
        }
        self.is_small = self.tree.size < k
        sample_idx = candidate_idx[:: max(len(candidate_idx) // block_size, 1)]
        self.overview = _Block(sample_idx, points[sample_idx])

    def nearest(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return up to k neighbours within each query's radius, as (query, point, distance) arrays.

        Neighbours are sorted by distance, with ties broken by point index. A radius may be infinite.
        """
        results = []
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            query_idx, point_idx, distance = self._search(queries[batch], radius[batch])
            results.append((query_idx + start, point_idx, distance))
        return tuple(map(np.concatenate, zip(*results)))

    def _first_radius(
        self, queries: np.ndarray, query_leaves: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each query's k-th neighbour distance, using its own block."""
        radius = np.full(len(queries), np.inf)
        for leaf, query_idx in group_indices_by_key(query_leaves):
            block = self.overview if self.is_small[leaf] else self.blocks[leaf]
            if len(block.members) >= self.k:
                sq_dists, error = block.squared_distances(queries[query_idx])
                kth_sq_dist = np.partition(sq_dists, self.k - 1, axis=1)[:, self.k - 1]
                radius[query_idx] = np.sqrt(np.maximum(kth_sq_dist + error, 0))
        return radius

    def _search(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        query_leaves = self.tree.route(queries)
        # In an exact search, tightening a radius set by another cell is not worth the cost.
        needs_bound = np.isinf(radius) | (self.shrink < 1)
        radius = radius.copy()
        radius[needs_bound] = np.fmin(
            radius[needs_bound],
            self._first_radius(queries[needs_bound], query_leaves[needs_bound]),
        )
        # A query whose own block has fewer than k points needs its full radius to find k neighbours.
        shrink = np.where(self.is_small[query_leaves], 1.0, self.shrink)
        sq_radius = _squared_radius_with_ties(radius)
        sq_prune_radius = _squared_radius_with_ties(radius * shrink)
        columns = queries.T.copy()
        box_offsets = np.empty(queries.T.shape)
        pairs = []
        n_pairs = 0
        for leaf, block in self.blocks.items():
            np.minimum(
                np.maximum(columns, block.low, out=box_offsets),
                block.high,
                out=box_offsets,
            )
            box_offsets -= columns
            in_range = (
                np.einsum("ij,ij->j", box_offsets, box_offsets) <= sq_prune_radius
            )
            active_idx = np.flatnonzero(
                in_range | (needs_bound & (query_leaves == leaf))
            )
            sq_dists, error = block.squared_distances(queries[active_idx])
            candidates = np.flatnonzero(
                ~(sq_dists > (sq_radius[active_idx] + error)[:, None])
            )
            for batch in np.array_split(
                candidates, 1 + len(candidates) // _PAIR_BATCH_SIZE
            ):
                row, col = np.divmod(batch, len(block.members))
                query_idx = active_idx[row]
                point_idx = block.members[col]
                offsets = queries.take(query_idx, axis=0) - self.points.take(
                    point_idx, axis=0
                )
                pairs.append(
                    (
                        query_idx,
                        point_idx,
                        np.sqrt(np.einsum("ij,ij->i", offsets, offsets)),
                    )
                )
                if (n_pairs := n_pairs + len(batch)) > _PAIR_BATCH_SIZE + self.k * len(
                    queries
                ):
                    query_idx, _, distance = top_k = self._best(pairs, len(queries))
                    kth = np.flatnonzero(
                        _rank_within_query(query_idx, len(queries)) == self.k - 1
                    )
                    sq_radius[query_idx[kth]] = np.minimum(
                        sq_radius[query_idx[kth]],
                        _squared_radius_with_ties(distance[kth]),
                    )
                    sq_prune_radius = np.minimum(sq_prune_radius, sq_radius)
                    pairs = [top_k]
                    n_pairs = len(query_idx)
        return self._best(pairs, len(queries))

    def _best(self, pairs: list[tuple], n_queries: int) -> tuple[np.ndarray, ...]:
        query_idx, point_idx, distance = map(np.concatenate, zip(*pairs))
        order = np.lexsort(
            (point_idx, np.rint(distance * TIE_SCALE), query_idx.astype(np.int16))
        )
        top_k = order[_rank_within_query(query_idx[order], n_queries) < self.k]
        return query_idx[top_k], point_idx[top_k], distance[top_k]


def _rank_within_query(query_idx: np.ndarray, n_queries: int) -> np.ndarray:
    """Return each pair's zero-based rank within its query. ``query_idx`` must be sorted."""
    return (
        np.arange(len(query_idx))
        - query_idx.searchsorted(np.arange(n_queries))[query_idx]
    )


def limit_duplicate_points(points: np.ndarray, k: int) -> np.ndarray:
    """Return point indices, keeping only the first k occurrences of each distinct point."""
    order, is_first = _group_equal_points(points)
    group_ids = np.cumsum(is_first)
    return np.append(order[:k], order[k:][group_ids[k:] != group_ids[:-k]])


def distinct_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate points, returning the indices of the distinct ones and the inverse mapping."""
    order, is_first = _group_equal_points(points)
    inverse = np.empty(len(points), np.int32)
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse


def _group_equal_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable sort order and a mask marking the start of each run of equal points."""
    # Sorting by projection onto an oblique direction makes equal points adjacent.
    direction = np.sqrt(np.arange(points.shape[1]) + np.pi)
    order = np.argsort(sum(map(np.multiply, direction, points.T)), kind="stable")
    is_first = np.arange(len(points)) == 0
    for values in (column.take(order) for column in points.T):
        is_first[1:] |= values[1:] != values[:-1]
    return order, is_first


class _Block:
    def __init__(self, members: np.ndarray, points: np.ndarray):
        self.members = members
        self.centre = points.mean(axis=0)
        self.low = points.min(axis=0)[:, None]
        self.high = points.max(axis=0)[:, None]
        centred = points - self.centre
        sq_norms = np.einsum("ij,ij->i", centred, centred)
        self.factors = np.vstack([-2 * centred.T, np.ones(len(points)), sq_norms])
        self.largest_norm = sq_norms.max()

    def squared_distances(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute squared distances with one matrix product, plus an error bound per query."""
        centred = queries - self.centre
        sq_norms = np.einsum("ij,ij->i", centred, centred)
        sq_dists = (
            np.column_stack([centred, sq_norms, np.ones(len(queries))]) @ self.factors
        )
        return sq_dists, 1e-13 * (sq_norms + self.largest_norm)
