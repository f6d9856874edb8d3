"""Build histograms and select Gini splits for one tree level.

Bootstrap weights are derived from a hash of the row and tree, and a node's features from a hash of
its path. Trees are therefore deterministic regardless of partitioning and row order.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from grantcast.operators.binning import BIN_BITS
from grantcast.operators.split_tree import SplitTree

_LEAF, _LAST_BIN = -1, 2**BIN_BITS - 1
# A weighted label packs a row's bootstrap weight (below 16) followed by one label bit.
_WEIGHTED_LABEL_BITS = 5
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
# Indexed by weighted label: the weight in the high 32 bits, and also in the low 32 if granted.
_PACKED_COUNTS = np.array(
    [weight << 32 | weight * label for weight in range(16) for label in (0, 1)]
)


class Histogram(NamedTuple):
    """Ascending keys ``node << BIN_BITS | bin`` with cumulative row and granted counts."""

    place: np.ndarray
    size: np.ndarray
    granted: np.ndarray


class Splits(NamedTuple):
    """Best split per node: index into its sampled features (-1 if none), threshold and counts."""

    slot: np.ndarray
    cut: np.ndarray
    size: np.ndarray
    granted: np.ndarray
    left_size: np.ndarray
    left_granted: np.ndarray


class Nodes(NamedTuple):
    """Tree nodes in level order: all roots, then the two children of each internal node."""

    feature: np.ndarray
    cut: np.ndarray
    size: np.ndarray
    granted: np.ndarray

    @classmethod
    def leaves(cls, size: Sequence[int], granted: Sequence[int]) -> Nodes:
        leaf_fields = np.full(len(size), _LEAF, np.int16), np.full(
            len(size), _LAST_BIN, np.uint16
        )
        return cls(*leaf_fields, np.array(size, np.int64), np.array(granted, np.int64))

    @classmethod
    def joined(cls, levels: Iterable[Nodes]) -> Nodes:
        return cls(*map(np.concatenate, zip(*levels)))

    @classmethod
    def unpack(cls, packed: bytes) -> Nodes:
        stream = io.BytesIO(packed)
        return cls(*(np.load(stream) for _ in cls._fields))

    def pack(self) -> bytes:
        stream = io.BytesIO()
        dtype = np.min_scalar_type(self.size.max())
        for values in (
            self.feature,
            self.cut,
            self.size.astype(dtype),
            self.granted.astype(dtype),
        ):
            np.save(stream, values)
        return stream.getvalue()

    @property
    def routes(self) -> SplitTree:
        """The nodes with child pointers, for routing binned rows to their leaves."""
        is_internal = self.feature != _LEAF
        left = np.arange(len(is_internal))
        left[is_internal] = np.arange(
            len(is_internal) - 2 * is_internal.sum(), len(is_internal), 2
        )
        return SplitTree(
            self.feature * is_internal.astype(np.int64), self.cut, left, self.size
        )

    def may_split(self, min_n: int) -> np.ndarray:
        return (self.size >= min_n) & (self.granted > 0) & (self.granted < self.size)

    def branch(
        self, nodes: np.ndarray, sampled_features: np.ndarray, splits: Splits
    ) -> Nodes:
        """Apply splits to the given leaves in place and return the children of the valid splits."""
        self.size[nodes], self.granted[nodes] = splits.size, splits.granted
        valid = np.flatnonzero(splits.slot >= 0)
        slot, threshold, size, granted, left_size, left_granted = (
            values[valid] for values in splits
        )
        self.feature[nodes[valid]], self.cut[nodes[valid]] = (
            sampled_features[slot, valid],
            threshold,
        )
        return Nodes.leaves(
            np.column_stack([left_size, size - left_size]).ravel(),
            np.column_stack([left_granted, granted - left_granted]).ravel(),
        )


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values so that the high output bits depend on all input bits."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def child_keys(keys: np.ndarray) -> np.ndarray:
    """Derive the random keys of each node's two children."""
    return hash_uint64(keys[:, None] + np.array([1, 2], np.uint64)).ravel()


def bootstrap_weights(tags: np.ndarray, tree_keys: np.ndarray) -> np.ndarray:
    """Return a Poisson(1) bootstrap weight for each tree and row."""
    draws = hash_uint64(tree_keys[:, None] ^ tags.view(np.uint64)) >> np.uint64(48)
    return _POISSON_LOOKUP.take(draws.view(np.int64))


def sample_features(keys: np.ndarray, width: int, mtry: int) -> np.ndarray:
    """Sample ``mtry`` distinct features per node key by partial Fisher-Yates, one row per draw."""
    order = np.arange(width).repeat(len(keys)).reshape(width, -1)
    nodes = np.arange(len(keys))
    for slot in range(min(mtry, width - 1)):
        draw = (hash_uint64(~keys - np.uint64(slot)) >> np.uint64(32)).view(np.int64)
        swap_idx = (slot + (draw * (width - slot) >> 32)) * len(keys) + nodes
        selected = order.take(swap_idx)
        order.put(swap_idx, order[slot])
        order[slot] = selected
    return order[:mtry]


def lookup_bins(
    bins: np.ndarray, offsets: np.ndarray, nodes: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return each row's bin for its node's feature. Rows start at ``offsets`` in flat ``bins``."""
    # All indices are in range, and mode="wrap" is faster than bounds checking.
    indices = features.take(nodes, mode="wrap")
    indices += offsets
    return bins.take(indices, mode="wrap")


def build_histograms(
    bins: np.ndarray,
    offsets: np.ndarray,
    nodes: np.ndarray,
    weighted_labels: np.ndarray,
    sampled_features: np.ndarray,
) -> Iterator[Histogram]:
    """Yield one histogram covering all nodes for each row of ``sampled_features``."""
    key_type = (
        np.uint32
        if sampled_features.shape[1] << BIN_BITS + _WEIGHTED_LABEL_BITS <= 2**32
        else np.int64
    )
    base_keys = (
        nodes.astype(key_type) << BIN_BITS + _WEIGHTED_LABEL_BITS | weighted_labels
    )
    for features in sampled_features:
        keys = np.left_shift(
            lookup_bins(bins, offsets, nodes, features),
            _WEIGHTED_LABEL_BITS,
            dtype=key_type,
        )
        keys |= base_keys
        keys.sort()
        bin_keys = keys >> _WEIGHTED_LABEL_BITS
        ends = np.append(np.flatnonzero(bin_keys[1:] != bin_keys[:-1]), len(keys) - 1)
        totals = (
            _PACKED_COUNTS.take(keys & 31, mode="wrap").cumsum().take(ends, mode="wrap")
        )
        yield Histogram(
            bin_keys.take(ends, mode="wrap"), totals >> 32, totals & 0xFFFFFFFF
        )


def best_splits(histograms: Iterable[Histogram]) -> Splits:
    """Return the split with the largest decrease in Gini impurity for each node."""
    gains, *split_fields = zip(*map(_best_cuts, histograms))
    slot = np.argmax(gains, axis=0)
    best_idx = slot * len(slot) + np.arange(len(slot))
    columns = (
        np.concatenate(values).take(best_idx).astype(np.int64)
        for values in split_fields
    )
    return Splits(np.where(np.max(gains, axis=0) < 0, -1, slot), *columns)


def _best_cuts(histogram: Histogram) -> tuple[np.ndarray, ...]:
    node = histogram.place >> BIN_BITS
    last = np.append(np.flatnonzero(node[1:] != node[:-1]), len(node) - 1)
    first = np.append(0, last[:-1] + 1)
    lengths = last + 1 - first

    def rebase_per_node(cumulative: np.ndarray) -> np.ndarray:
        return (
            cumulative - np.append(0, cumulative.take(last[:-1])).repeat(lengths)
        ).astype(float)

    left_size = rebase_per_node(histogram.size)
    left_granted = rebase_per_node(histogram.granted)
    size = left_size.take(last)
    granted = left_granted.take(last)
    gain = np.square(left_granted - left_size * (granted / size).repeat(lengths))
    size_product = left_size * (size.repeat(lengths) - left_size)
    gain[last], size_product[last] = -1, 1
    gain /= size_product

    best_gain = np.maximum.reduceat(gain, first)
    maxima = np.flatnonzero(gain == best_gain.repeat(lengths))
    best_idx = maxima.take(
        np.flatnonzero(np.append(True, node[maxima[1:]] != node[maxima[:-1]]))
    )
    # Place the threshold halfway to the next non-empty bin.
    lower, upper = (
        histogram.place.take([best_idx, np.minimum(best_idx + 1, last)]) & _LAST_BIN
    )
    return (
        best_gain,
        (lower + upper - 1) // 2,
        size,
        granted,
        left_size.take(best_idx),
        left_granted.take(best_idx),
    )
