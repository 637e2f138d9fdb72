"""Vectorised forest leaf lookup for batches of records, without tree traversal.

A forest's split thresholds divide each feature into a few bins. Each bin has a bitset of the
leaves reachable by its values. Intersecting a record's bitsets yields one set bit per tree. This
follows QuickScorer (Lucchese et al., SIGIR 2015) and needs only vectorised array operations.

The module depends only on NumPy, so it can be serialised with the tasks sent to the executors.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np

WORD = 64

# Words per batch, chosen so that intermediate arrays fit in the CPU cache.
WORDS_AT_ONCE = 40_000

# Maximum bitsets per index, which caps its size at 128 bytes per leaf before padding.
MAX_BIT_SETS = 1_024

# Two features are paired only if their combined bins need at most this many bitsets.
MAX_PAIRED_BINS = 160


class Leaves(NamedTuple):
    """A forest's leaves, ordered by tree.

    A record reaches a leaf if every feature is in the interval ``(low, high]``. ``credits`` holds
    each feature's contribution to the difference between the root's value and the leaf's ``value``.
    """

    tree: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    credits: np.ndarray


def find_leaves(
    tree_sizes, feature, threshold, left, right, value, num_features: int
) -> Leaves:
    """Extract leaves (feature -1) from concatenated trees of ``tree_sizes`` nodes each."""
    tree_ids = np.repeat(np.arange(len(tree_sizes)), tree_sizes)
    roots = np.cumsum(tree_sizes) - tree_sizes
    low = np.full((len(tree_ids), num_features), -np.inf)
    high = np.full((len(tree_ids), num_features), np.inf)
    contribs = np.zeros((len(tree_ids), num_features))
    frontier = roots
    while len(parents := frontier[feature[frontier] >= 0]):
        split_features = feature[parents]
        split_thresholds = threshold[parents]
        left_nodes, right_nodes = (
            roots[tree_ids[parents]] + child[parents] for child in (left, right)
        )
        for nodes in (left_nodes, right_nodes):
            low[nodes], high[nodes], contribs[nodes] = (
                low[parents],
                high[parents],
                contribs[parents],
            )
            contribs[nodes, split_features] += value[nodes] - value[parents]
        high[left_nodes, split_features] = np.minimum(
            high[left_nodes, split_features], split_thresholds
        )
        low[right_nodes, split_features] = np.maximum(
            low[right_nodes, split_features], split_thresholds
        )
        frontier = np.concatenate([left_nodes, right_nodes])
    return Leaves(
        *(field[feature < 0] for field in (tree_ids, low, high, value, contribs))
    )


class LeafIndex(NamedTuple):
    """Bitset index that sums the scalar or vector payloads of the leaves each record reaches."""

    cuts: list[np.ndarray]
    groups: list[tuple[int, ...]]
    reachable: list[np.ndarray]
    slots: np.ndarray

    def totals(self, columns: list[np.ndarray]) -> np.ndarray:
        bins = [0] * len(self.groups)
        for group_idx, group in enumerate(self.groups):
            for edges, values in (
                (self.cuts[feature], columns[feature]) for feature in group
            ):
                bins[group_idx] = bins[group_idx] * (len(edges) + 1) + np.searchsorted(
                    edges, values
                )
        totals = np.empty((len(bins[0]), *self.slots.shape[1:]))
        slot_offsets = np.arange(0, len(self.slots), WORD + 1)
        batch_size = max(1, WORDS_AT_ONCE // len(slot_offsets))
        for start in range(0, len(totals), batch_size):
            batch = slice(start, start + batch_size)
            leaf_mask = self.reachable[0].take(bins[0][batch], axis=0)
            for reachable, group_bins in zip(self.reachable[1:], bins[1:]):
                leaf_mask &= reachable.take(group_bins[batch], axis=0)
            leaf_mask -= np.uint64(1)
            totals[batch] = self.slots.take(
                slot_offsets + np.bitwise_count(leaf_mask), axis=0
            ).sum(axis=1)
        return totals


def build_indexes(leaves: Leaves, payload: np.ndarray) -> list[LeafIndex]:
    """Build indexes whose totals sum to the forest's, with size linear in the number of leaves.

    One index is enough when the trees share thresholds, as in MLlib. Otherwise a single index would
    grow much faster than the forest, so the leaves are sharded across several.
    """
    bounds = zip(leaves.low.T, leaves.high.T)
    bin_edges = [
        np.union1d(low[low > -np.inf], high[high < np.inf]) for low, high in bounds
    ]
    bin_counts = np.array([len(edges) + 1 for edges in bin_edges])
    groups = _pair_features(bin_counts)
    if (
        sum(bin_counts[list(group)].prod() for group in groups) <= MAX_BIT_SETS
        or len(payload) == 1
    ):
        return [_build_index(leaves, payload, bin_edges, groups)]
    middle = len(payload) // 2
    return [
        index
        for half in (slice(middle), slice(middle, None))
        for index in build_indexes(
            Leaves(*(field[half] for field in leaves)), payload[half]
        )
    ]


def _pair_features(bin_counts: np.ndarray) -> list[tuple[int, ...]]:
    """Pair high- and low-cardinality features; pre-intersecting pairs halves per-record work."""
    remaining = np.argsort(bin_counts).tolist()
    groups = []
    while remaining:
        largest = remaining.pop()
        can_pair = (
            remaining
            and bin_counts[largest] * bin_counts[remaining[0]] <= MAX_PAIRED_BINS
        )
        groups.append((largest, remaining.pop(0)) if can_pair else (largest,))
    return groups


def _build_index(
    leaves: Leaves, payload: np.ndarray, bin_edges: list, groups: list
) -> LeafIndex:
    # Align each tree to a word boundary so at most one bit per word is set after intersection.
    _, tree_starts, leaf_counts = np.unique(
        leaves.tree, return_index=True, return_counts=True
    )
    word_counts = -(-leaf_counts // WORD)
    bit_idx = np.arange(len(payload)) + np.repeat(
        (np.cumsum(word_counts) - word_counts) * WORD - tree_starts, leaf_counts
    )

    def build_bitsets(feature: int) -> np.ndarray:
        upper_edges = np.append(bin_edges[feature], np.inf)[:, None]
        bits = np.zeros((len(upper_edges), word_counts.sum() * WORD), dtype=bool)
        bits[:, bit_idx] = (leaves.low[:, feature] < upper_edges) & (
            upper_edges <= leaves.high[:, feature]
        )
        return np.packbits(bits, axis=1, bitorder="little").view("<u8")

    def intersect(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left[:, None] & right).reshape(-1, word_counts.sum())

    # Each word has one slot per bit, plus a zero-filled sentinel slot for when no bit is set.
    slots = np.zeros((word_counts.sum() * (WORD + 1), *payload.shape[1:]))
    slots[bit_idx + bit_idx // WORD] = payload
    return LeafIndex(
        bin_edges,
        groups,
        [reduce(intersect, map(build_bitsets, group)) for group in groups],
        slots,
    )
