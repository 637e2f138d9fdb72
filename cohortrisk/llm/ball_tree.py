"""Batched exact maximum inner product search using a ball tree (Ram and Gray, 2012)."""

import heapq
from typing import NamedTuple

import numpy as np

from cohortrisk.llm import arrays

# Relative tolerance added to bounds so that rounding error never prunes a true match.
BOUND_TOLERANCE = 1e-9
MAX_EXACT_DOUBLE = 2.0**52
MAX_LONG = 2**63 - 1


class BallTree(NamedTuple):
    """A balanced tree in heap order. Node i covers the ids and vectors in ``spans[i]``."""

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


class TopKMatches:
    """Running top-k matches per query. ``floors`` holds the minimum score for new candidates."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.found = np.zeros((len(min_scores), k), bool)
        self.ids = np.zeros((len(min_scores), k), np.int64)
        self.scores = np.zeros((len(min_scores), k), min_scores.dtype)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into the top k, breaking ties by smaller id, and update ``floors``."""
        affected = np.unique(query_indices)
        rows, columns = np.nonzero(self.found[affected])
        existing = affected[rows], columns
        query_indices = np.append(query_indices, existing[0])
        ids = np.append(ids, self.ids[existing])
        scores = np.append(scores, self.scores[existing])
        order = np.lexsort((ids, -scores, query_indices))
        ranks = arrays.concat_ranges(
            0, np.diff(arrays.run_offsets(query_indices[order]))
        )
        in_top_k = ranks < self.found.shape[1]
        order, target = order[in_top_k], (
            query_indices[order[in_top_k]],
            ranks[in_top_k],
        )
        self.found[target], self.ids[target], self.scores[target] = (
            True,
            ids[order],
            scores[order],
        )
        full_rows = affected[self.found[affected, -1]]
        self.floors[full_rows] = self.scores[full_rows, -1]


def build(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> BallTree:
    """Build a ball tree by repeated median splits along the axis between two distant pivots."""
    depth = (-(-len(ids) // max(leaf_size, 2)) - 1).bit_length()
    num_nodes = 2 ** (depth + 1) - 1
    order = np.arange(len(ids))
    points = vectors.astype(float)
    spans = np.zeros((num_nodes, 2), np.int64)
    radii = np.zeros(num_nodes)
    centres = np.zeros((num_nodes, vectors.shape[1]))
    spans[0] = 0, len(ids)
    for node, (start, end) in enumerate(spans):
        node_points = points[order[start:end]]
        centres[node] = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centres[node], axis=1)
        radii[node] = distances.max() + BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(centres[node])
        )
        if 2 * node + 1 < num_nodes:
            pivot_a = node_points[distances.argmax()]
            pivot_b = node_points[
                np.linalg.norm(node_points - pivot_a, axis=1).argmax()
            ]
            order[start:end] = order[start:end][
                np.argsort(node_points @ (pivot_a - pivot_b), kind="stable")
            ]
            middle = (start + end) // 2
            spans[2 * node + 1], spans[2 * node + 2] = (start, middle), (middle, end)
    return BallTree(ids[order], vectors[order], spans, centres, radii)


def search(
    tree: BallTree, query_ids: np.ndarray, queries: np.ndarray, matches: TopKMatches
) -> int:
    """Search the tree, updating ``matches`` in place, and return the number of products computed.

    Nodes are visited best-first by their upper bound, ``dot(q, centre) + norm(q) * radius``. A node
    is pruned for a query when that bound is below the query's current minimum score.
    """
    dim = tree.vectors.shape[1]
    queries = np.pad(queries[:, :dim], ((0, 0), (0, max(0, dim - queries.shape[1]))))
    points = queries.astype(float)
    norms = np.linalg.norm(points, axis=1)
    heap, num_products = [], 0

    def push_node(node: int, active: np.ndarray) -> None:
        bounds = points[active] @ tree.centres[node] + norms[active] * tree.radii[node]
        heapq.heappush(heap, (-bounds.max(), node, active, bounds))

    push_node(0, np.arange(len(queries)))
    while heap:
        _, node, active, bounds = heapq.heappop(heap)
        active = active[bounds >= matches.floors[active]]
        if len(active) and 2 * node + 1 < len(tree.spans):
            push_node(2 * node + 1, active)
            push_node(2 * node + 2, active)
        elif len(active):
            leaf = slice(*tree.spans[node])
            max_abs_score = norms[active].max() * (
                np.linalg.norm(tree.centres[node]) + tree.radii[node]
            )
            scores = _inner_products(queries[active], tree.vectors[leaf], max_abs_score)
            rows, columns = np.nonzero(scores >= matches.floors[active, None])
            not_self_match = query_ids[active[rows]] != tree.ids[leaf][columns]
            rows = rows[not_self_match]
            columns = columns[not_self_match]
            matches.offer(active[rows], tree.ids[leaf][columns], scores[rows, columns])
            num_products += scores.size
    return num_products


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, max_abs_score: float
) -> np.ndarray:
    """Compute all inner products in the fastest dtype exact for integers up to ``max_abs_score``."""
    if max_abs_score < MAX_EXACT_DOUBLE or queries.dtype.kind == "f":
        return (queries.astype(float) @ vectors.T.astype(float)).astype(queries.dtype)
    if max_abs_score < MAX_LONG:
        return queries @ vectors.T
    exact_products = queries.astype(object) @ vectors.T.astype(object)
    return exact_products.clip(-MAX_LONG, MAX_LONG).astype(np.int64)
