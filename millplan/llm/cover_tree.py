"""Cover trees over one block of integer vectors, and dual-tree maximum inner product search.

The search follows Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import Decimal
from itertools import count

import numpy as np

from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The covering radius shrinks by this factor at each level.
BASE = 1.3
LEAF_SIZE = 128
# Below this size, scoring a node's points is cheaper than checking whether it can be pruned.
MIN_NODE_SIZE = 16
NO_SCORE = -np.inf
# Coordinates are clipped to this so that distances cannot overflow. A ball whose max norm reaches it is never pruned.
MAX_MAGNITUDE = 2.0**160

# Relative slack added to bounds. It far exceeds any rounding error, so pruning never drops a true hit.
_BOUND_TOLERANCE = 1e-4


@dataclass
class Ball:
    """A bounding ball for vectors within ``radius`` of ``centre`` whose norms are at most ``longest``."""

    centre: np.ndarray
    radius: float
    longest: float


@dataclass
class Node(Ball):
    """A cover tree node. ``members`` holds its row indices, which are partitioned among its ``children``."""

    members: np.ndarray
    children: list["Node"] = field(default_factory=list)


def positions(vectors: np.ndarray) -> np.ndarray:
    """Convert vectors to the clipped float64 coordinates used to compute bounding balls."""
    return vectors.astype(np.float64).clip(-MAX_MAGNITUDE, MAX_MAGNITUDE)


def score_upper_bound(left: Ball, right: Ball) -> float:
    """Return an upper bound on the inner product of any vector in ``left`` with any vector in ``right``."""
    if max(left.longest, right.longest) >= MAX_MAGNITUDE:
        return np.inf
    product = left.centre @ right.centre
    left_norm = (left.centre @ left.centre) ** 0.5
    right_norm = (right.centre @ right.centre) ** 0.5
    radius_bound = (
        product
        + left.radius * right_norm
        + right.radius * left_norm
        + left.radius * right.radius
    )
    min_distance = max(
        max(left_norm**2 + right_norm**2 - 2 * product, 0) ** 0.5
        - left.radius
        - right.radius,
        0,
    )
    distance_bound = (left.longest**2 + right.longest**2 - min_distance**2) / 2
    slack = (
        _BOUND_TOLERANCE * (left_norm + right_norm + left.radius + right.radius) ** 2
    )
    return min(radius_bound, distance_bound, left.longest * right.longest) + slack


def farthest_first_traversal(
    points: np.ndarray, start_index: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Repeatedly pick the point farthest from all previous centres, until every point is a centre or a duplicate of one.

    Each step yields the new centre's index, each point's nearest centre, and each point's distance to that centre.
    """
    squared_norms = np.einsum("ij,ij->i", points, points)
    labels = np.zeros(len(points), np.intp)
    min_distances = np.full(len(points), np.inf)
    centre = start_index
    while min_distances[centre] > 0:
        distances = np.sqrt(
            np.maximum(
                squared_norms + squared_norms[centre] - 2 * (points @ points[centre]), 0
            )
        )
        distances[centre] = 0
        labels = np.where(distances < min_distances, centre, labels)
        min_distances = np.minimum(distances, min_distances)
        yield centre, labels, min_distances
        centre = min_distances.argmax()


def build_tree(vectors: np.ndarray) -> Node:
    """Build a cover tree over a non-empty set of vectors and return its root.

    A node shares its centre with a child, its children's centres are more than ``radius / BASE`` apart, and
    each member is within that distance of one of them. Children smaller than ``MIN_NODE_SIZE`` are pooled into leaves.
    """
    points = positions(vectors)
    norms = np.linalg.norm(points, axis=1)

    def build_leaf(members: np.ndarray, centre: int) -> Node:
        radius = np.linalg.norm(points[members] - points[centre], axis=1).max()
        return Node(points[centre], radius, norms[members].max(), members)

    def build_subtree(members: np.ndarray, centre: int) -> Node:
        node = build_leaf(members, centre)
        if len(members) < 2 * MIN_NODE_SIZE or not node.radius:
            return node
        steps = farthest_first_traversal(
            points[members] - node.centre, np.searchsorted(members, centre)
        )
        labels = next(
            labels
            for _, labels, min_distances in steps
            if min_distances.max() <= node.radius / BASE
        )
        sizes = np.bincount(labels)
        node.children = [
            build_subtree(members[labels == i], members[i])
            for i in np.flatnonzero(sizes >= MIN_NODE_SIZE)
        ]
        remaining = members[sizes[labels] < MIN_NODE_SIZE]
        node.children += [
            build_leaf(remaining[i : i + LEAF_SIZE], centre)
            for i in range(0, len(remaining), LEAF_SIZE)
        ]
        return node

    return build_subtree(np.arange(len(points)), 0)


class DualTreeSearch:
    """Find each query's top ``k`` data rows, excluding its own id and rows that score below its threshold.

    Thresholds are doubles, and rounding can only admit extra rows, never exclude one. Scores are exact: 64-bit
    integers, or Python integers in a block where int64 could overflow.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._floors = thresholds.astype(np.float64)
        self._scores, self._ids = np.zeros((2, len(queries), k), np.int64)
        self.pairs_scored = 0

    def run(
        self, ids: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search the data and return the query id, data id and score of each hit."""

        def visit(query_node: Node, data_nodes: list[Node]) -> None:
            """Visit data nodes best-first, expanding those wider than the query node and deferring the rest to its children."""
            queue = sorted(
                (-score_upper_bound(query_node, node), next(tiebreaker), node)
                for node in data_nodes
            )
            deferred = []
            while queue and -queue[0][0] >= self._floors[query_node.members].min():
                node = heapq.heappop(queue)[-1]
                if node.children and (
                    not query_node.children or node.radius >= query_node.radius
                ):
                    for child in node.children:
                        heapq.heappush(
                            queue,
                            (
                                -score_upper_bound(query_node, child),
                                next(tiebreaker),
                                child,
                            ),
                        )
                elif query_node.children:
                    deferred.append(node)
                else:
                    for start in range(0, len(query_node.members), LEAF_SIZE):
                        self._score(
                            query_node.members[start : start + LEAF_SIZE],
                            ids[node.members],
                            data[node.members],
                        )
            for child in query_node.children:
                visit(child, deferred)

        tiebreaker = count()
        score_bound = _inner_product_bound(self._queries, data)
        self._scores = np.full(
            self._ids.shape,
            -score_bound - 1,
            np.int64 if score_bound < 2**63 else object,
        )
        if len(data) and len(self._queries):
            visit(build_tree(self._queries), [build_tree(data)])
        rows, ranks = np.nonzero(self._scores >= -score_bound)
        return self._query_ids[rows], self._ids[rows, ranks], self._scores[rows, ranks]

    def _score(self, rows: np.ndarray, ids: np.ndarray, data: np.ndarray) -> None:
        scores = _exact_inner_products(self._queries[rows], data)
        self.pairs_scored += scores.size
        eligible = (_round_to_doubles(scores) >= self._floors[rows, None]) & (
            ids != self._query_ids[rows, None]
        )
        query_mask = eligible.any(axis=1)
        data_mask = eligible.any(axis=0)
        if not query_mask.any():
            return
        rows = rows[query_mask]
        pairs = np.ix_(query_mask, data_mask)
        all_ids = np.hstack(
            [
                self._ids[rows],
                np.broadcast_to(ids[data_mask], (len(rows), data_mask.sum())),
            ]
        )
        all_scores = np.hstack([self._scores[rows], scores[pairs]])
        is_excluded = np.hstack(
            [np.zeros_like(self._ids[rows], bool), ~eligible[pairs]]
        )
        top_k = np.lexsort((all_ids, ~all_scores, is_excluded))[
            :, : self._scores.shape[1]
        ]
        self._ids[rows], self._scores[rows] = (
            np.take_along_axis(values, top_k, 1) for values in (all_ids, all_scores)
        )
        self._floors[rows] = np.maximum(
            self._floors[rows], _round_to_doubles(self._scores[rows, -1])
        )


def _inner_product_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the absolute value of any inner product of the two matrices, including partial sums."""
    left_max, right_max = (
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)), 1)
        for matrix in (left, right)
    )
    return left_max * right_max * left.shape[1]


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products exactly, using the fastest dtype that cannot overflow or round."""
    score_bound = _inner_product_bound(left, right)
    if score_bound >= 2**63:
        to_python_int = np.frompyfunc(int, 1, 1)
        return to_python_int(left) @ to_python_int(right).T
    dtype = np.float64 if score_bound < 2**53 else np.int64
    return (left.astype(dtype) @ right.T.astype(dtype)).astype(np.int64)


def _round_to_doubles(scores: np.ndarray) -> np.ndarray:
    """Round scores to the nearest double. Out-of-range scores become infinite."""
    return (
        np.frompyfunc(Decimal, 1, 1)(scores) if scores.dtype == object else scores
    ).astype(np.float64)
