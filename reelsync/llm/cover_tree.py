"""Cover trees over integer vectors, with dual-tree maximum inner product search (MIPS).

The search follows Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from dataclasses import dataclass

import numpy as np

from reelsync.llm.arrays import lengths_to_offsets, concat_ranges, runs

LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1

_FAN_OUT = 8
_POINT_BATCH_SIZE = 512
# Relative slack added to bounds. It far exceeds rounding error, so valid results are never pruned.
BOUND_TOLERANCE = 1e-9


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row."""
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors))


def score_upper_bound(
    centre: np.ndarray, radius: float, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the inner products between points of one ball and each other ball."""
    norm = row_norms(centre)
    norms = row_norms(centres)
    max_norm_products = (norm + radius) * (norms + radii)
    return centres @ centre + max_norm_products * (1 + BOUND_TOLERANCE) - norm * norms


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree rooted at node 0.

    Node ``i`` covers ``points[first[i]:first[i] + size[i]]``, all within ``radius[i]`` of the first
    of those points. Its ``n_children[i]`` children have consecutive indices from ``child[i]``.
    """

    ids: np.ndarray
    points: np.ndarray
    first: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    n_children: np.ndarray


def _select_centres(
    points: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select centres by farthest-first traversal; return each point's centre and distance to it.

    Selection stops when the radius has halved or the fan-out is reached. Either way, the centres
    are at least as far apart as any point is from its assigned centre, and the first centre is
    inherited from the parent.
    """
    assignments = np.zeros(len(points), np.int64)
    target_radius = distances.max() / 2
    for centre in range(1, _FAN_OUT):
        farthest = distances.argmax()
        if distances[farthest] <= target_radius:
            break
        new_distances = row_norms(points - points[farthest])
        assignments[new_distances < distances] = centre
        distances = np.minimum(distances, new_distances)
    return assignments, distances


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> CoverTree:
    """Build a cover tree from one or more points. Duplicate points are split by position."""
    order = np.arange(len(points))
    distances = row_norms(points - points[0])
    spans, node_metadata = [(0, len(points))], []
    for start, size in spans:
        rows = slice(start, start + size)
        n_nodes = len(spans)
        radius = distances[rows].max()
        if size > leaf_size:
            assignments, min_distances = _select_centres(
                points[order[rows]], distances[rows]
            )
            if not radius:
                assignments = np.arange(size) * 2 // size
            child_order = np.lexsort((min_distances, assignments))
            order[rows], distances[rows] = (
                order[rows][child_order],
                min_distances[child_order],
            )
            starts, sizes = runs(assignments[child_order])
            spans += zip(start + starts, sizes)
        node_metadata.append((radius, n_nodes, len(spans) - n_nodes))
    return CoverTree(
        ids[order], points[order], *map(np.array, (*zip(*spans), *zip(*node_metadata)))
    )


def _exact_inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute inner products in exact integer arithmetic, clamped to fit in int64."""
    to_int = np.frompyfunc(int, 1, 1)
    return np.clip(to_int(queries) @ to_int(points).T, LOWEST, HIGHEST).astype(np.int64)


class DualTreeSearch:
    """Find each query's top ``k`` data points that score at least its threshold in ``floors``.

    Both trees are traversed together. A pair of nodes is pruned when the score upper bound from
    their covering radii is below the lowest ``k``-th best score among the query node's queries.
    """

    def __init__(
        self, queries: CoverTree, data: CoverTree, floors: np.ndarray, k: int
    ) -> None:
        self.queries = queries
        self.data = data
        self.floors = floors.copy()
        self.k = k
        self.centres = data.points[data.first]
        max_norm_product = (
            row_norms(queries.points).max() * row_norms(data.points).max()
        )
        self.doubles_are_exact = max_norm_product < 2**52
        self.n_scored = 0

    def run(self) -> np.ndarray:
        """Run the search and return a ``(3, n)`` array of query ids, data point ids and scores."""
        results = [np.zeros((3, 0), np.int64)]
        stack = [(0, np.zeros(1, np.int64))]
        while stack:
            node, candidates = stack.pop()
            first_child, n_children = (
                self.queries.child[node],
                self.queries.n_children[node],
            )
            max_radius = self.queries.radius[node] if n_children else -1
            candidates, bounds = self._descend(node, candidates, max_radius)
            if not n_children:
                results.append(self._scan(node, candidates, bounds))
            elif len(candidates):
                stack += [(first_child + i, candidates) for i in range(n_children)]
        return np.hstack(results)

    def _own(self, node: int) -> slice:
        return slice(
            self.queries.first[node], self.queries.first[node] + self.queries.size[node]
        )

    def _worst(self, node: int) -> float:
        threshold = self.floors[self._own(node)].min()
        return -np.inf if threshold <= LOWEST else threshold

    def _descend(
        self, node: int, nodes: np.ndarray, max_radius: float
    ) -> list[np.ndarray]:
        """Expand data nodes larger than ``max_radius`` into their children, pruning each level."""
        centre = self.queries.points[self.queries.first[node]]
        radius = self.queries.radius[node]
        data = self.data
        threshold = self._worst(node)
        candidates = []
        while len(nodes):
            bounds = score_upper_bound(
                centre, radius, self.centres[nodes], data.radius[nodes]
            )
            nodes = nodes[bounds >= threshold]
            bounds = bounds[bounds >= threshold]
            to_expand = (data.radius[nodes] > max_radius) & (data.n_children[nodes] > 0)
            candidates.append((nodes[~to_expand], bounds[~to_expand]))
            nodes = concat_ranges(
                data.child[nodes[to_expand]], data.n_children[nodes[to_expand]]
            )
        return list(map(np.concatenate, zip(*candidates)))

    def _scan(self, node: int, leaves: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Score a query leaf against data leaves by descending bound until the rest are pruned."""
        query_slice = self._own(node)
        order = np.argsort(-bounds)
        leaves, bounds = leaves[order], bounds[order]
        top_k = np.zeros((3, 0), np.int64)
        batch_size = _POINT_BATCH_SIZE
        while n_unpruned := np.count_nonzero(bounds >= self._worst(node)):
            max_leaves = np.searchsorted(
                lengths_to_offsets(self.data.size[leaves]), batch_size
            )
            batch = leaves[: min(n_unpruned, max_leaves)]
            top_k = self._improve(
                query_slice,
                concat_ranges(self.data.first[batch], self.data.size[batch]),
                top_k,
            )
            leaves = leaves[len(batch) :]
            bounds = bounds[len(batch) :]
            batch_size = 2 * batch_size
        top_k[0] = self.queries.ids[query_slice][top_k[0]]
        return top_k

    def _improve(
        self, query_slice: slice, rows: np.ndarray, top_k: np.ndarray
    ) -> np.ndarray:
        """Score ``rows``, merge them into a query leaf's top-k results and raise its thresholds."""
        queries = self.queries.points[query_slice]
        points = self.data.points[rows]
        ids = self.data.ids[rows]
        scores = (
            queries @ points.T
            if self.doubles_are_exact
            else _exact_inner_products(queries, points)
        )
        self.n_scored += scores.size
        thresholds = self.floors[query_slice]
        query, row = np.divmod(np.flatnonzero(scores >= thresholds[:, None]), len(rows))
        candidates = np.stack((query, ids[row], scores[query, row].astype(np.int64)))
        top_k = np.hstack(
            (top_k, candidates[:, self.queries.ids[query_slice][query] != ids[row]])
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = concat_ranges(0, runs(top_k[0])[1])
        thresholds[top_k[0, rank == self.k - 1]] = top_k[2, rank == self.k - 1]
        return top_k[:, rank < self.k]
