"""A k-d tree for maximum inner product search over one shard of integer vectors.

The corner of a bounding box farthest along the query direction gives an upper bound on the scores of its points.
Nodes are visited best-first by that bound, and pruned for a query if the bound cannot beat its current k-th best match.
"""

from __future__ import annotations

import heapq

import numpy as np

from coverledger.llm.whole_vectors import magnitude, check_int64_overflow

_NO_SCORE = np.iinfo(np.int64).min
# Queries traverse the tree in batches so that each leaf is scored with a single matrix multiplication.
_BATCH_SIZE = 512


class TopKMatches:
    """The running top ``k`` matches for each query, ordered by descending score and then ascending id."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.scores = np.full((num_queries, k), _NO_SCORE)
        self.ids = np.zeros((num_queries, k), np.int64)

    def beaten_by(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of the candidates that outrank their query's current k-th best match."""
        kth_scores = self.scores[query_indices, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[query_indices, -1])
        )

    def admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidate matches into each query's top k."""
        k = self.scores.shape[1]
        unique_queries = np.unique(query_indices)
        query_indices = np.concatenate([query_indices, unique_queries.repeat(k)])
        scores = np.append(scores, self.scores[unique_queries])
        ids = np.append(ids, self.ids[unique_queries])
        order = np.lexsort((ids, ~scores, query_indices))
        top_indices = order[
            query_indices[order].searchsorted(unique_queries)[:, None] + np.arange(k)
        ]
        self.scores[unique_queries], self.ids[unique_queries] = (
            scores[top_indices],
            ids[top_indices],
        )

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every top-k match."""
        is_filled = self.scores != _NO_SCORE
        return np.nonzero(is_filled)[0], self.ids[is_filled], self.scores[is_filled]


class KdTree:
    """A k-d tree that splits at the median of the widest dimension until each leaf has at most ``leaf_size`` points.

    Node 1 is the root, and node ``n`` has the children ``2n`` and ``2n + 1``. Each node stores the tight bounding box
    of its points (``low`` to ``high``) and their minimum id. ``leaves`` maps each leaf to its row indices.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> None:
        self._ids, self._points = ids, points
        num_nodes = 2 << ((len(ids) - 1) // leaf_size).bit_length()
        self.low, self.high = np.zeros((2, num_nodes, points.shape[1]), np.int64)
        self._least_id = np.zeros(num_nodes, np.int64)
        self.leaves: dict[int, np.ndarray] = {}
        stack = [(1, np.arange(len(ids)))]
        while stack:
            node, rows = stack.pop()
            node_points = points[rows]
            self.low[node], self.high[node], self._least_id[node] = (
                node_points.min(axis=0),
                node_points.max(axis=0),
                ids[rows].min(),
            )
            if len(rows) <= leaf_size:
                self.leaves[node] = rows
                continue
            mid = len(rows) // 2
            rows = rows[
                node_points[
                    :, (self.high[node] - self.low[node]).argmax()
                ].argpartition(mid)
            ]
            stack += [(2 * node, rows[:mid]), (2 * node + 1, rows[mid:])]

    def search(
        self,
        queries: np.ndarray,
        top_k: TopKMatches,
        exclude_ids: np.ndarray | None = None,
    ) -> int:
        """Update ``top_k`` in place with this tree's points and return the number of query-point pairs scored.

        Each query skips points whose id equals its entry in ``exclude_ids``.
        """
        max_abs_score = (
            queries.shape[1]
            * magnitude(queries)
            * max(magnitude(self.low[1]), magnitude(self.high[1]))
        )
        check_int64_overflow(max_abs_score)
        # float64 represents integers of up to 53 bits exactly, and its matrix multiplication is much faster.
        dtype = np.float64 if max_abs_score < 1 << 53 else np.int64
        batches = np.array_split(
            self._by_first_leaf(queries), -(-len(queries) // _BATCH_SIZE)
        )
        return sum(
            self._walk(batch, queries[batch].astype(dtype), top_k, exclude_ids)
            for batch in batches
        )

    def _by_first_leaf(self, queries: np.ndarray) -> np.ndarray:
        """Return the query indices sorted by the leaf reached by greedily following the higher bound."""
        nodes = np.ones(len(queries), np.intp)
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE, None]
            batch_nodes = nodes[start : start + _BATCH_SIZE]
            while 2 * batch_nodes[0] < len(self.low):
                children = 2 * batch_nodes[:, None] + [0, 1]
                bounds = np.maximum(
                    batch * self.low[children], batch * self.high[children]
                ).sum(axis=2)
                batch_nodes[:] = 2 * batch_nodes + bounds.argmax(axis=1)
        return nodes.argsort(kind="stable")

    def _walk(
        self,
        query_indices: np.ndarray,
        queries: np.ndarray,
        top_k: TopKMatches,
        exclude_ids: np.ndarray | None,
    ) -> int:
        bounds = (
            (np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T)
            .astype(np.int64)
            .T
        )
        max_bounds = bounds.max(axis=1).tolist()
        frontier = [(-max_bounds[1], self._least_id[1], 1)]
        num_scored = 0
        while frontier:
            _, min_id, node = heapq.heappop(frontier)
            active = np.flatnonzero(
                top_k.beaten_by(query_indices, bounds[node], min_id)
            )
            if not len(active):
                continue
            if node in self.leaves:
                self._score_leaf(
                    self.leaves[node],
                    query_indices[active],
                    queries[active],
                    top_k,
                    exclude_ids,
                )
                num_scored += len(active) * len(self.leaves[node])
            else:
                for child in (2 * node, 2 * node + 1):
                    heapq.heappush(
                        frontier, (-max_bounds[child], self._least_id[child], child)
                    )
        return num_scored

    def _score_leaf(
        self,
        rows: np.ndarray,
        query_indices: np.ndarray,
        queries: np.ndarray,
        top_k: TopKMatches,
        exclude_ids: np.ndarray | None,
    ) -> None:
        products = queries @ self._points[rows].astype(queries.dtype).T
        candidates = np.flatnonzero(
            products >= top_k.scores[query_indices, -1:].astype(queries.dtype)
        )
        query_offsets, point_offsets = np.divmod(candidates, len(rows))
        query_indices = query_indices[query_offsets]
        scores = products.take(candidates).astype(np.int64)
        ids = self._ids[rows[point_offsets]]
        is_better = top_k.beaten_by(query_indices, scores, ids)
        if exclude_ids is not None:
            is_better &= ids != exclude_ids[query_indices]
        if is_better.any():
            top_k.admit(query_indices[is_better], scores[is_better], ids[is_better])
