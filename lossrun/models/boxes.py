"""Radius and nearest-neighbour queries on the points of one cell, run within a single task."""

from collections.abc import Iterator

import numpy as np

LEAF_POINTS = 256
QUERIES_PER_PASS = 16_384
# A task prunes its candidate pairs whenever it has buffered more than this many.
MAX_CANDIDATES = 2_000_000

# Approximate error of squared distances computed by matrix product, relative to the squared norms
# involved. They are only used to prefilter, with this tolerance; reported distances are computed
# from coordinate differences. Norms use a nearby origin to keep the error small in dense clusters.
_SLACK = 1e-13


class BoxTree:
    """A k-d tree with bounding boxes, used to prune nodes outside a query's search radius."""

    def __init__(self, points: np.ndarray, members: np.ndarray | None = None):
        self.members = np.arange(len(points)) if members is None else members
        if len(points) <= LEAF_POINTS:
            self.points, self.halves = points, ()
            self.low = points.min(axis=0)
            self.high = points.max(axis=0)
            return
        # Splitting at the mean isolates long tails early; clipping the split keeps the tree shallow.
        values = points[:, points[:: len(points) // 128].var(axis=0).argmax()]
        left_size = np.clip(
            (values <= values.mean()).sum(), len(points) // 5, len(points) * 4 // 5
        )
        splits = np.split(np.argpartition(values, left_size), [left_size])
        left, right = self.halves = [
            BoxTree(points[idx], self.members[idx]) for idx in splits
        ]
        self.low = np.minimum(left.low, right.low)
        self.high = np.maximum(left.high, right.high)

    def neighbour_radii(self, k: int, leaves_searched: int = 6) -> np.ndarray:
        """Return an upper bound on each point's k-distance, estimated from nearby leaves."""
        leaves = list(self._leaves())
        centres = np.array([leaf.points.mean(axis=0) for leaf in leaves])
        radii = np.full(len(self.members), np.inf)
        for leaf, centre in zip(leaves, centres):
            closest = np.argsort(np.square(centres - centre).sum(axis=1))[
                :leaves_searched
            ]
            nearby = np.concatenate([leaves[index].points for index in closest])
            radii[leaf.members] = _estimate_knn_radii(
                k + 1, leaf.points - centre, nearby - centre
            )
        return radii

    def radii_around(
        self, queries: np.ndarray, k: int, leaves_searched: int = 6
    ) -> np.ndarray:
        """Return a radius containing at least ``k`` tree points for each external query point."""
        leaves = list(self._leaves())
        centres = np.array([leaf.points.mean(axis=0) for leaf in leaves])
        batches = np.array_split(queries, len(queries) // QUERIES_PER_PASS + 1)
        similarities = (
            2 * batch @ centres.T - _squared_norms(centres.T) for batch in batches
        )
        nearest_leaves = np.concatenate(
            [scores.argmax(axis=1) for scores in similarities]
        )
        radii = np.full(len(queries), np.inf)
        for leaf_idx, centre in enumerate(centres):
            closest = np.argsort(np.square(centres - centre).sum(axis=1))[
                :leaves_searched
            ]
            nearby = np.concatenate([leaves[index].points for index in closest])
            query_idx = np.flatnonzero(nearest_leaves == leaf_idx)
            for batch in np.array_split(query_idx, len(query_idx) // LEAF_POINTS + 1):
                radii[batch] = _estimate_knn_radii(
                    k, queries[batch] - centre, nearby - centre
                )
        return radii

    def tightened(
        self, queries: np.ndarray, radii: np.ndarray, count: int
    ) -> np.ndarray:
        """Shrink each finite radius to a tight bound on the query's ``count`` nearest points."""
        radii = radii.copy()
        finite_idx = np.flatnonzero(np.isfinite(radii))
        for batch in np.array_split(
            finite_idx, len(finite_idx) // QUERIES_PER_PASS + 1
        ):
            keys, num_buffered = [np.empty(0, np.int64)], 0
            for query_idx, _, upper_bounds in self._near(queries[batch], radii[batch]):
                # Positive floats sort by bit pattern, so (query, distance) fits one integer sort key.
                bits = upper_bounds.astype(np.float32).view(np.int32).clip(min=0) + 1
                keys.append(query_idx << 32 | bits)
                num_buffered += len(query_idx)
                if num_buffered > MAX_CANDIDATES:
                    keys = [_lowest(keys, len(batch), count)[0]]
                    num_buffered = 0
            lowest_keys, sizes = _lowest(keys, len(batch), count)
            is_full = sizes == count
            sq_dists = (
                lowest_keys[sizes.cumsum()[is_full] - 1]
                .astype(np.int32)
                .view(np.float32)
            )
            radii[batch[is_full]] = np.fmin(
                radii[batch[is_full]], np.sqrt(sq_dists, dtype=float)
            )
        return radii

    def candidates(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(query, point)`` indices per leaf, a superset of the pairs within the radius."""
        return (
            (query_idx, point_idx)
            for query_idx, point_idx, _ in self._near(queries, radii)
        )

    def contenders(
        self, queries: np.ndarray, radii: np.ndarray, count: int, shifts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``candidates`` that may be in a query's ``count`` nearest, allowing for its shift."""
        hit_counts = np.zeros(len(queries), np.int64)
        for batch in np.array_split(
            np.arange(len(queries)), len(queries) // QUERIES_PER_PASS + 1
        ):
            pair_chunks = [np.empty((2, 0), np.intp)]
            for query_idx, point_idx in self.candidates(queries[batch], radii[batch]):
                pairs = np.array([batch[query_idx], point_idx])
                np.add.at(hit_counts, pairs[0], 1)
                pair_chunks.append(pairs[:, hit_counts[pairs[0]] <= count])
            pairs = np.hstack(pair_chunks)
            yield tuple(pairs[:, hit_counts[pairs[0]] <= count])

        overflow_idx = np.flatnonzero(hit_counts > count)
        queries = queries[overflow_idx]
        max_dists = np.linalg.norm(
            np.maximum(queries - self.low, self.high - queries), axis=1
        )
        radii = np.minimum(radii[overflow_idx], 2 * max_dists)
        search_radii = self.tightened(queries, radii, count) + 2 * shifts[overflow_idx]
        for batch in np.array_split(
            np.arange(len(queries)), len(queries) // QUERIES_PER_PASS + 1
        ):
            for query_idx, point_idx in self.candidates(
                queries[batch], search_radii[batch]
            ):
                yield overflow_idx[batch[query_idx]], point_idx

    def leaf_order(self) -> np.ndarray:
        """Return the member indices in leaf order, which preserves spatial locality."""
        return np.concatenate([leaf.members for leaf in self._leaves()])

    def _near(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidate pairs, each with a tight upper bound on its squared distance."""
        limits = np.square(np.minimum(radii, 1e100)) * (1 + _SLACK)
        query_coords = np.ascontiguousarray(queries.T)
        stack = [(self, np.arange(len(queries)))]
        while stack:
            node, active_idx = stack.pop()
            deltas = query_coords.take(active_idx, axis=1)
            deltas -= np.minimum(
                np.maximum(deltas, node.low[:, None]), node.high[:, None]
            )
            active_idx = active_idx[_squared_norms(deltas) <= limits[active_idx]]
            if len(active_idx) and node.halves:
                stack.extend((child, active_idx) for child in node.halves)
            elif len(active_idx):
                local_coords = query_coords.take(active_idx, axis=1) - node.low[:, None]
                sq_norms = _squared_norms(local_coords)
                limit = limits[active_idx]
                query_terms = sq_norms * (1 - _SLACK) - limit
                excess = _squared_distances(
                    local_coords, (node.points - node.low).T, query_terms
                )
                hits = np.flatnonzero(excess <= 0)
                rows = hits // len(node.members)
                upper_bounds = (
                    excess.take(hits) + (limit + _SLACK * (limit + 2 * sq_norms))[rows]
                )
                yield active_idx[rows], node.members[
                    hits - rows * len(node.members)
                ], upper_bounds

    def _leaves(self) -> Iterator["BoxTree"]:
        if not self.halves:
            yield self
        for child in self.halves:
            yield from child._leaves()


def euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distances between corresponding rows."""
    deltas = left - right
    return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))


def _lowest(
    keys: list[np.ndarray], num_queries: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` smallest keys per query, sorted, and the number kept per query."""
    sorted_keys = np.sort(np.concatenate(keys))
    starts = np.searchsorted(sorted_keys, np.arange(num_queries + 1) << 32)
    sizes = np.diff(starts).clip(max=count)
    offsets = np.arange(count)
    return sorted_keys[(starts[:-1, None] + offsets)[offsets < sizes[:, None]]], sizes


def _estimate_knn_radii(
    count: int, queries: np.ndarray, points: np.ndarray
) -> np.ndarray:
    if len(points) < count:
        return np.full(len(queries), np.inf)
    sq_norms = _squared_norms(queries.T)
    sq_dists = _squared_distances(queries.T, points.T, sq_norms)
    sq_dists.partition(count - 1, axis=1)
    estimate = sq_dists[:, count - 1].clip(min=0)
    return np.sqrt(estimate + _SLACK * (estimate + sq_norms))


def _squared_norms(columns: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", columns, columns)


def _squared_distances(
    left: np.ndarray, right: np.ndarray, left_terms: np.ndarray
) -> np.ndarray:
    """Compute ``left_terms - 2 dot(left, right) + |right|^2`` for all column pairs in one matmul."""
    rows = np.vstack([left, left_terms, np.ones(left.shape[1])])
    columns = np.vstack([-2 * right, np.ones(right.shape[1]), _squared_norms(right)])
    return rows.T @ columns
