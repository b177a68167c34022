"""An R-tree over count vectors that finds candidates for set similarity search.

A set's tokens are hashed into buckets, and its vector holds the token count of each bucket. Within
a bucket, two sets share at most the smaller count, so the sum of the element-wise minima is an
upper bound on their overlap. The upper corner of a node's bounding box gives that bound for its
entire subtree.
"""

from typing import NamedTuple

import numpy as np

FAN_OUT = 8
_COMPARISON_BATCH_SIZE = 1 << 22


def count_vector(tokens: np.ndarray, n_buckets: int) -> np.ndarray:
    """Count a set's hashed tokens per bucket."""
    return np.bincount(
        (tokens % np.uint64(n_buckets)).view(np.int64), minlength=n_buckets
    )


def is_similar(overlap, size, other_size, min_percent: int):
    """Return whether this overlap and these set sizes reach `min_percent` Jaccard similarity."""
    return 100 * overlap >= min_percent * (size + other_size - overlap)


class _Level(NamedTuple):
    corners: np.ndarray
    min_sizes: np.ndarray
    max_sizes: np.ndarray


def _order_for_bulk_load(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for bulk loading by splitting along the widest axis at full-node boundaries."""
    if len(indices) <= FAN_OUT:
        return indices
    axis = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, axis], kind="stable")]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _order_for_bulk_load(points, indices[:split]),
            _order_for_bulk_load(points, indices[split:]),
        ]
    )


class CountTree:
    """A packed R-tree. The children of node `i` start at index `i * FAN_OUT` in the next level."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1, dtype=np.int64)
        self._rows = _order_for_bulk_load(
            np.column_stack([points, sizes]), np.arange(len(points))
        )
        self._levels = [
            _Level(points[self._rows], sizes[self._rows], sizes[self._rows])
        ]
        while len((child_level := self._levels[0]).corners) > FAN_OUT:
            offsets = np.arange(0, len(child_level.corners), FAN_OUT)
            reductions = zip((np.maximum, np.minimum, np.maximum), child_level)
            self._levels.insert(
                0, _Level(*(ufunc.reduceat(x, offsets) for ufunc, x in reductions))
            )

    def search(
        self, queries: np.ndarray, min_percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and point indices of all pairs not pruned by the overlap bound."""
        sizes = queries.sum(axis=1, dtype=np.int64)
        query_ids, nodes = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        batch_size = _COMPARISON_BATCH_SIZE // queries.shape[1] + 1
        for level in self._levels:
            children = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            exists = children < len(level.corners)
            query_ids, nodes = np.repeat(query_ids, FAN_OUT)[exists], children[exists]
            bounds = level.max_sizes[nodes]
            for batch in (
                slice(i, i + batch_size) for i in range(0, len(nodes), batch_size)
            ):
                minima = np.minimum(
                    queries[query_ids[batch]], level.corners[nodes[batch]]
                )
                bounds[batch] = np.minimum(
                    bounds[batch], minima.sum(axis=1, dtype=np.int64)
                )
            min_sizes = np.maximum(level.min_sizes[nodes], bounds)
            is_candidate = is_similar(bounds, sizes[query_ids], min_sizes, min_percent)
            query_ids, nodes = query_ids[is_candidate], nodes[is_candidate]
        return query_ids, self._rows[nodes]
