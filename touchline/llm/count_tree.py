"""An R-tree over set count vectors for Jaccard similarity search (Zhang, Li, Wang et al., 2020).

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The overlap of
two sets is at most the sum of the element-wise minima of their vectors. The upper corner of a node's bounding
box gives that bound for its whole subtree, so a search prunes subtrees that cannot reach the threshold.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from touchline.llm.batches import sizes_to_offsets, concat_ranges

FAN_OUT = 16

_TOKENS_PER_GROUP = 2
_MIN_GROUPS, _MAX_GROUPS = 32, 4096


class CountTree:
    """A bulk-loaded R-tree over non-empty ``token_sets``, each an array of distinct token hashes."""

    def __init__(self, token_sets: Sequence[np.ndarray], threshold: Fraction):
        self._share, self._whole = threshold.as_integer_ratio()
        self._sizes = np.array([len(tokens) for tokens in token_sets])
        self._starts = sizes_to_offsets(self._sizes)
        self._vocabulary, self._tokens = np.unique(
            np.concatenate(token_sets), return_inverse=True
        )
        self._groups = int(
            np.clip(self._sizes.mean() / _TOKENS_PER_GROUP, _MIN_GROUPS, _MAX_GROUPS)
        )

        points = np.stack([self._point(tokens) for tokens in token_sets])
        self._order = _order_by_kd_split(points, np.arange(len(token_sets)))
        self._levels = [(points[self._order], self._sizes[self._order])]
        while len(self._levels[0][1]) > FAN_OUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), FAN_OUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                ),
            )

    def survivors(self, tokens: np.ndarray) -> np.ndarray:
        """Return indices of candidate sets that pass the overlap bound for ``tokens``, most promising first."""
        query_point = self._point(tokens)
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            max_overlap = np.minimum(corners[nodes], query_point).sum(axis=1)
            margin = self._margin(
                max_overlap, len(tokens) + np.maximum(min_sizes[nodes], max_overlap)
            )
            nodes = nodes[margin >= 0]
            margin = margin[margin >= 0]
        return self._order[nodes[np.argsort(-margin, kind="stable")]]

    def verified(
        self, tokens: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidates`` that meet the Jaccard threshold against ``tokens``, and their similarities."""
        if not len(candidates):
            return candidates, np.empty(0)
        positions = np.searchsorted(self._vocabulary, tokens)
        in_query = np.zeros(len(self._vocabulary), bool)
        in_query[positions[self._vocabulary.take(positions, mode="clip") == tokens]] = (
            True
        )
        sizes = self._sizes[candidates]
        is_shared = in_query[
            self._tokens[concat_ranges(self._starts[candidates], sizes)]
        ]
        overlap = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        size_sum = len(tokens) + sizes
        is_similar = self._margin(overlap, size_sum) >= 0
        return candidates[is_similar], (overlap / (size_sum - overlap))[is_similar]

    def _point(self, tokens: np.ndarray) -> np.ndarray:
        return np.bincount(
            (tokens >> 32).astype(np.int64) % self._groups, minlength=self._groups
        ).astype(np.int32)

    def _margin(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return a margin that is non-negative if and only if the Jaccard similarity meets the threshold."""
        return self._whole * overlap - self._share * (size_sum - overlap)


def _order_by_kd_split(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` for spatial locality by bisecting at node boundaries along the highest-variance axis."""
    if len(indices) <= FAN_OUT:
        return indices
    subtree_size = FAN_OUT
    while subtree_size * FAN_OUT < len(indices):
        subtree_size *= FAN_OUT
    axis = points[indices].var(axis=0).argmax()
    indices = indices[np.argsort(points[indices, axis], kind="stable")]
    mid = subtree_size * (-(-len(indices) // subtree_size) // 2)
    return np.concatenate(
        [
            _order_by_kd_split(points, indices[:mid]),
            _order_by_kd_split(points, indices[mid:]),
        ]
    )
