"""An R-tree over the count vectors of sets (Zhang et al., "A Transformation-Based Framework for KNN Set
Similarity Search", TKDE 2020).

Tokens are hashed into buckets, and each set is represented by a vector of its token counts per bucket.
The overlap of two sets is at most the sum of the element-wise minima of their vectors. The same sum, taken
against a bounding box's upper corner, bounds a set's overlap with any point in that box, so a search can prune
whole subtrees without false negatives.
"""

from collections.abc import Callable, Iterator

import numpy as np

from cartpath.llm.batches import offsets_to_row_indices

_POINTS_PER_LEAF = 16

# Number of times an internal node's points are bisected, giving up to eight children.
_BISECTIONS_PER_LEVEL = 3


def count_vectors(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one count vector per set of hashed tokens. Using the average set size as the bucket count keeps the
    overlap bound tight and the vectors no larger in memory than the sets."""
    n_sets = len(offsets) - 1
    n_buckets = max(len(tokens) // n_sets, 1)
    counts = np.bincount(
        offsets_to_row_indices(offsets) * n_buckets + tokens % n_buckets,
        minlength=n_sets * n_buckets,
    )
    return counts.astype(np.min_scalar_type(counts.max())).reshape(n_sets, n_buckets)


class CountTree:
    """An R-tree node holding the bounding box of `points` (row indices into `vectors`) and its child nodes."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray, points: np.ndarray):
        self._vectors, self._sizes = vectors, sizes
        self._low = vectors[points].min(axis=0)
        self._high = vectors[points].max(axis=0)
        self._min_size = sizes[points].min()
        self._points, self._children = points.tolist(), []
        if len(points) > _POINTS_PER_LEAF:
            partitions = [points]
            for _ in range(_BISECTIONS_PER_LEVEL):
                partitions = [
                    half for partition in partitions for half in self._halves(partition)
                ]
            self._points = []
            self._children = [
                CountTree(vectors, sizes, partition) for partition in partitions
            ]

    def search(
        self,
        queries: np.ndarray,
        min_percent: int,
        should_compare: Callable[[int, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield points with the `queries` whose Jaccard similarity may reach `min_percent`, best candidates first.

        `should_compare` is called just before each point is visited and returns a mask of the queries still to compare.
        """
        vectors, sizes = self._vectors, self._sizes
        max_overlap = np.minimum(vectors[queries], self._high).sum(
            axis=1, dtype=np.int64
        )
        min_union = np.maximum(vectors[queries], self._low).sum(axis=1, dtype=np.int64)
        queries = queries[
            100 * max_overlap
            >= min_percent
            * np.maximum(min_union, sizes[queries] + self._min_size - max_overlap)
        ]
        if not len(queries):
            return
        for child in self._children:
            yield from child.search(queries, min_percent, should_compare)
        for point in self._points:
            candidates = queries[should_compare(point, queries)]
            if len(candidates):
                max_overlap = np.minimum(vectors[candidates], vectors[point]).sum(
                    axis=1, dtype=np.int64
                )
                margin = 100 * max_overlap - min_percent * (
                    sizes[candidates] + sizes[point] - max_overlap
                )
                yield point, candidates[margin >= 0][np.argsort(-margin[margin >= 0])]

    def _halves(self, points: np.ndarray) -> list[np.ndarray]:
        """Split at the median of the highest-variance dimension, either the set size or a vector coordinate."""
        if len(points) <= _POINTS_PER_LEAF:
            return [points]
        dimensions = np.column_stack([self._sizes[points], self._vectors[points]])
        return np.array_split(
            points[
                np.argsort(
                    dimensions[:, dimensions.var(axis=0).argmax()], kind="stable"
                )
            ],
            2,
        )
