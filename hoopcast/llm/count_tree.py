"""R-tree self-join over count vectors that generates candidate pairs for a set similarity join.

Each set is represented as a point holding its element count per hash bucket. The sum of the
element-wise minima of two points is an upper bound on their sets' overlap. The same sum over the
upper corners of two bounding boxes bounds every pair of points in them, so a pair of boxes below
the threshold is pruned along with its subtrees.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 4
PAIRS_PER_STEP = 1 << 14


class SetPoints(NamedTuple):
    """Sets represented as count vectors.

    Points are paired only if they have the same `cell` and differ in both `component` and `side`.
    `reach` is the size of the largest set that a point can still match.
    """

    counts: np.ndarray
    size: np.ndarray
    reach: np.ndarray
    cell: np.ndarray
    component: np.ndarray
    side: np.ndarray


class _Boxes(NamedTuple):
    """One level of the tree, stored as the lower and upper corners of its bounding boxes."""

    low: SetPoints
    high: SetPoints

    def parents(self) -> "_Boxes":
        def reduce_children(points: SetPoints, reducer: np.ufunc) -> SetPoints:
            count = len(points.size)
            children = np.minimum(
                np.arange(count + -count % FANOUT), count - 1
            ).reshape(-1, FANOUT)
            return SetPoints(
                *(reducer.reduce(values[children], axis=1) for values in points)
            )

        return _Boxes(
            reduce_children(self.low, np.minimum),
            reduce_children(self.high, np.maximum),
        )

    def surviving(
        self, left: np.ndarray, right: np.ndarray, percent: int
    ) -> tuple[np.ndarray, ...]:
        """Return the box pairs that may contain a match, with an upper bound on their overlap."""
        low, high = self
        eligible = (low.cell[right] <= high.cell[left]) & (
            low.cell[left] <= high.cell[right]
        )
        eligible &= (low.size[right] <= high.reach[left]) & (
            low.size[left] <= high.reach[right]
        )
        for mins, maxs in ((low.component, high.component), (low.side, high.side)):
            eligible &= (mins[left] != maxs[right]) | (maxs[left] != mins[right])
        left, right = left[eligible], right[eligible]

        overlap = np.minimum(high.counts[left], high.counts[right]).sum(
            axis=1, dtype=np.uint32
        )
        overlap = overlap.astype(np.int64)
        meets_threshold = 100 * overlap >= percent * (
            low.size[left] + low.size[right] - overlap
        )
        return left[meets_threshold], right[meets_threshold], overlap[meets_threshold]


def candidate_pairs(
    points: SetPoints, percent: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield all pairs whose Jaccard similarity could reach `percent`, in size-limited batches.

    Each batch holds the indices of both points, in tree order, and the upper bound on their overlap.
    """
    order = np.lexsort((points.component, points.size, points.cell))
    leaves = SetPoints(*(values[order] for values in points))
    levels = [_Boxes(leaves, leaves)]
    while len(levels[-1].low.size) > 1:
        levels.append(levels[-1].parents())

    left_offsets, right_offsets = np.indices((FANOUT, FANOUT)).reshape(2, -1)
    stack = [(len(levels) - 1, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, left, right = stack.pop()
        left, right, overlap = levels[level].surviving(left, right, percent)
        if level == 0:
            yield order[left], order[right], overlap
            continue
        left = (left[:, None] * FANOUT + left_offsets).ravel()
        right = (right[:, None] * FANOUT + right_offsets).ravel()
        valid_indices = np.flatnonzero(
            (left <= right) & (right < len(levels[level - 1].low.size))
        )
        for start in range(0, len(valid_indices), PAIRS_PER_STEP):
            batch = valid_indices[start : start + PAIRS_PER_STEP]
            stack.append((level - 1, left[batch], right[batch]))
