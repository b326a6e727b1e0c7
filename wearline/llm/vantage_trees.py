"""Find all pairs of 64-bit fingerprints within a Hamming radius using vantage-point trees.

A node partitions its points by their distance to a vantage point. By the triangle inequality, the distances of two
close points differ by no more than the distance between them. The two sides overlap by that margin, so every close pair
is fully contained in one side and no comparisons across sides are needed.

Distances between 64-bit hashes concentrate around 32, so an overlap of the full radius would cover much of every node.
However, two points within radius r are within r // 2 on at least one half of their bits. One tree is built per half,
measuring distance on that half, so it needs only the narrower overlap.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ALL_BITS = 2**64 - 1
HALF_MASKS = (2**32 - 1, ALL_BITS - (2**32 - 1))

_LEAF_POINTS = 192
_VANTAGE_TRIALS = 4
# A split must leave less than this fraction of a node's pairwise comparisons to justify its overlap.
_MAX_SPLIT_COST_RATIO = 0.9
_PAIR_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class Split:
    """A node split. Points within `boundary + overlap` of the vantage point are inside; those beyond `boundary`, outside."""

    vantage: int
    mask: int
    boundary: int
    overlap: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = _hamming_distances(points, self.vantage, self.mask)
        return distances <= self.boundary + self.overlap, distances > self.boundary


def _hamming_distances(points: np.ndarray, vantage: int, mask: int) -> np.ndarray:
    return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(mask))


def choose_split(points: np.ndarray, half_mask: int, radius: int) -> Split | None:
    """Choose a split that reduces comparisons, trying `half_mask` first and then all bits. Return None if neither helps."""
    vantages = points[:: max(len(points) // _VANTAGE_TRIALS, 1)][
        :_VANTAGE_TRIALS
    ].tolist()
    for mask, overlap in ((half_mask, radius // 2), (ALL_BITS, radius)):
        candidates = []
        for vantage in vantages:
            cdf = np.bincount(
                _hamming_distances(points, vantage, mask), minlength=65 + overlap
            ).cumsum() / len(points)
            cost_ratios = cdf[overlap:] ** 2 + (1 - cdf[:65]) ** 2
            candidates.append((cost_ratios.min(), vantage, int(cost_ratios.argmin())))
        cost_ratio, vantage, boundary = min(candidates)
        if cost_ratio < _MAX_SPLIT_COST_RATIO:
            return Split(vantage, mask, boundary, overlap)
    return None


def find_close_pairs(
    points: np.ndarray, half_mask: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within `radius` in bounded batches. Recall is guaranteed for those within radius // 2 on `half_mask`."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points[indices]
        if len(node_points) > _LEAF_POINTS and (
            split := choose_split(node_points, half_mask, radius)
        ):
            stack += [indices[side] for side in split.sides(node_points)]
            continue
        step = max(_PAIR_BATCH_SIZE // max(len(node_points), 1), 1)
        for start in range(0, len(node_points), step):
            is_close = (
                np.bitwise_count(
                    node_points[start : start + step, None] ^ node_points[start:]
                )
                <= radius
            )
            left, right = np.divmod(np.flatnonzero(is_close), len(node_points) - start)
            if (is_ordered := left < right).any():
                yield indices[start + left[is_ordered]], indices[
                    start + right[is_ordered]
                ]


@dataclass(frozen=True)
class ShardTree:
    """The top levels of one half's tree, whose leaves are shards. Nodes are keyed by path: i for inside, o for outside."""

    splits: dict[str, Split]

    @classmethod
    def fit(
        cls, sample: np.ndarray, half_mask: int, radius: int, leaf_points: int
    ) -> "ShardTree":
        """Build the tree from a sample. The sample affects only shard balance; any tree co-locates every close pair."""
        splits, stack = {}, [("", sample)]
        while stack:
            path, node_points = stack.pop()
            if len(node_points) > leaf_points and (
                split := choose_split(node_points, half_mask, radius)
            ):
                splits[path] = split
                stack += [
                    (path + branch, node_points[side])
                    for branch, side in zip("io", split.sides(node_points))
                ]
        return cls(splits)

    def route(self, points: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
        """Yield (shard path, points) for each shard reached. Points near a boundary are replicated to both sides."""
        stack = [("", points)]
        while stack:
            path, node_points = stack.pop()
            if path not in self.splits:
                yield path, node_points
            else:
                sides = zip("io", self.splits[path].sides(node_points))
                stack += [
                    (path + branch, node_points[side])
                    for branch, side in sides
                    if side.any()
                ]
