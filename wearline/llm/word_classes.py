"""Word classes for hierarchical softmax, which factors a softmax over the vocabulary into a few small ones (Goodman, 2001)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CLASS_SIZE = 16
ROOT = 0


def _huffman_depths(weights: np.ndarray) -> np.ndarray:
    """Return each outcome's depth in a CLASS_SIZE-ary Huffman tree, which minimizes the expected depth."""
    heap = [(weight, outcome) for outcome, weight in enumerate(weights.tolist())]
    heapq.heapify(heap)
    parents = [0] * len(heap)
    merge_count = min((len(heap) - 2) % (CLASS_SIZE - 1) + 2, len(heap))
    while merge_count:
        children = [heapq.heappop(heap) for _ in range(merge_count)]
        for _, child in children:
            parents[child] = len(parents)
        merge_count = CLASS_SIZE if heap else 0
        heapq.heappush(heap, (sum(weight for weight, _ in children), len(parents)))
        parents.append(0)
    depths = [0] * len(parents)
    for node in reversed(range(len(parents) - 1)):
        depths[node] = depths[parents[node]] + 1
    return np.array(depths[: len(weights)])


@dataclass(frozen=True)
class WordClasses:
    """A tree of classes, each with up to CLASS_SIZE children that are either outcomes or subclasses.

    `outcome_places` and `class_places` hold flat indices, computed as parent class * CLASS_SIZE + slot. `log_shares`
    holds each slot's log probability within its class, so the probabilities along the path to an outcome multiply to
    its fraction of the total weight.
    """

    outcome_places: np.ndarray
    class_places: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def fit(cls, weights: np.ndarray) -> "WordClasses":
        """Build the tree with frequent outcomes near the root. Outcomes at the same depth are grouped in input order."""
        depths = _huffman_depths(weights)
        levels, class_weights = [], np.zeros(0)
        for depth in range(depths.max(), 0, -1):
            outcomes = np.flatnonzero(depths == depth)
            child_weights = np.r_[class_weights, weights[outcomes]]
            child_weights = np.pad(
                child_weights, (0, -len(child_weights) % CLASS_SIZE)
            ).reshape(-1, CLASS_SIZE)
            levels.insert(0, (len(class_weights), outcomes, child_weights))
            class_weights = child_weights.sum(axis=1)

        outcome_indices = np.zeros(len(weights), dtype=np.int32)
        class_indices = [[0]]
        offset = 0
        for n_subclasses, outcomes, child_weights in levels:
            class_indices.append(offset + np.arange(n_subclasses))
            outcome_indices[outcomes] = offset + n_subclasses + np.arange(len(outcomes))
            offset += child_weights.size
        child_weights = np.concatenate(
            [child_weights for _, _, child_weights in levels]
        )
        with np.errstate(divide="ignore"):
            log_probs = np.log(child_weights / child_weights.sum(axis=1, keepdims=True))
        return cls(
            outcome_indices,
            np.concatenate(class_indices).astype(np.int32),
            log_probs.astype(np.float32),
        )

    def choices(
        self, outcomes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Walk the outcomes' paths from leaf to root, yielding (positions in `outcomes`, classes, slots) at each step."""
        positions = np.arange(len(outcomes))
        flat_indices = self.outcome_places.take(outcomes)
        while len(positions):
            classes = flat_indices // CLASS_SIZE
            yield positions, classes, flat_indices - classes * CLASS_SIZE
            non_root = np.flatnonzero(classes != ROOT)
            positions = positions.take(non_root)
            flat_indices = self.class_places.take(classes.take(non_root))
