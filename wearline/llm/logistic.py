"""Sparse multinomial logistic regression on hashed text features."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.arrays import list_array_to_matrix, positions_in_segment
from wearline.llm.sums import BLOCK_SCHEMA, to_blocks, sum_blocks
from wearline.llm.texts import batch_by_bytes, sum_runs
from wearline.sources.folders import cached


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Row i has the columns and values in the slice bounds[i]:bounds[i + 1]."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_cells(
        cls, cell_keys: np.ndarray, values: np.ndarray, row_count: int, column_bits: int
    ) -> "SparseRows":
        """Build a matrix from sorted, distinct cell keys, each encoded as row << column_bits | column."""
        offsets = np.searchsorted(
            cell_keys >> column_bits, np.arange(row_count + 1, dtype=cell_keys.dtype)
        )
        return cls(
            offsets,
            (cell_keys & (2**column_bits - 1)).astype(np.int32),
            values.astype(np.float32),
        )

    @classmethod
    def stack(cls, parts: Sequence["SparseRows"]) -> "SparseRows":
        offsets = np.cumsum(
            np.concatenate([[0], *(np.diff(part.bounds) for part in parts)])
        )
        columns, values = zip(*((part.columns, part.values) for part in parts))
        return cls(offsets, np.concatenate(columns), np.concatenate(values))

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.bounds)[rows]
        indices = np.repeat(self.bounds[rows], lengths) + positions_in_segment(lengths)
        return SparseRows(
            np.r_[0, np.cumsum(lengths)], self.columns[indices], self.values[indices]
        )

    def normalized(self, values: np.ndarray) -> "SparseRows":
        """Return a matrix with the same sparsity pattern and the given positive values, L2-normalised per row."""
        norms = np.sqrt(sum_runs(values * values, self.bounds))
        return SparseRows(
            self.bounds, self.columns, values / np.repeat(norms, np.diff(self.bounds))
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Compute logits of shape (rows, classes) from weights of shape (classes, columns)."""
        return np.stack(
            [
                sum_runs(row.take(self.columns) * self.values, self.bounds)
                for row in weights
            ],
            axis=1,
        )


Featurizer = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class FtrlSettings:
    """Follow-the-regularised-leader with per-feature learning rates and elastic-net penalties (McMahan et al., 2013).

    Examples are hash-partitioned into shards of about `shard_rows` rows. In each of the `passes`, every shard starts
    from the global state and trains on mini-batches of `batch_rows` examples for at least `steps` steps. The shards'
    states are then averaged.
    """

    rate: float = 0.5
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    passes: int = 3
    steps: int = 128
    batch_rows: int = 16
    shard_rows: int = 2048
    seed: int = 42

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute weights from a state of (adjusted gradient sums, squared gradient sums). Most are exactly 0."""
        grad_sums, sq_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.smoothing + np.sqrt(sq_sums)) / self.rate + self.l2
        )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits.astype(np.float64) - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def text_hash_fraction(seed: int) -> Column:
    """Hash a row's text to a number in [0, 1), so that duplicate texts are sampled together."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / float(2**53)


def _ftrl_step(
    state: np.ndarray, batch: SparseRows, targets: np.ndarray, settings: FtrlSettings
) -> None:
    active, columns = np.unique(batch.columns, return_inverse=True)
    grad_sums, sq_sums = active_state = state[:, :, active]
    weights = settings.weights(active_state)
    errors = (
        np.exp(
            log_softmax(SparseRows(batch.bounds, columns, batch.values).logits(weights))
        )
        - targets
    )
    lengths = np.diff(batch.bounds)
    gradient = np.array(
        [
            np.bincount(columns, np.repeat(error, lengths) * batch.values)
            for error in errors.T
        ]
    )
    new_sq_sums = sq_sums + gradient**2
    state[:, :, active] = (
        grad_sums
        + gradient
        - (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / settings.rate * weights,
        new_sq_sums,
    )


def fit_logistic(
    examples: DataFrame,
    featurize: Featurizer,
    shape: tuple[int, int],
    settings: FtrlSettings,
) -> np.ndarray:
    """Fit weights of `shape` (classes, features) on materialised examples with distinct `text` and a `target`.

    Each target holds one probability per class. The result does not depend on how the examples are partitioned.
    """
    shard_count = math.ceil(examples.count() / settings.shard_rows)
    hashed = examples.withColumn("hash", F.xxhash64("text"))
    shards = hashed.withColumn(
        "shard", F.pmod("hash", F.lit(max(shard_count, 1)))
    ).repartition("shard")
    state = np.zeros((2, *shape), dtype=np.float32)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("hash")
        features = SparseRows.stack(
            [
                featurize(texts)
                for texts in batch_by_bytes(shard["text"].combine_chunks())
            ]
        )
        targets = list_array_to_matrix(shard["target"].combine_chunks(), shape[0])
        order = np.random.default_rng([settings.seed, epoch]).permutation(len(targets))
        local_state = state.copy()
        steps = max(settings.steps, math.ceil(len(order) / settings.batch_rows))
        for batch_indices in np.resize(order, (steps, settings.batch_rows)):
            _ftrl_step(
                local_state,
                features.take(batch_indices),
                targets[batch_indices],
                settings,
            )
        return pa.Table.from_batches([to_blocks(local_state - state)])

    with cached(shards):
        for epoch in range(settings.passes if shard_count else 0):
            deltas = shards.groupBy("shard").applyInArrow(train_shard, BLOCK_SCHEMA)
            state += sum_blocks(deltas, state.shape, np.float32) / shard_count
    return settings.weights(state)
