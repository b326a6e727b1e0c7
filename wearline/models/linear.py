"""A linear sequence autoencoder based on PCA of the flattened sequences.

PCA is the optimal linear encoding under squared error for a given latent dimension, and can be fitted in a single pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearline.arrays import map_to_arrays, tree_sum
from wearline.models.base import Autoencoder
from wearline.models.scaler import Scaler
from wearline.operators.sequences import sequence_batches, sequence_blocks
from wearline.recipes import SEQUENCE_ROWS

LATENT_DIM = 64


@dataclass(frozen=True, eq=False)
class LinearAutoencoder(Autoencoder):
    mean: np.ndarray
    components: np.ndarray

    def rebuild(self, sequences: np.ndarray) -> np.ndarray:
        mean = self.mean[:, None]
        latent = self.components @ (sequences.reshape(len(mean), -1) - mean)
        return (self.components.T @ latent + mean).reshape(sequences.shape)


def fit_linear_autoencoder(
    segments_df: DataFrame,
    scaler: Scaler,
    latent_dim: int = LATENT_DIM,
    sequence_length: int = SEQUENCE_ROWS,
) -> LinearAutoencoder:
    """Fit PCA on all sequences. Input rows must be scaled and in sequence order; each task emits one Gram matrix."""
    input_dim = sequence_length * len(scaler.features)
    identity_scaler = scaler.identity()

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        gram = np.zeros((input_dim + 1, input_dim + 1))
        for _, timesteps, end_indices in sequence_batches(
            batches, identity_scaler, sequence_length
        ):
            for block in sequence_blocks(
                timesteps, end_indices, sequence_length, 2_048
            ):
                # Append a row of ones so the same matrix product also yields the sums and the count.
                augmented = np.vstack(
                    [block.reshape(input_dim, -1), np.ones(block.shape[2])]
                )
                gram += augmented @ augmented.T
        yield gram

    gram = np.zeros((input_dim + 1, input_dim + 1)) + tree_sum(
        map_to_arrays(segments_df, compute_partition_gram)
    )
    moments = gram / max(gram[-1, -1], 1.0)
    mean = moments[-1, :-1]
    _, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    components = eigenvectors[:, ::-1].T[:latent_dim].copy()
    return LinearAutoencoder(
        f"linear_{scaler.recipe}",
        scaler,
        mean,
        components,
        sequence_rows=sequence_length,
    )
