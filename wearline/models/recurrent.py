"""A recurrent (LSTM) sequence autoencoder with distributed training by parameter averaging.

Each epoch uses a seeded hash to partition the sequences into shards with a target number of batches. Each round trains
a few shards in parallel from the shared weights and averages the results (McDonald, Hall and Mann, 2010). The number of
shards per round depends only on the data and the settings, so the model is independent of cluster size.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from wearline.arrays import map_to_arrays
from wearline.models.base import Autoencoder
from wearline.models.scaler import Scaler
from wearline.operators.sequences import sequence_batches, sequence_blocks
from wearline.recipes import SEQUENCE_ROWS

# Adam's default beta1, beta2 and epsilon (Kingma and Ba, 2015).
_MOMENTUM, _SMOOTHING, _FLOOR = 0.9, 0.999, 1e-8
# Consecutive sequences share most of their rows, so they are shuffled in chunks of this size to limit duplication.
_CHUNK_SEQUENCES = 32


@dataclass(frozen=True)
class RecurrentSettings:
    """Training hyperparameters. Weights are averaged about every `sync_batches` batches, over up to `max_shards` shards.

    Shards trained in parallel do not see each other's updates, so parallelism is also capped at the square root
    of the number of shards per epoch.
    """

    cells: int = 64
    epochs: int = 20
    batch_size: int = 128
    rate: float = 0.001
    sync_batches: int = 32
    max_shards: int = 256
    seed: int = 42


@dataclass(frozen=True, eq=False)
class RecurrentAutoencoder(Autoencoder):
    """An LSTM autoencoder with one encoder layer and one decoder layer.

    Each layer is a single weight matrix. Its rows are the input, forget, candidate and output gates, and its
    columns are the input weights, the recurrent weights and the bias, in that order.
    """

    encoder: np.ndarray
    decoder: np.ndarray

    def rebuild(self, sequences: np.ndarray) -> np.ndarray:
        return _forward(self.decoder, _forward(self.encoder, sequences))


def _forward(
    layer: np.ndarray, inputs: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return a layer's hidden state at every timestep. Activations needed by _backward are appended to `cache`."""
    hidden_size = len(layer) // 4
    batch_size = inputs.shape[2]
    # sigmoid(z) = (1 + tanh(z / 2)) / 2, so a single tanh call computes all four gates.
    gate_scale = np.repeat(
        np.array([0.5, 0.5, 1.0, 0.5], dtype=layer.dtype), hidden_size
    )[:, None]
    scaled_weights = layer * gate_scale
    ones = np.ones((1, batch_size), layer.dtype)
    outputs = np.empty((len(inputs), hidden_size, batch_size), layer.dtype)
    hidden = cell = np.zeros((hidden_size, batch_size), layer.dtype)
    for step, step_input in enumerate(inputs):
        stacked = np.concatenate([step_input, hidden, ones])
        gates = scaled_weights @ stacked
        np.tanh(gates, out=gates)
        input_gate, forget_gate, candidate, output_gate = gates.reshape(
            4, hidden_size, batch_size
        )
        for gate in (input_gate, forget_gate, output_gate):
            gate *= 0.5
            gate += 0.5
        prev_cell = cell
        cell = forget_gate * cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        hidden = np.multiply(output_gate, tanh_cell, out=outputs[step])
        if cache is not None:
            cache.append(
                (
                    stacked,
                    input_gate,
                    forget_gate,
                    candidate,
                    output_gate,
                    prev_cell,
                    tanh_cell,
                )
            )
    return outputs


def _backward(
    layer: np.ndarray, cache: list, d_outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate the output gradients through time, returning the gradients for the layer's weights and inputs."""
    input_size = layer.shape[1] - len(layer) // 4 - 1
    d_weights = np.zeros_like(layer)
    d_inputs = []
    d_hidden = 0.0
    d_cell = 0.0
    for (
        stacked,
        input_gate,
        forget_gate,
        candidate,
        output_gate,
        prev_cell,
        tanh_cell,
    ), d_output in zip(cache[::-1], d_outputs[::-1]):
        d_tanh_cell = (d_output + d_hidden) * output_gate
        d_cell = d_cell + d_tanh_cell * (1 - tanh_cell * tanh_cell)
        d_candidate = d_cell * input_gate
        d_cell = d_cell * forget_gate
        d_gates = np.concatenate(
            [
                d_candidate * candidate * (1 - input_gate),
                d_cell * prev_cell * (1 - forget_gate),
                d_candidate * (1 - candidate * candidate),
                d_tanh_cell * tanh_cell * (1 - output_gate),
            ]
        )
        d_weights += d_gates @ stacked.T
        d_stacked = layer.T @ d_gates
        d_inputs.append(d_stacked[:input_size])
        d_hidden = d_stacked[input_size:-1]
    return d_weights, np.array(d_inputs[::-1])


def loss_and_gradient(
    encoder: np.ndarray, decoder: np.ndarray, block: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return a block's mean squared reconstruction error and the gradient for both layers as one flat vector."""
    encoder_cache, decoder_cache = [], []
    error = (
        _forward(decoder, _forward(encoder, block, encoder_cache), decoder_cache)
        - block
    )
    d_decoder, d_latent = _backward(decoder, decoder_cache, error * (2 / error.size))
    d_encoder, _ = _backward(encoder, encoder_cache, d_latent)
    return float(np.square(error).mean()), np.concatenate(
        [d_encoder.ravel(), d_decoder.ravel()]
    )


def _unpack_layers(
    weights: np.ndarray, input_size: int, hidden_size: int
) -> Sequence[np.ndarray]:
    """Split a flat weight vector into views of the encoder and decoder matrices."""
    return np.split(
        weights.reshape(-1, input_size + hidden_size + 1), [4 * hidden_size]
    )


def _train_shard(
    chunks: Iterable[tuple],
    state: np.ndarray,
    updates: float,
    settings: RecurrentSettings,
) -> Iterator:
    """Run Adam on one shard. Yields [1, mean loss, updates, weights, Adam moments] weighted by its sequence count."""
    if not (chunks := sorted(chunks, key=lambda chunk: chunk[0])):
        return
    shuffle_keys, payloads = zip(*chunks)
    timesteps = np.hstack([rows for rows, _ in payloads])
    lookback = payloads[0][1]
    end_indices = np.flatnonzero(
        np.concatenate([np.arange(rows.shape[1]) >= lookback for rows, _ in payloads])
    )
    state, total_loss = state.astype(np.float32), 0.0
    weights, first_moment, second_moment = state
    shuffled_indices = np.random.default_rng(shuffle_keys[0]).permutation(end_indices)
    for block in sequence_blocks(
        timesteps, shuffled_indices, lookback + 1, settings.batch_size
    ):
        loss, gradient = loss_and_gradient(
            *_unpack_layers(weights, len(timesteps), settings.cells), block
        )
        updates += 1
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SMOOTHING) * (gradient * gradient - second_moment)
        denominator = np.sqrt(second_moment / (1 - _SMOOTHING**updates)) + _FLOOR
        weights -= settings.rate / (1 - _MOMENTUM**updates) * first_moment / denominator
        total_loss += loss * block.shape[2]
    yield np.concatenate(
        [
            [len(end_indices), total_loss, updates * len(end_indices)],
            state.ravel() * np.float64(len(end_indices)),
        ]
    )


def _shuffle_into_shards(chunks: RDD, num_shards: int, salt: str) -> RDD:
    """Rekey (chunk ID, chunk) pairs by a salted hash of the ID and repartition them into one partition per shard."""

    def hash_chunk_id(chunk_id: int) -> int:
        return int.from_bytes(
            hashlib.blake2b(f"{salt}:{chunk_id}".encode(), digest_size=8).digest()
        )

    return chunks.map(lambda pair: (hash_chunk_id(pair[0]), pair[1])).partitionBy(
        num_shards, int
    )


def fit_recurrent_autoencoder(
    segments_df: DataFrame,
    scaler: Scaler,
    settings: RecurrentSettings = RecurrentSettings(),
    sequence_length: int = SEQUENCE_ROWS,
) -> tuple[RecurrentAutoencoder, list[tuple[int, float]]]:
    """Train on all sequences, returning the model and each epoch's sequence count and loss.

    Input rows must be scaled and in sequence order.
    """
    input_size = len(scaler.features)
    hidden_size = settings.cells
    identity_scaler = scaler.identity()
    bounds = np.repeat(
        [hidden_size**-0.5, input_size**-0.5], [4 * hidden_size, 4 * input_size]
    )[:, None]
    weights = (
        np.random.default_rng(settings.seed).uniform(
            -1, 1, (len(bounds), input_size + hidden_size + 1)
        )
        * bounds
    ).ravel()
    state = np.array([weights, 0 * weights, 0 * weights], dtype=np.float32)
    updates = 0.0
    history = []

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each chunk's rows and lookback length, keyed by the `line_no` at which its first sequence ends."""
        for batch, timesteps, end_indices in sequence_batches(
            batches, identity_scaler, sequence_length
        ):
            for run in np.split(
                end_indices, np.flatnonzero(np.diff(end_indices) > 1) + 1
            ):
                for first_end in run[::_CHUNK_SEQUENCES]:
                    rows = timesteps[
                        :,
                        first_end
                        - sequence_length
                        + 1 : min(first_end + _CHUNK_SEQUENCES, run[-1] + 1),
                    ]
                    yield batch["line_no"][first_end].as_py(), (
                        rows.astype(np.float32),
                        sequence_length - 1,
                    )

    chunks = map_to_arrays(segments_df, build_chunks).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        num_sequences = (
            chunks.values().map(lambda chunk: chunk[0].shape[1] - chunk[1]).sum()
        )
        num_shards = math.ceil(
            num_sequences / (settings.sync_batches * settings.batch_size)
        )
        parallelism = min(math.isqrt(num_shards), settings.max_shards)
        for epoch in range(settings.epochs if num_sequences else 0):
            sharded_rdd, epoch_totals = _shuffle_into_shards(
                chunks,
                num_shards + -num_shards % parallelism,
                f"{settings.seed}:{epoch}",
            ), np.zeros(2)
            for partition_ids in batched(
                range(sharded_rdd.getNumPartitions()), parallelism
            ):
                train = partial(
                    _train_shard, state=state, updates=updates, settings=settings
                )
                if results := sharded_rdd.context.runJob(
                    sharded_rdd, train, list(partition_ids)
                ):
                    totals = sum(results)
                    state, updates = (totals[3:] / totals[0]).reshape(3, -1), float(
                        totals[2] / totals[0]
                    )
                    state, epoch_totals = (
                        state.astype(np.float32),
                        epoch_totals + totals[:2],
                    )
            # Spark would otherwise keep every epoch's shuffle files until the RDD is garbage collected.
            sharded_rdd.cleanShuffleDependencies(blocking=True)
            history.append(
                (int(epoch_totals[0]), float(epoch_totals[1] / epoch_totals[0]))
            )
    finally:
        chunks.unpersist()
    layers = _unpack_layers(state[0].astype(np.float64), input_size, hidden_size)
    return (
        RecurrentAutoencoder(
            f"network_{scaler.recipe}", scaler, *layers, sequence_rows=sequence_length
        ),
        history,
    )
