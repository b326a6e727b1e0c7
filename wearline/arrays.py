"""Helpers for converting between Arrow batches and NumPy arrays in Spark tasks, and for aggregating the results."""

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame

# Number of partial results merged per task, and the maximum number collected to the driver.
_FAN_IN, _COLLECTED = 32, 2


def to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns as the rows of a float64 matrix, converting nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    )


def to_nullable_array(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow array, replacing NaN with null."""
    return pa.array(values, from_pandas=True)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. Empty lists and null elements become zeros."""
    matrix = np.zeros((len(column), width))
    non_empty = column.value_lengths().to_numpy() > 0
    matrix[non_empty] = column.flatten().fill_null(0.0).to_numpy().reshape(-1, width)
    return matrix


def rebatch_by_segment(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign a sorted partition's batches to segment boundaries, yielding each batch with its segment lengths.

    Only the incomplete segment is buffered and segment size is bounded, so memory usage is bounded too.
    """
    buffered, starts = [], None
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        unit = batch["unit_number"].to_numpy()
        segment = batch["segment"].to_numpy()
        starts = np.flatnonzero(
            np.r_[True, (unit[1:] != unit[:-1]) | (segment[1:] != segment[:-1])]
        )
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), np.diff(starts)
        buffered = [batch.slice(starts[-1])]
    if buffered and buffered[0].num_rows:
        yield buffered[0], np.array([buffered[0].num_rows])


def positions_in_segment(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each row within its segment."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def map_to_arrays(
    df: DataFrame, convert: Callable[[Iterator[pa.RecordBatch]], Iterable]
) -> RDD:
    """Apply `convert` to each partition's Arrow batches and return the resulting arrays as an RDD.

    Iterative training caches this RDD to avoid repeating query planning and conversion over hundreds of passes.
    """

    def convert_and_pickle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrays in convert(batches):
            yield pa.record_batch({"arrays": [pickle.dumps(arrays)]})

    return df.mapInArrow(convert_and_pickle, "arrays binary").rdd.map(
        lambda row: pickle.loads(row.arrays)
    )


def with_unbatched_serializer(rdd: RDD) -> RDD:
    """Reserialize the RDD with batch size 1, so `zip` need not send both sides through Python to align batch sizes."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))


def tree_reduce(
    partials: RDD, combine: Callable, zero_value: float
) -> np.ndarray | float:
    """Tree-reduce fixed-size arrays on the executors, so the data sent to the driver does not grow with the task count.

    Iterative training calls this hundreds of times, so shuffle files back to the nearest cached RDD are cleaned up
    eagerly.
    """

    def reduce_partition(arrays: Iterable) -> list:
        return [reduce(combine, arrays, zero_value)]

    reduced_rdd = partials.mapPartitions(reduce_partition)
    num_partitions = partials.getNumPartitions()
    while num_partitions > _COLLECTED:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        reduced_rdd = reduced_rdd.repartition(num_partitions).mapPartitions(
            reduce_partition
        )
    (result,) = reduce_partition(reduced_rdd.collect())
    reduced_rdd.cleanShuffleDependencies()
    return result


def tree_sum(partials: RDD) -> np.ndarray | float:
    """Return the element-wise sum of fixed-size arrays, or 0 if the RDD is empty."""
    return tree_reduce(partials, operator.add, 0)
