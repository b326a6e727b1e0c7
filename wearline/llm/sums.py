"""Block-wise sum of large per-task arrays, such as gradients, so no node receives more than one array's worth of data."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_SCHEMA = "start long, numbers binary"
_BLOCK_LENGTH = 2**16


def to_blocks(array: np.ndarray) -> pa.RecordBatch:
    """Serialize a task's array as BLOCK_SCHEMA rows, skipping all-zero blocks."""
    flat = array.ravel()
    starts = [
        start
        for start in range(0, len(flat), _BLOCK_LENGTH)
        if flat[start : start + _BLOCK_LENGTH].any()
    ]
    buffers = [flat[start : start + _BLOCK_LENGTH].tobytes() for start in starts]
    return pa.record_batch(
        {
            "start": pa.array(starts, pa.int64()),
            "numbers": pa.array(buffers, pa.binary()),
        }
    )


def sum_blocks(
    blocks: DataFrame, shape: int | tuple[int, ...], dtype: type[np.number]
) -> np.ndarray:
    """Return the element-wise sum of the serialized arrays of this shape and dtype. Blocks are summed on the executors."""

    def sum_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.float64(0)
        for batch in batches:
            for block in batch["numbers"]:
                total = total + np.frombuffer(block.as_buffer(), dtype)
        yield pa.record_batch(
            {"start": batch["start"][:1], "numbers": [total.astype(dtype).tobytes()]}
        )

    result = np.zeros(shape, dtype)
    for start, block in (
        blocks.groupBy("start").applyInArrow(sum_group, BLOCK_SCHEMA).collect()
    ):
        result.ravel()[start : start + _BLOCK_LENGTH] = np.frombuffer(block, dtype)
    return result
