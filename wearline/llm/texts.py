"""Text utilities that run inside a task: size-based batching, word tokenization and word hashing."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline.arrays import positions_in_segment

WHITE_SPACE = b" \t\n\v\f\r"
NON_SPACE_MASK = bytes(byte not in WHITE_SPACE for byte in range(256))

# Small enough for a batch's intermediate arrays to fit in the CPU cache.
BATCH_BYTES = 2**18
BATCH_ROWS = 2**12

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def batch_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive batches of at most `max_bytes`, with nulls as empty strings. An oversized text gets its own batch."""
    offsets = np.r_[
        0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    ]
    start = 0
    while start < len(texts):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right")
            - 1
            - start
        )
        batch_size = int(np.clip(rows_within_limit, 1, BATCH_ROWS))
        yield pa.concat_arrays([texts.slice(start, batch_size)]).fill_null("")
        start += batch_size


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls `batch_fn` on small batches of texts. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(batch) for batch in batch_by_bytes(texts)])

    # Marked nondeterministic so the optimizer does not evaluate the UDF twice, for a filter and again for the output.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def reduce_runs(
    operation: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each run values[bounds[i]:bounds[i + 1]]. The runs must cover all values, and an empty run reduces to 0."""
    non_empty = bounds[1:] > bounds[:-1]
    reduced = operation.reduceat(values, bounds[:-1][non_empty])
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


sum_runs = partial(reduce_runs, np.add)


class TokenizedTexts:
    """The words of a batch of texts, in order. Text i has the word indices from bounds[i] to bounds[i + 1], exclusive.

    A word is a run of bytes that the lookup table `word_byte_mask` maps to 1.
    """

    def __init__(self, texts: pa.Array, word_byte_mask: bytes = NON_SPACE_MASK):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        text_offsets = np.cumsum([0, *map(len, encoded)])
        joined = b"".join(encoded)
        is_word_byte = np.frombuffer(joined.translate(word_byte_mask), dtype=bool)
        continues_word = np.zeros(len(joined) + 1, dtype=bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        word_starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.lengths = (
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - word_starts
        )
        self.bounds = np.searchsorted(word_starts, text_offsets)
        self.counts = np.diff(self.bounds)
        # The concatenated bytes of all words, and each word's start offset in that buffer.
        self.data = np.frombuffer(joined, dtype=np.uint8)[is_word_byte]
        self.offsets = np.r_[0, np.cumsum(self.lengths)]

    def __len__(self) -> int:
        return len(self.lengths)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.offsets), pa.py_buffer(self.data)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        padded = np.r_[self.data, np.zeros(8, dtype=np.uint8)]
        windows = np.ndarray(len(self.data), dtype="<u8", buffer=padded, strides=(1,))
        chunk_counts = (self.lengths + 7) // 8
        chunk_offsets = 8 * positions_in_segment(chunk_counts)
        remaining = np.repeat(self.lengths, chunk_counts) - chunk_offsets
        chunks = (
            windows[np.repeat(self.offsets[:-1], chunk_counts) + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        prefix_sums = np.cumsum(
            splitmix64(chunks) * (2 * remaining + 1).astype(np.uint64)
        )[np.cumsum(chunk_counts) - 1]
        return np.diff(prefix_sums, prepend=np.uint64(0))
