"""Count tokens with a pretrained tokenizer. Tasks return only the counts, not the tokens."""

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wearline.llm.texts import BATCH_BYTES, batch_by_bytes, sum_runs

TokenCounter = Callable[[list[str]], list[int]]

# Tokenizers pre-tokenize into words before applying merges, so no token spans the end of a word.
_WORD_END_PATTERN = re.compile(r"(?<=[^\W_])[ \t\r\n,.;，。]")
_CONTEXT_CHARS = 64


def _load_tokenizers_counter(vocabulary: bytes) -> TokenCounter:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: list(
        map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    )


def _load_sentencepiece_counter(vocabulary: bytes) -> TokenCounter:
    processor = SentencePieceProcessor(model_proto=vocabulary)
    return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))


_LOADERS = {".json": _load_tokenizers_counter, ".model": _load_sentencepiece_counter}


def split_at_token_boundaries(
    text: str, counter: TokenCounter, piece_chars: int
) -> Iterator[str]:
    """Split a text into pieces of about `piece_chars` characters, preserving the total token count.

    Splits are made at word ends, after tokenizing the surrounding characters to verify that the count is unchanged.
    For tokenizers that add a prefix space, the space at the split point is dropped. A section with no safe split point
    stays in one piece.
    """
    start, search_from = 0, piece_chars
    while word_end := _WORD_END_PATTERN.search(text, search_from):
        split_at = word_end.start()
        left = text[max(start, split_at - _CONTEXT_CHARS) : split_at]
        right = text[split_at : split_at + _CONTEXT_CHARS]
        n_combined, n_left, n_right, n_right_stripped = counter(
            [left + right, left, right, right.removeprefix(" ")]
        )
        if n_combined - n_left in (n_right, n_right_stripped):
            yield text[start:split_at]
            start = split_at if n_combined - n_left == n_right else split_at + 1
        search_from = max(start + piece_chars, split_at + _CONTEXT_CHARS)
    yield text[start:]


def _count_batch(
    texts: pa.Array, counter: TokenCounter, batch_bytes: int, piece_chars: int
) -> np.ndarray:
    pieces = [
        list(split_at_token_boundaries(text, counter, piece_chars))
        for text in texts.to_pylist()
    ]
    piece_array = pa.array(pieces, pa.list_(pa.large_string()))
    counts = [
        count
        for batch in batch_by_bytes(piece_array.values, batch_bytes)
        for count in counter(batch.to_pylist())
    ]
    return sum_runs(np.array(counts, dtype=np.int64), piece_array.offsets.to_numpy())


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | os.PathLike,
    batch_bytes: int = BATCH_BYTES,
    piece_chars: int = 2**14,
) -> DataFrame:
    """Add n_bytes (UTF-8) and n_tokens columns for the full `text`, replacing any existing columns with those names.

    The tokenizer is a `tokenizers` .json or a `sentencepiece` .model file. It is read on the driver and shipped to the
    executors with the UDF. No BOS or EOS token is added, nothing is truncated, and special tokens in a text follow the
    library's default handling. Long texts are split at safe boundaries and tokenized about `batch_bytes` at a time, so
    the tokenizer's memory use does not depend on document size. Null and empty texts count as 0. Each input row
    produces one output row.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _LOADERS:
        raise ValueError(
            f"Expected a tokenizer file ending in {' or '.join(_LOADERS)}, not {path.name}"
        )
    load_counter = _LOADERS[path.suffix]
    vocabulary = path.read_bytes()

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = load_counter(vocabulary)
        for texts in batches:
            counts = [
                _count_batch(batch, counter, batch_bytes, piece_chars)
                for batch in batch_by_bytes(texts, batch_bytes)
            ]
            yield pa.array(np.concatenate(counts))

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return documents.withColumns({"n_bytes": n_bytes, "n_tokens": token_count("text")})
