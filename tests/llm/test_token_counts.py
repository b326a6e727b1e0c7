"""Tests that token counts match the tokenizer libraries' counts on unchunked text."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    numbered,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)
from wearline.llm import jobs
from wearline.llm.token_counts import count_tokens, split_at_token_boundaries

EDGE_CASE_FRAGMENTS = [
    "it's",
    "we",
    "'ll",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "3.14",
    ",",
    "...",
    "数据",
    "。",
    "😀",
    "é",
]
SPECIAL_TOKENS = ["<|endoftext|>", "<s>", "</s>"]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def make_reference_counter(name: str):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunking_preserves_token_counts(spark, name):
    rng = random.Random(3)
    count_fn = make_reference_counter(name)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS + SPECIAL_TOKENS, k=150))
        for _ in range(60)
    ]
    texts += [
        None,
        "",
        " ",
        "x" * 5_000,
        " " * 5_000,
        "ends with a space ",
        generate_text(1, 20_000),
        *["twice"] * 2,
    ]
    counts_df = count_tokens(
        numbered(spark, texts), get_tokenizer_path(name), batch_bytes=700, piece_chars=9
    )
    expected = [
        (doc_id, len((text or "").encode()), count_fn(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        expected
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_splits_long_text_into_bounded_chunks(name):
    count_fn = make_reference_counter(name)
    chunks = split_at_token_boundaries(
        generate_text(2, 5_000),
        lambda texts: list(map(count_fn, texts)),
        piece_chars=1_000,
    )
    assert max(map(len, chunks)) < 1_300


def test_handles_conflicting_columns_empty_input_and_unsupported_tokenizer_file(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    documents = table(spark, [(None, "Hello world")] * 2).withColumn(
        "n_tokens", F.lit("extra")
    )
    assert (
        collect_sorted_rows(count_tokens(documents, path), "doc_id", "n_tokens")
        == [(None, 2)] * 2
    )
    assert count_tokens(table(spark, []), path).isEmpty()
    with pytest.raises(ValueError, match="tokenizer file"):
        count_tokens(documents, get_tokenizer_path("README.md"))


def test_job_flags_documents_over_token_limit(spark, small_data):
    count_fn = make_reference_counter("byte_bpe_50k.json")
    rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], len(row["text"].encode()), n := count_fn(row["text"]), n > 512)
        for row in rows
    ]
    assert collect_sorted_rows(jobs.token_counts(spark, small_data)) == sort_rows(
        expected
    )
