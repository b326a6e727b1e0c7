"""Tests for language identification and the underlying logistic regression."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)
from wearline.llm import jobs, language_id
from wearline.llm.language_id import (
    LanguageIdSettings,
    fit_temperature,
    fit_language_identifier,
    count_hashed_ngrams,
)
from wearline.llm.logistic import FtrlSettings, log_softmax

SMALL_SETTINGS = LanguageIdSettings(
    feature_bits=14, optimizer=FtrlSettings(shard_rows=16, steps=16, passes=2)
)
# Simulate a second language by transliterating the first into Greek letters.
LATIN_TO_GREEK = str.maketrans("abdeiklmnoprstu", "αβδεικλμνοπρστυ")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, generate_text(i, 30), "latin") for i in range(24)]
    rows += [
        (i, generate_text(i, 30).translate(LATIN_TO_GREEK), "greek") for i in range(24)
    ]
    return with_conflicting_columns(
        table(
            spark,
            [*rows, rows[0], (None, None, "lost"), (50, "", "latin"), (51, "zzz")],
        )
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_identifier(labelled, SMALL_SETTINGS)


def test_counts_all_ngrams_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(language_id, "_CHARS_AT_ONCE", 7)
    texts = ["Abab abab 😀é", "", "b" * 30]
    counts = count_hashed_ngrams(
        pa.array(texts), LanguageIdSettings(max_gram=3, feature_bits=20)
    )
    for text, start, end in zip(texts, counts.bounds, counts.bounds[1:]):
        padded = f" {text.lower()} "
        ngrams = Counter(
            padded[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(padded) - size + 1)
        )
        assert sorted(counts.values[start:end]) == sorted(ngrams.values())


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (20_000, 3))
    targets = rng.multinomial(1, np.exp(log_softmax(logits)))
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.08)


def test_model_is_partition_invariant_and_l1_penalty_increases_sparsity(
    labelled, model
):
    repartitioned_model = fit_language_identifier(
        labelled.repartition(5), SMALL_SETTINGS
    )
    np.testing.assert_allclose(repartitioned_model.weights, model.weights, atol=1e-5)
    sparse_model = fit_language_identifier(
        labelled,
        replace(SMALL_SETTINGS, optimizer=replace(SMALL_SETTINGS.optimizer, l1=0.5)),
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 3
    )


def test_handles_edge_case_rows(spark, model):
    mostly_greek = f"{generate_text(70, 30)} {generate_text(71, 200_000).translate(LATIN_TO_GREEK)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 …"),
        *[(4, generate_text(72, 9), "greek")] * 2,
        (None, mostly_greek),
    ]
    predictions = model.predict(
        table(spark, rows).withColumns({"score": F.lit("extra"), "lang_pred": F.lit(1)})
    )
    expected = (
        [(i, "und", False) for i in (1, 2, 3)]
        + [(4, "latin", True)] * 2
        + [(None, "greek", True)]
    )
    assert model.languages == ("greek", "latin")
    assert collect_sorted_rows(
        predictions, "doc_id", "lang_pred", F.col("score").between(0.5, 1)
    ) == sort_rows(expected)
    assert model.predict(table(spark, [])).isEmpty()
    untrained_model = fit_language_identifier(table(spark, []), SMALL_SETTINGS)
    assert collect_sorted_rows(
        untrained_model.predict(table(spark, rows[3:4])), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_data):
    predictions = jobs.language_id(spark, medium_data).join(
        jobs.read_corpus_table(spark, medium_data), "doc_id"
    )
    held_out = predictions.where("held_out").toPandas()
    accuracy = (held_out.lang_pred == held_out.lang).mean()
    assert 280 < len(held_out) < 390 and accuracy > 0.98
    assert held_out.score.mean() == pytest.approx(accuracy, abs=0.06)
