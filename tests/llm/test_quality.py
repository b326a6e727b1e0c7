"""Tests for the weak-supervision label model and the quality classifier trained on its labels."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    numbered,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)
from wearline.llm import jobs
from wearline.llm.quality import QualitySettings, fit_quality_classifier
from wearline.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    fit_label_model,
)

# Transformations that turn clean text into low-quality examples.
TEXT_CORRUPTIONS = {
    "shouting": lambda words: " ".join(f"{word.upper()}!!" for word in words),
    "symbols": lambda words: " ".join(f"{word}###" for word in words),
    "stutter": lambda words: " ".join(
        word for word in words[:4] for _ in range(len(words) // 4)
    ),
}


@pytest.mark.parametrize("name", TEXT_CORRUPTIONS)
def test_multiple_labelling_functions_flag_corrupted_text_and_none_flag_clean_text(
    name,
):
    texts = [
        generate_text(1, 80),
        TEXT_CORRUPTIONS[name](generate_text(1, 80).split()),
        "",
        "数据很多。 " * 2 + "这是 另一 句话",
    ]
    clean_votes, corrupted_votes, empty_votes, non_latin_votes = (
        QualitySettings().votes(pa.array(texts))
    )
    flagged_by = {
        labeller.name
        for labeller, vote in zip(LABELLING_FUNCTIONS, corrupted_votes)
        if vote == BAD
    }
    assert (set(clean_votes), set(empty_votes)) == (
        {GOOD},
        {ABSTAIN},
    ) and BAD not in non_latin_votes
    assert name in flagged_by and len(flagged_by) > 1


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.95, 0.9, 0.8, 0.7, 0.65])
    true_labels = np.where(rng.random(60_000) < 0.8, GOOD, BAD)[:, None]
    votes = np.where(
        rng.random((60_000, 6)) < accuracies, true_labels, -true_labels
    ) * (rng.random((60_000, 6)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.015)
    is_good = true_labels[:, 0] == GOOD
    assert np.mean((model.posterior(votes) > 0.5) == is_good) > np.mean(
        (votes.sum(axis=1) >= 0) == is_good
    )


def test_single_faulty_labelling_function_rejects_no_documents():
    votes = np.array([[GOOD] * 6, [BAD] + [GOOD] * 5])
    assert (
        fit_label_model(votes, np.array([7_000, 3_000])).posterior(votes).min() > 0.99
    )


def test_classifies_edge_case_rows_and_unseen_low_quality_text(spark):
    corrupted_texts = [
        corrupt(generate_text(seed, 60).split())
        for seed in range(8)
        for corrupt in TEXT_CORRUPTIONS.values()
    ]
    classifier = fit_quality_classifier(
        numbered(
            spark,
            [
                *(generate_text(seed, 1 + seed) for seed in range(150)),
                *corrupted_texts,
                None,
            ],
        )
    )
    good_rows = [
        (1, generate_text(900, 50)),
        (1, generate_text(900, 50)),
        (None, generate_text(901, 3)),
        (2, generate_text(902, 2_000)),
    ]
    bad_rows = [
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, f"{generate_text(903, 300)} {'BUY!! NOW!! ' * 100_000}"),
    ]
    bad_rows += [
        (7, corrupt(generate_text(904, 90).split()))
        for corrupt in TEXT_CORRUPTIONS.values()
    ]
    documents = with_conflicting_columns(table(spark, good_rows + bad_rows))
    expected = [(row[0], row in good_rows) for row in good_rows + bad_rows]
    assert collect_sorted_rows(
        classifier.classify(documents), "doc_id", "kept"
    ) == sort_rows(expected)
    filtered_df = classifier.keep(documents)
    assert (
        filtered_df.columns,
        collect_sorted_rows(filtered_df, "doc_id", "text"),
    ) == (documents.columns, sort_rows(good_rows))


@pytest.mark.parametrize("count", [0, 60])
def test_keeps_all_non_blank_documents_when_trained_without_negative_examples(
    spark, count
):
    documents = numbered(
        spark, [generate_text(seed, 1 + seed**2) for seed in range(60)]
    )
    assert fit_quality_classifier(documents.limit(count)).keep(documents).count() == 60


def test_predictions_match_held_out_labels(spark, medium_data):
    labels = jobs.read_corpus_table(spark, medium_data, "labels")
    keep_rates = (
        jobs.quality_classifier(spark, medium_data)
        .join(labels, "doc_id")
        .toPandas()
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05
