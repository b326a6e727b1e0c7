"""A weakly supervised text quality classifier that needs no labelled data.

Heuristic labelling functions vote on every text, and a label model estimates the accuracy of each from their agreement.
Its posterior labels then train a linear scorer on hashed features, which also covers texts where the functions abstain.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.arrays import matrix_to_list_array, list_array_to_matrix
from wearline.llm.logistic import (
    FtrlSettings,
    SparseRows,
    fit_logistic,
    log_softmax,
    text_hash_fraction,
)
from wearline.llm.texts import splitmix64, make_text_udf
from wearline.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    TextProfile,
    fit_label_model,
)
from wearline.sources.folders import materialize, temporary_tables


@dataclass(frozen=True)
class QualitySettings:
    """Classifier settings. The label model is fitted on all texts, the scorer on about `max_examples` distinct ones."""

    labellers: tuple[LabellingFunction, ...] = LABELLING_FUNCTIONS
    feature_bits: int = 18
    max_examples: int = 16_384
    threshold: float = 0.5
    optimizer: FtrlSettings = FtrlSettings()

    def votes(self, texts: pa.Array) -> np.ndarray:
        profile = TextProfile(texts)
        return np.stack(
            [labeller.vote(profile) for labeller in self.labellers], axis=1
        ).astype(np.int8)

    def features(self, texts: pa.Array) -> SparseRows:
        """Return hashed features: square roots of the relative frequencies of words, word shapes and shape bigrams."""
        profile = TextProfile(texts)
        shapes = profile.shapes
        text_indices = profile.owners
        prev_shapes = np.where(
            np.diff(text_indices, prepend=-1) == 0, np.roll(shapes, 1), 0
        )
        hashes = np.r_[
            profile.hashes,
            splitmix64(shapes),
            splitmix64((prev_shapes + 1) << 16 | shapes),
        ]
        flat_indices = np.tile(text_indices, 3) << self.feature_bits | (
            hashes >> (64 - self.feature_bits)
        ).view(np.int64)
        counts = SparseRows.of_cells(
            *np.unique(flat_indices, return_counts=True), len(texts), self.feature_bits
        )
        return counts.normalized(np.sqrt(counts.values))


@dataclass(frozen=True)
class QualityClassifier:
    settings: QualitySettings
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good quality. A null text or one with no words scores 0."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            features = self.settings.features(texts)
            return pa.array(
                np.exp(log_softmax(features.logits(self.weights))[:, 1])
                * (np.diff(features.bounds) > 0)
            )

        return make_text_udf(predict_proba, "double")(text)

    def classify(self, documents: DataFrame) -> DataFrame:
        """Add `score` and boolean `kept` columns, replacing any existing columns with those names."""
        scored = documents.withColumn("score", self.score("text"))
        return scored.withColumn("kept", F.col("score") >= self.settings.threshold)

    def keep(self, documents: DataFrame) -> DataFrame:
        """Filter to rows that score at least the threshold. Rows are not modified or deduplicated."""
        return documents.filter(self.score("text") >= self.settings.threshold)


def fit_quality_classifier(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityClassifier:
    """Fit a classifier from the `text` column alone. If fitted on empty input, it keeps every text that has a word.

    Only the count of each distinct vote vector is collected to the driver, and the number of labelling functions
    bounds how many such vectors there are.
    """
    texts = documents.select("text").filter(F.col("text").rlike(r"\S"))
    votes_udf = make_text_udf(
        lambda batch: matrix_to_list_array(settings.votes(batch)), "array<tinyint>"
    )
    vote_counts = (
        texts.select(votes_udf("text").alias("votes"))
        .groupBy("votes")
        .count()
        .toArrow()
    )
    vote_matrix = list_array_to_matrix(
        vote_counts["votes"].combine_chunks(), len(settings.labellers)
    )
    label_model = fit_label_model(
        vote_matrix, counts := vote_counts["count"].to_numpy()
    )

    def compute_soft_labels(batch: pa.Array) -> pa.Array:
        p_good = label_model.posterior(settings.votes(batch))
        return matrix_to_list_array(np.stack([1 - p_good, p_good], axis=1))

    sample = texts.filter(
        text_hash_fraction(settings.optimizer.seed) * int(counts.sum())
        < settings.max_examples
    ).distinct()
    with temporary_tables():
        examples = materialize(
            sample.withColumn(
                "target", make_text_udf(compute_soft_labels, "array<double>")("text")
            )
        )
        weights = fit_logistic(
            examples,
            settings.features,
            (2, 2**settings.feature_bits),
            settings.optimizer,
        )
    return QualityClassifier(settings, label_model, weights)
