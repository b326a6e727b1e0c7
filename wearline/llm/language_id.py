"""Language identification: logistic regression on TF-IDF character n-grams, with calibrated probabilities."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.arrays import matrix_to_list_array, list_array_to_matrix
from wearline.llm.logistic import (
    FtrlSettings,
    SparseRows,
    fit_logistic,
    log_softmax,
    text_hash_fraction,
)
from wearline.llm.sums import BLOCK_SCHEMA, to_blocks, sum_blocks
from wearline.llm.texts import batch_by_bytes, struct_array, make_text_udf
from wearline.sources.folders import materialize, temporary_tables

UNDETERMINED = "und"

_MAX_WEIGHTS = 2**24
_CHARS_AT_ONCE = 2**20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEMPERATURE_GRID = np.geomspace(1 / 16, 16, 161)


@dataclass(frozen=True)
class LanguageIdSettings:
    """Feature hashing and training settings for language identification.

    N-grams of 1 to `max_gram` characters are hashed into 2 ** `feature_bits` features (at most 20 bits). Document
    frequencies come from all labelled texts. The classifier is fitted on a sample of about `examples_per_language`
    distinct texts per language, of which a `calibration_share` fraction is held out for temperature scaling.
    """

    max_gram: int = 4
    feature_bits: int = 18
    examples_per_language: int = 4096
    calibration_share: float = 0.125
    optimizer: FtrlSettings = FtrlSettings()


def count_hashed_ngrams(texts: pa.Array, settings: LanguageIdSettings) -> SparseRows:
    """Count the hashed n-grams in each full text, after lowercasing it and padding both ends with a space.

    Every text therefore contains the n-gram " ", which serves as the intercept.
    """
    bits = settings.feature_bits
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    chars = np.frombuffer("".join(padded).encode("utf-32-le"), dtype=np.uint32)
    row_keys = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << bits, list(map(len, padded))
    )
    chunk_counts = []
    for start in range(0, len(row_keys), _CHARS_AT_ONCE):
        start_rows = row_keys[start : start + _CHARS_AT_ONCE]
        hashes = np.zeros(len(start_rows), dtype=np.uint32)
        cell_keys = []
        for end in range(start, start + settings.max_gram):
            end_rows = row_keys[end : end + len(start_rows)]
            hashes = hashes[: len(end_rows)]
            hashes = (
                (hashes ^ (hashes >> 15)) + chars[end : end + len(hashes)]
            ) * _HASH_MULTIPLIER
            cell_keys.append(
                (end_rows | (hashes >> (32 - bits)))[
                    end_rows == start_rows[: len(hashes)]
                ]
            )
        chunk_counts.append(np.unique(np.concatenate(cell_keys), return_counts=True))
    cell_keys, counts = map(np.concatenate, zip(*chunk_counts))
    if len(chunk_counts) > 1:
        cell_keys, inverse = np.unique(cell_keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
    return SparseRows.of_cells(cell_keys, counts, len(texts), bits)


@dataclass(frozen=True)
class LanguageIdentifier:
    settings: LanguageIdSettings
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray | None = None
    temperature: float = 1.0

    def features(self, texts: pa.Array) -> SparseRows:
        counts = count_hashed_ngrams(texts, self.settings)
        return counts.normalized(
            (1 + np.log(counts.values)) * self.idf.take(counts.columns)
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        return self.features(texts).logits(self.weights) / self.temperature

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add or overwrite `lang_pred` and its probability `score`, using only the full `text` column.

        Null texts and texts without letters get "und" and score 0, as do all texts if the model has no languages.
        Ties are broken by language name. Returns one row per input row.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            if not self.languages:
                return struct_array(
                    language=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
                )
            log_probs = log_softmax(self.logits(texts))
            has_letter = pc.match_substring_regex(texts, r"\p{L}")
            language = pc.if_else(
                has_letter,
                pa.array(self.languages).take(log_probs.argmax(axis=1)),
                UNDETERMINED,
            )
            return struct_array(
                language=language,
                score=pc.if_else(has_letter, np.exp(log_probs.max(axis=1)), 0.0),
            )

        predicted = documents.withColumn(
            "lang_pred",
            make_text_udf(predict_batch, "language string, score double")("text"),
        )
        return predicted.withColumns(
            {
                "lang_pred": F.col("lang_pred.language"),
                "score": F.col("lang_pred.score"),
            }
        )


def _document_frequencies(
    labelled: DataFrame, settings: LanguageIdSettings
) -> np.ndarray:
    num_features = 2**settings.feature_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(num_features, dtype=np.int64)
        for batch in batches:
            for texts in batch_by_bytes(batch["text"]):
                np.add.at(frequencies, count_hashed_ngrams(texts, settings).columns, 1)
        yield to_blocks(frequencies)

    return sum_blocks(
        labelled.select("text").mapInArrow(count_partition, BLOCK_SCHEMA),
        num_features,
        np.int64,
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the softmax temperature that minimises cross-entropy, or 1 if there are no examples.

    Targets are smoothed as in Platt (1999). Otherwise, perfect accuracy would drive the temperature to zero.
    """
    num_examples, num_classes = targets.shape
    if not num_examples:
        return 1.0
    smoothed = (num_examples * targets + 1) / (num_examples + num_classes)
    return float(
        min(
            _TEMPERATURE_GRID,
            key=lambda temperature: -(
                smoothed * log_softmax(logits / temperature)
            ).sum(),
        )
    )


def fit_language_identifier(
    documents: DataFrame, settings: LanguageIdSettings = LanguageIdSettings()
) -> LanguageIdentifier:
    """Fit on rows with non-null `text` and `lang`. Raises ValueError if the model is too large to send to each task."""
    labelled = documents.select("text", "lang").dropna()
    max_languages = _MAX_WEIGHTS >> settings.feature_bits
    lang_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {settings.feature_bits} feature_bits."
        )
    idf = 1 + np.log(
        (1 + sum(lang_counts.values()))
        / (1 + _document_frequencies(labelled, settings))
    )
    model = LanguageIdentifier(settings, tuple(lang_counts), idf.astype(np.float32))
    if not lang_counts:
        return model

    lang_count = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )[F.col("lang")]
    target = F.array(
        *((F.col("lang") == language).cast("double") for language in lang_counts)
    )
    seed = settings.optimizer.seed
    # If a language has too few texts to hold one out for calibration, use all of them for training.
    is_held_out = (text_hash_fraction(seed + 1) < settings.calibration_share) & (
        lang_count * settings.calibration_share >= 1
    )
    sample = labelled.filter(
        text_hash_fraction(seed) * lang_count < settings.examples_per_language
    ).distinct()
    with temporary_tables():
        sample = materialize(
            sample.select(
                "text", target.alias("target"), is_held_out.alias("calibrates")
            )
        )
        examples = sample.filter("NOT calibrates")
        shape = (len(lang_counts), len(idf))
        model = replace(
            model,
            weights=fit_logistic(examples, model.features, shape, settings.optimizer),
        )
        logits_udf = make_text_udf(
            lambda texts: matrix_to_list_array(model.logits(texts)), "array<float>"
        )
        held_out = (
            sample.filter("calibrates").select(logits_udf("text"), "target").toArrow()
        )
    temperature = fit_temperature(
        *(
            list_array_to_matrix(column.combine_chunks(), len(lang_counts))
            for column in held_out.columns
        )
    )
    return replace(model, temperature=temperature)
