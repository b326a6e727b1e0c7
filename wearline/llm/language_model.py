"""Score texts with a maximum-entropy language model trained on the corpus.

Tokens are a text's ASCII-lowercased words followed by one end token. Counts of all training tokens are stored in a
table, which can be arbitrarily large. The most frequent words form the output vocabulary and are serialised with the
model. Any other word is predicted as "rare", and a join divides that probability among the rare words in proportion
to their smoothed counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.maxent import MaxEnt
from wearline.llm.sums import BLOCK_SCHEMA, to_blocks, sum_blocks
from wearline.llm.texts import TokenizedTexts, batch_by_bytes, sum_runs
from wearline.llm.word_classes import CLASS_SIZE, WordClasses
from wearline.sources.folders import materialize, temporary_tables

END, RARE, FIRST_WORD = range(3)

# Each lookup rebuilds the vocabulary hash table, so batches must be this large to amortise the cost.
_LOOKUP_BATCH_BYTES = 2**22
# Keeps the exponential of a sum of weights within float32 range.
_MAX_LOGIT = 40.0
# Longer words are always treated as rare, which bounds the size of the serialised model.
_MAX_OUTCOME_BYTES = 64


@dataclass(frozen=True)
class LanguageModelSettings:
    """Vocabulary, feature hashing and training settings for the language model.

    The vocabulary holds the `vocabulary_size` most frequent words, and each feature has 2 ** `hash_bits` weight rows.
    Words seen fewer than `min_count` times are always rare, so the model learns where to expect unseen words.

    Training texts are hash-partitioned into `steps` batches. Each of the `epochs` makes one update per batch, using
    the gradient summed over all its tokens by tasks of at least `task_tokens` tokens. A row's update is its gradient
    times `rate`, divided by `damping` plus its accumulated curvature, so rows with little data get small updates.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    vocabulary_size: int = 2**17
    min_count: int = 3
    hash_bits: int = 15
    steps: int = 6
    epochs: int = 1
    rate: float = 0.7
    damping: float = 8.0
    task_tokens: int = 3_000_000


def _tokenize_lowercase(texts: pa.Array) -> Iterator[TokenizedTexts]:
    return (
        TokenizedTexts(pc.ascii_lower(batch))
        for batch in batch_by_bytes(texts, _LOOKUP_BATCH_BYTES)
    )


def _to_token_ids(words: TokenizedTexts, vocabulary: pa.Array) -> np.ndarray:
    """Map each word to its token id and append END after each text."""
    token_ids = (
        pc.index_in(words.strings(), vocabulary).fill_null(RARE - FIRST_WORD).to_numpy()
        + FIRST_WORD
    )
    return np.insert(token_ids, words.bounds[1:], END)


@dataclass(frozen=True)
class LanguageModel:
    """A language model with training counts per token id (`counts`) and per rare word (`rare_counts`: word, count)."""

    vocabulary: pa.Array
    counts: np.ndarray
    rare_counts: DataFrame
    distinct_rare: int
    network: MaxEnt | None = None

    @property
    def train_tokens(self) -> int:
        return int(self.counts.sum())

    @property
    def masses(self) -> np.ndarray:
        """Add-one smoothed counts per token id: one extra per distinct token, and one shared by all unseen tokens."""
        masses = self.counts + 1.0
        masses[RARE] += self.distinct_rare
        return masses

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each (doc_id, text) row.

        Returns one row per input row: doc_id, n_tokens, n_known, train_tokens, base_score, score and perplexity.
        `score` is the model's log10 probability of the full text, and `base_score` that of the add-one unigram model.
        `n_known` counts tokens seen in training. A null or empty text consists of only the end token.
        """
        partial_scores = self._score_outcomes(
            documents.select(F.col("doc_id").cast("long"), "text")
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        # Rare words cannot be hot keys in the training texts. Adaptive query execution handles skew in other texts.
        known_rare = partial_scores.select("row", F.explode("rare").alias("word")).join(
            self.rare_counts, "word"
        )
        rare_stats = known_rare.groupBy("row").agg(
            F.count("*").alias("n_seen"),
            F.sum(F.log10(F.col("count") + 1)).alias("seen"),
        )
        # With no training texts, the end token is also unseen and gets no mass of its own in the unigram model.
        total_mass = self.masses.sum() - (self.counts[END] == 0)
        score = (
            F.col("outcome_score")
            + F.col("seen")
            - F.col("n_rare") * math.log10(self.masses[RARE])
        )
        return (
            partial_scores.join(rare_stats, "row", "left")
            .fillna(0, ["n_seen", "seen"])
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_frequent") + F.col("n_seen")).alias("n_known"),
                F.lit(self.train_tokens).cast("long").alias("train_tokens"),
                (
                    F.col("frequent")
                    + F.col("seen")
                    - F.col("n_tokens") * math.log10(total_mass)
                ).alias("base_score"),
                score.alias("score"),
                F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
            )
        )

    def _score_outcomes(self, documents: DataFrame) -> DataFrame:
        """Compute each text's partial scores, and list its rare words so that their counts can be joined later."""
        vocabulary = self.vocabulary
        network = self.network
        log_masses = np.log10(self.counts + 1.0)
        log_masses[RARE] = 0

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_ids = batch["doc_id"]
                for words in _tokenize_lowercase(batch["text"]):
                    tokens = _to_token_ids(words, vocabulary)
                    lengths = words.counts + 1
                    offsets = np.r_[0, np.cumsum(lengths)]
                    token_log_masses = log_masses.take(tokens)
                    rare_indices = np.flatnonzero(tokens[tokens != END] == RARE)
                    rare_offsets = np.searchsorted(rare_indices, words.bounds)
                    columns = {
                        "doc_id": doc_ids[: len(lengths)],
                        "n_tokens": lengths,
                        "n_frequent": sum_runs(token_log_masses > 0, offsets),
                        "n_rare": np.diff(rare_offsets),
                        "frequent": sum_runs(token_log_masses, offsets),
                        "outcome_score": sum_runs(
                            network.log_probabilities(tokens, lengths), offsets
                        )
                        / math.log(10),
                        "rare": pa.ListArray.from_arrays(
                            rare_offsets,
                            words.strings().take(rare_indices).cast(pa.string()),
                        ),
                    }
                    yield pa.record_batch(columns)
                    doc_ids = doc_ids[len(lengths) :]

        count_schema = "doc_id long, n_tokens long, n_frequent long, n_rare long"
        return documents.mapInArrow(
            score_partition,
            f"{count_schema}, frequent double, outcome_score double, rare array<string>",
        )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _tokenize_lowercase(batch["text"]):
                distinct_words, counts = pc.value_counts(words.strings()).flatten()
                yield pa.record_batch(
                    {"word": distinct_words.cast(pa.string()), "count": counts}
                )

    return (
        texts.mapInArrow(count_partition, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _most_frequent_words(word_counts: DataFrame, k: int) -> pa.Table:
    """Return the top `k` words, filtering by count first so that partitions don't all send their top k to one task."""
    histogram = (
        word_counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .take(k)
    )
    cumulative = zip(histogram, accumulate(bucket.words for bucket in histogram))
    threshold = next(
        (bucket["count"] for bucket, num_words in cumulative if num_words >= k), 0
    )
    return (
        word_counts.filter(F.col("count") >= threshold)
        .orderBy(F.desc("count"), "word")
        .limit(k)
        .toArrow()
    )


def _encode(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _tokenize_lowercase(batch["text"]):
                offsets = words.bounds + np.arange(len(words.bounds))
                yield pa.record_batch(
                    {
                        "tokens": pa.ListArray.from_arrays(
                            offsets, _to_token_ids(words, vocabulary)
                        )
                    }
                )

    return texts.mapInArrow(encode_partition, "tokens array<int>")


def _compute_gradient(encoded: DataFrame, network: MaxEnt) -> np.ndarray:
    def accumulate_gradient(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gradient = network.new_gradient()
        for batch in batches:
            for start in range(0, len(batch), 256):
                sequences = batch["tokens"][start : start + 256]
                network.add_gradient(
                    gradient,
                    sequences.flatten().to_numpy(),
                    sequences.value_lengths().to_numpy(),
                )
        yield to_blocks(gradient)

    return sum_blocks(
        encoded.mapInArrow(accumulate_gradient, BLOCK_SCHEMA),
        network.new_gradient().shape,
        np.float32,
    )


def _train(
    texts: DataFrame, model: LanguageModel, settings: LanguageModelSettings
) -> MaxEnt:
    weights = np.zeros(
        (len(settings.features), 2**settings.hash_bits, CLASS_SIZE), dtype=np.float32
    )
    network = MaxEnt(WordClasses.fit(model.masses), settings.features, weights)
    num_tasks = max(
        math.ceil(model.train_tokens / settings.steps / settings.task_tokens), 1
    )
    curvature = settings.damping
    max_weight = _MAX_LOGIT / len(settings.features)
    with temporary_tables():
        batch_number = F.pmod(F.xxhash64("tokens"), F.lit(settings.steps))
        batches = materialize(
            _encode(texts, model.vocabulary).withColumn("batch", batch_number),
            partition_by="batch",
        )
        for step in range(settings.epochs * settings.steps):
            batch = (
                batches.filter(F.col("batch") == step % settings.steps)
                .select("tokens")
                .coalesce(num_tasks)
            )
            gradient, batch_curvature, _ = np.split(
                _compute_gradient(batch, network), [CLASS_SIZE, CLASS_SIZE + 1], axis=2
            )
            curvature = curvature + batch_curvature
            # Curvature is measured before the step, so add the gradient magnitude to the divisor to avoid overshooting.
            np.clip(
                weights - settings.rate * gradient / (curvature + np.abs(gradient) / 2),
                -max_weight,
                max_weight,
                out=weights,
            )
    return network


def fit_language_model(
    documents: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Fit on all tokens in the `text` column, including duplicates. Partitioning affects only rounding."""
    texts = documents.select("text")
    word_counts = materialize(_count_words(texts))
    num_distinct, total_words = word_counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    is_short = F.octet_length("word") <= _MAX_OUTCOME_BYTES
    eligible = word_counts.filter(is_short & (F.col("count") >= settings.min_count))
    # Sort alphabetically so that words in the same class tend to share a stem and a language.
    top_words = _most_frequent_words(eligible, settings.vocabulary_size).sort_by("word")
    counts = top_words["count"].to_numpy()
    model = LanguageModel(
        vocabulary=top_words["word"].combine_chunks().cast(pa.large_string()),
        counts=np.r_[texts.count(), total_words - counts.sum(), counts],
        rare_counts=word_counts.filter(
            ~is_short | (F.col("count") <= int(counts.min(initial=total_words)))
        ),
        distinct_rare=num_distinct - len(counts),
    )
    return replace(model, network=_train(texts, model, settings))
