"""Heuristic labelling functions that vote on text quality, and a label model that estimates their accuracy."""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wearline.llm.logistic import log_softmax
from wearline.llm.stop_words import STOP_WORDS
from wearline.llm.texts import TokenizedTexts, reduce_runs, sum_runs

GOOD, ABSTAIN, BAD = 1, 0, -1

# Bit flags for character classes and word properties. A word's shape is the bitmask of those that apply.
(
    LOWER,
    UPPER,
    DIGIT,
    NON_ASCII,
    MARK,
    SYMBOL,
    ENDS_SENTENCE,
    DOUBLED_MARK,
    REPEAT,
    STOP,
) = (2**bit for bit in range(10))
_BYTES_BY_CHAR_CLASS = {
    LOWER: ascii_lowercase.encode(),
    UPPER: ascii_uppercase.encode(),
    DIGIT: digits.encode(),
    NON_ASCII: bytes(range(128, 256)),
    MARK: punctuation.encode(),
    SYMBOL: rb"#$%&*<>\^{|}~",
}
_CHAR_CLASS_TABLE = bytes(
    sum(flag for flag, members in _BYTES_BY_CHAR_CLASS.items() if byte in members)
    for byte in range(256)
)


class TextProfile:
    """Word hashes, word shapes and per-text statistics for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedTexts(texts)
        self.hashes = words.hashes()
        self.owners = words.text_numbers()
        self._traits = np.frombuffer(
            words.data.tobytes().translate(_CHAR_CLASS_TABLE), dtype=np.uint8
        )
        last_idx = words.offsets[1:] - 1
        doubled = (
            (words.lengths > 1)
            & (self._traits[last_idx] & MARK > 0)
            & (words.data[last_idx] == words.data[last_idx - 1])
        )
        self.shapes = reduce_runs(np.bitwise_or, self._traits, words.offsets).astype(
            np.int64
        )
        self.shapes += DOUBLED_MARK * doubled + ENDS_SENTENCE * (
            np.isin(words.data[last_idx], list(b".?!")) & ~doubled
        )
        self.shapes += STOP * pc.is_in(words.strings(), pa.array(STOP_WORDS)).to_numpy(
            zero_copy_only=False
        )
        self.shapes[1:] += REPEAT * (
            (self.hashes[1:] == self.hashes[:-1])
            & (self.owners[1:] == self.owners[:-1])
        )
        word_keys, self._kind_counts = np.unique(
            self.owners << 40 | (self.hashes >> 24).view(np.int64), return_counts=True
        )
        self._kind_bounds = np.searchsorted(word_keys >> 40, np.arange(len(texts) + 1))
        self._divisors = np.maximum(words.counts, 1)

    def share(self, wanted: int = 0, unwanted: int = 0) -> np.ndarray:
        """Return the fraction of words that have all the `wanted` flags and none of the `unwanted` flags."""
        return self._per_word(self.shapes & (wanted | unwanted) == wanted)

    def word_length(self) -> np.ndarray:
        return self._per_word(self.words.lengths)

    def marks_per_word(self) -> np.ndarray:
        return (
            sum_runs(self._traits & MARK > 0, self.words.offsets[self.words.bounds])
            / self._divisors
        )

    def variety(self) -> np.ndarray:
        """Return lexical diversity as the log type-token ratio. For prose it varies little with text length."""
        return np.log1p(np.diff(self._kind_bounds)) / np.log1p(self._divisors)

    def top_word_share(self) -> np.ndarray:
        return (
            reduce_runs(np.maximum, self._kind_counts, self._kind_bounds)
            / self._divisors
        )

    def _per_word(self, values: np.ndarray) -> np.ndarray:
        return sum_runs(values, self.words.bounds) / self._divisors


@dataclass(frozen=True)
class LabellingFunction:
    """Votes GOOD if the metric computed by `figure` is within [low, high], and BAD otherwise.

    It abstains on texts with fewer than `min_words` words and, if `latin_only`, on texts mostly in a non-Latin script.
    """

    name: str
    figure: Callable[[TextProfile], np.ndarray]
    min_words: int
    low: float = 0.0
    high: float = np.inf
    latin_only: bool = False

    def vote(self, profile: TextProfile) -> np.ndarray:
        metric = self.figure(profile)
        is_applicable = profile.words.counts >= self.min_words
        if self.latin_only:
            is_applicable &= profile.share(NON_ASCII, LOWER | UPPER) < 0.5
        return np.where(
            is_applicable,
            np.where((self.low <= metric) & (metric <= self.high), GOOD, BAD),
            ABSTAIN,
        )


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbols", lambda profile: profile.share(SYMBOL), min_words=1, high=0.25
    ),
    LabellingFunction(
        "doubled marks",
        lambda profile: profile.share(DOUBLED_MARK),
        min_words=1,
        high=0.3,
    ),
    LabellingFunction("punctuation", TextProfile.marks_per_word, min_words=2, high=1.0),
    LabellingFunction(
        "shouting", lambda profile: profile.share(UPPER, LOWER), min_words=2, high=0.5
    ),
    LabellingFunction(
        "no letters",
        lambda profile: profile.share(unwanted=LOWER | UPPER | NON_ASCII),
        min_words=2,
        high=0.35,
    ),
    LabellingFunction(
        "stutter", lambda profile: profile.share(REPEAT), min_words=3, high=0.3
    ),
    LabellingFunction("variety", TextProfile.variety, min_words=4, low=0.78),
    LabellingFunction(
        "one word dominates", TextProfile.top_word_share, min_words=12, high=0.3
    ),
    LabellingFunction(
        "word length",
        TextProfile.word_length,
        min_words=12,
        low=2.0,
        high=14.0,
        latin_only=True,
    ),
    LabellingFunction(
        "stop words",
        lambda profile: profile.share(STOP),
        min_words=30,
        low=0.04,
        high=0.8,
        latin_only=True,
    ),
    LabellingFunction(
        "sentences",
        lambda profile: profile.share(ENDS_SENTENCE),
        min_words=60,
        low=0.004,
        high=0.5,
        latin_only=True,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """A latent class model of the labelling functions' votes (Dawid and Skene, 1979).

    `shares` holds the class priors, and `objections` the probability that each function votes BAD on each class.
    Different types of bad text trigger different functions, so a single bad class would fit only the most common type.
    A class is bad if two or more functions usually vote BAD on it, so one faulty function cannot reject a class.
    """

    shares: np.ndarray
    objections: np.ndarray

    @property
    def is_good(self) -> np.ndarray:
        return (self.objections > 0.5).sum(axis=1) < 2

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function when it does not abstain."""
        return self.shares @ np.where(
            self.is_good[:, None], 1 - self.objections, self.objections
        )

    def kinds(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior over latent classes for each vote vector. Abstentions are ignored."""
        log_likelihood = (votes == BAD) @ np.log(self.objections.T) + (
            votes == GOOD
        ) @ np.log1p(-self.objections.T)
        return np.exp(log_softmax(log_likelihood + np.log(self.shares)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each vote vector."""
        return self.kinds(votes) @ self.is_good


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote vectors, weighted by their text counts.

    The initial model has one common class that rarely gets a BAD vote, plus one rare class per labelling function that
    the function detects. It also acts as a prior worth a few pseudo-counts, which stabilizes estimates on small inputs.
    """
    pseudo_count, n_labellers = 5, votes.shape[1]
    prior = model = LabelModel(
        np.r_[0.9, np.full(n_labellers, 0.1 / n_labellers)],
        np.vstack([np.full(n_labellers, 0.02), 0.3 + 0.6 * np.eye(n_labellers)]),
    )
    for _ in range(max_iterations):
        class_probs = model.kinds(votes)
        soft_counts = class_probs.T * counts
        model = LabelModel(
            (soft_counts.sum(axis=1) + pseudo_count * prior.shares)
            / (counts.sum() + pseudo_count),
            (soft_counts @ (votes == BAD) + pseudo_count * prior.objections)
            / (soft_counts @ (votes != ABSTAIN) + pseudo_count),
        )
        if np.allclose(model.kinds(votes), class_probs, rtol=0, atol=1e-6):
            break
    return model
