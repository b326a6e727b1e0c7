"""Probabilities and gradients for a hashed maximum-entropy model of token sequences, batched within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wearline.arrays import positions_in_segment
from wearline.llm.word_classes import CLASS_SIZE, WordClasses

_TOKEN_BATCH_SIZE = 2**15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ONES = np.ones(CLASS_SIZE, dtype=np.float32)


@dataclass(frozen=True)
class MaxEnt:
    """A hierarchical softmax model: a token's probability is the product of one softmax per class on its path.

    Each of the `features` lists the lags of its context tokens: (1,) gives bigrams, (1, 2) trigrams, and (2,)
    skip-grams. A feature's context is hashed with the class to a row of that feature's table in `weights`, and those
    rows are added to the class's log priors. With zero weights the model therefore reduces to the unigram model.
    """

    classes: WordClasses
    features: tuple[tuple[int, ...], ...]
    weights: np.ndarray

    def _contexts(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return context hashes of shape (features, tokens). Positions before the start of a text are zero-padded."""
        positions = positions_in_segment(lengths)
        token_codes = tokens.astype(np.uint32) + 1
        lagged = {
            lag: np.roll(token_codes, lag) * (positions >= lag)
            for lag in set().union(*self.features)
        }
        contexts = np.ones((len(self.features), len(tokens)), dtype=np.uint32)
        for context, lags in zip(contexts, self.features):
            for lag in lags:
                context += lagged[lag]
                context *= _HASH_MULTIPLIER
                context ^= context >> 15
        return contexts

    def _softmaxes(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (token positions, weight rows, target slots, unnormalised probabilities of all slots)."""
        contexts = self._contexts(tokens, lengths)
        shift = 33 - self.weights.shape[1].bit_length()
        for start in range(0, len(tokens), _TOKEN_BATCH_SIZE):
            for positions, classes, slots in self.classes.choices(
                tokens[start : start + _TOKEN_BATCH_SIZE]
            ):
                positions = start + positions
                hashes = (
                    contexts.take(positions, axis=1) + classes.view(np.uint32)
                ) * _HASH_MULTIPLIER
                rows = (hashes >> shift).astype(np.intp)
                logits = self.classes.log_shares.take(classes, axis=0)
                for table, feature_rows in zip(self.weights, rows):
                    logits += table.take(feature_rows, axis=0)
                yield positions, rows, slots, np.exp(logits, out=logits)

    def log_probabilities(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log of each token's probability, for concatenated texts of the given lengths."""
        probabilities = np.ones(len(tokens))
        for positions, _, slots, scores in self._softmaxes(tokens, lengths):
            probabilities[positions] *= scores[np.arange(len(slots)), slots] / (
                scores @ _ONES
            )
        return np.log(probabilities)

    def new_gradient(self) -> np.ndarray:
        """Return a zeroed buffer shaped like the weights plus two slots per row, the first for the row's curvature."""
        return np.zeros((*self.weights.shape[:2], CLASS_SIZE + 2), dtype=np.float32)

    def add_gradient(
        self, gradient: np.ndarray, tokens: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Accumulate the gradient of the texts' negative log likelihood, and a bound on its curvature, in place.

        Scatter-adds dominate the runtime, so slots are packed into complex numbers and added two at a time.
        """
        tables = gradient.view(np.complex64).reshape(len(gradient), -1)
        width = gradient.shape[2] // 2
        for _, rows, slots, probs in self._softmaxes(tokens, lengths):
            probs /= (probs @ _ONES)[:, None]
            pairs = np.empty((width, len(slots)), dtype=np.complex64)
            pairs[:-1] = probs.view(np.complex64).T
            max_probs = pairs[:-1].view(np.float32).max(axis=0)
            pairs[-1] = np.minimum(np.maximum(max_probs[::2], max_probs[1::2]), 0.5)
            pairs.view(np.float32)[
                slots >> 1, 2 * np.arange(len(slots)) + (slots & 1)
            ] -= 1
            for table, row_starts in zip(tables, rows * width):
                for offset, pair in enumerate(pairs):
                    np.add.at(table[offset:], row_starts, pair)
