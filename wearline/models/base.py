"""Base classes for all models."""

from dataclasses import dataclass, field, replace
from typing import Self

import numpy as np

from wearline.models.scaler import Scaler
from wearline.recipes import SEQUENCE_ROWS, Recipe


@dataclass(frozen=True, eq=False)
class Model:
    """Base model. It includes the scaler it was trained with, so it takes unscaled features as input."""

    name: str
    scaler: Scaler

    @property
    def recipe(self) -> Recipe:
        return self.scaler.feature_recipe

    def for_scaled_rows(self) -> Self:
        """Return a copy with an identity scaler, for already scaled features such as a prepared training table."""
        return replace(self, scaler=self.scaler.identity())


@dataclass(frozen=True, eq=False)
class Autoencoder(Model):
    """A model that reconstructs sequences. A step whose reconstruction error exceeds `threshold` raises an alarm."""

    threshold: float | None = field(default=None, kw_only=True)
    sequence_rows: int = field(default=SEQUENCE_ROWS, kw_only=True)

    def rebuild(self, sequences: np.ndarray) -> np.ndarray:
        """Encode and decode a batch of shape (step, feature, sequence)."""
        raise NotImplementedError

    def step_errors(self, sequences: np.ndarray) -> np.ndarray:
        """Return the mean squared reconstruction error over the features, with shape (sequence, step)."""
        return np.square(sequences - self.rebuild(sequences)).mean(axis=1).T
