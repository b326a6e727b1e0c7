"""Min-max scaling with ranges that are fitted once and saved with the feature order."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from wearline.functions.numbers import double_sql
from wearline.operators.columns import with_sql_columns
from wearline.recipes import RECIPES, WINDOW_ROWS, Recipe


@dataclass(frozen=True, eq=False)
class Scaler:
    """Maps x to (x - low) / (high - low) without clipping. Nulls are preserved.

    A zero range is treated as 1, so a constant feature scales to 0 (MLlib's scaler would give 0.5). A
    feature that was entirely null during fitting has NaN bounds and scales to null.
    """

    recipe: str
    features: tuple[str, ...]
    low: np.ndarray
    high: np.ndarray
    window_rows: int = WINDOW_ROWS

    @property
    def feature_recipe(self) -> Recipe:
        """The recipe that generates these features, with the window size used during fitting."""
        return RECIPES[self.recipe].with_window(self.window_rows)

    @property
    def span(self) -> np.ndarray:
        return np.where(self.high == self.low, 1.0, self.high - self.low)

    def scale(self, values: np.ndarray) -> np.ndarray:
        """Scale a (features, rows) matrix inside a task."""
        return (values - self.low[:, None]) / self.span[:, None]

    @classmethod
    def identity_for(cls, recipe: str, features: tuple[str, ...]) -> "Scaler":
        return cls(recipe, features, np.zeros(len(features)), np.ones(len(features)))

    def identity(self) -> "Scaler":
        """Return a no-op scaler with the same features, for rows that are already scaled."""
        return replace(
            self.identity_for(self.recipe, self.features), window_rows=self.window_rows
        )


def fit_scaler(features_df: DataFrame, recipe: Recipe) -> Scaler:
    """Fit a scaler by computing every feature's min and max in a single aggregation."""
    bounds = features_df.selectExpr(
        *(f"{agg}({name})" for agg in ("min", "max") for name in recipe.features)
    ).first()
    low, high = np.array(bounds, dtype=np.float64).reshape(2, -1)
    return Scaler(recipe.name, recipe.features, low, high, recipe.window_rows)


def scale_features(features_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace the feature columns with their scaled values."""
    ranges = zip(
        scaler.features, map(double_sql, scaler.low), map(double_sql, scaler.span)
    )
    return with_sql_columns(
        features_df, {name: f"({name} - {low}) / {span}" for name, low, span in ranges}
    )
