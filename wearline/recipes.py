"""Feature recipes that define a model's input channels and per-sensor statistics.

A recipe is saved with every model, so training, batch scoring and live scoring build the same
features under the same names and in the same order.
"""

from dataclasses import dataclass, replace

from wearline.schema import CHANNELS, SENSORS

WINDOW_ROWS = 20
SEQUENCE_ROWS = 10

# Statistics ignore missing values, and their window frames are measured in rows rather than cycles.
EXPANDING_MEAN = "life_mean"  # cumulative mean per unit
WINDOW_MEAN = "window_mean"  # rolling mean over the recipe's window
WINDOW_STD = (
    "window_std"  # rolling sample standard deviation, null with fewer than two values
)
ZERO_FILLED_STD = "zeroed_std"  # WINDOW_STD with nulls replaced by 0
BACKFILLED_STD = "backfilled_std"  # WINDOW_STD backfilled from the unit's next non-null value, defaulting to 0

# Maps each derived feature name to its (sensor, statistic) pair.
DerivedFeatures = dict[str, tuple[str, str]]


@dataclass(frozen=True)
class Recipe:
    """The channels to drop and the (column suffix, statistic) pairs to compute for each remaining sensor.

    If `fills_nulls` is set, models are trained with missing feature values replaced by 0.
    """

    name: str
    dropped: tuple[str, ...]
    statistics: tuple[tuple[str, str], ...]
    fills_nulls: bool = False
    window_rows: int = WINDOW_ROWS

    @property
    def channels(self) -> tuple[str, ...]:
        return tuple(channel for channel in CHANNELS if channel not in self.dropped)

    @property
    def sensors(self) -> tuple[str, ...]:
        return tuple(sensor for sensor in SENSORS if sensor not in self.dropped)

    @property
    def derived(self) -> DerivedFeatures:
        return {
            f"{sensor}_{suffix}": (sensor, statistic)
            for sensor in self.sensors
            for suffix, statistic in self.statistics
        }

    @property
    def features(self) -> tuple[str, ...]:
        """All feature names, in model input order."""
        return (*self.channels, *self.derived)

    def with_window(self, window_rows: int) -> "Recipe":
        if window_rows < 2:
            raise ValueError(f"A window needs at least 2 rows, not {window_rows}.")
        return replace(self, window_rows=window_rows)

    def without_lookahead(self) -> "Recipe":
        """Return a copy that zero-fills instead of backfilling, since a live stream cannot see future rows."""
        statistics = tuple(
            (suffix, ZERO_FILLED_STD if statistic == BACKFILLED_STD else statistic)
            for suffix, statistic in self.statistics
        )
        return replace(self, statistics=statistics)


def get_shared_window(*recipes: Recipe) -> int:
    """Return the recipes' common window size, raising ValueError if the sizes differ."""
    if len(window_sizes := {recipe.window_rows for recipe in recipes}) > 1:
        raise ValueError(
            f"Recipes with windows of {sorted(window_sizes)} rows cannot be computed together."
        )
    return min(window_sizes, default=WINDOW_ROWS)


def merge_recipes(*recipes: Recipe) -> Recipe:
    """Combine the recipes into one that covers all of their features."""
    dropped = tuple(
        channel
        for channel in CHANNELS
        if all(channel in recipe.dropped for recipe in recipes)
    )
    statistics = tuple(
        dict.fromkeys(pair for recipe in recipes for pair in recipe.statistics)
    )
    return Recipe(
        "combined", dropped, statistics, window_rows=get_shared_window(*recipes)
    )


# The dropped channels are constant or near-constant over a unit's lifetime.
EXPANDING = Recipe(
    name="expanding",
    dropped=(
        "op_setting_3",
        "sensor_1",
        "sensor_5",
        "sensor_10",
        "sensor_16",
        "sensor_18",
        "sensor_19",
    ),
    statistics=(("roll_mean", EXPANDING_MEAN), ("roll_std", BACKFILLED_STD)),
)
ROLLING = Recipe(
    name="rolling",
    dropped=(
        "sensor_1",
        "sensor_5",
        "sensor_6",
        "sensor_10",
        "sensor_16",
        "sensor_18",
        "sensor_19",
    ),
    statistics=(("mean", WINDOW_MEAN), ("std", ZERO_FILLED_STD)),
    fills_nulls=True,
)
RECIPES = {recipe.name: recipe for recipe in (EXPANDING, ROLLING)}
