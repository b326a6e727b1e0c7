"""Turning readings into the unscaled features of one or several recipes."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wearline.arrays import (
    matrix_to_list_array,
    list_array_to_matrix,
    to_matrix,
    to_nullable_array,
    rebatch_by_segment,
)
from wearline.functions.numbers import finite_or_null_sql
from wearline.operators.columns import aliased_columns, with_sql_columns
from wearline.operators.moments import (
    backfill,
    compute_running_minima,
    compute_running_totals,
    compute_rolling_moments,
)
from wearline.operators.series import Series, in_segment_order, drop_overlap_rows
from wearline.operators.skew import broadcast_if_small
from wearline.recipes import (
    BACKFILLED_STD,
    EXPANDING_MEAN,
    WINDOW_MEAN,
    WINDOW_STD,
    ZERO_FILLED_STD,
    DerivedFeatures,
    Recipe,
    get_shared_window,
)
from wearline.schema import CHANNELS, KEYS_NOT_NULL, SENSORS
from wearline.sources.folders import materialize

# What a segment's first row may say about the rest of its unit: the sums, counts and extremes of all
# earlier values, the first standard deviations defined after the segment, and the unit's highest cycle.
# Other rows hold these blanks: Spark's Arrow writer takes quadratic time over a run of null arrays.
_CONTEXT_COLUMNS = {
    "totals": "cast(array() AS array<double>)",
    "next_std": "cast(array() AS array<double>)",
    "last_cycle": "int(null)",
}

_UNIT_SEGMENTS_WINDOW = "PARTITION BY unit_number ORDER BY segment"
_PRECEDING_SEGMENTS_WINDOW = (
    f"{_UNIT_SEGMENTS_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

# How rows get into segment order: in_segment_order, or a function that takes the same arguments.
ArrangeFn = Callable[..., DataFrame]
RowSelector = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Score(NamedTuple):
    """A double that `function` makes of each row's `inputs`, in the same Python worker that computes the features.

    A column function would start a second worker for every task, and have all features sent through the JVM to it.
    Given `wanted`, only the rows that it picks by their cycles and last cycles are scored and returned.
    """

    name: str
    inputs: tuple[str, ...]
    function: Callable[..., pa.Array]
    wanted: RowSelector | None = None

    def of(self, features: pa.RecordBatch, keep: list[str]) -> pa.RecordBatch:
        if self.wanted is not None:
            features = features.filter(
                self.wanted(
                    features["cycle"].to_numpy(), features["last_cycle"].to_numpy()
                )
            )
        return features.select(keep).append_column(
            self.name, self.function(*features.select(self.inputs).columns)
        )


def clean_readings(readings: DataFrame, *recipes: Recipe) -> DataFrame:
    """Readings that have a unit and a cycle, with non-finite values as null.

    Given recipes, the channels that none of them reads are dropped.
    """
    unused = [
        channel
        for channel in CHANNELS
        if recipes and all(channel in recipe.dropped for recipe in recipes)
    ]
    keyed = readings.filter(KEYS_NOT_NULL).drop(*unused)
    return with_sql_columns(
        keyed,
        {name: finite_or_null_sql(name) for name in keyed.columns if name in CHANNELS},
    )


def build_unit_series(readings: DataFrame, *recipes: Recipe) -> Series:
    """The usable readings as one series per unit, by cycle and then by place in the file."""
    return Series.of(
        clean_readings(readings, *recipes), "unit_number", "cycle", "line_no"
    )


def compute_window_features(
    series: Series,
    *recipes: Recipe,
    arrange: ArrangeFn = in_segment_order,
    score: Score | None = None,
) -> DataFrame:
    """Every reading with the recipes' features, or else their `score`, and its unit's `last_cycle`, in one shuffle."""
    return drop_overlap_rows(
        compute_segment_features(series, *recipes, arrange=arrange, score=score)
    )


def compute_segment_features(
    series: Series,
    *recipes: Recipe,
    lead_in: int = 0,
    arrange: ArrangeFn = in_segment_order,
    score: Score | None = None,
) -> DataFrame:
    """As window_features, but still in segment order, with correct features on lead_in borrowed rows.

    Readings that have a `totals` column are resumable: the unit's first row gives the totals of a
    past that is no longer at hand, and each output row gets the totals before it. Any suffix of the
    output can therefore stand in for the whole history later.
    """
    derived = {
        name: source for recipe in recipes for name, source in recipe.derived.items()
    }
    window = get_shared_window(*recipes)
    reach = window - 1 + lead_in
    rows = series.segments(reach)
    keep = [*rows.columns, "last_cycle"]
    if series.long is not None:
        rows = rows.unionByName(
            _build_context_rows(series, derived, window, reach),
            allowMissingColumns=True,
        )
    return _add_window_statistics(
        arrange(rows, "unit_number", *series.order), derived, window, keep, score
    )


def _required_sensors(derived: DerivedFeatures) -> list[str]:
    used = {sensor for sensor, _ in derived.values()}
    return [sensor for sensor in SENSORS if sensor in used]


def _required_statistics(derived: DerivedFeatures) -> set[str]:
    return {statistic for _, statistic in derived.values()}


def _build_context_rows(
    series: Series, derived: DerivedFeatures, window: int, reach: int
) -> DataFrame:
    """One row per segment of a long unit that holds only context. Having no cycle, it sorts first."""
    sensors = _required_sensors(derived)
    statistics = _required_statistics(derived)
    rows = series.long_segments(reach)
    summary = ["max(cycle) AS last_cycle"]
    context = ["max(last_cycle) OVER (PARTITION BY unit_number) AS last_cycle"]

    if EXPANDING_MEAN in statistics:
        # Rows that the next segment borrows are left for it to add up.
        rows = rows.selectExpr(
            "*",
            f"position < (segment + 1) * {series.segment_rows} - {reach} AS is_counted",
        )
        kinds = ("sum", "count", "min", "-max")
        parts = [
            f"{kind}({sensor}) FILTER (WHERE is_counted)"
            for kind in kinds
            for sensor in sensors
        ]
        summary.append(f"array({', '.join(parts)}) AS parts")
        resumed = (
            "max(totals) FILTER (WHERE position = 0)"
            if "totals" in rows.columns
            else _CONTEXT_COLUMNS["totals"]
        )
        summary.append(f"{resumed} AS opening")
        opening = f"get(first(opening) OVER ({_UNIT_SEGMENTS_WINDOW}), {{0}})"
        added = f"nvl(sum(parts[{{0}}]) OVER ({_PRECEDING_SEGMENTS_WINDOW}), 0) + nvl({opening}, 0)"
        least = (
            f"least(min(parts[{{0}}]) OVER ({_PRECEDING_SEGMENTS_WINDOW}), {opening})"
        )
        totals = (
            (added if 2 * index < len(parts) else least).format(index)
            for index in range(len(parts))
        )
        context.append(f"array({', '.join(totals)}) AS totals")

    summaries = rows.groupBy("unit_number", "segment").agg(*map(F.expr, summary))
    if (
        BACKFILLED_STD in statistics
        and (first_stds := _get_backfill_stds(series, sensors, window)) is not None
    ):
        summaries = summaries.join(first_stds, ["unit_number", "segment"], "left")
        following = (
            f"lead({sensor}_first_std) IGNORE NULLS OVER ({_UNIT_SEGMENTS_WINDOW})"
            for sensor in sensors
        )
        context.append(f"array({', '.join(following)}) AS next_std")
    return materialize(
        summaries.selectExpr("unit_number", "segment", "true AS borrowed", *context)
    )


def _get_backfill_stds(
    series: Series, sensors: list[str], window: int
) -> DataFrame | None:
    """The first defined standard deviations of the segments that begin during a sensor outage, if any do.

    Only then can rows at the end of the segment before be waiting for a value to be filled back.
    """
    size = series.segment_rows
    segment = ["unit_number", "segment"]
    last_frames = series.long.filter(f"position % {size} >= {size - window}")
    lacks_values = " OR ".join(f"count({sensor}) < 2" for sensor in sensors)
    in_outage = (
        last_frames.groupBy(
            "unit_number", F.expr(f"position div {size} + 1 AS segment")
        )
        .agg(F.expr(f"{lacks_values} AS lacks_values"))
        .filter("lacks_values")
    )
    if not (count := in_outage.count()):
        return None
    rows = series.long_segments(window - 1).join(
        broadcast_if_small(in_outage, count), segment, "left_semi"
    )
    stds = {f"{sensor}_first_std": (sensor, WINDOW_STD) for sensor in sensors}
    rows = in_segment_order(rows, "unit_number", *series.order)
    rows = _add_window_statistics(
        rows, stds, window, [*segment, "position", "borrowed"]
    ).filter("NOT borrowed")
    firsts = {
        name: f"min_by({name}, position) FILTER (WHERE {name} IS NOT NULL)"
        for name in stds
    }
    return rows.groupBy(*segment).agg(*aliased_columns(firsts))


def _add_window_statistics(
    segments: DataFrame,
    derived: DerivedFeatures,
    window: int,
    keep: list[str],
    score: Score | None = None,
) -> DataFrame:
    """Append the derived features to the `keep` columns of rows in segment order. A score replaces all features."""
    blanks = {
        name: f"nvl({name}, {blank})" if name in segments.columns else blank
        for name, blank in _CONTEXT_COLUMNS.items()
    }
    segments = with_sql_columns(segments, blanks)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lengths in rebatch_by_segment(batches):
            columns = dict(zip(batch.schema.names, batch.columns))
            columns |= _compute_batch_statistics(batch, lengths, derived, window, keep)
            result = pa.record_batch(
                {name: columns[name] for name in (*keep, *derived)}
            )
            yield (
                result.filter(batch["cycle"].is_valid())
                if batch["cycle"].null_count
                else result
            )

    def schema(kept: list[str], added: list[str]) -> StructType:
        fields = [segments.schema[name] for name in kept] + [
            StructField(name, DoubleType()) for name in added
        ]
        return StructType(fields).toNullable()

    if score is None:
        return segments.mapInArrow(compute, schema(keep, list(derived)))
    keys = [name for name in keep if name not in CHANNELS]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (score.of(features, keys) for features in compute(batches))

    # Plans show a step under the name of its function.
    scored.__name__ = score.function.__name__
    return segments.mapInArrow(scored, schema(keys, [score.name]))


def _compute_expanding_means(
    values: np.ndarray, lengths: np.ndarray, opening: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's mean so far, and the totals behind it: sums, counts, minima and negated maxima.

    A mean is kept between the extremes, so that rounding gives a constant sensor no range for a scaler to blow up.
    """
    added, least = np.split(opening, 2, axis=1)
    least = np.where(np.tile(added[:, len(values) :], 2) > 0, least, np.inf)
    signed = np.vstack([values, -values])
    totals = np.vstack(
        [
            compute_running_totals(values, lengths, added),
            compute_running_minima(signed, lengths, least),
        ]
    )
    sums, counts, low, negated_high = np.split(totals, 4)
    return (
        np.clip(sums / np.where(counts > 0, counts, np.nan), low, -negated_high),
        totals,
    )


def _compute_batch_statistics(
    batch: pa.RecordBatch,
    lengths: np.ndarray,
    derived: DerivedFeatures,
    window: int,
    keep: list,
) -> dict:
    """The computed columns of one batch of whole segments."""
    sensors = _required_sensors(derived)
    wanted = _required_statistics(derived)
    ends = np.cumsum(lengths)
    context = batch.select(list(_CONTEXT_COLUMNS)).take(ends - lengths)
    last_cycles = pc.coalesce(context["last_cycle"], batch["cycle"].take(ends - 1))
    columns = {
        "last_cycle": last_cycles.take(np.repeat(np.arange(len(lengths)), lengths))
    }

    values = to_matrix(batch[sensor] for sensor in sensors)
    mean, std = compute_rolling_moments(values, lengths, window)
    found = {
        WINDOW_MEAN: mean,
        WINDOW_STD: std,
        ZERO_FILLED_STD: np.where(np.isnan(std), 0.0, std),
    }
    if BACKFILLED_STD in wanted:
        found[BACKFILLED_STD] = backfill(
            std, lengths, list_array_to_matrix(context["next_std"], len(sensors))
        )
    if EXPANDING_MEAN in wanted:
        opening = list_array_to_matrix(context["totals"], 4 * len(sensors))
        found[EXPANDING_MEAN], totals = _compute_expanding_means(
            values, lengths, opening
        )
        if "totals" in keep:
            before = np.roll(totals.T, 1, axis=0)
            before[ends - lengths] = opening
            columns["totals"] = matrix_to_list_array(before)

    for name, (sensor, statistic) in derived.items():
        columns[name] = to_nullable_array(found[statistic][sensors.index(sensor)])
    return columns


def get_last_n_rows(rows: DataFrame, count: int, *order: str) -> DataFrame:
    """Each unit's last rows, with `recency` 1 on the very last. Spark cuts them down before the shuffle."""
    newest_first = Window.partitionBy("unit_number").orderBy(*map(F.desc, order))
    return rows.withColumn("recency", F.row_number().over(newest_first)).filter(
        f"recency <= {count}"
    )


def compute_latest_features(
    readings: DataFrame, *recipes: Recipe, tie_break: str = "line_no"
) -> DataFrame:
    """Each unit's last reading with its features, and the number of the unit's `readings`.

    The last row needs only the unit's totals and one frame of rows, and both shrink before the
    shuffle, so this is far cheaper than computing window_features and keeping one row per unit.
    """
    rows = clean_readings(readings, *recipes)
    of_life = ["count(*) AS readings"]
    of_frame = [
        f"max(if(recency = 1, {name}, null)) AS {name}"
        for name in rows.columns
        if name != "unit_number"
    ]
    for recipe in recipes:
        for name, (sensor, statistic) in recipe.derived.items():
            value = (
                f"avg({sensor})"
                if statistic in (EXPANDING_MEAN, WINDOW_MEAN)
                else f"nvl(stddev_samp({sensor}), 0)"
            )
            (of_life if statistic == EXPANDING_MEAN else of_frame).append(
                f"{value} AS {name}"
            )
    frames = get_last_n_rows(rows, get_shared_window(*recipes), "cycle", tie_break)
    frames = frames.groupBy("unit_number").agg(*map(F.expr, of_frame))
    return frames.join(
        rows.groupBy("unit_number").agg(*map(F.expr, of_life)), "unit_number"
    )


def compute_stateless_features(readings: DataFrame, recipe: Recipe) -> DataFrame:
    """Stand-in features for a reading seen on its own: every mean is the value and every deviation is 0."""
    stand_ins = {
        name: sensor if statistic in (EXPANDING_MEAN, WINDOW_MEAN) else "0D"
        for name, (sensor, statistic) in recipe.derived.items()
    }
    return with_sql_columns(readings, stand_ins)
