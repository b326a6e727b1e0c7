"""Rolling and cumulative statistics over the sorted segments of one Arrow batch.

Spark re-aggregates the whole sliding window frame for every row. For fifteen standard deviations,
that costs about five times as much as the preceding shuffle and sort. These functions take a
(sensors, rows) matrix with NaN for missing values, and the lengths of its segments.
"""

import numpy as np

from wearline.arrays import positions_in_segment


def _merge_moments(
    recent: tuple, older: tuple, lag: int, position: np.ndarray
) -> tuple:
    """Merge each (count, mean, sum of squared deviations) in `recent` with the one `lag` rows earlier in `older`.

    Uses the pairwise update of Chan, Golub and LeVeque (1979). Unlike a difference of running sums, it
    gives exactly 0 for a constant sensor, and an outlier has no effect once it has left the window.
    """
    count, mean, m2 = recent
    in_segment = position >= lag
    older_count, older_mean, older_m2 = (
        np.where(in_segment, np.roll(moment, lag), 0.0) for moment in older
    )
    total_count = count + older_count
    delta = older_mean - mean
    mean_shift = delta * (older_count / np.maximum(total_count, 1.0))
    return total_count, mean + mean_shift, m2 + older_m2 + mean_shift * (delta * count)


def compute_rolling_moments(
    values: np.ndarray, lengths: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the rolling mean and sample standard deviation by window doubling. Undefined values are NaN."""
    position = positions_in_segment(lengths)
    means = np.empty_like(values)
    stds = np.empty_like(values)
    for sensor_idx, readings in enumerate(values):
        is_present = ~np.isnan(readings)
        row_moments = (
            is_present.astype(np.float64),
            np.where(is_present, readings, 0.0),
            np.zeros_like(readings),
        )
        moments, span = row_moments, 1
        for bit in f"{window_size:b}"[1:]:
            moments = _merge_moments(moments, moments, span, position)
            span = 2 * span
            if bit == "1":
                moments = _merge_moments(moments, row_moments, span, position)
                span = span + 1
        count, mean, m2 = moments
        means[sensor_idx] = np.where(count > 0, mean, np.nan)
        stds[sensor_idx] = np.sqrt(m2 / np.where(count > 1, count - 1, np.nan))
    return means, stds


def compute_running_totals(
    values: np.ndarray, lengths: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Return per-sensor cumulative sums stacked above cumulative counts, starting from each segment's `initial` totals."""
    is_present = ~np.isnan(values)
    totals = np.concatenate([np.where(is_present, values, 0.0), is_present])
    ends = np.cumsum(lengths)
    totals[:, ends - lengths] += initial.T
    for start, end in zip(ends - lengths, ends):
        np.cumsum(totals[:, start:end], axis=1, out=totals[:, start:end])
    return totals


def compute_running_minima(
    values: np.ndarray, lengths: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Return per-sensor cumulative minima, starting from each segment's `initial` minima; inf until a value is seen."""
    minima = np.where(np.isnan(values), np.inf, values)
    ends = np.cumsum(lengths)
    minima[:, ends - lengths] = np.minimum(minima[:, ends - lengths], initial.T)
    for start, end in zip(ends - lengths, ends):
        np.minimum.accumulate(minima[:, start:end], axis=1, out=minima[:, start:end])
    return minima


def backfill(
    values: np.ndarray, lengths: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    """Replace each NaN with the next valid value in its segment, or with the segment's `fallback` if there is none."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    filled = values.copy()
    for sensor_idx, row in enumerate(filled):
        missing = np.flatnonzero(np.isnan(row))
        valid = np.flatnonzero(~np.isnan(row))
        next_valid = np.searchsorted(valid, missing)
        in_segment = (
            np.append(segment_ids[valid], -1)[next_valid] == segment_ids[missing]
        )
        row[missing] = np.where(
            in_segment,
            np.append(row[valid], 0.0)[next_valid],
            fallback[segment_ids[missing], sensor_idx],
        )
    return filled
