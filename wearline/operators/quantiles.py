"""Approximate and exact quantiles that avoid a global sort or collecting all values in one task."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.session import SORT_ROWS, limit

# A KLL sketch of this size has a normalized rank error of about 0.0002.
_SKETCH_SIZE = 16_384

# Approximate sample size for choosing pivots, and their quantile offset on either side of a target rank.
_PIVOT_SAMPLE_SIZE = 100_000
_PIVOT_MARGIN = 0.005


def estimate_quantiles(column: str, *probabilities: float) -> Column:
    """Return an aggregate that estimates quantiles of a double column from one KLL sketch; null if there are no values."""
    sketch = F.kll_sketch_agg_double(column, _SKETCH_SIZE)
    return F.when(
        F.count(column) > 0,
        F.kll_sketch_get_quantile_double(sketch, F.lit(list(probabilities))),
    )


def _collect_sorted_values_at(
    small_df: DataFrame, indices: Iterable[str | int]
) -> list:
    sorted_df = small_df.agg(F.sort_array(F.collect_list("value")).alias("ordered"))
    return list(
        sorted_df.selectExpr(*(f"ordered[{index}]" for index in indices)).first()
    )


def get_values_at_ranks(
    df: DataFrame, count: int, ranks: Collection[int]
) -> dict[int, float]:
    """Return the values at the given ranks (0-based, ascending) of a single-column DataFrame of `count` non-null numbers.

    Pivots are sampled on either side of each rank, and exact counts determine which pivots the rank
    lies between. Each recursion keeps about 0.5% of the values, until few enough remain to sort.
    Sampling affects only the recursion depth, never the result.
    """
    df = df.toDF("value")
    value = F.col("value")
    if count <= limit(df.sparkSession, SORT_ROWS):
        return dict(zip(ranks, _collect_sorted_values_at(df, ranks)))

    probabilities = {
        min(1.0, max(0.0, rank / count + sign * _PIVOT_MARGIN))
        for rank in ranks
        for sign in (-1, 0, 1)
    }
    sample_df = df.sample(min(1.0, _PIVOT_SAMPLE_SIZE / count))
    pivots = sorted(
        set(
            _collect_sorted_values_at(
                sample_df, (f"int((size(ordered) - 1) * {p}D)" for p in probabilities)
            )
        )
    )
    counts = df.agg(
        *(
            F.count_if(condition)
            for pivot in pivots
            for condition in (value < pivot, value <= pivot)
        )
    ).first()

    # These rank boundaries alternately delimit the open intervals around the pivots and the values equal to a pivot.
    boundaries = [0, *counts, count]
    values_by_rank = {}
    ranks_by_interval = defaultdict(list)
    for rank in ranks:
        pivot_idx, is_pivot = divmod(bisect_right(boundaries, rank) - 1, 2)
        if is_pivot:
            values_by_rank[rank] = pivots[pivot_idx]
        else:
            ranks_by_interval[pivot_idx].append(rank)
    for interval, interval_ranks in ranks_by_interval.items():
        interval_df = df.filter(value > pivots[interval - 1]) if interval > 0 else df
        interval_df = (
            interval_df.filter(value < pivots[interval])
            if interval < len(pivots)
            else interval_df
        )
        start, end = boundaries[2 * interval], boundaries[2 * interval + 1]
        interval_values = get_values_at_ranks(
            interval_df, end - start, [rank - start for rank in interval_ranks]
        )
        values_by_rank |= {
            start + rank: rank_value for rank, rank_value in interval_values.items()
        }
    return values_by_rank


def compute_exact_percentile(
    df: DataFrame, probability: float, count: int | None = None
) -> float | None:
    """Return the linearly interpolated percentile of a materialized single-column numeric DataFrame, or None if empty."""
    count = df.count() if count is None else count
    if count == 0:
        return None
    position = probability * (count - 1)
    lower = int(position)
    upper = min(int(position) + 1, count - 1)
    values_by_rank = get_values_at_ranks(df, count, sorted({lower, upper}))
    return values_by_rank[lower] + (values_by_rank[upper] - values_by_rank[lower]) * (
        position - lower
    )
