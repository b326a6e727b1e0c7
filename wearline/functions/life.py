"""Thresholds and expressions for remaining useful life (RUL), measured in operating cycles."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline.functions.numbers import clamp

# Degradation is not detectable this far from failure, so larger RUL values are capped.
RUL_CAP = 125
# RUL thresholds, in cycles, below which a unit has low RUL or is at risk of imminent failure.
LOW_RUL_THRESHOLD = 30
IMMINENT_FAILURE_THRESHOLD = 15
# A unit counts as healthy up to this cycle, and as failing after this fraction of its lifetime.
HEALTHY_CYCLES = 30
FAILING_FRACTION = 0.7

# Exponential penalty scales, in cycles, for underestimated (early) and overestimated (late) RUL.
EARLY_PENALTY_SCALE = 13
LATE_PENALTY_SCALE = 10

# (exclusive RMSE upper bound, grade) pairs. The first match applies.
GRADE_THRESHOLDS = (
    (15, "TARGET ACHIEVED"),
    (20, "GOOD PERFORMANCE"),
    (25, "DECENT"),
    (float("inf"), "NEEDS IMPROVEMENT"),
)


def clip_rul(life: Column) -> Column:
    """Clip a predicted or ground-truth RUL to the label range [0, RUL_CAP]."""
    return clamp(life, 0, RUL_CAP)


def rul_label(cycle: Column, last_cycle: Column) -> Column:
    """Return the capped RUL at `cycle` for a unit that ran to failure at `last_cycle`."""
    remaining_cycles = last_cycle.cast("bigint") - cycle
    return (
        F.when(remaining_cycles > RUL_CAP, RUL_CAP)
        .otherwise(remaining_cycles)
        .cast("int")
    )


def is_low_rul(life: Column) -> Column:
    return life < LOW_RUL_THRESHOLD


def is_healthy(cycle: Column) -> Column:
    return cycle <= HEALTHY_CYCLES


def is_failing(cycle: Column, last_cycle: Column) -> Column:
    """Check whether a cycle is past FAILING_FRACTION of the unit's lifetime, comparing in double precision.

    A short-lived unit can be both healthy and failing at the same cycle.
    """
    return cycle > last_cycle.cast("double") * FAILING_FRACTION


def in_either_cohort(cycles: np.ndarray, last_cycles: np.ndarray) -> np.ndarray:
    """Return a NumPy mask of the rows in the healthy or failing cohort, for use inside tasks."""
    return (cycles <= HEALTHY_CYCLES) | (cycles > last_cycles * FAILING_FRACTION)


def sample_weight(rul: Column) -> Column:
    """Return the training sample weight, which is highest close to failure, where errors matter most."""
    return (
        F.when(rul < IMMINENT_FAILURE_THRESHOLD, 10.0)
        .when(rul < LOW_RUL_THRESHOLD, 5.0)
        .otherwise(1.0)
    )


def rul_band(life: Column) -> Column:
    return (
        F.when(life < IMMINENT_FAILURE_THRESHOLD, "imminent")
        .when(life < LOW_RUL_THRESHOLD, "critical")
        .when(life < RUL_CAP, "wearing")
        .when(life >= RUL_CAP, "capped")
    )


def asymmetric_penalty(error: Column) -> Column:
    """Return the penalty for an RUL error (predicted minus actual). Overestimates risk a failure, so they cost more."""
    return F.expm1(
        F.when(error < 0, -error / EARLY_PENALTY_SCALE).otherwise(
            error / LATE_PENALTY_SCALE
        )
    )


def rmse_grade(rmse: Column) -> Column:
    return F.coalesce(
        *(F.when(rmse < bound, grade) for bound, grade in GRADE_THRESHOLDS)
    )
