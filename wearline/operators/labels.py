"""RUL labels, health cohorts and train/validation splits for run-to-failure readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.life import is_failing, is_healthy, rul_label
from wearline.operators.quantiles import get_values_at_ranks
from wearline.operators.skew import join_with_skew_handling
from wearline.schema import KEYS_NOT_NULL
from wearline.session import SORT_ROWS, limit
from wearline.sources.folders import materialize

TRAIN = "train"
VALIDATION = "validation"


def get_last_cycles(readings: DataFrame) -> DataFrame:
    """Return each unit's maximum cycle, which is the failure cycle for training units."""
    return readings.groupBy("unit_number").agg(F.max("cycle").alias("last_cycle"))


def with_last_cycle(readings: DataFrame) -> DataFrame:
    """Add `last_cycle` with a join, so jobs that use no window functions can avoid sorting the readings."""
    return join_with_skew_handling(readings, get_last_cycles(readings), "unit_number")


def with_rul(df: DataFrame) -> DataFrame:
    """Add the `rul` label. Requires the `cycle` and `last_cycle` columns."""
    return df.withColumn("rul", rul_label(F.col("cycle"), F.col("last_cycle")))


def with_cohorts(df: DataFrame) -> DataFrame:
    """Add the `is_healthy` and `is_failing` flags. Requires the `cycle` and `last_cycle` columns."""
    cycle = F.col("cycle")
    return df.withColumns(
        {
            "is_healthy": is_healthy(cycle),
            "is_failing": is_failing(cycle, F.col("last_cycle")),
        }
    )


def _get_distinct_units(readings: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct units and their count. Large results are materialized, as ranking them takes several passes."""
    units_df = readings.filter(KEYS_NOT_NULL).select("unit_number").distinct()
    unit_count = units_df.count()
    return (
        materialize(units_df)
        if unit_count > limit(readings.sparkSession, SORT_ROWS)
        else units_df
    ), unit_count


def is_training_unit(readings: DataFrame, train_percent: int = 80) -> Column:
    """Return a predicate that selects the lowest-numbered `train_percent` percent of units, rounded down.

    Splitting by unit keeps all of a machine's rows in the same split. Only the first held-out unit
    number is looked up, so the predicate is a simple comparison that is pushed down to the scan.
    """
    units_df, unit_count = _get_distinct_units(readings)
    split_rank = unit_count * train_percent // 100
    if split_rank == unit_count:
        return F.lit(True)
    return (
        F.col("unit_number")
        < get_values_at_ranks(units_df, unit_count, [split_rank])[split_rank]
    )


def get_split_label(is_training: Column) -> Column:
    return F.when(is_training, TRAIN).otherwise(VALIDATION)


def assign_unit_fold(readings: DataFrame, num_folds: int) -> Column:
    """Return each unit's 1-based fold, splitting the sorted units into contiguous ranges of nearly equal size."""
    units_df, unit_count = _get_distinct_units(readings)
    boundary_ranks = [
        rank
        for fold in range(1, num_folds)
        if (rank := -(-fold * unit_count // num_folds)) < unit_count
    ]
    boundary_units = (
        get_values_at_ranks(units_df, unit_count, sorted(set(boundary_ranks)))
        if boundary_ranks
        else {}
    )
    return sum(
        (
            (F.col("unit_number") >= boundary_units[rank]).cast("int")
            for rank in boundary_ranks
        ),
        F.lit(1),
    )
