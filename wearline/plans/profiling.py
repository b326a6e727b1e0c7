"""Jobs that profile the readings for sensor relevance, time series integrity and feature drift."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.functions.numbers import double_sql, finite_or_null_sql, is_finite
from wearline.models.bundle import ModelLoader
from wearline.operators.faults import find_fault_runs
from wearline.operators.features import (
    build_unit_series,
    clean_readings,
    compute_window_features,
)
from wearline.operators.labels import with_cohorts, with_last_cycle, with_rul
from wearline.operators.quantiles import estimate_quantiles
from wearline.operators.series import Series
from wearline.operators.skew import repartition_small_scan
from wearline.recipes import ROLLING
from wearline.schema import CHANNELS, KEYS_NOT_NULL, ROW_KEYS, SENSORS
from wearline.sources.folders import create_small_table
from wearline.sources.locations import DataLocation
from wearline.sources.tables import read_table

FLAT_STD_THRESHOLD = 0.01
# Scaled values within this tolerance of [0, 1] are treated as rounding error, not drift.
DRIFT_TOLERANCE = 1e-6

_SENSOR_NAME_EXPR = "'sensor_' || (column_no + 1) AS sensor"


def _unpivot_columns(df: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    """Unpivot the columns to (`column_no`, `value`) rows, so that one small aggregation covers them all."""
    return df.selectExpr(
        *keep, f"posexplode(array({', '.join(columns)})) AS (column_no, value)"
    )


def _unpivot_finite_sensor_values(df: DataFrame, *keep: str) -> DataFrame:
    return _unpivot_columns(df, SENSORS, *keep).filter(is_finite(F.col("value")))


def _reindex_by_sensor(spark: SparkSession, results: DataFrame) -> DataFrame:
    """Add sensor names to per-column results, with a row of nulls for each sensor that has no result."""
    sensors = spark.range(len(SENSORS), numPartitions=1).selectExpr(
        "int(id) AS column_no"
    )
    return sensors.join(results, "column_no", "left").selectExpr(_SENSOR_NAME_EXPR, "*")


def sensor_variance_profile(
    spark: SparkSession, data: DataLocation, flat_std: float = FLAT_STD_THRESHOLD
) -> DataFrame:
    """Compute each sensor's standard deviation over all training rows, flagging low-variance sensors a recipe should drop."""
    stats_df = (
        _unpivot_finite_sensor_values(read_table(spark, data, "train_readings"))
        .groupBy("column_no")
        .agg(
            F.count("*").alias("value_count"),
            F.expr(
                "if(count(*) > 1 AND min(value) = max(value), 0, stddev_samp(value)) AS std"
            ),
        )
    )
    return _reindex_by_sensor(spark, stats_df).select(
        "sensor",
        F.expr("nvl(value_count, 0) AS value_count"),
        "std",
        (F.isnull("std") | (F.col("std") < flat_std)).alias("is_flat"),
    )


def drop_flat_sensors(
    spark: SparkSession, data: DataLocation, flat_std: float = FLAT_STD_THRESHOLD
) -> DataFrame:
    """Return valid training readings without low-variance sensors, detected from the data rather than a fixed list."""
    flat_sensors = (
        sensor_variance_profile(spark, data, flat_std)
        .filter("is_flat")
        .select("sensor")
        .collect()
    )
    return clean_readings(
        read_table(spark, data, "train_readings").drop(
            *(row.sensor for row in flat_sensors)
        )
    )


def sensor_wear_ranking(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Rank sensors by absolute correlation with RUL, and report their healthy and failing cohort means."""
    labelled_df = with_cohorts(
        with_rul(
            with_last_cycle(clean_readings(read_table(spark, data, "train_readings")))
        )
    )
    has_variance = "min(value) < max(value) AND min(rul) < max(rul)"
    pearson_expr = (
        "try_divide(covar_pop(value, rul), stddev_pop(value) * stddev_pop(rul))"
    )
    stats_df = (
        _unpivot_finite_sensor_values(labelled_df, "rul", "is_healthy", "is_failing")
        .groupBy("column_no")
        .agg(
            F.expr(f"if({has_variance}, {pearson_expr}, null) AS correlation"),
            F.expr("avg(value) FILTER (WHERE is_healthy) AS healthy_mean"),
            F.expr("avg(value) FILTER (WHERE is_failing) AS failing_mean"),
        )
    )
    rank = F.row_number().over(
        Window.orderBy(F.abs("correlation").desc_nulls_last(), "column_no")
    )
    return (
        _reindex_by_sensor(spark, stats_df)
        .withColumn("wear_rank", rank)
        .drop("column_no")
    )


def approx_sensor_quantiles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate each sensor's 5th, 50th and 95th percentiles in the healthy and failing cohorts, using mergeable sketches."""
    labelled_df = with_cohorts(
        with_last_cycle(clean_readings(read_table(spark, data, "train_readings")))
    )
    cohort_expr = "explode(array(if(is_healthy, 'healthy', null), if(is_failing, 'failing', null))) AS cohort"
    cohort_df = repartition_small_scan(
        labelled_df.selectExpr(cohort_expr, *SENSORS).filter("cohort IS NOT NULL")
    )
    quantiles_df = (
        _unpivot_finite_sensor_values(cohort_df, "cohort")
        .groupBy("cohort", "column_no")
        .agg(
            F.count("*").alias("value_count"),
            estimate_quantiles("value", 0.05, 0.5, 0.95).alias("band"),
        )
    )
    quantile_exprs = ("band[0] AS p05", "band[1] AS p50", "band[2] AS p95")
    return quantiles_df.selectExpr(
        "cohort", _SENSOR_NAME_EXPR, "value_count", *quantile_exprs
    )


def audit_series(readings: DataFrame) -> DataFrame:
    """Report each unit's cycle range, missing cycles, duplicates, conflicting duplicates and out-of-order rows."""
    # Rows are compared by a 64-bit hash, so 8 bytes are shuffled instead of 24 channels. The hash
    # skips nulls, so they are replaced with NaN.
    channel_exprs = (
        f"nvl({finite_or_null_sql(channel)}, double('nan'))" for channel in CHANNELS
    )
    hashed_df = readings.filter(KEYS_NOT_NULL).selectExpr(
        *ROW_KEYS, f"xxhash64({', '.join(channel_exprs)}) AS fingerprint"
    )
    hashed_df = Series.of(hashed_df, "unit_number", "line_no").with_earlier_max(
        "cycle", "earlier_cycle"
    )
    cycle_stats_df = hashed_df.groupBy("unit_number", "cycle").agg(
        F.count("*").alias("copies"),
        F.expr("min(fingerprint) != max(fingerprint) AS is_conflict"),
        F.expr("count_if(cycle < earlier_cycle) AS late_rows"),
    )
    return cycle_stats_df.groupBy("unit_number").agg(
        F.sum("copies").alias("row_count"),
        F.min("cycle").alias("first_cycle"),
        F.max("cycle").alias("last_cycle"),
        F.expr("bigint(max(cycle)) - min(cycle) + 1 - count(*) AS missing_cycles"),
        F.expr("sum(copies) - count(*) AS repeated_rows"),
        F.count_if("is_conflict").alias("conflicting_cycles"),
        F.sum("late_rows").alias("late_rows"),
    )


def _union_train_test_reports(
    spark: SparkSession, data: DataLocation, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    train_df, test_df = (
        report(read_table(spark, data, f"{dataset}_readings")).select(
            F.lit(dataset).alias("dataset"), "*"
        )
        for dataset in ("train", "test")
    )
    return train_df.unionByName(test_df)


def series_integrity_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Audit every training and test series. Windows are row-based, so gaps and duplicates change the cycles they cover."""
    return _union_train_test_reports(spark, data, audit_series)


def sensor_fault_runs(
    spark: SparkSession, data: DataLocation, min_rows: int = ROLLING.window_rows
) -> DataFrame:
    """Find runs where a wear sensor was missing or stuck for a full feature window, which the models would not detect."""

    def find_sensor_faults(readings: DataFrame) -> DataFrame:
        return find_fault_runs(
            build_unit_series(readings.select(*ROW_KEYS, *ROLLING.sensors)),
            ROLLING.sensors,
            min_rows,
        )

    return _union_train_test_reports(spark, data, find_sensor_faults)


def scaler_range_drift(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report how often and how far the test readings fall outside the fitted range, per saved scaler and feature."""
    scalers = ModelLoader(spark, data).scalers()
    recipes = [scaler.feature_recipe for scaler in scalers]
    features = compute_window_features(
        build_unit_series(read_table(spark, data, "test_readings"), *recipes), *recipes
    )
    feature_keys = [
        {"recipe": scaler.recipe, "feature": name}
        for scaler in scalers
        for name in scaler.features
    ]
    lows_sql = ", ".join(double_sql(low) for scaler in scalers for low in scaler.low)
    spans_sql = ", ".join(
        double_sql(span) for scaler in scalers for span in scaler.span
    )
    values_df = _unpivot_columns(features, [key["feature"] for key in feature_keys])
    scaled_df = values_df.selectExpr(
        "column_no",
        f"(value - array({lows_sql})[column_no]) / array({spans_sql})[column_no] AS value",
    )
    drift_df = scaled_df.groupBy("column_no").agg(
        F.count("value").alias("value_count"),
        F.count_if(F.isnull("value")).alias("null_count"),
        F.count_if(F.col("value") < -DRIFT_TOLERANCE).alias("below_count"),
        F.count_if(F.col("value") > 1 + DRIFT_TOLERANCE).alias("above_count"),
        F.min("value").alias("min_scaled"),
        F.max("value").alias("max_scaled"),
    )
    indexed_keys = [
        key | {"column_no": index} for index, key in enumerate(feature_keys)
    ]
    feature_lookup_df = create_small_table(
        spark, indexed_keys, "column_no int, recipe string, feature string"
    )
    report = feature_lookup_df.join(drift_df, "column_no", "left").drop("column_no")
    return report.fillna(
        0, subset=["value_count", "null_count", "below_count", "above_count"]
    )
