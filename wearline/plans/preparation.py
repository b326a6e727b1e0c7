"""Jobs that build labelled, scaled training tables and their scalers from run-to-failure readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.life import sample_weight
from wearline.models.bundle import ModelLoader, save_scaler
from wearline.models.scaler import Scaler, fit_scaler, scale_features
from wearline.operators.columns import align_features, fill_missing
from wearline.operators.features import (
    ArrangeFn,
    compute_latest_features,
    compute_segment_features,
    build_unit_series,
    clean_readings,
    compute_window_features,
)
from wearline.operators.fleet import get_top_n_rows
from wearline.operators.labels import (
    TRAIN,
    VALIDATION,
    is_training_unit,
    get_last_cycles,
    get_split_label,
    with_cohorts,
    with_last_cycle,
    with_rul,
)
from wearline.operators.sequences import sequence_table
from wearline.operators.series import (
    in_bounded_tasks,
    in_segment_order,
    drop_overlap_rows,
    shuffled_once,
)
from wearline.operators.skew import broadcast_if_small
from wearline.recipes import EXPANDING, ROLLING, SEQUENCE_ROWS, WINDOW_ROWS, Recipe
from wearline.schema import ROW_KEYS, build_double_schema
from wearline.sources.exports import store_csv
from wearline.sources.folders import (
    resolve_job_folder,
    write_and_reload,
    write_and_reload_ordered,
    write,
)
from wearline.sources.locations import DataLocation
from wearline.sources.tables import read_table

# Number of leading rows needed for a quick fit of the forest and of the sequence model.
FOREST_PREFIX_ROWS = 10_000
SEQUENCE_PREFIX_ROWS = 6_000


def build_labelled_features(
    readings: DataFrame, *recipes: Recipe, arrange: ArrangeFn = in_segment_order
) -> DataFrame:
    """Return the row keys, the recipes' unscaled features and the `rul` label for every valid reading."""
    features = dict.fromkeys(
        feature for recipe in recipes for feature in recipe.features
    )
    features_df = compute_window_features(
        build_unit_series(readings, *recipes), *recipes, arrange=arrange
    )
    return with_rul(features_df).selectExpr(*ROW_KEYS, *features, "rul")


def fill_training_nulls(features: DataFrame, recipe: Recipe) -> DataFrame:
    """Fill null features if the recipe requires it for training. Only the rolling recipe does; the others keep nulls."""
    return fill_missing(features, recipe.features) if recipe.fills_nulls else features


def build_feature_schema(recipe: Recipe) -> str:
    return f"line_no bigint, unit_number bigint, cycle int, {build_double_schema(recipe.features)}, rul int"


def _build_scaled_training_table(
    spark: SparkSession, data: DataLocation, recipe: Recipe, folder: str
) -> DataFrame:
    """Fit and save the scaler, and return the scaled rows.

    The features are computed once for the fit and again for the caller's write. They are three times
    the size of the readings, so recomputing is cheaper than caching them. Both passes share one shuffle.
    """
    readings = read_table(spark, data, "train_readings")
    features = fill_training_nulls(
        build_labelled_features(readings, recipe, arrange=shuffled_once), recipe
    )
    scaler = fit_scaler(features, recipe)
    save_scaler(spark, folder, scaler)
    return scale_features(features, scaler)


def prepare_training_table(
    spark: SparkSession, data: DataLocation, recipe: Recipe, folder: str
) -> DataFrame:
    """Write a recipe's scaled training table to `features` in the folder, next to its scaler."""
    return write_and_reload(
        _build_scaled_training_table(spark, data, recipe, folder),
        f"{folder}/features",
        dense=True,
    )


def read_training_table(
    spark: SparkSession, recipe: Recipe, folder: str
) -> tuple[DataFrame, Scaler]:
    """Read the table and scaler written by `prepare_training_table`."""
    features = spark.read.schema(build_feature_schema(recipe)).parquet(
        f"{folder}/features"
    )
    return features, ModelLoader(spark, folder).scaler(recipe.name)


def _build_scaled_segments(
    spark: SparkSession, data: DataLocation, recipe: Recipe, length: int
) -> tuple[DataFrame, Scaler]:
    series = build_unit_series(read_table(spark, data, "train_readings"), recipe)
    segments = compute_segment_features(
        series, recipe, lead_in=length - 1, arrange=shuffled_once
    )
    scaler = fit_scaler(drop_overlap_rows(segments), recipe)
    return scale_features(segments, scaler), scaler


def prepare_sequences(
    spark: SparkSession,
    data: DataLocation,
    recipe: Recipe,
    folder: str,
    length: int = SEQUENCE_ROWS,
) -> tuple[DataFrame, Scaler]:
    """Like `prepare_training_table`, for sequence models: `features` keeps its segments and is reloaded in segment order."""
    segments, scaler = _build_scaled_segments(spark, data, recipe, length)
    features_df = segments.selectExpr(
        *ROW_KEYS, *recipe.features, "segment", "borrowed"
    )
    return write_and_reload_ordered(features_df, f"{folder}/features"), scaler


def audit_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return a one-row summary of a feature table: its shape, null count and overall minimum and maximum."""
    values_df = df.selectExpr(f"explode(array({', '.join(features)})) AS value")
    return values_df.selectExpr(
        f"count(*) div {len(features)} AS row_count",
        f"{len(features)} AS feature_count",
        "count_if(value IS NULL) AS null_cells",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )


def window_feature_table(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return every training reading with both recipes' unscaled features, for plotting and exploration."""
    return build_labelled_features(
        read_table(spark, data, "train_readings"), EXPANDING, ROLLING
    )


def prepare_expanding_features(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Write the expanding recipe's scaled, labelled training table to `features_csv` as gzipped CSV, and save its scaler."""
    folder = resolve_job_folder(spark, output_dir, "prepare_expanding_features")
    features = _build_scaled_training_table(
        spark, data, EXPANDING.with_window(window_rows), folder
    )
    return store_csv(features, f"{folder}/features_csv")


def prepare_rolling_features(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Write the rolling recipe's null-free, scaled, labelled training table, its scaler and an `audit` summary."""
    folder = resolve_job_folder(spark, output_dir, "prepare_rolling_features")
    features = prepare_training_table(
        spark, data, ROLLING.with_window(window_rows), folder
    )
    write(audit_features(features, ROLLING.features), f"{folder}/audit")
    return features


def fit_serving_scaler(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the scaler for online scoring, and return its feature ranges. Missing values are ignored."""
    folder = resolve_job_folder(spark, output_dir, "fit_serving_scaler")
    features = compute_window_features(
        build_unit_series(read_table(spark, data, "train_readings"), ROLLING), ROLLING
    )
    save_scaler(spark, folder, fit_scaler(features, ROLLING))
    scaler_df = (
        ModelLoader(spark, folder)
        .table("saved_scalers")
        .filter(F.col("recipe") == ROLLING.name)
    )
    ranges = scaler_df.selectExpr("posexplode(features) AS (place, range)")
    return ranges.selectExpr(
        "range.feature", "place + 1 AS feature_no", "range.low", "range.high"
    )


def holdout_scaled_features(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Write `train` and `validation` feature tables, split by unit, with the scaler fitted on the training units only."""
    folder = resolve_job_folder(spark, output_dir, "holdout_scaled_features")
    readings = read_table(spark, data, "train_readings")
    is_training = is_training_unit(readings)
    train_df = build_labelled_features(
        readings.filter(is_training), EXPANDING, arrange=shuffled_once
    )
    validation_df = build_labelled_features(
        readings.filter(~is_training), EXPANDING, arrange=in_bounded_tasks
    )
    scaler = fit_scaler(train_df, EXPANDING)
    save_scaler(spark, folder, scaler)

    def write_scaled_split(features: DataFrame, split_name: str) -> DataFrame:
        scaled_df = write_and_reload(
            scale_features(features, scaler), f"{folder}/{split_name}"
        )
        return scaled_df.selectExpr(
            *ROW_KEYS, f"'{split_name}' AS unit_set", *EXPANDING.features, "rul"
        )

    return write_scaled_split(train_df, TRAIN).unionByName(
        write_scaled_split(validation_df, VALIDATION)
    )


def label_training_rows(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Label each training reading with its RUL, sample weight, train/validation split and cohort flags."""
    readings = clean_readings(
        read_table(spark, data, "train_readings").select(*ROW_KEYS)
    )
    return with_cohorts(with_rul(with_last_cycle(readings))).select(
        *ROW_KEYS,
        F.try_subtract("last_cycle", "cycle").alias("raw_rul"),
        "rul",
        sample_weight(F.col("rul")).alias("weight"),
        get_split_label(is_training_unit(readings)).alias("unit_set"),
        "is_healthy",
        "is_failing",
    )


def final_cycle_features(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each test unit's latest features as model input, aligned to and scaled by the saved scaler."""
    scaler = ModelLoader(spark, data).scaler(EXPANDING.name)
    latest_df = compute_latest_features(
        read_table(spark, data, "test_readings"), EXPANDING
    )
    return scale_features(
        align_features(
            latest_df, scaler.features, keep=("unit_number", "cycle", "line_no")
        ),
        scaler,
    )


def sliding_sequences(
    spark: SparkSession, data: DataLocation, sequence_rows: int = SEQUENCE_ROWS
) -> DataFrame:
    """Return the expanding recipe's scaled features as sliding-window sequences within each unit."""
    segments, _ = _build_scaled_segments(spark, data, EXPANDING, sequence_rows)
    return sequence_table(segments, EXPANDING.features, sequence_rows, is_ordered=True)


def training_prefix(
    spark: SparkSession,
    data: DataLocation,
    forest_rows: int = FOREST_PREFIX_ROWS,
    sequence_rows: int = SEQUENCE_PREFIX_ROWS,
) -> DataFrame:
    """Return the first training rows by unit and cycle, for quick trial fits. Labels come from the full series."""
    readings = clean_readings(
        read_table(spark, data, "train_readings").select(*ROW_KEYS)
    )
    prefix_df = get_top_n_rows(
        readings, forest_rows, "row_no", "unit_number", "cycle", "line_no"
    )
    labelled_df = with_rul(
        get_last_cycles(readings).join(
            broadcast_if_small(prefix_df, forest_rows), "unit_number"
        )
    )
    return labelled_df.select(
        "row_no",
        *ROW_KEYS,
        "rul",
        (F.col("row_no") <= sequence_rows).alias("for_sequences"),
    )
