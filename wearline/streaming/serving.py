"""Train a model bundle and use it to score live telemetry into health records."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.life import is_healthy
from wearline.models.boosting import EARLY_STOPPING, fit_regressors
from wearline.models.forest import ForestSettings
from wearline.models.scaler import fit_scaler, scale_features
from wearline.models.splitting import BoostingSettings
from wearline.operators.labels import is_training_unit
from wearline.plans.detection import fit_forest
from wearline.plans.preparation import fill_training_nulls, build_labelled_features
from wearline.plans.training import check_stages, save_if_trained, unit_fit
from wearline.recipes import ROLLING, WINDOW_ROWS
from wearline.schema import HEALTH_RECORD_SCHEMA
from wearline.sources.folders import (
    resolve_job_folder,
    materialize,
    create_small_table,
    temporary_tables,
)
from wearline.sources.locations import DataLocation, Locations
from wearline.sources.tables import read_table
from wearline.streaming.telemetry import stream_score_with_history

STAGES = ("train", "serve")


def train_and_serve(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    stages: Sequence[str] = STAGES,
    interval: str | None = None,
    window_rows: int = WINDOW_ROWS,
    settings: BoostingSettings = EARLY_STOPPING,
    forest_settings: ForestSettings = ForestSettings(),
) -> DataFrame | None:
    """Train the regressor and early-life anomaly forest, save them as the `model` bundle, then score live telemetry.

    Serving uses only the reloaded bundle and writes the same outputs as `stream_score_with_history`. To resume
    without retraining, run only the "serve" stage. If there is no training data, nothing is saved or served.
    """
    check_stages(stages, STAGES)
    folder = resolve_job_folder(spark, output_dir, "train_and_serve")
    if "train" in stages:
        recipe = ROLLING.with_window(window_rows)
        readings_df = read_table(spark, data, "train_readings")
        with temporary_tables():
            features_df = fill_training_nulls(
                materialize(build_labelled_features(readings_df, recipe)), recipe
            )
            fit_spec = unit_fit(
                features_df, recipe, settings, is_training_unit(readings_df)
            )
            ((regressor, _),), scaler = fit_regressors(
                features_df, [fit_spec]
            ), fit_scaler(features_df, recipe)
            early_life_df = scale_features(features_df, scaler).filter(
                is_healthy(F.col("cycle"))
            )
            forest = fit_forest(
                early_life_df, scaler, forest_settings
            ).with_nulls_as_zero()
        save_if_trained(spark, f"{folder}/model", regressor, forest)
        if regressor is None:
            return create_small_table(spark, [], f"seq bigint, {HEALTH_RECORD_SCHEMA}")
    if "serve" not in stages:
        return None
    return stream_score_with_history(
        spark, replace(Locations.of(data), models=f"{folder}/model"), folder, interval
    )
