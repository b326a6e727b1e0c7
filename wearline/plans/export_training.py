"""Model training from exported, pre-scaled feature files, without access to the raw readings."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.health import is_anomaly
from wearline.models.boosting import WEIGHTED, Fit, fit_regressors
from wearline.models.bundle import ModelLoader, save_bundle
from wearline.models.forest import ForestSettings
from wearline.models.scaler import Scaler
from wearline.models.splitting import BoostingSettings
from wearline.operators.labels import is_training_unit
from wearline.operators.metrics import holdout_errors
from wearline.operators.scoring import HealthScorer
from wearline.plans.detection import fit_forest
from wearline.schema import ROW_KEYS
from wearline.sources.exports import aligned_records, file_headers
from wearline.sources.folders import (
    resolve_job_folder,
    materialize,
    create_small_table,
    write,
)
from wearline.sources.lines import read_lines
from wearline.sources.locations import DataLocation
from wearline.sources.logs import WRONG_LENGTH
from wearline.sources.tables import read_table

_SCORED_SCHEMA = (
    "recipe string, line_id bigint, file_name string, rul double, predicted_rul double, decision double,"
    " is_anomaly boolean"
)


def _load_export_scalers(
    spark: SparkSession, data: DataLocation, csv_path: str | None
) -> list[Scaler]:
    """Load the scalers saved next to the CSV files. Without them the ranges are unknown, so use identity scalers."""
    if csv_path and (
        loader := ModelLoader(spark, csv_path.rstrip("/").rpartition("/")[0] or ".")
    ).has("saved_scalers"):
        return loader.scalers()
    return [scaler.identity() for scaler in ModelLoader(spark, data).scalers()]


def _parse_records(lines: DataFrame, headers: DataFrame, scaler: Scaler) -> DataFrame:
    """Parse each record into a recipe's features, `rul` and optional unit, with a rejection `reason` if it is invalid."""
    native_columns = [*ROW_KEYS, *scaler.features]
    header_names = F.when(
        F.col("names") == F.lit([*native_columns, "rul"]),
        F.lit([*native_columns, "RUL"]),
    ).otherwise(F.col("names"))
    records = aligned_records(
        lines,
        scaler.features,
        ("RUL", "unit_number"),
        headers.withColumn("names", header_names),
    )
    return records.selectExpr(
        "line_id",
        "file_name",
        f"""CASE WHEN NOT is_compatible THEN 'missing_features' WHEN NOT is_whole THEN '{WRONG_LENGTH}'
                 WHEN RUL IS NULL THEN 'no_label' END AS reason""",
        "try_cast(unit_number AS bigint) AS unit_number",
        *scaler.features,
        "RUL AS rul",
    ).withColumn("recipe", F.lit(scaler.recipe))


def _store_valid_records(
    lines: DataFrame, scalers: list[Scaler], folder: str
) -> DataFrame:
    """Return the valid records of all recipes as one materialized table, and write reports of unused records and files."""
    headers = file_headers(lines)
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    records = materialize(
        reduce(
            union_by_name,
            (_parse_records(lines, headers, scaler) for scaler in scalers),
        )
    )
    write(
        records.filter("reason IS NOT NULL")[
            "recipe", "line_id", "file_name", "reason"
        ],
        f"{folder}/unused_records",
    )
    file_stats = records.groupBy("file_name").agg(
        F.count_if(F.isnull("reason")).alias("used"), F.max("reason").alias("why")
    )
    unused_files = headers.join(file_stats, "file_name", "left").filter(
        "nvl(used, 0) = 0"
    )
    write(
        unused_files.selectExpr("file_name", "nvl(why, 'no_records') AS reason"),
        f"{folder}/unused_files",
    )
    return records.filter("reason IS NULL").withColumn("line_no", F.col("line_id"))


def _fit_holdout_model(
    records: DataFrame, scaler: Scaler, settings: BoostingSettings
) -> Fit:
    """Build a holdout `Fit` that trains on a recipe's lower-numbered units. With fewer than two units it has no training rows."""
    is_eligible = (F.col("recipe") == scaler.recipe) & F.isnotnull("unit_number")
    is_training = is_training_unit(
        records.filter(is_eligible).withColumn("cycle", F.lit(0))
    )
    return Fit(
        scaler.identity(),
        settings,
        is_eligible & is_training,
        is_eligible & ~is_training,
    )


def train_from_feature_csv(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    csv_path: str | None = None,
    settings: BoostingSettings = WEIGHTED,
    forest_settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a regressor and a forest per recipe on its compatible labelled exports, and score those records with both.

    `csv_path` points to CSV files, such as the `features_csv` output of prepare_expanding_features, to read instead of
    the `feature_csv_lines` table. Each recipe's bundle is saved to `models/RECIPE`. If its records cover multiple units,
    the holdout RMSE is written to `validation_report/RECIPE`. Skipped input is listed in `unused_files` and `unused_records`.
    """
    folder = resolve_job_folder(spark, output_dir, "train_from_feature_csv")
    lines = (
        read_lines(spark, csv_path)
        if csv_path
        else read_table(spark, data, "feature_csv_lines")
    )
    scalers = _load_export_scalers(spark, data, csv_path)
    records = _store_valid_records(lines, scalers, folder)
    holdout_fits = [_fit_holdout_model(records, scaler, settings) for scaler in scalers]
    final_fits = [
        Fit(scaler.identity(), settings, F.col("recipe") == scaler.recipe)
        for scaler in scalers
    ]
    models = dict(
        zip(
            holdout_fits + final_fits,
            (model for model, _ in fit_regressors(records, holdout_fits + final_fits)),
        )
    )

    scored_df = create_small_table(spark, [], _SCORED_SCHEMA)
    for scaler, holdout_fit, final_fit in zip(scalers, holdout_fits, final_fits):
        if models[holdout_fit]:
            predictions = records.filter(holdout_fit.held_out).withColumn(
                "predicted_rul", models[holdout_fit].prediction()
            )
            write(
                holdout_errors(predictions),
                f"{folder}/validation_report/{scaler.recipe}",
            )
        if models[final_fit]:
            recipe_df = records.filter(final_fit.training)
            bundle_path = f"{folder}/models/{scaler.recipe}"
            save_bundle(
                spark,
                bundle_path,
                replace(models[final_fit], scaler=scaler),
                fit_forest(recipe_df, scaler, forest_settings),
            )
            scorer = HealthScorer.load(spark, bundle_path)
            recipe_df = recipe_df.withColumn(
                "predicted_rul", scorer.regressor.for_scaled_rows().prediction()
            )
            recipe_df = recipe_df.withColumn(
                "decision", scorer.forest.for_scaled_rows().decision()
            )
            scored_df = scored_df.union(
                recipe_df.withColumn(
                    "is_anomaly", is_anomaly(F.col("decision"))
                ).select(scored_df.columns)
            )
    return scored_df
