"""Training and threshold calibration jobs for the isolation forest, which scores each reading independently."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.health import is_anomaly
from wearline.functions.life import in_either_cohort, is_healthy
from wearline.models.bundle import FOREST_ROLLING, ModelLoader, save_bundle
from wearline.models.forest import ForestSettings, fit_isolation_forest
from wearline.models.scaler import Scaler
from wearline.models.trees import IsolationForest
from wearline.operators.labels import with_cohorts, with_last_cycle
from wearline.operators.metrics import cohort_means
from wearline.operators.quantiles import compute_exact_percentile
from wearline.plans.preparation import prepare_training_table, read_training_table
from wearline.plans.scoring import compute_model_features, make_path_length_scorer
from wearline.recipes import EXPANDING, ROLLING, WINDOW_ROWS
from wearline.schema import ROW_KEYS
from wearline.sources.folders import resolve_job_folder, materialize, write_and_reload
from wearline.sources.locations import DataLocation
from wearline.sources.tables import read_table


def _compute_threshold(scores: DataFrame, contamination: float) -> float | None:
    """Return the `1 - contamination` quantile of `outlier_score` over the materialized scores."""
    return compute_exact_percentile(scores.select("outlier_score"), 1 - contamination)


def _with_threshold(
    forest: IsolationForest, threshold: float | None
) -> IsolationForest:
    return forest if threshold is None else replace(forest, base=threshold)


def fit_forest(
    scaled_df: DataFrame, scaler: Scaler, settings: ForestSettings
) -> IsolationForest:
    """Fit an isolation forest on scaled rows and calibrate its threshold on the scores of all those rows."""
    forest = fit_isolation_forest(scaled_df, scaler, settings)
    scores = materialize(
        scaled_df.select(
            forest.for_scaled_rows().outlier_score().alias("outlier_score")
        )
    )
    return _with_threshold(forest, _compute_threshold(scores, settings.contamination))


def _store_scores(
    scaled_df: DataFrame, forest: IsolationForest, folder: str
) -> DataFrame:
    scores = scaled_df.select(
        *ROW_KEYS,
        "rul",
        forest.for_scaled_rows().outlier_score().alias("outlier_score"),
    )
    return write_and_reload(scores, f"{folder}/scores")


def train_anomaly_forest(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Fit and calibrate a forest on the full expanding-window table, save it to `model`, and score every row."""
    folder = resolve_job_folder(spark, output_dir, "train_anomaly_forest")
    prepare_training_table(spark, data, EXPANDING.with_window(window_rows), folder)
    scaled_df, scaler = read_training_table(spark, EXPANDING, folder)
    forest = fit_isolation_forest(scaled_df, scaler, settings)
    scores = _store_scores(scaled_df, forest, folder)
    forest = _with_threshold(forest, _compute_threshold(scores, settings.contamination))
    save_bundle(spark, f"{folder}/model", forest)
    decision = forest.base - F.col("outlier_score")
    return scores.withColumns(
        {"decision": decision, "is_anomaly": is_anomaly(decision)}
    )


def anomaly_experiment(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Fit a forest on healthy (early-life) readings only, and compare its scores for the healthy and failing cohorts.

    The forest is saved to `model`, and the hyperparameters and metrics are written to `run`.
    """
    folder = resolve_job_folder(spark, output_dir, "anomaly_experiment")
    prepare_training_table(spark, data, ROLLING.with_window(window_rows), folder)
    scaled_df, scaler = read_training_table(spark, ROLLING, folder)
    healthy_filter = is_healthy(F.col("cycle"))
    forest = fit_isolation_forest(scaled_df.filter(healthy_filter), scaler, settings)
    scores = _store_scores(scaled_df, forest, folder)
    forest = _with_threshold(
        forest,
        _compute_threshold(scores.filter(healthy_filter), settings.contamination),
    )
    save_bundle(spark, f"{folder}/model", forest.with_nulls_as_zero())

    decisions = scores.withColumn("decision", forest.base - F.col("outlier_score"))
    metrics = cohort_means(with_cohorts(with_last_cycle(decisions)))
    parameters = {"model_type": "isolation_forest", **asdict(settings)}
    run_df = metrics.withColumns(
        {name: F.lit(value) for name, value in parameters.items()}
    )
    return write_and_reload(run_df, f"{folder}/run").drop(*parameters)


def cohort_separation(
    spark: SparkSession, data: DataLocation, model_name: str = FOREST_ROLLING
) -> DataFrame:
    """Compare the saved forest's mean decision scores for healthy and failing training readings."""
    forest = ModelLoader(spark, data).forest(model_name)
    readings = read_table(spark, data, "train_readings")
    cohort_df = with_cohorts(
        compute_model_features(
            readings, forest, score=make_path_length_scorer(forest, in_either_cohort)
        )
    )
    return cohort_means(
        cohort_df.withColumn("decision", forest.decision(F.col("total_path")))
    ).drop("healthy_flagged")


def recalibrate_forest_threshold(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    contamination: float = ForestSettings.contamination,
) -> DataFrame:
    """Save a copy of the deployed forest to `model`, recalibrated to flag a `contamination` fraction of healthy readings."""
    folder = resolve_job_folder(spark, output_dir, "recalibrate_forest_threshold")
    forest = ModelLoader(spark, data).forest(FOREST_ROLLING)
    # Rolling features never depend on later cycles, so the filter can be pushed down to the scan.
    healthy_df = read_table(spark, data, "train_readings").filter(
        is_healthy(F.col("cycle"))
    )
    scores = materialize(
        compute_model_features(healthy_df, forest).select(
            forest.outlier_score().alias("outlier_score")
        )
    )
    threshold = _compute_threshold(scores, contamination)
    save_bundle(spark, f"{folder}/model", _with_threshold(forest, threshold))
    return scores.agg(
        F.count("*").alias("healthy_rows"),
        F.lit(forest.base).alias("saved_threshold"),
        F.count_if(F.col("outlier_score") > forest.base).alias("flagged_before"),
        F.lit(threshold).cast("double").alias("new_threshold"),
    )
