"""Batch scoring of stored readings with saved models. Nothing is fitted on the data being scored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.health import anomaly_score, is_anomaly
from wearline.functions.life import clip_rul, is_low_rul
from wearline.models.base import Autoencoder, Model
from wearline.models.bundle import (
    FOREST_ROLLING,
    RUL_EXPANDING,
    RUL_ROLLING,
    ModelLoader,
    load_bundle,
    save_bundle,
)
from wearline.models.scaler import scale_features
from wearline.models.trees import IsolationForest, BoostedRegressor
from wearline.operators.columns import align_features
from wearline.operators.features import (
    RowSelector,
    Score,
    compute_latest_features,
    compute_stateless_features,
    get_last_n_rows,
    build_unit_series,
    compute_window_features,
)
from wearline.operators.fleet import get_latest_by_key
from wearline.operators.scoring import HealthScorer
from wearline.operators.sequences import step_errors, summarize_errors
from wearline.operators.series import Series, in_segment_order
from wearline.plans.ingestion import decode_telemetry, load_telemetry_text
from wearline.recipes import ROLLING
from wearline.schema import HEALTH_FIELDS, ROW_KEYS
from wearline.sources.folders import resolve_job_folder, write_and_reload
from wearline.sources.locations import DataLocation
from wearline.sources.messages import OK
from wearline.sources.tables import read_table


def compute_model_features(
    readings: DataFrame, *models: Model, score: Score | None = None
) -> DataFrame:
    """Compute the models' window features for each valid reading. If `score` is given, return its output instead."""
    recipes = dict.fromkeys(model.recipe for model in models)
    return compute_window_features(
        build_unit_series(readings, *recipes), *recipes, score=score
    )


def make_path_length_scorer(
    forest: IsolationForest, row_selector: RowSelector | None = None
) -> Score:
    """Build a scorer for `total_path`, the path length used to derive the forest's score and decision."""
    return Score(
        "total_path", forest.scaler.features, forest.path_walker(), row_selector
    )


def predict_latest_rul(
    readings: DataFrame, model: BoostedRegressor, tie_break: str = "line_no"
) -> DataFrame:
    """Return the clipped `predicted_rul` for each unit's latest reading."""
    latest_features = compute_latest_features(
        readings, model.recipe, tie_break=tie_break
    )
    prediction = clip_rul(model.prediction()).alias("predicted_rul")
    return latest_features.select(
        "unit_number", "cycle", tie_break, "readings", prediction
    )


def compute_latest_sequence_errors(
    readings: DataFrame, model: Autoencoder
) -> DataFrame:
    """Return the mean `sequence_error` of each unit's latest sequence, omitting units without a full sequence."""
    order_cols = ("cycle", "line_no")
    latest_sequences = Series(
        "unit_number",
        order_cols,
        get_last_n_rows(
            compute_model_features(readings, model), model.sequence_rows, *order_cols
        ),
    )
    errors = step_errors(
        in_segment_order(latest_sequences.segments(), "unit_number", *order_cols),
        model,
        ["unit_number"],
    )
    summary = summarize_errors(errors, length=model.sequence_rows)
    return summary.selectExpr("unit_number", "mean_error AS sequence_error")


def score_rul_batch(
    spark: SparkSession, data: DataLocation, model_name: str = RUL_EXPANDING
) -> DataFrame:
    """Predict remaining useful life (RUL) for each test reading, both raw and clipped to the label range."""
    model = ModelLoader(spark, data).regressor(model_name)
    features = compute_model_features(read_table(spark, data, "test_readings"), model)
    scored = features.select(*ROW_KEYS, model.prediction().alias("raw_prediction"))
    return scored.withColumn("predicted_rul", clip_rul(F.col("raw_prediction")))


def explain_rul_predictions(
    spark: SparkSession, data: DataLocation, model_name: str = RUL_EXPANDING
) -> DataFrame:
    """Compute the contribution, in cycles, of each sensor and setting to each test unit's latest prediction.

    Window statistics are attributed to their source sensor. A unit's contributions sum to raw_prediction - baseline.
    """
    model = ModelLoader(spark, data).regressor(model_name)
    channels = model.recipe.channels
    derived = model.recipe.derived
    channel_indices = [
        channels.index(derived[name][0] if name in derived else name)
        for name in model.scaler.features
    ]
    baseline, contributions = model.contributions(channel_indices)
    latest_features = compute_latest_features(
        read_table(spark, data, "test_readings"), model.recipe
    )
    explained = latest_features.withColumns(
        {"credits": contributions, "raw_prediction": model.prediction()}
    )
    by_channel = F.explode(F.map_from_arrays(F.lit(list(channels)), "credits")).alias(
        "channel", "contribution"
    )
    return explained.select(
        "unit_number", "cycle", by_channel, "raw_prediction"
    ).select(
        "unit_number",
        "channel",
        "cycle",
        "contribution",
        F.lit(baseline).alias("baseline"),
        "raw_prediction",
    )


def score_anomalies_batch(
    spark: SparkSession, data: DataLocation, model_name: str = FOREST_ROLLING
) -> DataFrame:
    """Score each test reading with the saved isolation forest and flag anomalies."""
    forest = ModelLoader(spark, data).forest(model_name)
    path_lengths = compute_model_features(
        read_table(spark, data, "test_readings"),
        forest,
        score=make_path_length_scorer(forest),
    )
    decision = forest.base - F.col("outlier_score")
    anomaly_cols = {
        "decision": decision,
        "anomaly_score": anomaly_score(decision),
        "is_anomaly": is_anomaly(decision),
    }
    score = forest.outlier_score(F.col("total_path"))
    return path_lengths.select(*ROW_KEYS, score.alias("outlier_score")).withColumns(
        anomaly_cols
    )


def live_model_inputs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the scaled, stateless features that live scoring uses for each message, to help explain a score."""
    scaler = ModelLoader(spark, data).scaler(ROLLING.name)
    features = compute_stateless_features(
        decode_telemetry(spark, data).filter(F.col("status") == OK), ROLLING
    )
    return scale_features(
        align_features(features, scaler.features, keep=("seq", "unit_number", "cycle")),
        scaler,
    )


def backfill_health_records(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Rebuild `health` from stored readings with the live models, keeping the last line for each unit and cycle."""
    scorer = HealthScorer.load(spark, data)
    features = compute_model_features(
        read_table(spark, data, "test_readings"), scorer.regressor, scorer.forest
    )
    scored = scorer.score(features).select("line_no", *HEALTH_FIELDS)
    records = get_latest_by_key(scored, "unit_number", "cycle", order="line_no").drop(
        "line_no"
    )
    return write_and_reload(
        records,
        f"{resolve_job_folder(spark, output_dir, 'backfill_health_records')}/health",
    )


def predict_from_log_files(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    model_name: str = RUL_EXPANDING,
) -> DataFrame:
    """Load raw logs and write each unit's latest predicted RUL to `predictions`. A series may span multiple files."""
    folder = resolve_job_folder(spark, output_dir, "predict_from_log_files")
    readings = load_telemetry_text(spark, data, folder).drop("file_name", "line_no")
    predictions = predict_latest_rul(
        readings, ModelLoader(spark, data).regressor(model_name), tie_break="line_id"
    )
    return write_and_reload(
        predictions.withColumn("is_low_life", is_low_rul(F.col("predicted_rul"))),
        f"{folder}/predictions",
    )


def model_bundle_round_trip(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Save the deployed models as one bundle, then score each test unit's latest reading with the reloaded models."""
    folder = resolve_job_folder(spark, output_dir, "model_bundle")
    loader = ModelLoader(spark, data)
    network = loader.network()
    tree_models = (
        loader.regressor(RUL_EXPANDING),
        loader.regressor(RUL_ROLLING),
        loader.forest(FOREST_ROLLING),
    )
    save_bundle(spark, folder, *tree_models, network)
    models = load_bundle(spark, folder)

    readings = read_table(spark, data, "test_readings")
    scored = compute_latest_features(
        readings, *{model.recipe for model in tree_models}
    ).select(
        "unit_number",
        "cycle",
        *(
            clip_rul(models[name].prediction()).alias(name)
            for name in (RUL_EXPANDING, RUL_ROLLING)
        ),
        models[FOREST_ROLLING].decision().alias("decision"),
    )
    return scored.join(
        compute_latest_sequence_errors(readings, models[network.name]),
        "unit_number",
        "left",
    )
