"""Streaming consumers of the telemetry topic: scoring, feature computation, archiving and ingestion rate."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.clock import SECONDS_PER_MINUTE
from wearline.models.bundle import ModelLoader
from wearline.operators.features import compute_stateless_features
from wearline.operators.fleet import make_latest_merge_fn
from wearline.operators.scoring import HealthScorer
from wearline.operators.sequences import flag_sequences
from wearline.operators.series import drop_overlap_rows
from wearline.operators.skew import repartition_small_scan
from wearline.recipes import EXPANDING, EXPANDING_MEAN, ROLLING, WINDOW_ROWS, Recipe
from wearline.schema import (
    ARRIVAL_SCHEMA,
    CHANNELS,
    HEALTH_RECORD_SCHEMA,
    SETTINGS,
    build_double_schema,
)
from wearline.sources.folders import cached, resolve_job_folder, materialize
from wearline.sources.locations import DataLocation
from wearline.sources.messages import OK, decode_readings
from wearline.sources.stored import BatchTable, KeyedTable
from wearline.streaming.history import FeatureStateStore
from wearline.streaming.runner import (
    BatchHandler,
    run_consumer,
    run_ordered_consumer,
    start_update_consumer,
    read_table_stream,
    await_any_termination,
)

# Per-step error above which the deployed network flags an anomaly.
DEPLOYED_SEQUENCE_THRESHOLD = 0.008059226

# All statistics from both recipes that can be computed on a stream, for all of their sensors.
LIVE_RECIPE = Recipe(
    "live",
    EXPANDING.dropped + SETTINGS,
    (("roll_mean", EXPANDING_MEAN), *ROLLING.statistics),
)

# A few partitions suffice: counts are pre-aggregated before the shuffle, and state is one row per open window.
_RATE_PARTITIONS = 4

_MESSAGE_KEYS_SCHEMA = "seq bigint, unit_number bigint, cycle int"
_MINUTE_COUNTS_SCHEMA = "window_start timestamp, message_count bigint"


def make_readings_handler(
    spark: SparkSession, folder: str, use: BatchHandler
) -> BatchHandler:
    """Return a batch handler that decodes messages and passes the valid ones to `use`.

    Invalid messages are appended to `rejected_messages`. An empty batch writes nothing.
    """
    rejected_table = BatchTable(
        spark,
        f"{folder}/rejected_messages",
        f"{ARRIVAL_SCHEMA}, reason string, payload string",
    )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("status") == OK
        decoded_df = decode_readings(repartition_small_scan(batch_df)).withColumn(
            "payload", F.when(~is_valid, F.col("payload"))
        )
        with cached(decoded_df):
            valid_count, invalid_count = decoded_df.agg(
                F.count_if(is_valid), F.count_if(~is_valid)
            ).first()
            if invalid_count:
                rejected_table.append(
                    batch_id,
                    decoded_df.filter(~is_valid).withColumnRenamed("status", "reason"),
                )
            if valid_count:
                use(decoded_df.filter(is_valid), batch_id)

    return handle_batch


def _run_readings_consumer(
    spark: SparkSession,
    data: DataLocation,
    folder: str,
    use: BatchHandler,
    interval: str | None,
) -> None:
    run_ordered_consumer(
        spark,
        data,
        "telemetry_messages",
        folder,
        make_readings_handler(spark, folder, use),
        interval,
    )


def _run_features_consumer(
    spark: SparkSession,
    data: DataLocation,
    folder: str,
    recipe: Recipe,
    use: BatchHandler,
    interval: str | None,
    lead_in: int = 0,
) -> None:
    """Pass the features of on-time messages to `use`, in segment order, and append late ones to `late_messages`."""
    state_store = FeatureStateStore(spark, folder, recipe, lead_in)
    schema = (
        f"{_MESSAGE_KEYS_SCHEMA}, reason string, {build_double_schema(recipe.channels)}"
    )
    late_table = BatchTable(spark, f"{folder}/late_messages", schema)

    def process_batch(readings_df: DataFrame, batch_id: int) -> None:
        with state_store.advance(batch_id, readings_df) as (features_df, late_df):
            use(features_df, batch_id)
            late_table.append(batch_id, late_df.withColumn("reason", F.lit("late")))

    _run_readings_consumer(spark, data, folder, process_batch, interval)


def score_messages(
    spark: SparkSession,
    data: DataLocation,
    folder: str,
    interval: str | None = None,
    run_no: int = 1,
) -> DataFrame:
    """Run stateless scoring once and return `health`, with each record tagged by the `run_no` that wrote it."""
    scorer = HealthScorer.load(spark, data)
    health_table = BatchTable(
        spark, f"{folder}/health", f"seq bigint, {HEALTH_RECORD_SCHEMA}, run_no int"
    )

    def score_batch(readings_df: DataFrame, batch_id: int) -> None:
        scored_df = scorer.score(compute_stateless_features(readings_df, scorer.recipe))
        health_table.append(batch_id, scored_df.withColumn("run_no", F.lit(run_no)))

    run_consumer(
        read_table_stream(spark, data, "telemetry_messages"),
        folder,
        make_readings_handler(spark, folder, score_batch),
        interval,
    )
    return health_table.read()


def stream_score_telemetry(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score each valid message independently, without state, and append its health record to `health`."""
    return score_messages(
        spark,
        data,
        resolve_job_folder(spark, output_dir, "stream_score_telemetry"),
        interval,
    ).drop("run_no")


def stream_score_with_history(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score messages using the window features the models were trained on, and append the results to `health`.

    Messages that arrive after their cycle has passed are written to `late_messages` instead.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_score_with_history")
    scorer = HealthScorer.load(spark, data)
    health_table = BatchTable(
        spark, f"{folder}/health", f"seq bigint, {HEALTH_RECORD_SCHEMA}"
    )

    def score_batch(features_df: DataFrame, batch_id: int) -> None:
        health_table.append(batch_id, scorer.score(drop_overlap_rows(features_df)))

    _run_features_consumer(spark, data, folder, scorer.recipe, score_batch, interval)
    return health_table.read()


def stream_window_features(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    interval: str | None = None,
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Append each valid message's expanding and rolling statistics to `features`; late messages get nulls."""
    folder = resolve_job_folder(spark, output_dir, "stream_window_features")
    state_store = FeatureStateStore(spark, folder, LIVE_RECIPE.with_window(window_rows))
    schema = f"{_MESSAGE_KEYS_SCHEMA}, is_late boolean, {build_double_schema(LIVE_RECIPE.derived)}"
    features_table = BatchTable(spark, f"{folder}/features", schema)

    def append_features(readings_df: DataFrame, batch_id: int) -> None:
        with state_store.advance(batch_id, readings_df) as (features_df, late_df):
            features_table.append(
                batch_id,
                drop_overlap_rows(features_df).unionByName(
                    late_df, allowMissingColumns=True
                ),
            )

    _run_readings_consumer(spark, data, folder, append_features, interval)
    return features_table.read()


def stream_sequence_errors(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    interval: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Score each unit's latest sequence of on-time readings with the saved detector and append to `sequence_errors`.

    The threshold defaults to the one saved with the detector, falling back to `DEPLOYED_SEQUENCE_THRESHOLD`.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_sequence_errors")
    model = ModelLoader(spark, data).sequence_detector()
    candidate_thresholds = (threshold, model.threshold, DEPLOYED_SEQUENCE_THRESHOLD)
    model = replace(
        model,
        threshold=next(
            candidate for candidate in candidate_thresholds if candidate is not None
        ),
    )
    schema = f"{_MESSAGE_KEYS_SCHEMA}, mean_error double, max_error double, is_anomaly boolean"
    errors_table = BatchTable(spark, f"{folder}/sequence_errors", schema)

    def detect_anomalies(features_df: DataFrame, batch_id: int) -> None:
        errors_table.append(
            batch_id,
            flag_sequences(features_df, model, ("seq", "unit_number", "cycle")),
        )

    _run_features_consumer(
        spark,
        data,
        folder,
        model.recipe,
        detect_anomalies,
        interval,
        lead_in=model.sequence_rows - 1,
    )
    return errors_table.read()


def stream_readings_upsert(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert messages into `readings`, keyed by unit and cycle. A redelivery replaces the whole row, however late."""
    folder = resolve_job_folder(spark, output_dir, "stream_readings_upsert")
    schema = f"unit_number bigint, cycle int, {ARRIVAL_SCHEMA}, deliveries bigint, {build_double_schema(CHANNELS)}"
    merge_fn = make_latest_merge_fn("unit_number", "cycle", counted="deliveries")
    readings_table = KeyedTable(spark, f"{folder}/readings", schema, merge_fn)

    def upsert_batch(readings_df: DataFrame, batch_id: int) -> None:
        readings_table.upsert(batch_id, readings_df.selectExpr("*", "1L AS deliveries"))

    run_consumer(
        read_table_stream(spark, data, "telemetry_messages"),
        folder,
        make_readings_handler(spark, folder, upsert_batch),
        interval,
    )
    return readings_table.read()


def open_message_rate_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of per-minute message counts. Counts only increase, so the merge keeps the highest as the latest."""
    return KeyedTable(
        spark,
        f"{folder}/rate",
        _MINUTE_COUNTS_SCHEMA,
        make_latest_merge_fn("window_start", order="message_count"),
    )


def stream_ingestion_rate(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    interval: str | None = None,
    wait: str = "1 hour",
) -> DataFrame:
    """Upsert per-minute message counts into `rate`, evicting each window from state after the watermark delay `wait`.

    Messages that arrive after their window is evicted are counted in `overdue` and included in the returned series.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_ingestion_rate")
    rate_table = open_message_rate_table(spark, folder)
    overdue_table = BatchTable(spark, f"{folder}/overdue", _MINUTE_COUNTS_SCHEMA)
    stream_df = read_table_stream(spark, data, "telemetry_messages").select("ts")
    minute_window = F.window("ts", "1 minute")
    totals_df = (
        stream_df.withWatermark("ts", wait)
        .groupBy(minute_window)
        .agg(F.count("*").alias("total"))
    )
    # Union the raw messages with the totals to detect windows that the watermark dropped from the aggregation.
    combined_df = totals_df.selectExpr(
        "window.start AS window_start", "total"
    ).unionByName(
        stream_df.select(minute_window["start"].alias("window_start")),
        allowMissingColumns=True,
    )

    def write_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = materialize(
            batch_df.groupBy("window_start").agg(
                F.max("total").alias("total"), F.count("*").alias("n")
            )
        )
        overdue_table.append(
            batch_id,
            counts_df.filter("total IS NULL").withColumnRenamed("n", "message_count"),
        )
        rate_table.upsert_merged(
            batch_id,
            counts_df.filter("total IS NOT NULL").withColumnRenamed(
                "total", "message_count"
            ),
        )

    await_any_termination(
        start_update_consumer(
            combined_df, folder, write_counts, _RATE_PARTITIONS, interval
        )
    )
    grouped_by_minute = (
        rate_table.read().union(overdue_table.read()).groupBy("window_start")
    )
    series_df = grouped_by_minute.agg(F.sum("message_count").alias("message_count"))
    return series_df.withColumn(
        "messages_per_second", F.col("message_count") / SECONDS_PER_MINUTE
    )
