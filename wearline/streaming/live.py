"""End-to-end streaming pipeline from raw log lines to each unit's latest health record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wearline.functions.health import is_valid_record, health_status
from wearline.operators.columns import with_pushdown_barrier
from wearline.operators.features import compute_stateless_features
from wearline.operators.fleet import make_latest_merge_fn, get_latest_by_key
from wearline.operators.scoring import HealthScorer
from wearline.schema import HEALTH_FIELDS, HEALTH_RECORD_SCHEMA, MESSAGES_SCHEMA
from wearline.session import BATCH_BYTES, limit
from wearline.sources.folders import resolve_job_folder, materialize
from wearline.sources.locations import DataLocation
from wearline.sources.logs import BLANK, VALID, parse_log_lines
from wearline.sources.messages import decode_readings, encode_readings
from wearline.sources.stored import KeyedTable
from wearline.streaming.runner import (
    build_checkpointed_writer,
    read_repartitioned_table_stream,
    start_update_consumer,
    await_any_termination,
)


def start_publisher(
    lines_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Publish a stream of log lines to `topic` exactly once, partitioned by outcome.

    Valid lines become JSON messages with `line_id` as their `seq`. Rejected lines keep their raw text as the payload.
    """
    messages_df = encode_readings(
        parse_log_lines(lines_df).filter(F.col("outcome") != BLANK)
    ).selectExpr(
        "line_id AS seq",
        "current_timestamp() AS ts",
        "message_key",
        f"if(outcome = '{VALID}', payload, line) AS payload",
        "outcome",
    )
    return (
        build_checkpointed_writer(messages_df, folder, interval)
        .partitionBy("outcome")
        .format("parquet")
        .start(f"{folder}/topic")
    )


def aggregate_latest_health(messages_df: DataFrame, scorer: HealthScorer) -> DataFrame:
    """Return each unit's latest valid health record and its `scored_lines` count.

    On a stream, this is a stateful aggregation with one state row per unit.
    """
    scored_df = scorer.score(
        compute_stateless_features(decode_readings(messages_df), scorer.recipe)
    )
    valid_df = with_pushdown_barrier(scored_df, "is_valid", is_valid_record()).filter(
        "is_valid"
    )
    health_df = valid_df.selectExpr(
        *HEALTH_FIELDS, "seq AS line_id", "1L AS scored_lines"
    )
    return get_latest_by_key(
        health_df, "unit_number", order="line_id", counted="scored_lines"
    )


def stream_logs_to_fleet_state(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Publish log lines as messages, score them, and upsert each unit's latest valid health record into `fleet`.

    The publisher and scorer are separate streaming queries connected by the topic under `publisher`.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_logs_to_fleet_state")
    scorer = HealthScorer.load(spark, data)
    # scored_lines increases with every update to a unit, so it identifies the latest row.
    merge_fn = make_latest_merge_fn("unit_number", order="scored_lines")
    fleet_table = KeyedTable(
        spark,
        f"{folder}/fleet",
        f"{HEALTH_RECORD_SCHEMA}, line_id bigint, scored_lines bigint",
        merge_fn,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        fleet_table.upsert_merged(batch_id, materialize(batch_df))

    def start_scorer() -> StreamingQuery:
        reader = spark.readStream.option(
            "maxBytesPerTrigger", limit(spark, BATCH_BYTES)
        )
        messages_df = reader.schema(f"{MESSAGES_SCHEMA}, outcome string").parquet(
            f"{folder}/publisher/topic"
        )
        updates_df = aggregate_latest_health(
            messages_df.filter(F.col("outcome") == VALID), scorer
        )
        return start_update_consumer(
            updates_df,
            folder,
            upsert_batch,
            spark.sparkContext.defaultParallelism,
            interval,
        )

    publisher_query = start_publisher(
        read_repartitioned_table_stream(spark, data, "telemetry_lines"),
        f"{folder}/publisher",
        interval,
    )
    if interval:
        await_any_termination(publisher_query, start_scorer())
    else:
        await_any_termination(publisher_query)
        await_any_termination(start_scorer())
    return fleet_table.read().withColumn("status", health_status(F.col("is_anomaly")))
