"""Jobs that ingest raw logs, ground-truth files and messages into typed tables, accounting for every rejected record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.operators.columns import aliased_columns
from wearline.operators.skew import repartition_small_scan
from wearline.schema import CHANNELS, HEALTH_FIELDS, MESSAGES_SCHEMA, READING_FIELDS
from wearline.sources.folders import cached, resolve_job_folder, write_and_reload, write
from wearline.sources.locations import DataLocation
from wearline.sources.logs import (
    VALID,
    OUTCOMES,
    parse_log_lines,
    parse_rul_lines,
    quarantine_rejected_lines,
    get_true_rul_by_unit,
)
from wearline.sources.messages import (
    ACCEPTED,
    decode_readings,
    encode_readings,
    validate_posts,
)
from wearline.sources.stored import BatchTable
from wearline.sources.tables import read_table
from wearline.sources.topics import is_kafka, send_to_kafka

_LINE_KEYS = ("line_id", "file_name", "line_no")


def _read_parsed_logs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return every log line with its parse outcome. The raw text is kept only for invalid lines."""
    parsed_df = parse_log_lines(
        repartition_small_scan(read_table(spark, data, "telemetry_lines"))
    )
    return parsed_df.withColumn(
        "line", F.when(F.col("outcome") != VALID, F.col("line"))
    )


def load_telemetry_text(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Load log files into the typed `readings` table and quarantine invalid lines in `rejected_lines`."""
    folder = resolve_job_folder(spark, output_dir, "load_telemetry_text")
    with cached(_read_parsed_logs(spark, data)) as parsed_df:
        quarantine_rejected_lines(parsed_df, f"{folder}/rejected_lines")
        readings = parsed_df.filter(F.col("outcome") == VALID).selectExpr(
            *_LINE_KEYS, *READING_FIELDS
        )
        return write_and_reload(readings, f"{folder}/readings")


def telemetry_load_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count each log file's lines by parse outcome, to preview what a load would reject."""
    null_count_expr = " + ".join(f"int({channel} IS NULL)" for channel in CHANNELS)
    agg_exprs = {"total_lines": "count(*)"}
    agg_exprs |= {
        f"{outcome}_lines": f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES
    }
    agg_exprs |= {
        "units": "count(DISTINCT unit_number)",
        "null_values": f"sum(if(outcome = '{VALID}', {null_count_expr}, 0))",
    }
    return (
        _read_parsed_logs(spark, data)
        .groupBy("file_name")
        .agg(*aliased_columns(agg_exprs))
    )


def publish_telemetry(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Publish each valid log line as a JSON message keyed by unit, and return the written messages decoded.

    The destination is a topic folder, by default `messages`, to which each run appends a batch. If it is a
    Kafka topic, `messages` keeps a copy of what was sent. Messages are stored in source line order, and
    `seq` continues from the topic's last sequence number. Invalid lines are quarantined in `rejected_lines`.
    """
    folder = resolve_job_folder(spark, output_dir, "publish_telemetry")
    use_kafka = destination is not None and is_kafka(destination)
    path = f"{folder}/messages" if destination is None or use_kafka else destination
    topic = BatchTable(
        spark, path, f"{MESSAGES_SCHEMA}, message_key string, line_id bigint"
    )
    batch_id = topic.next_number()
    with cached(_read_parsed_logs(spark, data)) as parsed_df:
        quarantine_rejected_lines(parsed_df, f"{folder}/rejected_lines")
        valid_df = parsed_df.filter(F.col("outcome") == VALID)
        last_seq = topic.read().agg(F.max("seq")).first()[0] if batch_id else None
        seq_offset = (
            0
            if last_seq is None
            else last_seq + 1 - (valid_df.agg(F.min("line_id")).first()[0] or 0)
        )
        messages = encode_readings(
            valid_df.repartitionByRange("line_id").sortWithinPartitions("line_id")
        )
        topic.append(
            batch_id,
            messages.withColumns(
                {"seq": F.col("line_id") + seq_offset, "ts": F.current_timestamp()}
            ),
        )
    batch_df = topic.read_batch(batch_id)
    if use_kafka:
        send_to_kafka(batch_df, destination)
    return decode_readings(batch_df).selectExpr(
        "line_id", "message_key", "payload", *READING_FIELDS
    )


def load_truth(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Return each test unit's capped ground-truth RUL, and write unparseable lines to `unreadable_lines`."""
    lines = read_table(spark, data, "rul_lines")
    unreadable_df = (
        parse_rul_lines(lines).filter("is_unreadable").select("line_no", "line")
    )
    write(
        unreadable_df,
        f"{resolve_job_folder(spark, output_dir, 'load_truth')}/unreadable_lines",
    )
    return get_true_rul_by_unit(lines)


def decode_telemetry(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Decode every stored telemetry message into typed columns, with a status that flags invalid messages."""
    return decode_readings(
        repartition_small_scan(read_table(spark, data, "telemetry_messages"))
    ).drop("payload")


def validate_health_posts(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Validate posted health records and write them to `posts`, partitioned by outcome. Rejected posts keep their body."""
    validated_df = validate_posts(
        repartition_small_scan(read_table(spark, data, "health_posts"))
    )
    validated_df = validated_df.withColumn(
        "body", F.when(F.col("outcome") != ACCEPTED, F.col("body"))
    )
    path = f"{resolve_job_folder(spark, output_dir, 'validate_health_posts')}/posts"
    return write_and_reload(validated_df, path, partition_by="outcome").select(
        "seq", "outcome", *HEALTH_FIELDS
    )
