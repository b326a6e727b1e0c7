"""JSON wire formats for telemetry messages, posted health records and fleet snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.numbers import finite_or_null_sql, parse_decimal, parse_integer
from wearline.functions.text import (
    STRICT_JSON_OPTIONS,
    parse_json_fields,
    parse_json_literals,
    to_json_object,
)
from wearline.operators.columns import with_pushdown_barrier
from wearline.schema import (
    CHANNELS,
    HEALTH_FIELDS,
    HEALTH_RECORD_SCHEMA,
    READING_SCHEMA,
    READING_FIELDS,
)

OK = "ok"
NO_KEY = "no_key"
CORRUPT = "corrupt"
ACCEPTED = "accepted"

# Snapshots are split into envelopes, each covering a range of this many unit numbers.
UNITS_PER_ENVELOPE = 1_000


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize each reading to a JSON `payload` and add `message_key`, which preserves per-unit order on a topic."""
    return readings.withColumns(
        {
            "message_key": F.expr("string(unit_number)"),
            "payload": to_json_object(*READING_FIELDS),
        }
    )


def decode_readings(messages: DataFrame) -> DataFrame:
    """Parse each `payload` into a `status` and 26 fields. Invalid fields become null without affecting the others.

    Nearly all messages are flat and correctly typed, so the fast path is a single typed parse. The rest fall
    back to being parsed as text, which distinguishes an invalid field from a corrupt message.
    """
    payload = F.col("payload")
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "unparsed"}
    parsed = messages.withColumn(
        "quick", F.from_json(payload, f"{READING_SCHEMA}, unparsed string", options)
    )
    ends_at_first_brace = F.octet_length(
        F.substring_index(payload, "}", 1)
    ) + 1 == F.octet_length(payload)
    use_fast_path = F.isnull("quick.unparsed") & ends_at_first_brace
    fallback_reading = parse_json_literals(payload, READING_FIELDS).try_cast(
        f"struct<{READING_SCHEMA}>"
    )
    reading = F.when(use_fast_path, F.col("quick").dropFields("unparsed")).otherwise(
        fallback_reading
    )
    return with_pushdown_barrier(parsed, "reading", reading).selectExpr(
        *messages.columns,
        f"""CASE WHEN reading IS NULL THEN '{CORRUPT}'
                 WHEN reading.unit_number IS NULL OR reading.cycle IS NULL THEN '{NO_KEY}'
                 ELSE '{OK}' END AS status""",
        "reading.unit_number",
        "reading.cycle",
        *(
            f"{finite_or_null_sql(f'reading.{channel}')} AS {channel}"
            for channel in CHANNELS
        ),
    )


def validate_posts(posts: DataFrame) -> DataFrame:
    """Validate each `body`, adding `outcome` (the first failed rule, if any) and five typed fields, null if rejected."""
    parsed = posts.withColumn("text", parse_json_fields(F.col("body"), HEALTH_FIELDS))
    anomaly_flag = F.col("text.is_anomaly")
    typed = parsed.withColumns(
        {
            "unit_number": parse_integer(F.col("text.unit_number"), "bigint"),
            "cycle": parse_integer(F.col("text.cycle"), "int"),
            "predicted_rul": parse_decimal(F.col("text.predicted_rul")),
            "anomaly_score": parse_decimal(F.col("text.anomaly_score")),
            "is_anomaly": F.when(anomaly_flag.isin("true", "1"), True).when(
                anomaly_flag.isin("false", "0"), False
            ),
        }
    )
    outcome = f"""CASE WHEN text IS NULL THEN 'malformed'
                       WHEN {" OR ".join(f"text.{field} IS NULL" for field in HEALTH_FIELDS)} THEN 'missing_field'
                       WHEN {" OR ".join(f"{field} IS NULL" for field in HEALTH_FIELDS)} THEN 'bad_type'
                       WHEN anomaly_score < 0 THEN 'negative_score'
                       ELSE '{ACCEPTED}' END"""
    field_exprs = (
        f"if(outcome = '{ACCEPTED}', {field}, null) AS {field}"
        for field in HEALTH_FIELDS
    )
    return with_pushdown_barrier(typed, "outcome", F.expr(outcome)).selectExpr(
        *posts.columns, "outcome", *field_exprs
    )


def encode_health(records: DataFrame) -> DataFrame:
    """Serialize health records to (seq, message) rows in the JSON format sent to subscribers."""
    return records.select("seq", to_json_object(*HEALTH_FIELDS).alias("message"))


def decode_health(messages: DataFrame) -> DataFrame:
    """Parse each `message` and add its five health fields."""
    return messages.withColumn(
        "record", F.from_json("message", HEALTH_RECORD_SCHEMA)
    ).select(*messages.columns, "record.*")


def encode_snapshot(fleet: DataFrame) -> DataFrame:
    """Group one record per unit into JSON envelopes of bounded size, returned as (unit_block, message) rows."""
    unit_block_expr = f"unit_number div {UNITS_PER_ENVELOPE} - int(unit_number % {UNITS_PER_ENVELOPE} < 0) AS unit_block"
    records = F.sort_array(F.collect_list(F.struct(*HEALTH_FIELDS)))
    envelopes = fleet.groupBy(F.expr(unit_block_expr)).agg(
        F.lit("snapshot").alias("type"), records.alias("data")
    )
    return envelopes.select(
        "unit_block", to_json_object("type", "data").alias("message")
    )


def decode_snapshot(envelopes: DataFrame) -> DataFrame:
    """Parse each `message` and add `data`, its array of health records."""
    return envelopes.withColumn(
        "data",
        F.from_json("message", f"data array<struct<{HEALTH_RECORD_SCHEMA}>>")["data"],
    )
