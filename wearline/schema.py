"""Column names and input table schemas."""

from collections.abc import Iterable

SETTINGS = tuple(f"op_setting_{number}" for number in range(1, 4))
SENSORS = tuple(f"sensor_{number}" for number in range(1, 22))
CHANNELS = SETTINGS + SENSORS

READING_FIELDS = ("unit_number", "cycle", *CHANNELS)
HEALTH_FIELDS = ("unit_number", "cycle", "predicted_rul", "anomaly_score", "is_anomaly")

# A unit may log duplicate cycles, so the line number is needed to uniquely identify a stored reading.
ROW_KEYS = ("line_no", "unit_number", "cycle")
# A reading needs both keys to be included in a time series.
KEYS_NOT_NULL = "unit_number IS NOT NULL AND cycle IS NOT NULL"

# Key, label and score columns of a feature file, which are never used as model inputs.
NON_FEATURE_COLUMNS = (
    "unit_number",
    "time",
    "cycle",
    "RUL",
    "raw_RUL",
    "anomaly_score",
)


def build_double_schema(column_names: Iterable[str]) -> str:
    """Build a DDL schema string that declares each column as a double."""
    return ", ".join(f"{name} double" for name in column_names)


READING_SCHEMA = f"unit_number bigint, cycle int, {build_double_schema(CHANNELS)}"
HEALTH_RECORD_SCHEMA = "unit_number bigint, cycle int, predicted_rul double, anomaly_score double, is_anomaly boolean"
ARRIVAL_SCHEMA = "seq bigint, ts timestamp"

READINGS_TABLE_SCHEMA = f"line_no bigint, {READING_SCHEMA}"
FILE_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"
MESSAGES_SCHEMA = f"{ARRIVAL_SCHEMA}, payload string"

TABLE_SCHEMAS = {
    "train_readings": READINGS_TABLE_SCHEMA,
    "test_readings": READINGS_TABLE_SCHEMA,
    "rul_lines": "line_no bigint, line string",
    "telemetry_lines": FILE_LINES_SCHEMA,
    "feature_csv_lines": FILE_LINES_SCHEMA,
    "telemetry_messages": MESSAGES_SCHEMA,
    "health_posts": f"{ARRIVAL_SCHEMA}, body string",
    "health_log": f"{ARRIVAL_SCHEMA}, {HEALTH_RECORD_SCHEMA}",
}
