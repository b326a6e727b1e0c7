"""DuckDB SQL reference queries for the ingestion jobs."""

from wearline.plans.fragments_sql import (
    NUMBER_PATTERN,
    TOKEN_PATTERN,
    clip_expr,
    format_each,
    number,
)
from wearline.schema import CHANNELS, HEALTH_FIELDS, READING_FIELDS

_CHANNEL_FIELDS = ", ".join(
    f"{number(f'fields[{index}]')} AS {name}"
    for index, name in enumerate(CHANNELS, start=3)
)

PARSED_LINES = f"""
SELECT *, len(fields) = 26 AND unit_number IS NOT NULL AND cycle IS NOT NULL
          AND list_count([{format_each("{0}", CHANNELS)}]) + nan_fields = 24 AS is_good
FROM (SELECT line_id, file_name, line_no, fields, len([f FOR f IN fields[3:] IF lower(f) = 'nan']) AS nan_fields,
             CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+')
                  THEN try_cast(fields[1] AS BIGINT) END AS unit_number,
             CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN try_cast(fields[2] AS INT) END AS cycle,
             {_CHANNEL_FIELDS}
      FROM (SELECT *, regexp_extract_all(line, '{TOKEN_PATTERN}') AS fields FROM telemetry_lines))
"""

VALID_LINES = f"SELECT line_id, file_name, line_no, {format_each('{0}', READING_FIELDS)} FROM ({PARSED_LINES}) WHERE is_good"

LINE_COUNTS_BY_FILE = f"""
SELECT file_name, count(*) AS total_lines, count(*) FILTER (len(fields) = 0) AS blank_lines,
       count(*) FILTER (len(fields) NOT IN (0, 26)) AS wrong_length_lines,
       count(*) FILTER (len(fields) = 26 AND NOT is_good) AS bad_value_lines, count(*) FILTER (is_good) AS good_lines,
       count(DISTINCT unit_number) FILTER (is_good) AS units,
       coalesce(sum(nan_fields) FILTER (is_good), 0)::BIGINT AS null_values
FROM ({PARSED_LINES}) GROUP BY file_name
"""

TRUE_RUL_BY_UNIT = f"""
SELECT line_no AS unit_number, {clip_expr("life")} AS true_rul
FROM (SELECT line_no, {number(f"regexp_extract(line, '{TOKEN_PATTERN}')")} AS life FROM rul_lines) WHERE life IS NOT NULL
"""


def _extract_json_fields(table: str, column: str, field_names: tuple[str, ...]) -> str:
    """Select whether each message is a JSON object, and the JSON type and text of each field's last occurrence."""
    field_template = "arg_max(struct_pack(type, text := value ->> '$'), id) FILTER (key = '{0}') AS {0}"
    return f"""(
        WITH sent AS (SELECT seq, ts, CASE WHEN json_valid({column}) AND regexp_matches({column}, '^\\s*[{{]')
                                                AND NOT regexp_matches({column}, ',\\s*[}}]\\s*$')
                                           THEN {column} END AS object FROM {table})
        SELECT seq, ts, object IS NOT NULL AS is_object, {format_each("{0}", field_names)}
        FROM sent LEFT JOIN (SELECT seq, {format_each(field_template, field_names)} FROM sent, json_each(object) GROUP BY seq) USING (seq))"""


_JSON_INTEGER_TEMPLATE = "CASE WHEN {0}.type IN ('BIGINT', 'UBIGINT') THEN try_cast({0}.text AS {1}) END AS {0}"
_JSON_NUMBER_TEMPLATE = f"CASE WHEN {{0}}.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {number('{0}.text')} END AS {{0}}"

DECODED_MESSAGES = f"""
SELECT seq, ts, CASE WHEN NOT is_object THEN 'corrupt' WHEN unit_number IS NULL OR cycle IS NULL THEN 'no_key'
                     ELSE 'ok' END AS status, {format_each("{0}", READING_FIELDS)}
FROM (SELECT seq, ts, is_object, {_JSON_INTEGER_TEMPLATE.format("unit_number", "BIGINT")},
             {_JSON_INTEGER_TEMPLATE.format("cycle", "INT")}, {format_each(_JSON_NUMBER_TEMPLATE, CHANNELS)}
      FROM {_extract_json_fields("telemetry_messages", "payload", READING_FIELDS)})
"""

_WHOLE_NUMBER_TEMPLATE = f"""CASE WHEN regexp_full_match({{0}}.text, '{NUMBER_PATTERN}') AND try_cast({{0}}.text AS DOUBLE) % 1 = 0
                  THEN try_cast({{0}}.text AS {{1}}) END AS {{0}}"""

VALIDATED_POSTS = f"""
SELECT seq, outcome, {format_each("CASE WHEN outcome = 'accepted' THEN {0} END AS {0}", HEALTH_FIELDS)}
FROM (SELECT *, CASE WHEN NOT is_object THEN 'malformed' WHEN is_incomplete THEN 'missing_field'
                     WHEN {format_each("{0} IS NULL", HEALTH_FIELDS, " OR ")} THEN 'bad_type'
                     WHEN anomaly_score < 0 THEN 'negative_score' ELSE 'accepted' END AS outcome
      FROM (SELECT seq, is_object,
                   {format_each("coalesce({0}.type, 'NULL') = 'NULL'", HEALTH_FIELDS, " OR ")} AS is_incomplete,
                   {_WHOLE_NUMBER_TEMPLATE.format("unit_number", "BIGINT")}, {_WHOLE_NUMBER_TEMPLATE.format("cycle", "INT")},
                   {number("predicted_rul.text")} AS predicted_rul, {number("anomaly_score.text")} AS anomaly_score,
                   CASE WHEN is_anomaly.text IN ('true', '1') THEN true
                        WHEN is_anomaly.text IN ('false', '0') THEN false END AS is_anomaly
            FROM {_extract_json_fields("health_posts", "body", HEALTH_FIELDS)}))
"""
