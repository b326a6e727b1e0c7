"""DuckDB SQL equivalents of the feature export jobs."""

from wearline.plans.fragments_sql import (
    TOKEN_PATTERN,
    format_each,
    number,
    with_rul_prediction,
    with_anomaly_prediction,
)
from wearline.plans.ingestion_sql import PARSED_LINES
from wearline.recipes import ROLLING

_NON_FEATURE_COLUMNS = (
    "('unit_number', 'time', 'cycle', 'RUL', 'raw_RUL', 'anomaly_score')"
)
_ROLLING_FEATURE_NAMES = f"[{format_each("'{0}'", ROLLING.features)}]"

_EXPORT_FILES_CTE = rf"""
WITH split AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) = 1 AS is_header,
           [replace(regexp_replace(f, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
            FOR f IN regexp_extract_all(',' || rtrim(line, chr(13)), ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)] AS fields
    FROM feature_csv_lines),
headers AS (
    SELECT file_name, [regexp_replace(regexp_replace(f, '^op_settings?([0-9]+)$', 'op_setting_\1'),
                                      '^sensor([0-9])', 'sensor_\1') FOR f IN fields] AS names
    FROM split WHERE is_header),
records AS (
    SELECT *, len(fields) = len(names) AS is_whole
    FROM split JOIN headers USING (file_name) WHERE NOT is_header AND regexp_matches(line, '{TOKEN_PATTERN}'))
"""

_CELL_VALUE_TEMPLATE = number("fields[list_position(names, '{0}')]")

ALIGNED_EXPORTS = f"""{_EXPORT_FILES_CTE}
SELECT line_id, file_name,
       {format_each(f"CASE WHEN list_contains(names, '{{0}}') THEN {_CELL_VALUE_TEMPLATE} ELSE 0 END AS {{0}}", ROLLING.features)}
FROM records WHERE is_whole
"""

SCORED_EXPORTS = f"""{_EXPORT_FILES_CTE},
aligned AS (SELECT *, line_id AS line_no FROM ({ALIGNED_EXPORTS})),
saved_scalers AS (SELECT '{ROLLING.name}' AS recipe,
                         [struct_pack(feature, low := 0, high := 1) FOR feature IN {_ROLLING_FEATURE_NAMES}] AS features)
SELECT line_id, file_name, CASE WHEN NOT is_whole THEN 'wrong_length'
                                WHEN NOT list_has_all(names, {_ROLLING_FEATURE_NAMES}) THEN 'missing_features'
                                ELSE 'scored' END AS outcome,
       {format_each("CASE WHEN outcome = 'scored' THEN {0} END AS {0}", ("predicted_rul", "anomaly_score", "is_anomaly"))}
FROM records LEFT JOIN {with_anomaly_prediction(with_rul_prediction("aligned", ROLLING), ROLLING)} USING (line_id, file_name)
"""

FEATURE_SCHEMA_DIFF = f"""{_EXPORT_FILES_CTE}
SELECT file_name, recipe, len(missing)::INT AS missing_count,
       coalesce(array_to_string(missing, ','), '') AS missing_features,
       len([f FOR f IN found IF NOT list_contains(wanted, f)])::INT AS extra_count,
       len(missing) = 0 AS is_compatible, found = wanted AS is_identical
FROM (SELECT file_name, recipe, [entry.feature FOR entry IN features] AS wanted,
             [f FOR f, i IN names IF f NOT IN {_NON_FEATURE_COLUMNS} AND list_position(names, f) = i] AS found,
             [f FOR f IN wanted IF NOT list_contains(found, f)] AS missing
      FROM (SELECT *, unnest((SELECT list(recipe) FROM saved_scalers)) AS recipe FROM headers)
      JOIN saved_scalers USING (recipe))
"""

EXPORT_SHAPES = f"""{_EXPORT_FILES_CTE},
cells AS (SELECT file_name, {number("cell")} AS value
          FROM (SELECT file_name, unnest(names) AS name, unnest(fields) AS cell FROM records WHERE is_whole)
          WHERE name NOT IN {_NON_FEATURE_COLUMNS})
SELECT file_name, len(names)::INT AS column_count,
       len([f FOR f IN names IF f NOT IN {_NON_FEATURE_COLUMNS}])::INT AS feature_count,
       coalesce(row_count, 0) AS row_count, coalesce(rejected_rows, 0) AS rejected_rows,
       coalesce(null_cells, 0) AS null_cells, coalesce(outside_cells, 0) AS outside_cells, min_value, max_value
FROM headers
LEFT JOIN (SELECT file_name, count(*) FILTER (is_whole) AS row_count, count(*) FILTER (NOT is_whole) AS rejected_rows
           FROM records GROUP BY file_name) USING (file_name)
LEFT JOIN (SELECT file_name, count(*) - count(value) AS null_cells,
                  count(*) FILTER (value NOT BETWEEN 0 AND 1) AS outside_cells,
                  min(value) AS min_value, max(value) AS max_value
           FROM cells GROUP BY file_name) USING (file_name)
"""

KEYS_BY_POSITION = f"""{_EXPORT_FILES_CTE}
SELECT exported.line_id, file_name, row_no, CASE WHEN is_good THEN unit_number END AS unit_number,
       CASE WHEN is_good THEN cycle END AS cycle, rul
FROM (SELECT line_id, file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS row_no,
             CASE WHEN is_whole THEN {_CELL_VALUE_TEMPLATE.format("RUL")} END AS rul FROM records) AS exported
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS row_no
           FROM ({PARSED_LINES}) WHERE len(fields) > 0) USING (file_name, row_no)
"""
