"""DuckDB SQL equivalents of the batch scoring jobs."""

from wearline.plans.fragments_sql import (
    format_each,
    features,
    with_stateless_features,
    select_leaf_nodes,
    scale_with_saved_scaler,
    with_rul_prediction,
    with_anomaly_prediction,
)
from wearline.plans.ingestion_sql import DECODED_MESSAGES, VALID_LINES
from wearline.recipes import EXPANDING, ROLLING

RUL_BY_READING = f"""
SELECT line_no, unit_number, cycle, raw_prediction, predicted_rul
FROM {with_rul_prediction(features("test_readings", EXPANDING), EXPANDING)}
"""

RUL_CONTRIBUTIONS_BY_CHANNEL = f"""
WITH RECURSIVE latest AS MATERIALIZED (SELECT * FROM {features("test_readings", EXPANDING)} WHERE is_last),
all_nodes AS MATERIALIZED (
    SELECT tree_no, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
    FROM saved_trees WHERE model = 'rul_expanding'),
links AS (
    SELECT tree_no, node AS parent, unnest([left_child, right_child]) AS node,
           regexp_replace(feature, '_roll_.*', '') AS channel
    FROM all_nodes WHERE feature IS NOT NULL),
paths AS (
    SELECT tree_no, node AS leaf, node, leaf_value, n_rows FROM all_nodes WHERE feature IS NULL
    UNION ALL
    SELECT tree_no, leaf, parent, leaf_value, n_rows FROM paths JOIN links USING (tree_no, node)),
means AS (SELECT tree_no, node, sum(leaf_value * n_rows) / sum(n_rows) AS mean FROM paths GROUP BY ALL),
reached AS MATERIALIZED (SELECT * RENAME (node AS leaf) FROM {select_leaf_nodes("latest", EXPANDING, "rul_expanding")}),
credits AS (
    SELECT line_no, channel, sum(mean - above) AS contribution
    FROM reached JOIN paths USING (tree_no, leaf) JOIN links USING (tree_no, node) JOIN means USING (tree_no, node)
    JOIN (SELECT tree_no, node AS parent, mean AS above FROM means) USING (tree_no, parent) GROUP BY ALL)
SELECT unit_number, channel, cycle, coalesce(contribution, 0) AS contribution,
       base + (SELECT sum(mean) FROM means WHERE node = 0) AS baseline, base + added AS raw_prediction
FROM (SELECT line_no, unit_number, cycle, unnest({list(EXPANDING.channels)}) AS channel FROM latest)
JOIN (SELECT line_no, min(base) AS base, sum(leaf_value) AS added FROM reached GROUP BY ALL) USING (line_no)
LEFT JOIN credits USING (line_no, channel)
"""

ANOMALY_SCORES_BY_READING = f"""
SELECT line_no, unit_number, cycle, outlier_score, decision, anomaly_score, is_anomaly
FROM {with_anomaly_prediction(features("test_readings", ROLLING), ROLLING)}
"""

STATELESS_MODEL_INPUTS = f"""
WITH usable AS MATERIALIZED (SELECT *, seq AS line_no FROM ({DECODED_MESSAGES}) WHERE status = 'ok')
SELECT seq, unit_number, cycle, {format_each("max(value) FILTER (feature = '{0}') AS {0}", ROLLING.features)}
FROM {scale_with_saved_scaler(with_stateless_features("usable", ROLLING), ROLLING)}
JOIN (SELECT line_no, seq, unit_number, cycle FROM usable) USING (line_no)
GROUP BY seq, unit_number, cycle
"""

HEALTH_BY_CYCLE = f"""
SELECT unit_number, cycle, predicted_rul, anomaly_score, is_anomaly
FROM {with_anomaly_prediction(with_rul_prediction(features("test_readings", ROLLING), ROLLING), ROLLING)}
QUALIFY line_no = max(line_no) OVER (PARTITION BY unit_number, cycle)
"""

LATEST_RUL_FROM_LOGS = f"""
WITH logged AS (SELECT * REPLACE (line_id AS line_no) FROM ({VALID_LINES}))
SELECT unit_number, cycle, line_no AS line_id, count(*) OVER (PARTITION BY unit_number) AS readings, predicted_rul,
       predicted_rul < 30 AS is_low_life
FROM {with_rul_prediction(features("logged", EXPANDING), EXPANDING)} QUALIFY is_last
"""
