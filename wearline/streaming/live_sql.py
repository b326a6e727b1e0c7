"""DuckDB reference query for the final result of the end-to-end streaming pipeline."""

from wearline.plans.fleet_sql import HEALTH_COLUMNS
from wearline.plans.fragments_sql import (
    with_stateless_features,
    with_rul_prediction,
    with_anomaly_prediction,
)
from wearline.plans.ingestion_sql import VALID_LINES
from wearline.recipes import ROLLING

FLEET_STATE_FROM_LOGS = f"""
WITH logged AS (SELECT * REPLACE (line_id AS line_no) FROM ({VALID_LINES}))
SELECT {HEALTH_COLUMNS}, line_no AS line_id, count(*) OVER unit AS scored_lines,
       CASE WHEN is_anomaly THEN 'Critical' ELSE 'Healthy' END AS status
FROM {with_anomaly_prediction(with_rul_prediction(with_stateless_features("logged", ROLLING), ROLLING), ROLLING)}
WINDOW unit AS (PARTITION BY unit_number) QUALIFY line_no = max(line_no) OVER unit
"""
