"""DuckDB reference queries for the final output of the telemetry consumers."""

from wearline.plans.fleet_sql import HEALTH_COLUMNS
from wearline.plans.fragments_sql import (
    format_each,
    features,
    with_stateless_features,
    with_rul_prediction,
    with_anomaly_prediction,
)
from wearline.plans.ingestion_sql import DECODED_MESSAGES
from wearline.recipes import EXPANDING, ROLLING
from wearline.schema import CHANNELS

_VALID_MESSAGES_CTE = f"""
WITH usable AS MATERIALIZED (
    SELECT *, seq AS line_no, coalesce(cycle <= max(cycle) OVER earlier, false) AS is_late
    FROM ({DECODED_MESSAGES}) WHERE status = 'ok'
    WINDOW earlier AS (PARTITION BY unit_number ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
timely AS (SELECT * FROM usable WHERE NOT is_late)
"""

STATELESS_HEALTH = f"""{_VALID_MESSAGES_CTE}
SELECT line_no AS seq, {HEALTH_COLUMNS} FROM {with_anomaly_prediction(with_rul_prediction(with_stateless_features("usable", ROLLING), ROLLING), ROLLING)}
"""

WINDOWED_HEALTH = f"""{_VALID_MESSAGES_CTE}
SELECT line_no AS seq, {HEALTH_COLUMNS} FROM {with_anomaly_prediction(with_rul_prediction(features("timely", ROLLING), ROLLING), ROLLING)}
"""

_STATISTICS_TEMPLATE = (
    "avg({0}) OVER life AS {0}_roll_mean, avg({0}) OVER frame AS {0}_mean,"
    " coalesce(stddev_samp({0}) OVER frame, 0) AS {0}_std"
)

LIVE_FEATURES = f"""{_VALID_MESSAGES_CTE}
SELECT * FROM (SELECT seq, unit_number, cycle, is_late FROM usable)
LEFT JOIN (SELECT seq, {format_each(_STATISTICS_TEMPLATE, EXPANDING.sensors)} FROM timely
           WINDOW life AS (PARTITION BY unit_number ORDER BY seq ROWS UNBOUNDED PRECEDING),
                  frame AS (PARTITION BY unit_number ORDER BY seq ROWS 19 PRECEDING)) USING (seq)
"""

ARCHIVED_READINGS = f"""{_VALID_MESSAGES_CTE}
SELECT unit_number, cycle, seq, ts, count(*) OVER sendings AS deliveries, {format_each("{0}", CHANNELS)}
FROM usable WINDOW sendings AS (PARTITION BY unit_number, cycle) QUALIFY seq = max(seq) OVER sendings
"""
