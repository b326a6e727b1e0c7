"""DuckDB SQL equivalents of the evaluation jobs."""

from wearline.plans.fragments_sql import (
    format_each,
    features,
    with_stateless_features,
    select_leaf_nodes,
    penalty_expr,
    with_rul_prediction,
    with_anomaly_prediction,
)
from wearline.plans.ingestion_sql import TRUE_RUL_BY_UNIT
from wearline.recipes import EXPANDING, ROLLING, Recipe


def _latest(recipe: Recipe) -> str:
    return f"(SELECT * FROM {features('test_readings', recipe)} WHERE is_last)"


def _with_health_scores(relation: str) -> str:
    return with_anomaly_prediction(with_rul_prediction(relation, ROLLING), ROLLING)


_METRIC_AGGREGATES = f"""
count(error) AS units, sqrt(avg(error * error)) AS rmse, sum({penalty_expr("error")}) AS asymmetric_score,
avg(error) AS mean_error, stddev_pop(error) AS std_error, count(*) FILTER (error < 0) AS early_predictions,
count(*) FILTER (error > 0) AS late_predictions,
CASE WHEN rmse < 15 THEN 'TARGET ACHIEVED' WHEN rmse < 20 THEN 'GOOD PERFORMANCE' WHEN rmse < 25 THEN 'DECENT'
     WHEN rmse >= 25 THEN 'NEEDS IMPROVEMENT' END AS grade
"""

ERRORS_BY_UNIT = f"""
SELECT unit_number, CASE WHEN true_rul IS NULL THEN 'no_truth' WHEN predicted_rul IS NULL THEN 'no_readings'
                         ELSE 'matched' END AS status,
       true_rul, predicted_rul, predicted_rul - true_rul AS prediction_error, {penalty_expr("prediction_error")} AS penalty
FROM {with_rul_prediction(_latest(EXPANDING), EXPANDING)} FULL JOIN ({TRUE_RUL_BY_UNIT}) USING (unit_number)
"""

TEST_METRICS = f"SELECT {_METRIC_AGGREGATES} FROM (SELECT prediction_error AS error FROM ({ERRORS_BY_UNIT}))"

FIRST_UNITS_ERRORS = f"""
SELECT unit_number, true_rul, predicted_rul, prediction_error FROM ({ERRORS_BY_UNIT})
WHERE status = 'matched' ORDER BY unit_number LIMIT 10
"""

METRICS_BY_MODEL = f"""
WITH errors AS MATERIALIZED (
    SELECT a.predicted_rul - true_rul AS of_expanding, b.predicted_rul - true_rul AS of_rolling
    FROM {with_rul_prediction(_latest(EXPANDING), EXPANDING)} AS a
    JOIN {with_rul_prediction(_latest(ROLLING), ROLLING)} AS b USING (unit_number) JOIN ({TRUE_RUL_BY_UNIT}) USING (unit_number))
SELECT 'rul_expanding' AS model, {_METRIC_AGGREGATES}, count(*) FILTER (abs(error) < abs(of_rolling)) AS closer_units
FROM (SELECT *, of_expanding AS error FROM errors)
UNION ALL
SELECT 'rul_rolling' AS model, {_METRIC_AGGREGATES}, count(*) FILTER (abs(error) < abs(of_expanding)) AS closer_units
FROM (SELECT *, of_rolling AS error FROM errors)
"""

RMSE_BY_SPLIT = f"""
SELECT unit_set, count(*) AS row_count, sqrt(avg((raw_prediction - rul) ** 2)) AS rmse,
       count(*) FILTER (rul < 30) AS critical_rows,
       sqrt(avg((raw_prediction - rul) ** 2) FILTER (rul < 30)) AS critical_rmse
FROM {with_rul_prediction(features("train_readings", EXPANDING), EXPANDING)} GROUP BY unit_set
"""

ERRORS_BY_RUL_BAND = f"""
SELECT CASE WHEN life < 15 THEN 'imminent' WHEN life < 30 THEN 'critical' WHEN life < 125 THEN 'wearing'
            ELSE 'capped' END AS life_band,
       count(*) AS row_count, count(DISTINCT unit_number) AS units, sqrt(avg(error * error)) AS rmse,
       avg(error) AS mean_error, avg({penalty_expr("error")}) AS mean_penalty,
       count(*) FILTER (error > 0) AS late_predictions
FROM (SELECT unit_number, least(true_rul + (last_cycle - cycle), 125) AS life, predicted_rul - life AS error
      FROM {with_rul_prediction(features("test_readings", EXPANDING), EXPANDING)} JOIN ({TRUE_RUL_BY_UNIT}) USING (unit_number))
GROUP BY life_band
"""

STATELESS_PREDICTION_GAPS = f"""
WITH windowed AS MATERIALIZED {features("test_readings", ROLLING)}
SELECT unit_number, count(*) AS row_count, avg(alone.predicted_rul - informed.predicted_rul) AS mean_gap,
       max(abs(alone.predicted_rul - informed.predicted_rul)) AS max_abs_gap,
       count(*) FILTER (alone.is_anomaly AND NOT informed.is_anomaly) AS extra_alarms,
       count(*) FILTER (informed.is_anomaly AND NOT alone.is_anomaly) AS missed_alarms
FROM {_with_health_scores("windowed")} AS informed
JOIN {_with_health_scores(with_stateless_features("windowed", ROLLING))} AS alone USING (line_no, unit_number) GROUP BY unit_number
"""

ALARM_LEAD_TIMES = f"""
SELECT unit_number, max(cycle) AS failure_cycle, max(cycle) - min(cycle) FILTER (predicted_rul < 30) AS low_life_lead,
       max(cycle) - min(cycle) FILTER (is_anomaly) AS anomaly_lead,
       count(*) FILTER (is_anomaly AND last_cycle - cycle >= 125) AS false_alarms
FROM {with_rul_prediction(features("train_readings", EXPANDING), EXPANDING)}
JOIN (SELECT line_no, is_anomaly FROM {with_anomaly_prediction(features("train_readings", ROLLING), ROLLING)}) USING (line_no)
GROUP BY unit_number
"""

RMSE_BY_TREE = f"""
WITH labelled AS MATERIALIZED {features("train_readings", ROLLING)},
curve AS (
    SELECT tree_no, sqrt(avg(error * error) FILTER (unit_set = 'train')) AS train_rmse,
           sqrt(avg(error * error) FILTER (unit_set = 'validation')) AS validation_rmse
    FROM (SELECT tree_no, unit_set, base + sum(leaf_value) OVER (PARTITION BY line_no ORDER BY tree_no) - rul AS error
          FROM {select_leaf_nodes("labelled", ROLLING, "rul_rolling")} JOIN labelled USING (line_no))
    GROUP BY tree_no),
bests AS (SELECT *, (min(struct_pack(validation_rmse, tree_no)) OVER (ORDER BY tree_no)).tree_no AS best FROM curve)
SELECT tree_no, train_rmse, validation_rmse,
       tree_no = coalesce(min(best) FILTER (tree_no - best >= 15) OVER (), max(best) OVER ()) AS is_best
FROM bests
"""

_MASKED_SENSOR_COLUMNS = ", ".join(
    f"CASE WHEN lost_sensor = '{sensor}' THEN 0 ELSE {sensor}{suffix} END AS {sensor}{suffix}"
    for sensor in EXPANDING.sensors
    for suffix in ("", "_roll_mean", "_roll_std")
)

METRICS_BY_MASKED_SENSOR = f"""
WITH cases AS (
    SELECT * REPLACE (lost_sensor || ':' || line_no AS line_no, {_MASKED_SENSOR_COLUMNS})
    FROM (SELECT *, unnest(['none', {format_each("'{0}'", EXPANDING.sensors)}]) AS lost_sensor FROM {_latest(EXPANDING)}))
SELECT lost_sensor, units, rmse, asymmetric_score, rmse - max(rmse) FILTER (lost_sensor = 'none') OVER () AS rmse_change
FROM (SELECT lost_sensor, {_METRIC_AGGREGATES}
      FROM (SELECT lost_sensor, predicted_rul - true_rul AS error
            FROM {with_rul_prediction("cases", EXPANDING)} LEFT JOIN ({TRUE_RUL_BY_UNIT}) USING (unit_number))
      GROUP BY lost_sensor)
"""
