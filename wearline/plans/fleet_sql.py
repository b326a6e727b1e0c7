"""DuckDB SQL equivalents of the fleet views."""

HEALTH_COLUMNS = "unit_number, cycle, predicted_rul, anomaly_score, is_anomaly"

VALID_RECORDS = """(
    SELECT DISTINCT *, make_timestamp(epoch_us(ts)) AS utc_time FROM health_log
    WHERE unit_number IS NOT NULL AND cycle IS NOT NULL AND is_anomaly IS NOT NULL
      AND isfinite(predicted_rul) AND isfinite(anomaly_score) AND anomaly_score >= 0)"""

LATEST_RECORDS = f"SELECT {HEALTH_COLUMNS}, seq, ts FROM {VALID_RECORDS} QUALIFY seq = max(seq) OVER (PARTITION BY unit_number)"

HIGHEST_CYCLE_RECORDS = f"""
SELECT {HEALTH_COLUMNS}, seq, ts FROM {VALID_RECORDS}
QUALIFY row_number() OVER (PARTITION BY unit_number ORDER BY cycle DESC, seq DESC) = 1
"""

UNIT_STATUSES = f"""
SELECT unit_number, cycle, round(predicted_rul, 2) AS display_rul, predicted_rul < 30 AS is_low_life,
       CASE WHEN is_anomaly THEN 'Critical' ELSE 'Healthy' END AS status
FROM ({LATEST_RECORDS})
"""

FLEET_COUNTS = f"""
SELECT count(*) AS active_units, count(*) FILTER (is_anomaly) AS anomalous_units,
       count(*) FILTER (predicted_rul < 30) AS low_life_units
FROM ({LATEST_RECORDS})
"""

LATEST_HISTORY_POINTS = f"""
SELECT row_number() OVER (ORDER BY seq)::INT AS point_no, seq, strftime(utc_time, '%H:%M:%S') AS time_label, {HEALTH_COLUMNS}
FROM (SELECT * FROM {VALID_RECORDS} ORDER BY seq DESC LIMIT 20)
"""

MOST_URGENT_UNITS = f"""
SELECT row_number() OVER (ORDER BY predicted_rul, anomaly_score DESC, unit_number)::INT AS priority, {HEALTH_COLUMNS},
       CASE WHEN NOT is_anomaly THEN 'low_life' WHEN predicted_rul < 30 THEN 'both' ELSE 'anomaly' END AS reason
FROM ({LATEST_RECORDS}) WHERE predicted_rul < 30 OR is_anomaly QUALIFY priority <= 100
"""

UNITS_INACTIVE_FOR_A_DAY = f"""
SELECT unit_number, max(ts) AS last_ts, (epoch_us(max(max(ts)) OVER ()) - epoch_us(max(ts))) / 3.6e9 AS silent_hours
FROM {VALID_RECORDS} GROUP BY unit_number QUALIFY silent_hours > 24
"""

COUNTS_BY_DAY = f"""
WITH dated AS (SELECT *, utc_time::DATE AS sent_date FROM {VALID_RECORDS})
SELECT report_date, count(*) AS active_units, count(*) FILTER (anomalous) AS anomalous_units,
       count(*) FILTER (life < 30) AS low_life_units, count(*) FILTER (reported) AS reporting_units
FROM (SELECT report_date, arg_max(is_anomaly, seq) AS anomalous, arg_max(predicted_rul, seq) AS life,
             bool_or(sent_date = report_date) AS reported
      FROM dated JOIN (SELECT DISTINCT sent_date AS report_date FROM dated) ON sent_date <= report_date
      GROUP BY report_date, unit_number)
GROUP BY report_date
"""

STALE_RECORDS = f"""
SELECT seq, unit_number, cycle, lag(seq) OVER arrivals AS replaced_seq, lag(cycle) OVER arrivals AS replaced_cycle,
       lag(is_anomaly) OVER arrivals AND NOT is_anomaly AS hid_anomaly, lead(seq) OVER arrivals IS NULL AS is_current
FROM {VALID_RECORDS} WINDOW arrivals AS (PARTITION BY unit_number ORDER BY seq) QUALIFY cycle < replaced_cycle
"""

ANOMALY_EPISODES = f"""
SELECT unit_number, min(seq) AS first_seq, max(seq) AS last_seq, arg_min(ts, seq) AS start_ts,
       arg_max(ts, seq) AS end_ts, count(*) AS record_count, max(anomaly_score) AS peak_score,
       min(predicted_rul) AS lowest_rul, bool_or(is_latest) AS is_open
FROM (SELECT *, count(*) FILTER (NOT is_anomaly) OVER arrivals AS run, lead(seq) OVER arrivals IS NULL AS is_latest
      FROM {VALID_RECORDS} WINDOW arrivals AS (PARTITION BY unit_number ORDER BY seq))
WHERE is_anomaly GROUP BY unit_number, run
"""
