"""DuckDB reference queries for the final results of the health consumers."""

from wearline.plans.fleet_sql import FLEET_COUNTS, HEALTH_COLUMNS, VALID_RECORDS
from wearline.plans.ingestion_sql import VALIDATED_POSTS

LATEST_ACCEPTED_POSTS = f"""
SELECT {HEALTH_COLUMNS}, seq, ts, count(*) OVER unit AS accepted_posts
FROM ({VALIDATED_POSTS}) JOIN health_posts USING (seq) WHERE outcome = 'accepted'
WINDOW unit AS (PARTITION BY unit_number) QUALIFY seq = max(seq) OVER unit
"""

DASHBOARD_COUNTS = FLEET_COUNTS

SUBSCRIBER_FEED = f"""
SELECT seq, CASE WHEN 2 * seq <= (SELECT min(seq) + max(seq) FROM health_log) THEN 'snapshot' ELSE 'update' END AS kind,
       {HEALTH_COLUMNS}
FROM {VALID_RECORDS} QUALIFY kind = 'update' OR seq = max(seq) OVER (PARTITION BY unit_number, kind)
"""

RECORDS_BY_HOUR = f"""
SELECT to_timestamp(epoch(date_trunc('hour', utc_time))) AS window_start, count(*) AS record_count,
       count(*) / 3600 AS records_per_second, count(*) FILTER (is_anomaly) AS anomaly_count,
       max(anomaly_score) AS max_score
FROM {VALID_RECORDS} GROUP BY window_start
"""

STATUS_CHANGES = f"""
SELECT seq, ts, unit_number, cycle, status, lag(status) OVER arrivals AS previous_status, is_low_life,
       lag(is_low_life) OVER arrivals AS was_low_life
FROM (SELECT *, CASE WHEN is_anomaly THEN 'Critical' ELSE 'Healthy' END AS status, predicted_rul < 30 AS is_low_life
      FROM {VALID_RECORDS})
WINDOW arrivals AS (PARTITION BY unit_number ORDER BY seq)
QUALIFY status IS DISTINCT FROM previous_status OR is_low_life != was_low_life
"""
