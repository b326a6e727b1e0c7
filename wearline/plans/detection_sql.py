"""DuckDB SQL equivalents of the jobs that use the saved isolation forest."""

from wearline.plans.fragments_sql import features, with_anomaly_prediction
from wearline.recipes import ROLLING

_SCORED_READINGS = with_anomaly_prediction(features("train_readings", ROLLING), ROLLING)

COHORT_DECISIONS = f"""
SELECT count(*) FILTER (is_healthy) AS healthy_rows, count(*) FILTER (is_failing) AS failing_rows,
       coalesce(avg(decision) FILTER (is_healthy), 0) AS mean_healthy,
       coalesce(avg(decision) FILTER (is_failing), 0) AS mean_failing,
       mean_healthy - mean_failing AS score_difference,
       coalesce(mean_failing / nullif(mean_healthy, 0), 0) AS score_ratio
FROM {_SCORED_READINGS}
"""

EARLY_LIFE_THRESHOLD = f"""
SELECT count(*) AS healthy_rows, (SELECT min(base) FROM saved_trees WHERE model = 'forest_rolling') AS saved_threshold,
       count(*) FILTER (is_anomaly) AS flagged_before, quantile_cont(outlier_score, 0.95) AS new_threshold
FROM {_SCORED_READINGS} WHERE is_healthy
"""
