"""DuckDB SQL reference queries for the profiling jobs."""

from wearline.plans.fragments_sql import (
    format_each,
    features,
    select_labelled_readings,
    scale_with_saved_scaler,
)
from wearline.recipes import RECIPES, ROLLING
from wearline.schema import CHANNELS, SENSORS


def _unpivot_sensors(relation: str) -> str:
    return f"(SELECT * FROM {relation} UNPIVOT INCLUDE NULLS (value FOR sensor IN ({format_each('{0}', SENSORS)})))"


SENSOR_VARIABILITY = f"""
SELECT sensor, count(finite) AS value_count, stddev_samp(finite) AS std, coalesce(std < 0.01, true) AS is_flat
FROM (SELECT sensor, CASE WHEN isfinite(value) THEN value END AS finite FROM {_unpivot_sensors("train_readings")})
GROUP BY sensor
"""

SENSOR_WEAR = f"""
SELECT *, row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, substr(sensor, 8)::INT)::INT AS wear_rank
FROM (SELECT sensor, CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT rul) FILTER (value IS NOT NULL) > 1
                          THEN corr(value, rul) END AS correlation,
             avg(value) FILTER (is_healthy) AS healthy_mean, avg(value) FILTER (is_failing) AS failing_mean
      FROM {_unpivot_sensors(select_labelled_readings("train_readings"))} GROUP BY sensor)
"""

SERIES_INTEGRITY = " UNION ALL ".join(f"""
    SELECT '{dataset}' AS dataset, unit_number, count(*) AS row_count, min(cycle) AS first_cycle,
           max(cycle) AS last_cycle, max(cycle)::BIGINT - min(cycle) + 1 - count(DISTINCT cycle) AS missing_cycles,
           count(*) - count(DISTINCT cycle) AS repeated_rows,
           count(DISTINCT cycle) FILTER (channels IS DISTINCT FROM first_channels) AS conflicting_cycles,
           count(*) FILTER (cycle < highest_so_far) AS late_rows
    FROM (SELECT *, first(channels) OVER (PARTITION BY unit_number, cycle ORDER BY line_no) AS first_channels,
                 max(cycle) OVER (PARTITION BY unit_number ORDER BY line_no) AS highest_so_far
          FROM (SELECT line_no, unit_number, cycle, [{format_each("{0}", CHANNELS)}] AS channels
                FROM {select_labelled_readings(f"{dataset}_readings")}))
    GROUP BY unit_number
    """ for dataset in ("train", "test"))

RANGE_DRIFT = " UNION ALL ".join(f"""
    SELECT '{name}' AS recipe, feature, count(value) AS value_count, count(*) - count(value) AS null_count,
           count(*) FILTER (value < -0.000001) AS below_count, count(*) FILTER (value > 1.000001) AS above_count,
           min(value) AS min_scaled, max(value) AS max_scaled
    FROM {scale_with_saved_scaler(features("test_readings", recipe), recipe)} GROUP BY feature
    """ for name, recipe in RECIPES.items())

SENSOR_FAULTS = f"""
WITH numbered AS (
    SELECT dataset, unit_number, cycle, line_no, {format_each("{0}", ROLLING.sensors)}, is_last,
           row_number() OVER (PARTITION BY dataset, unit_number ORDER BY cycle, line_no) AS row_no
    FROM (SELECT 'train' AS dataset, * FROM {select_labelled_readings("train_readings")}
          UNION ALL SELECT 'test', * FROM {select_labelled_readings("test_readings")})),
cells AS (
    SELECT *, row_no - row_number() OVER (PARTITION BY dataset, unit_number, sensor, value ORDER BY row_no) AS run
    FROM numbered UNPIVOT INCLUDE NULLS (value FOR sensor IN ({format_each("{0}", ROLLING.sensors)})))
SELECT dataset, unit_number, sensor, if(value IS NULL, 'missing', 'stuck') AS fault,
       arg_min(line_no, row_no) AS first_line_no, min(cycle) AS first_cycle, max(cycle) AS last_cycle,
       count(*) AS row_count, value AS stuck_value, bool_or(is_last) AS is_open
FROM cells GROUP BY dataset, unit_number, sensor, value, run HAVING count(*) >= 20
"""
