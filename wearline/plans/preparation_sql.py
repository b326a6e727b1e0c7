"""DuckDB SQL reference queries for the preparation jobs."""

from wearline.plans.fragments_sql import (
    format_each,
    features,
    select_labelled_readings,
    scale_with_saved_scaler,
)
from wearline.recipes import EXPANDING, ROLLING, Recipe

_EXPANDING_FEATURES = features("train_readings", EXPANDING)
_ROLLING_FEATURES = features("train_readings", ROLLING)


def _min_max_scale(recipe: Recipe, fit_condition: str = "true") -> str:
    min_expr, max_expr = (
        f"{agg_func}({{0}}) FILTER ({fit_condition}) OVER ()"
        for agg_func in ("min", "max")
    )
    return format_each(
        f"({{0}} - {min_expr}) / coalesce(nullif({max_expr} - {min_expr}, 0), 1) AS {{0}}",
        recipe.features,
    )


_ROLLING_ONLY_FEATURES = [
    name for name in ROLLING.features if name not in EXPANDING.features
]

UNSCALED_FEATURES = f"""
SELECT line_no, unit_number, cycle, {format_each("expanding.{0}", EXPANDING.features)}, {format_each("rolling.{0}", _ROLLING_ONLY_FEATURES)},
       expanding.rul
FROM {_EXPANDING_FEATURES} AS expanding JOIN {_ROLLING_FEATURES} AS rolling USING (line_no, unit_number, cycle)
"""

EXPANDING_TRAINING_TABLE = f"SELECT line_no, unit_number, cycle, {_min_max_scale(EXPANDING)}, rul FROM {_EXPANDING_FEATURES}"

ROLLING_TRAINING_TABLE = f"""
SELECT line_no, unit_number, cycle, {_min_max_scale(ROLLING)}, rul
FROM (SELECT * REPLACE ({format_each("coalesce({0}, 0) AS {0}", ROLLING.features)}) FROM {_ROLLING_FEATURES})
"""

HOLDOUT_TRAINING_TABLE = f"""
SELECT line_no, unit_number, cycle, unit_set, {_min_max_scale(EXPANDING, "unit_set = 'train'")}, rul FROM {_EXPANDING_FEATURES}
"""

SERVING_RANGES = f"""
SELECT feature, list_position([{format_each("'{0}'", ROLLING.features)}], feature)::INT AS feature_no,
       min(value) AS low, max(value) AS high
FROM {_ROLLING_FEATURES} UNPIVOT INCLUDE NULLS (value FOR feature IN ({format_each("{0}", ROLLING.features)})) GROUP BY feature
"""

TRAINING_LABELS = f"""
SELECT line_no, unit_number, cycle, last_cycle - cycle AS raw_rul, rul,
       CASE WHEN rul < 15 THEN 10 WHEN rul < 30 THEN 5 ELSE 1 END::DOUBLE AS weight, unit_set, is_healthy, is_failing
FROM {select_labelled_readings("train_readings")}
"""

LAST_CYCLE_FEATURES = f"""
WITH latest AS (SELECT * FROM {features("test_readings", EXPANDING)} WHERE is_last)
SELECT unit_number, cycle, line_no, {format_each("max(value) FILTER (feature = '{0}') AS {0}", EXPANDING.features)}
FROM {scale_with_saved_scaler("latest", EXPANDING)} JOIN (SELECT line_no, unit_number, cycle FROM latest) USING (line_no)
GROUP BY unit_number, cycle, line_no
"""

TRAINING_SEQUENCES = f"""
SELECT line_no, unit_number, cycle, min(cycle) OVER run AS first_cycle,
       list([{format_each("coalesce({0}, 0)", EXPANDING.features)}]) OVER run AS feature_steps
FROM ({EXPANDING_TRAINING_TABLE})
WINDOW run AS (PARTITION BY unit_number ORDER BY cycle, line_no ROWS 9 PRECEDING) QUALIFY count(*) OVER run = 10
"""

TRAINING_PREFIX_ROWS = f"""
SELECT row_number() OVER (ORDER BY unit_number, cycle, line_no)::INT AS row_no, line_no, unit_number, cycle, rul,
       row_no <= 6000 AS for_sequences
FROM {select_labelled_readings("train_readings")} QUALIFY row_no <= 10000
"""
