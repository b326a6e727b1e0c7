"""DuckDB SQL fragments shared by several jobs' queries.

These are deliberately simple reference implementations, using whole-unit windows and row-by-row tree
traversal, to verify the segmented and vectorized implementations that the jobs use.
"""

from collections.abc import Iterable

from wearline.recipes import EXPANDING, Recipe
from wearline.schema import CHANNELS

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TOKEN_PATTERN = r"[^ \t\n\v\f\r]+"


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format the template with each name as {0} and join the results."""
    return separator.join(template.format(name) for name in names)


def number(text_expr: str) -> str:
    cast_expr = f"try_cast({text_expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match(trim({text_expr}), '{NUMBER_PATTERN}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def clip_expr(value: str, upper_bound: int = 125) -> str:
    return f"CASE WHEN {value} < 0 THEN 0 WHEN {value} > {upper_bound} THEN {upper_bound} ELSE {value} END"


def penalty_expr(error: str) -> str:
    return (
        f"exp(CASE WHEN {error} < 0 THEN -({error}) / 13 ELSE ({error}) / 10 END) - 1"
    )


def select_labelled_readings(table: str) -> str:
    """Select readings with non-null keys, adding RUL labels, cohort flags and the train/validation split."""
    return f"""(
        SELECT *, least(last_cycle - cycle, 125)::INT AS rul, cycle <= 30 AS is_healthy,
               cycle > last_cycle * 0.7::DOUBLE AS is_failing,
               CASE WHEN unit_rank <= max(unit_rank) OVER () * 4 // 5 THEN 'train' ELSE 'validation' END AS unit_set
        FROM (SELECT line_no, unit_number, cycle, {format_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", CHANNELS)},
                     max(cycle) OVER (PARTITION BY unit_number) AS last_cycle,
                     dense_rank() OVER (ORDER BY unit_number) AS unit_rank,
                     row_number() OVER (PARTITION BY unit_number ORDER BY cycle DESC, line_no DESC) = 1 AS is_last
              FROM {table} WHERE unit_number IS NOT NULL AND cycle IS NOT NULL))"""


def features(table: str, recipe: Recipe) -> str:
    """Select valid readings with the recipe's unscaled features."""
    window_spec = "PARTITION BY unit_number ORDER BY cycle, line_no"
    window_clause = f"""WINDOW frame AS ({window_spec} ROWS {recipe.window_rows - 1} PRECEDING),
                         life AS ({window_spec} ROWS UNBOUNDED PRECEDING),
                         rest AS ({window_spec} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""
    if recipe.name == EXPANDING.name:
        stats_template = "avg({0}) OVER life AS {0}_roll_mean, stddev_samp({0}) OVER frame AS {0}_spread"
        fill_template = "coalesce(first_value({0}_spread IGNORE NULLS) OVER rest, 0) AS {0}_roll_std"
    else:
        stats_template = (
            "avg({0}) OVER frame AS {0}_mean, stddev_samp({0}) OVER frame AS {0}_spread"
        )
        fill_template = "coalesce({0}_spread, 0) AS {0}_std"
    return f"""(
        SELECT *, {format_each(fill_template, recipe.sensors)}
        FROM (SELECT *, {format_each(stats_template, recipe.sensors)} FROM {select_labelled_readings(table)} {window_clause}) {window_clause})"""


def with_stateless_features(relation: str, recipe: Recipe) -> str:
    """Add features that need no history: each mean is the current value and each standard deviation is 0."""
    feature_exprs = format_each("{0} AS {0}_mean, 0::DOUBLE AS {0}_std", recipe.sensors)
    return f"(SELECT line_no, unit_number, cycle, {format_each('{0}', recipe.channels)}, {feature_exprs} FROM {relation})"


def scale_with_saved_scaler(relation: str, recipe: Recipe) -> str:
    """Unpivot the features to (line_no, feature, value) rows and scale them with the saved scaler."""
    feature_cols = format_each("{0}", recipe.features)
    return f"""(
        SELECT line_no, feature, (value - low) / CASE WHEN high = low THEN 1 ELSE high - low END AS value
        FROM (SELECT line_no, {feature_cols} FROM {relation}) UNPIVOT INCLUDE NULLS (value FOR feature IN ({feature_cols}))
        JOIN (SELECT unnest(features, recursive := true) FROM saved_scalers WHERE recipe = '{recipe.name}')
        USING (feature))"""


def select_leaf_nodes(relation: str, recipe: Recipe, model_name: str) -> str:
    """Select the leaf node that each row reaches in each tree of a saved model."""
    return f"""(
        WITH RECURSIVE cells AS MATERIALIZED {scale_with_saved_scaler(relation, recipe)},
        tree_nodes AS MATERIALIZED (
            SELECT tree_no, base, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
            FROM saved_trees WHERE model = '{model_name}'),
        walk AS (
            SELECT line_no, unnest((SELECT list(tree_no) FROM tree_nodes WHERE node = 0)) AS tree_no,
                   0 AS node, 0 AS depth
            FROM (SELECT DISTINCT line_no FROM cells)
            UNION ALL
            SELECT line_no, tree_no,
                   CASE WHEN coalesce(value <= threshold, null_left) THEN left_child ELSE right_child END, depth + 1
            FROM walk JOIN tree_nodes USING (tree_no, node) JOIN cells USING (line_no, feature))
        SELECT line_no, tree_no, node, depth, base, leaf_value, n_rows
        FROM walk JOIN tree_nodes USING (tree_no, node) WHERE feature IS NULL)"""


def with_rul_prediction(relation: str, recipe: Recipe) -> str:
    """Add `raw_prediction` and `predicted_rul` to feature rows using the recipe's saved regressor."""
    return f"""(
        WITH unpredicted AS MATERIALIZED (SELECT * FROM {relation})
        SELECT *, {clip_expr("raw_prediction")} AS predicted_rul
        FROM unpredicted JOIN (SELECT line_no, min(base) + sum(leaf_value) AS raw_prediction
                               FROM {select_leaf_nodes("unpredicted", recipe, f"rul_{recipe.name}")} GROUP BY line_no)
        USING (line_no))"""


def with_anomaly_prediction(relation: str, recipe: Recipe) -> str:
    """Add the anomaly score and flag to feature rows using the recipe's saved isolation forest."""
    avg_path_length = "CASE WHEN {0} <= 2 THEN {0} - 1 ELSE 2 * (ln({0} - 1) + 0.5772156649) - 2 * ({0} - 1) / {0} END"
    return f"""(
        WITH unscored AS MATERIALIZED (SELECT * FROM {relation})
        SELECT *, saved_threshold - outlier_score AS decision, {clip_expr("-decision", 1)} AS anomaly_score,
               decision < 0 AS is_anomaly
        FROM unscored JOIN (SELECT line_no, min(base) AS saved_threshold,
                                   pow(2, -avg(depth + {avg_path_length.format("n_rows")}) / {avg_path_length.format(256)}) AS outlier_score
                            FROM {select_leaf_nodes("unscored", recipe, f"forest_{recipe.name}")} GROUP BY line_no)
        USING (line_no))"""
