"""Detect sensor faults: long runs of consecutive rows in which a sensor is null or stuck at one value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.operators.columns import with_sql_columns
from wearline.operators.series import Series, drop_overlap_rows

_SEGMENT_WINDOW = "PARTITION BY unit_number, segment ORDER BY cycle, line_no"


def _find_run_boundaries(
    series: Series, sensors: Sequence[str], min_rows: int
) -> DataFrame:
    """Return, per sensor, each row where a run reaches min_rows (`starts` is true) and the first row after that run.

    Both depend only on the preceding min_rows rows, so the segments of a long unit can be processed independently.
    """
    df = series.numbered_segments("row_no", lead_in=min_rows).selectExpr(
        "*",
        f"lag(line_no, {min_rows - 1}) OVER ({_SEGMENT_WINDOW}) AS first_line_no",
        f"lag(cycle, {min_rows - 1}) OVER ({_SEGMENT_WINDOW}) AS first_cycle",
        f"lag(cycle) OVER ({_SEGMENT_WINDOW}) AS cycle_before",
        *(
            f"NOT ({s} <=> lag({s}, 1, double('nan')) OVER ({_SEGMENT_WINDOW})) AS {s}_new"
            for s in sensors
        ),
    )
    preceding_window = (
        f"{_SEGMENT_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    df = with_sql_columns(
        df,
        {
            f"{s}_run": f"row_no - max(if({s}_new, row_no, null)) OVER ({preceding_window})"
            for s in sensors
        },
    )
    boundary_template = (
        f"if(if({{0}}_new, {{0}}_run >= {min_rows}, {{0}}_run = {min_rows - 1}),"
        " named_struct('sensor', '{0}', 'value', {0}, 'starts', NOT {0}_new), null)"
    )
    boundaries_sql = (
        f"inline(array({', '.join(map(boundary_template.format, sensors))}))"
    )
    passthrough_columns = (
        "unit_number",
        "row_no",
        "first_line_no",
        "first_cycle",
        "cycle_before",
    )
    return (
        drop_overlap_rows(df)
        .selectExpr(*passthrough_columns, boundaries_sql)
        .filter("sensor IS NOT NULL")
    )


def find_fault_runs(series: Series, sensors: Sequence[str], min_rows: int) -> DataFrame:
    """Return one row per maximal run of at least min_rows rows of a unit in which a sensor is `missing` or `stuck`.

    min_rows must be at least 2. `is_open` is true if the run includes the unit's last row.
    """
    sensor_window = Window.partitionBy("unit_number", "sensor").orderBy("row_no")
    boundaries_df = _find_run_boundaries(series, sensors, min_rows)
    runs_df = boundaries_df.withColumn(
        "after", F.lead(F.struct("row_no", "cycle_before")).over(sensor_window)
    ).filter("starts")
    unit_end = F.struct(
        (F.count("*") + 1).alias("row_no"), F.max("cycle").alias("cycle_before")
    )
    unit_ends_df = (
        series.segments().groupBy("unit_number").agg(unit_end.alias("end_of_unit"))
    )
    return runs_df.join(unit_ends_df, "unit_number").selectExpr(
        "unit_number",
        "sensor",
        "if(value IS NULL, 'missing', 'stuck') AS fault",
        "first_line_no",
        "first_cycle",
        "nvl(after, end_of_unit).cycle_before AS last_cycle",
        f"nvl(after, end_of_unit).row_no - row_no + {min_rows - 1} AS row_count",
        "value AS stuck_value",
        "after IS NULL AS is_open",
    )
