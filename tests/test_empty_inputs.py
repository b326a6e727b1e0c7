"""Tests that reports return the expected rows and columns when the input tables are empty."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.running import run_selected_jobs
from wearline.plans import detection, preparation, profiling
from wearline.schema import TABLE_SCHEMAS
from wearline.sources.locations import Locations
from wearline.streaming import health, telemetry


@pytest.fixture(scope="module")
def results_without_data(request, spark, small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        pq.write_table(
            pq.read_schema(Path(small_data, f"{table}.parquet")).empty_table(),
            data_dir / f"{table}.parquet",
        )
    return run_selected_jobs(
        request, spark, Locations(str(data_dir), models=small_data)
    )


@pytest.mark.parametrize(
    ("job", "rows", "values"),
    [
        (
            profiling.sensor_variance_profile,
            21,
            {"value_count": 0, "std": None, "is_flat": True},
        ),
        (profiling.scaler_range_drift, 92, {"null_count": 0, "min_scaled": None}),
        (preparation.fit_serving_scaler, 45, {"low": None, "high": None}),
        (
            detection.recalibrate_forest_threshold,
            1,
            {"healthy_rows": 0, "new_threshold": None},
        ),
        (health.stream_dashboard, 1, {"active_units": 0, "low_life_units": 0}),
        (telemetry.stream_window_features, 0, {}),
    ],
)
def test_empty_input(results_without_data, job, rows, values):
    assert (
        results_without_data[job].result().select(list(values)).to_pylist()
        == [values] * rows
    )
