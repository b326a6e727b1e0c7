"""Tests for profiling jobs with approximate results or a data-dependent schema."""

import numpy as np
import pytest

from tests.comparing import assert_same_rows, run_sql
from wearline.plans import profiling
from wearline.plans.fragments_sql import select_labelled_readings
from wearline.plans.profiling_sql import SENSOR_VARIABILITY
from wearline.recipes import ROLLING
from wearline.schema import CHANNELS, ROW_KEYS, SENSORS


@pytest.mark.parametrize("dataset", ["odd_data", "medium_data"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    readings_pdf = run_sql(
        data_dir, f"SELECT * FROM {select_labelled_readings('train_readings')}"
    ).to_pandas()
    quantile_rows = profiling.approx_sensor_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == 2 * len(SENSORS)
    for cohort, sensor, count, *estimates in quantile_rows:
        values = readings_pdf[sensor][readings_pdf[f"is_{cohort}"]].dropna().to_numpy()
        assert count == len(values)
        for probability, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert np.sum(values < estimate) <= (probability + 0.001) * count + 1
            assert np.sum(values <= estimate) >= (probability - 0.001) * count - 1


def test_detects_and_drops_flat_sensors(spark, small_data, odd_data):
    assert profiling.drop_flat_sensors(spark, small_data).columns == [
        *ROW_KEYS,
        *ROLLING.channels,
    ]
    flat_sensors = run_sql(
        odd_data, f"SELECT sensor FROM ({SENSOR_VARIABILITY}) WHERE is_flat"
    )["sensor"].to_pylist()
    select_list = ", ".join(
        name for name in (*ROW_KEYS, *CHANNELS) if name not in flat_sensors
    )
    expected = run_sql(
        odd_data,
        f"SELECT {select_list} FROM {select_labelled_readings('train_readings')}",
    )
    assert_same_rows(profiling.drop_flat_sensors(spark, odd_data), expected)
