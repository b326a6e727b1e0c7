"""Tests for window features, scaling, alignment and the incremental feature store."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, run_sql
from tests.plain import reference_running_statistics
from wearline.models.bundle import ModelLoader, save_scaler
from wearline.models.scaler import fit_scaler, scale_features
from wearline.operators.columns import align_features
from wearline.operators.features import (
    compute_latest_features,
    build_unit_series,
    compute_window_features,
)
from wearline.operators.moments import (
    backfill,
    compute_running_totals,
    compute_rolling_moments,
)
from wearline.plans.fragments_sql import features as features_sql
from wearline.plans.preparation import (
    fit_serving_scaler,
    holdout_scaled_features,
    build_labelled_features,
    prepare_rolling_features,
    read_training_table,
)
from wearline.recipes import EXPANDING, RECIPES, ROLLING, Recipe
from wearline.schema import CHANNELS
from wearline.sources.folders import create_small_table
from wearline.sources.tables import read_table

SINGLE_SENSOR_RECIPE = Recipe(
    "one",
    tuple(set(CHANNELS) - {"sensor_2"}),
    EXPANDING.statistics + ROLLING.statistics,
)


def make_readings_df(spark, *units):
    rows = [
        {
            "line_no": 10_000 * unit + cycle,
            "unit_number": unit,
            "cycle": cycle,
            "sensor_2": value,
        }
        for unit, values in enumerate(units)
        for cycle, value in enumerate(values, start=1)
    ]
    return create_small_table(
        spark,
        rows[::-1],
        "line_no bigint, unit_number bigint, cycle int, sensor_2 double",
    )


def test_recipe_features_match_deployed_scalers(spark, small_data):
    assert (len(EXPANDING.features), len(ROLLING.features)) == (47, 45)
    for scaler in ModelLoader(spark, small_data).scalers():
        assert scaler.features == RECIPES[scaler.recipe].features


null_runs = st.integers(1, 25).map(lambda length: [None] * length)
value_runs = st.one_of(
    st.lists(st.floats(-1e4, 1e4), min_size=1, max_size=25), null_runs
)


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.lists(value_runs, min_size=1, max_size=5).map(lambda runs: sum(runs, [])),
        min_size=1,
        max_size=4,
    )
)
def test_running_statistics_match_reference(units):
    values = np.array([sum(units, [])], dtype=float)
    lengths = np.array([len(unit) for unit in units])
    mean, std = compute_rolling_moments(values, lengths, 20)
    sums, counts = compute_running_totals(values, lengths, np.zeros((len(units), 2)))
    actual = {
        "mean": mean[0],
        "roll_mean": sums / np.where(counts, counts, np.nan),
        "roll_std": backfill(std, lengths, np.zeros((len(units), 1)))[0],
    }
    expected = [reference_running_statistics(unit) for unit in units]
    for suffix, column in actual.items():
        expected_column = [value for unit in expected for value in unit[suffix]]
        np.testing.assert_allclose(
            column, np.array(expected_column, dtype=float), atol=1e-8
        )


@pytest.mark.usefixtures("tiny_limits")
def test_features_match_reference_across_segments_with_nulls_and_spikes(spark):
    sparse_values = [float(cycle) if cycle % 21 == 0 else None for cycle in range(110)]
    units = [
        [10.0, 12.0, 17.0, 13.0],
        [5.0],
        [None] * 70 + [1.0, 4.0] + sparse_values + [2.0, 9.0] + [None] * 50,
        [3114.21] * 30 + [1e12] + [3114.21] * 66,
    ]
    readings_df = make_readings_df(spark, *units)
    feature_rows = (
        compute_window_features(
            build_unit_series(readings_df, SINGLE_SENSOR_RECIPE), SINGLE_SENSOR_RECIPE
        )
        .orderBy("line_no")
        .collect()
    )
    latest_rows = (
        compute_latest_features(readings_df, SINGLE_SENSOR_RECIPE)
        .orderBy("line_no")
        .collect()
    )
    for unit_number, values in enumerate(units):
        unit_rows = [row for row in feature_rows if row.unit_number == unit_number]
        assert {row.last_cycle for row in unit_rows} == {len(values)}
        for suffix, expected in reference_running_statistics(values).items():
            actual = np.array(
                [
                    row[f"sensor_2_{suffix}"]
                    for row in (*unit_rows, latest_rows[unit_number])
                ],
                dtype=float,
            )
            np.testing.assert_allclose(
                actual, np.array([*expected, expected[-1]], dtype=float), rtol=1e-12
            )


@pytest.mark.parametrize(
    ("fitted_on", "applied_to", "expected"),
    [
        ([10.0, 20.0], [5.0, 15.0, 30.0, None], [-0.5, 0.5, 2, None]),
        ([7.0, 7.0], [7.0, 9.0], [0, 2]),
        ([None], [1.0], [None]),
        ([1e9, 1e9 + 0.005], [1e9, 1e9 + 0.005], [0, 1]),
    ],
)
def test_scaling_uses_fitted_range_without_clipping(
    spark, fitted_on, applied_to, expected
):
    scaler = fit_scaler(
        make_readings_df(spark, fitted_on),
        Recipe("raw", SINGLE_SENSOR_RECIPE.dropped, ()),
    )
    scaled_df = scale_features(make_readings_df(spark, applied_to), scaler).orderBy(
        "cycle"
    )
    assert [row.sensor_2 for row in scaled_df.collect()] == expected


@pytest.mark.usefixtures("tiny_limits")
def test_constant_sensor_means_scale_to_zero(spark):
    readings_df = make_readings_df(
        spark, [27.34] * 300 + [None] * 80 + [27.34], [27.34] * 37
    )
    features_df = compute_window_features(
        build_unit_series(readings_df), SINGLE_SENSOR_RECIPE
    )
    scaled_df = scale_features(
        features_df, fit_scaler(features_df, SINGLE_SENSOR_RECIPE)
    ).select(*SINGLE_SENSOR_RECIPE.features)
    assert np.nanmax(np.abs(scaled_df.toPandas().to_numpy())) == 0


def test_alignment_rejects_missing_features_only_in_strict_mode(spark):
    df = spark.sql("SELECT 1 AS id, double(null) AS b, 2 AS a, 3 AS extra")
    with pytest.raises(ValueError, match="lack these features: c"):
        align_features(df, ["a", "b", "c"])
    aligned_df = align_features(df, ["a", "b", "c"], ["id"], strict=False)
    assert aligned_df.first().asDict() == {"id": 1, "a": 2, "b": None, "c": 0}


def test_prepare_rolling_features_writes_audit_and_scaler(spark, small_data, out):
    row_count = prepare_rolling_features(spark, small_data, out).count()
    expected_audit = {
        "row_count": row_count,
        "feature_count": 45,
        "null_cells": 0,
        "min_value": 0,
        "max_value": 1,
    }
    assert pq.read_table(f"{out}/audit").to_pylist() == [expected_audit]
    assert read_training_table(spark, ROLLING, out)[1].features == ROLLING.features


def test_refitting_overwrites_only_the_scaler_of_the_same_recipe(
    spark, small_data, out
):
    deployed = ModelLoader(spark, small_data)
    for scaler in deployed.scalers():
        save_scaler(spark, out, scaler)
    ranges = fit_serving_scaler(spark, small_data, out).orderBy("feature_no").collect()
    saved = ModelLoader(spark, out)
    assert (
        list(saved.scaler("rolling").low)
        == [row.low for row in ranges]
        != list(deployed.scaler("rolling").low)
    )
    assert list(saved.scaler("expanding").low) == list(deployed.scaler("expanding").low)


def test_holdout_writes_disjoint_train_and_validation_sets(spark, small_data, out):
    holdout_scaled_features(spark, small_data, out)
    train_pdf = pq.read_table(f"{out}/train").to_pandas()
    validation_pdf = pq.read_table(f"{out}/validation").to_pandas()
    assert train_pdf.unit_number.max() < validation_pdf.unit_number.min()
    assert (train_pdf.sensor_2.min(), train_pdf.sensor_2.max()) == (0, 1)


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("window_rows", [3, 70])
def test_supports_windows_shorter_or_longer_than_a_segment(
    spark, odd_data, window_rows
):
    recipe = EXPANDING.with_window(window_rows)
    actual_df = build_labelled_features(
        read_table(spark, odd_data, "train_readings"), recipe
    )
    query = f"SELECT {', '.join(actual_df.columns)} FROM {features_sql('train_readings', recipe)}"
    assert_same_rows(actual_df, run_sql(odd_data, query))
