"""Example-based tests for the column functions."""

import csv
import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from wearline.functions import clock, health, life, numbers, text
from wearline.sources.folders import create_small_table


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="double"):
        df = create_small_table(
            spark, [{"value": value} for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def test_clip_rul_returns_null_for_missing_values(apply):
    values = [-3.0, 60.0, 140.0, None, math.nan, math.inf]
    assert apply(life.clip_rul, values) == [0, 60, 125, None, None, 125]


def test_sample_weight_increases_near_failure(apply):
    assert apply(life.sample_weight, [14, 15, 29, 30], "int") == [10, 5, 5, 1]


def test_overestimates_are_penalized_more_than_underestimates(apply):
    penalties = apply(life.asymmetric_penalty, [-13.0, 10.0, 0.0, -5.0])
    assert penalties == pytest.approx([1.718282, 1.718282, 0, 0.469049], abs=1e-6)


def test_rmse_grade_lower_bounds_are_inclusive(apply):
    grades = apply(life.rmse_grade, [14.99, 15.0, 20.0, 25.0, None])
    assert grades == [
        "TARGET ACHIEVED",
        "GOOD PERFORMANCE",
        "DECENT",
        "NEEDS IMPROVEMENT",
        None,
    ]


def test_is_failing_compares_in_double_precision(apply):
    assert apply(lambda cycle: life.is_failing(cycle, F.lit(90)), [62, 63], "int") == [
        False,
        True,
    ]


def test_only_negative_decisions_are_anomalies(apply):
    decisions = [0.1, 0.0, -0.2, -3.0]
    assert apply(health.anomaly_score, decisions) == [0, 0, 0.2, 1]
    assert apply(health.is_anomaly, decisions) == [False, False, True, True]


def test_parse_integer_preserves_precision(apply):
    raw_values = [
        "9007199254740993",
        "7.0",
        "7e1",
        "7.5",
        "9223372036854775808",
        "1e400",
        "x",
    ]
    parsed = apply(
        lambda value: numbers.parse_integer(value, "bigint"), raw_values, "string"
    )
    assert parsed == [9007199254740993, 7, 70, None, None, None, None]


def test_date_and_time_label_use_utc(apply):
    timestamps = [datetime(2026, 3, 2, 23, 5, 9, 999_999, tzinfo=UTC)]
    assert apply(clock.utc_date, timestamps, "timestamp") == [date(2026, 3, 2)]
    assert apply(clock.utc_time_label, timestamps, "timestamp") == ["23:05:09"]


def test_csv_fields_match_stdlib_reader(apply):
    lines = [
        "a,b",
        ",",
        "a,,",
        '"a,b",c',
        '"a""b"',
        '"",""',
        'a"b,c',
        '"a"b,c',
        '"open,x',
        "a,b\r",
    ]
    lines.append('"' + "x," * 50_000 + '",1')
    assert apply(text.csv_fields, lines, "string") == [
        next(csv.reader([line])) for line in lines
    ]


def test_canonical_name_normalizes_channel_names(apply):
    expected_names = {
        "op_settings1": "op_setting_1",
        "op_setting2": "op_setting_2",
        "sensor21_roll_mean": "sensor_21_roll_mean",
        "sensor_2": "sensor_2",
        "Sensor2": "Sensor2",
        "my_sensor2": "my_sensor2",
    }
    assert apply(text.canonical_name, expected_names, "string") == list(
        expected_names.values()
    )
