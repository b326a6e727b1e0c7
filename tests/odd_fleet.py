"""Extend the smallest test dataset with edge-case rows. All added rows, including corrupt ones, are synthetic."""

import json
import math
import random
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wearline.schema import CHANNELS, SENSORS

START_TIME = datetime(2026, 3, 4, 22, 0, tzinfo=UTC)
LONG_SERIES_UNIT = 500


def _make_reading(
    medians: dict,
    rng: random.Random,
    unit: int | None,
    cycle: int | None,
    **overrides: float | None,
) -> dict:
    noisy_values = {
        name: medians[name] * (1 + rng.gauss(0, 2e-5) * (name in SENSORS))
        for name in CHANNELS
    }
    return {"unit_number": unit, "cycle": cycle, **noisy_values, **overrides}


def _make_long_series(medians: dict, rng: random.Random) -> list[dict]:
    """Build a series with gaps longer than a window, isolated values in them, an all-null sensor and a stuck sensor."""
    rows = []
    for cycle in range(1, 260):
        overrides = {
            "sensor_4": None,
            "sensor_7": 480.1 if 50 < cycle < 120 else 482 + rng.random(),
        }
        if cycle < 25 or (60 < cycle < 200 and cycle % 31) or cycle > 235:
            overrides["sensor_2"] = rng.choice([None, math.nan])
        rows.append(
            _make_reading(medians, rng, LONG_SERIES_UNIT, 3 * cycle, **overrides)
        )
    return rows


def _make_readings(medians: dict, rng: random.Random) -> list[dict]:
    rows = _make_long_series(medians, rng)
    rows += [_make_reading(medians, rng, 501, 7) for _ in range(110)]
    rows += [_make_reading(medians, rng, -3, cycle) for cycle in (-2, 0, 63, 90)]
    rows += [_make_reading(medians, rng, 2**60 + 1, cycle) for cycle in (1, 2**31 - 1)]
    rows += [
        _make_reading(medians, rng, 502, cycle, sensor_3=value)
        for cycle, value in enumerate((math.inf, -math.inf))
    ]
    rows += [
        _make_reading(medians, rng, None, 1),
        _make_reading(medians, rng, 503, None),
        {"unit_number": 504, "cycle": 1},
    ]
    rows += rows[-8:]
    rng.shuffle(rows)
    return rows


def _make_log_lines(valid_line: str) -> dict[str, list[str]]:
    fields = valid_line.split()

    def replace_field(index: int, text: str) -> str:
        return " ".join([*fields[:index], text, *fields[index + 1 :]])

    keys = [
        (0, "+7"),
        (0, "-7"),
        (0, "007"),
        (0, str(2**63)),
        (1, str(2**31)),
        (1, "12.0"),
        (1, "1e1"),
        (1, "nan"),
    ]
    values = [
        "NaN",
        "-nan",
        "inf",
        "1e999",
        "1e-999",
        "1d",
        "0x10",
        ".5",
        "5.",
        ".",
        "1_0",
        "12,5",
        "٣",
        "1 ",
    ]
    return {
        "spellings": [replace_field(*key) for key in keys]
        + [replace_field(25, value) for value in values],
        "spacing": [
            "\t " + "\t".join(fields) + " \r",
            "\v\f".join(fields),
            f"{valid_line} {valid_line}",
            valid_line[2:],
            " ",
        ],
        "blank": ["", " \t\r"],
        "quoted": ["", valid_line, "cut", *[valid_line] * 90],
    }


_EDGE_CASE_EXPORTS = {
    "header_only": ["sensor2,RUL"],
    "keys_only": ["unit_number,time", "1,2"],
    "quoted": [
        '"note, free",sensor2,sensor_2,"op_settings1", sensor3,Sensor4,sensor2_roll_mean,op_settings2_x,RUL,RUL',
        '"a ""b"", c",0.5,0.6,"0.25",1,2,3,4,7,8',
        " \t",
        ',,,n/a,nan,inf,1e999,-0.5,"",8',
        '"never closed,1,2,3,4,5,6,7,8,9',
        "short,1",
        "x,1d,2,0x1p3,1F,Infinity, 0.5 ,6,7f,8",
        *["x,1e-1,2,+.5,3,4,5,6,12.5,8"] * 100,
    ],
}

_EDGE_CASE_TRUTH_LINES = [
    "1e1",
    "+.5 x",
    "-3",
    "1e999",
    "nan",
    "12,5",
    "\t7\r",
    "",
    "200",
]

_EDGE_CASE_PAYLOADS = [
    '{"unit_number": 9, "cycle": 1} trailing',
    '{"unit_number": 9, "cycle": 1}{"unit_number": 9, "cycle": 2}',
    '[{"unit_number": 9, "cycle": 1}]',
    "{'unit_number': 9, 'cycle': 1}",
    '{"unit_number": 9, "cycle": 3.0}',
    '{"unit_number": "9", "cycle": 3}',
    '{"unit_number": 9, "cycle": 2147483648}',
    '{"UNIT_NUMBER": 9, "cycle": 3, "extra": {"unit_number": 9}}',
    ' {"unit_number": 9, "cycle": 4, "sensor_2": "705.5", "sensor_3": true, "sensor_4": [1], "sensor_7": 481}\n',
    '{"unit_number": 9, "cycle": 5, "sensor_2": 705.5, "sensor_2": "x", "sensor_3": "x", "sensor_3": 1350}',
    '{"unit_number": 9, "cycle": 6, "sensor_2": NaN, "sensor_3": -Infinity, "note": "a \\" and a }"}',
    "{}",
    "null",
    "7",
    " ",
    None,
]


def _make_request_bodies() -> list[str | None]:
    record = {
        "unit_number": 42,
        "cycle": 150,
        "predicted_rul": 87.5,
        "anomaly_score": 0.12,
        "is_anomaly": False,
    }
    overrides = {
        "unit_number": ["42", 42.0, 2**63, -1, True, [42], None],
        "cycle": [7.0, "7.0", 7.5, 2**31, "", {"n": 1}],
        "predicted_rul": [-4, "1e2", "NaN", math.inf, "1d"],
        "anomaly_score": [-0.5, "-0.0", 0, "-1"],
        "is_anomaly": [1, "0", "true", "True", 2, "yes"],
    }
    bodies = [
        json.dumps(record | {name: value})
        for name, values in overrides.items()
        for value in values
    ]
    valid_body = json.dumps(record)
    return [
        *bodies,
        valid_body + " x",
        valid_body[:-1],
        f"[{valid_body}]",
        valid_body[:-1] + ', "cycle": 151}',
        '{"unit_number": 1}',
        None,
    ]


def _make_health_records(rng: random.Random) -> list[dict]:
    units = [LONG_SERIES_UNIT] * 200 + [-1, -1000, -1001, 999, 1000, 2**60 + 1] * 3
    return [
        {
            "unit_number": unit,
            "cycle": i + rng.choice([0, 0, 0, -5]),
            "predicted_rul": rng.choice(
                [29.998, 30.0, 0.125, -2.375, 80.0, 80.0, math.inf, math.nan]
            ),
            "anomaly_score": rng.choice([0.0, 0.0, 0.1, 0.3, 0.3, -0.1]),
            "is_anomaly": 40 < i < 140 or rng.choice([True, False, False, None]),
        }
        for i, unit in enumerate(units)
    ]


def write_edge_case_fleet(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables from `source_dir` to `target_dir`, adding edge-case rows and shuffling the row order."""
    rng = random.Random(7)

    def extend_table(table_name: str, rows: list[dict], copies: int = 0) -> None:
        source_table = pq.read_table(source_dir / f"{table_name}.parquet")
        key_col = source_table.column_names[0]
        max_key = max(source_table[key_col].to_pylist())
        for i, row in enumerate(rows, start=1):
            rows[i - 1] = {
                key_col: max_key + i,
                "ts": START_TIME + timedelta(minutes=rng.uniform(0, 3000)),
                **row,
            }
        rows = source_table.to_pylist() + rows + [*rows[::5], *[rows[-1]] * 50] * copies
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{table_name}.parquet",
        )

    def to_line_records(lines_by_file: dict[str, list[str]]) -> list[dict]:
        return [
            {"file_name": name, "line_no": 5 * (i // 3) + 2, "line": line}
            for name, lines in lines_by_file.items()
            for i, line in enumerate(lines, start=1)
        ]

    medians = (
        pq.read_table(source_dir / "train_readings.parquet")
        .to_pandas()[list(CHANNELS)]
        .median()
        .to_dict()
    )
    extend_table("train_readings", _make_readings(medians, rng))
    extend_table("test_readings", _make_readings(medians, rng))
    extend_table(
        "rul_lines",
        [{"line": line} for line in _EDGE_CASE_TRUTH_LINES]
        + [{"line_no": LONG_SERIES_UNIT, "line": "9"}],
    )
    extend_table(
        "telemetry_lines",
        to_line_records(
            _make_log_lines(" ".join(map(str, [7, 12, *medians.values()])))
        ),
    )
    extend_table("feature_csv_lines", to_line_records(_EDGE_CASE_EXPORTS))
    series = _make_long_series(medians, rng)
    payloads = _EDGE_CASE_PAYLOADS + [
        json.dumps(row) for row in series[:100] + series[20:90] + series[100:]
    ]
    extend_table("telemetry_messages", [{"payload": payload} for payload in payloads])
    extend_table("health_posts", [{"body": body} for body in _make_request_bodies()])
    extend_table("health_log", _make_health_records(rng), copies=1)
    for path in source_dir.glob("saved_*.parquet"):
        shutil.copyfile(path, target_dir / path.name)
