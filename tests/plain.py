"""Naive reference implementations of the models and features, used to verify the optimized ones."""

import statistics
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparing import run_sql
from wearline.plans.fragments_sql import features
from wearline.recipes import EXPANDING


def reference_running_statistics(
    values: list[float | None],
) -> dict[str, list[float | None]]:
    """Compute both recipes' statistics for one sensor series in exact arithmetic, keyed by column suffix."""

    def get_non_null_values(start: int, end: int) -> list[float]:
        return [value for value in values[max(start, 0) : end] if value is not None]

    rolling_windows = [
        get_non_null_values(end - 20, end) for end in range(1, len(values) + 1)
    ]
    expanding_windows = [
        get_non_null_values(0, end) for end in range(1, len(values) + 1)
    ]
    stds = [
        statistics.stdev(window) if len(window) > 1 else None
        for window in rolling_windows
    ]
    return {
        "mean": [
            statistics.mean(window) if window else None for window in rolling_windows
        ],
        "std": [std or 0.0 for std in stds],
        "roll_mean": [
            statistics.mean(window) if window else None for window in expanding_windows
        ],
        "roll_std": [
            next((std for std in stds[row:] if std is not None), 0.0)
            for row in range(len(values))
        ],
    }


def run_lstm_layer(layer: dict, steps: np.ndarray) -> np.ndarray:
    """Run the forward pass of a saved LSTM layer on one sequence."""
    hidden = cell = np.zeros(len(layer["bias"]) // 4)
    outputs = []
    for step in steps:
        input_gate, forget_gate, candidate, output_gate = np.split(
            layer["w_input"] @ step + layer["w_hidden"] @ hidden + layer["bias"], 4
        )
        cell = cell / (1 + np.exp(-forget_gate)) + np.tanh(candidate) / (
            1 + np.exp(-input_gate)
        )
        hidden = np.tanh(cell) / (1 + np.exp(-output_gate))
        outputs.append(hidden)
    return np.array(outputs)


def reference_sequence_errors(models_dir: str, feature_table: pa.Table) -> list[dict]:
    """Return the row keys and ten per-step reconstruction errors of each sequence of unscaled expanding features."""
    saved_layers = pq.read_table(f"{models_dir}/saved_network.parquet").to_pylist()
    layers = {
        layer.pop("layer"): {name: np.array(weights) for name, weights in layer.items()}
        for layer in saved_layers
    }
    scalers = {
        row["recipe"]: row["features"]
        for row in pq.read_table(f"{models_dir}/saved_scalers.parquet").to_pylist()
    }

    def min_max_scale(row: dict, feature: str, low: float, high: float) -> float:
        return 0.0 if row[feature] is None else (row[feature] - low) / (high - low or 1)

    results = []
    sorted_rows = sorted(
        feature_table.to_pylist(),
        key=lambda row: (row["unit_number"], row["cycle"], row["line_no"]),
    )
    for _, group in groupby(sorted_rows, lambda row: row["unit_number"]):
        series = list(group)
        steps = np.array(
            [
                [min_max_scale(row, **entry) for entry in scalers["expanding"]]
                for row in series
            ]
        )
        for end in range(10, len(series) + 1):
            sequence = steps[end - 10 : end]
            reconstruction = run_lstm_layer(
                layers["decoder"], run_lstm_layer(layers["encoder"], sequence)
            )
            keys = {
                key: series[end - 1][key] for key in ("line_no", "unit_number", "cycle")
            }
            results.append(
                keys | {"errors": np.square(sequence - reconstruction).mean(axis=1)}
            )
    return results


def reference_table_sequence_errors(
    data_dir: str, table: str, models_dir: str | None = None
) -> list[dict]:
    return reference_sequence_errors(
        models_dir or data_dir,
        run_sql(data_dir, f"SELECT * FROM {features(table, EXPANDING)}"),
    )
