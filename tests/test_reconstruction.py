"""Tests for the sequence autoencoders against a step-by-step reference implementation."""

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.plain import reference_table_sequence_errors
from wearline.models.recurrent import (
    RecurrentSettings,
    fit_recurrent_autoencoder,
    loss_and_gradient,
)
from wearline.plans.fragments_sql import select_labelled_readings
from wearline.plans.preparation import prepare_sequences
from wearline.plans.preparation_sql import TRAINING_SEQUENCES
from wearline.plans.scoring import model_bundle_round_trip
from wearline.plans.scoring_sql import (
    HEALTH_BY_CYCLE,
    RUL_BY_READING,
    ANOMALY_SCORES_BY_READING,
)
from wearline.recipes import EXPANDING
from wearline.schema import ROW_KEYS
from wearline.sources.tables import read_table


@pytest.fixture(scope="module")
def sequences(odd_data):
    return reference_table_sequence_errors(odd_data, "test_readings")


@pytest.fixture(scope="module")
def training_errors(odd_data):
    return np.concatenate(
        [
            sequence["errors"]
            for sequence in reference_table_sequence_errors(odd_data, "train_readings")
        ]
    )


def get_row_keys(sequence):
    return {key: sequence[key] for key in ROW_KEYS}


def test_reloaded_bundle_scores_match_deployed_models(spark, odd_data, sequences):
    tree_scores_sql = f"""
        SELECT unit_number, cycle, life.predicted_rul AS rul_expanding, health.predicted_rul AS rul_rolling,
               decision, line_no
        FROM ({RUL_BY_READING}) AS life JOIN ({ANOMALY_SCORES_BY_READING}) USING (line_no, unit_number, cycle)
        JOIN ({HEALTH_BY_CYCLE}) AS health USING (unit_number, cycle)
        WHERE line_no IN (SELECT line_no FROM {select_labelled_readings("test_readings")} WHERE is_last)"""
    errors = {sequence["line_no"]: sequence["errors"].mean() for sequence in sequences}
    expected = [
        row | {"sequence_error": errors.get(row["line_no"])}
        for row in run_sql(odd_data, tree_scores_sql).to_pylist()
    ]
    assert_same_rows(
        model_bundle_round_trip(spark, odd_data),
        pa.Table.from_pylist(expected).drop_columns("line_no"),
    )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(4)
    weights = rng.normal(0, 0.5, (4 * (5 + 3), 5 + 3 + 1))
    batch = rng.random((4, 3, 6))

    def evaluate(flat_weights):
        return loss_and_gradient(
            *np.split(flat_weights.reshape(weights.shape), [4 * 5]), batch
        )

    perturbations = 1e-6 * np.eye(weights.size)
    numerical_gradient = [
        (evaluate(weights.ravel() + delta)[0] - evaluate(weights.ravel() - delta)[0])
        / 2e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(
        evaluate(weights.ravel())[1], numerical_gradient, atol=1e-8
    )


def test_autoencoder_is_independent_of_partitioning(spark, small_data, out):
    segments_df, scaler = prepare_sequences(spark, small_data, EXPANDING, out)
    settings = RecurrentSettings(cells=8, epochs=2, batch_size=32, sync_batches=8)
    (single_partition_model, single_partition_history), (
        multi_partition_model,
        multi_partition_history,
    ) = (
        fit_recurrent_autoencoder(
            df.sortWithinPartitions("unit_number", "cycle", "line_no"), scaler, settings
        )
        for df in (
            segments_df.repartition(1),
            segments_df.repartition(12, "unit_number"),
        )
    )
    assert {count for count, _ in multi_partition_history} == {
        run_sql(small_data, TRAINING_SEQUENCES).num_rows
    }
    np.testing.assert_allclose(
        multi_partition_history, single_partition_history, rtol=1e-6
    )
    np.testing.assert_allclose(
        multi_partition_model.encoder, single_partition_model.encoder, atol=1e-6
    )
