"""Tests that feature computation and forest scoring share a Python worker. The readings and forest are synthetic."""

import re
from unittest.mock import Mock

import pytest

from tests.comparing import assert_same_rows
from wearline.models.bundle import ModelLoader
from wearline.models.scaler import Scaler
from wearline.models.trees import IsolationForest, Node
from wearline.plans import scoring
from wearline.recipes import ROLLING
from wearline.schema import CHANNELS, ROW_KEYS
from wearline.sources.folders import write_and_reload


@pytest.fixture
def readings(spark, out):
    key_exprs = "id AS line_no", "id % 4 AS unit_number", "int(id div 4) + 1 AS cycle"
    channel_exprs = (
        f"sin(nullif(id % 97, {i}) * {i + 1}) AS {name}"
        for i, name in enumerate(CHANNELS)
    )
    return write_and_reload(
        spark.range(400, numPartitions=1).selectExpr(*key_exprs, *channel_exprs),
        f"{out}/readings",
    )


@pytest.fixture
def forest(monkeypatch):
    scaler = Scaler.identity_for(ROLLING.name, ROLLING.features)
    leaves = Node(n_rows=6), Node(n_rows=250)
    trees = [
        [Node(i, 0.1, i % 2 == 0, 1, 2, n_rows=256), *leaves]
        for i in range(len(scaler.features))
    ]
    synthetic_forest = IsolationForest("made_up", scaler, 0.5, trees)
    monkeypatch.setattr(ModelLoader, "forest", Mock(return_value=synthetic_forest))
    return synthetic_forest


def get_python_plan_nodes(df, capsys) -> list[str]:
    df.explain()
    return re.findall(r"MapInArrow|\w+EvalPython", capsys.readouterr().out)


def test_batch_scoring_uses_one_python_worker_per_task(
    spark, readings, forest, monkeypatch, capsys, out
):
    monkeypatch.setattr(scoring, "read_table", lambda *_: readings)
    scores_df = scoring.score_anomalies_batch(spark, out)
    assert get_python_plan_nodes(scores_df, capsys) == ["MapInArrow"]
    expected_df = scoring.compute_model_features(readings, forest).withColumn(
        "outlier_score", forest.outlier_score()
    )
    assert_same_rows(
        *(df.select(*ROW_KEYS, "outlier_score") for df in (scores_df, expected_df))
    )
