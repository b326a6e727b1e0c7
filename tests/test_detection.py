"""Tests for the isolation forest and model persistence."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_sql
from wearline.models.bundle import (
    BundleError,
    ModelLoader,
    load_bundle,
    save_bundle,
    save_scaler,
)
from wearline.models.forest import ForestSettings, fit_isolation_forest
from wearline.models.scaler import Scaler
from wearline.plans import detection
from wearline.plans.preparation_sql import TRAINING_LABELS
from wearline.plans.scoring import score_anomalies_batch
from wearline.sources.locations import Locations

XY_SCALER = Scaler.identity_for("plane", ("x", "y"))


@pytest.fixture(scope="module")
def points():
    """Return normally distributed 2D points with a few missing values and three outliers at `line_no` 0 to 2."""
    samples = np.random.default_rng(3).normal(size=(2_000, 2))
    samples[:3] = [[9, 9], [-8, 7], [10, -9]]
    samples[3:30, 0] = np.nan
    return pd.DataFrame(samples, columns=["x", "y"]).assign(line_no=range(len(samples)))


def test_injected_outliers_score_highest(spark, points):
    df = spark.createDataFrame(points)
    forest = fit_isolation_forest(df, XY_SCALER)
    assert [tree[0].n_rows for tree in forest.trees] == [256] * 100
    scores_pdf = df.select("line_no", forest.outlier_score().alias("score")).toPandas()
    assert set(scores_pdf.nlargest(3, "score").line_no) == {0, 1, 2}
    assert scores_pdf.score.between(0, 1, inclusive="right").all()


def test_forest_is_independent_of_partitioning(spark, points):
    df = spark.createDataFrame(points)
    settings = ForestSettings(trees=4)
    single_partition_forest, multi_partition_forest = (
        fit_isolation_forest(df.repartition(n), XY_SCALER, settings) for n in (1, 7)
    )
    assert single_partition_forest.trees == multi_partition_forest.trees


@pytest.mark.parametrize("count", [1, 40])
def test_each_tree_samples_all_rows_of_small_table(spark, points, count):
    forest = fit_isolation_forest(
        spark.createDataFrame(points[:count]), XY_SCALER, ForestSettings(trees=5)
    )
    assert [tree[0].n_rows for tree in forest.trees] == [count] * 5


def test_trained_forest_flags_five_percent_and_reloads_unchanged(
    spark, medium_data, out
):
    scores_df = detection.train_anomaly_forest(spark, medium_data, out)
    pdf = scores_df.toPandas()
    np.testing.assert_allclose(
        pdf.decision,
        np.percentile(pdf.outlier_score, 95) - pdf.outlier_score,
        atol=1e-12,
    )
    assert pdf.is_anomaly.mean() == pytest.approx(0.05, abs=0.001)
    assert pdf.decision[pdf.rul < 15].mean() < pdf.decision[pdf.rul == 125].mean()
    locations = Locations(
        medium_data,
        f"{out}/model",
        {"test_readings": f"{medium_data}/train_readings.parquet"},
    )
    rescored_df = score_anomalies_batch(spark, locations, "forest_expanding")
    assert_same_rows(rescored_df.drop("anomaly_score"), scores_df.drop("rul"))


def test_forest_trained_on_healthy_cohort_separates_failing_cohort(
    spark, medium_data, out
):
    experiment_df = detection.anomaly_experiment(spark, medium_data, out)
    result = experiment_df.first()
    labels_pdf = run_sql(medium_data, TRAINING_LABELS).to_pandas()
    assert (result.healthy_rows, result.failing_rows) == (
        labels_pdf.is_healthy.sum(),
        labels_pdf.is_failing.sum(),
    )
    assert result.healthy_flagged / result.healthy_rows == pytest.approx(
        0.05, abs=0.001
    )
    assert result.score_difference > 0.05
    assert pq.read_table(f"{out}/run").select(["trees", "seed"]).to_pylist() == [
        {"trees": 100, "seed": 42}
    ]
    separation_df = detection.cohort_separation(
        spark, Locations(medium_data, f"{out}/model")
    )
    assert_same_rows(separation_df, experiment_df.drop("healthy_flagged"))


def test_recalibration_changes_only_the_threshold(spark, small_data, out):
    result = detection.recalibrate_forest_threshold(spark, small_data, out).first()
    recalibrated_forest = load_bundle(spark, f"{out}/model")["forest_rolling"]
    assert recalibrated_forest.base == result.new_threshold
    assert (
        recalibrated_forest.trees
        == ModelLoader(spark, small_data).forest("forest_rolling").trees
    )


def test_rejects_incomplete_or_mismatched_bundles(spark, small_data, out):
    loader = ModelLoader(spark, small_data)
    model = loader.regressor("rul_expanding")
    save_scaler(spark, out, model.scaler)
    with pytest.raises(BundleError, match="incomplete"):
        load_bundle(spark, out)

    save_bundle(spark, out, model)
    assert load_bundle(spark, out)["rul_expanding"].trees == model.trees
    loader.table("saved_trees").where("tree_no != 7").write.parquet(
        f"{out}/saved_trees.parquet", mode="overwrite"
    )
    with pytest.raises(BundleError, match="manifest"):
        load_bundle(spark, out)

    save_bundle(spark, out, model)
    save_scaler(spark, out, replace(loader.scaler("rolling"), recipe="expanding"))
    with pytest.raises(BundleError, match="scaler lacks"):
        load_bundle(spark, out)
