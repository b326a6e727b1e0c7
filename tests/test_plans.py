"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from wearline.plans import fleet, ingestion, scoring


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(job) -> str:
        job(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_scoring_prunes_unused_channels_and_evaluates_forest_once(plan_of):
    plan = plan_of(scoring.score_anomalies_batch)
    assert "PushedFilters: [IsNotNull(unit_number), IsNotNull(cycle)]" in plan
    assert "sensor_5" not in plan
    assert (count("Exchange", plan), plan.count("sum_of_trees(")) == (1, 1)


def test_recent_history_pushes_down_seq_filter(plan_of):
    plan = plan_of(fleet.recent_history)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(seq,", plan)
    assert (
        "Sort"
        not in plan[plan.index("TakeOrderedAndProject") : plan.index("Scan parquet")]
    )


def test_fleet_snapshot_uses_partial_aggregation_with_one_shuffle(plan_of):
    plan = plan_of(fleet.fleet_snapshot)
    assert (
        count("Exchange", plan),
        count("HashAggregate", plan),
        count("Sort", plan),
    ) == (1, 2, 0)


def test_filtering_decoded_messages_does_not_reparse_json(plan_of):
    plan = plan_of(
        lambda spark, data: ingestion.decode_telemetry(spark, data).filter(
            "status = 'ok'"
        )
    )
    assert plan.count("from_json(") == 2
    assert "Python" not in plan
