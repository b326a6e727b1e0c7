"""Tests for the fleet state, from health record ingestion to operator reports."""

import json
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_sql
from wearline.plans import fleet
from wearline.plans.fleet_sql import HIGHEST_CYCLE_RECORDS, VALID_RECORDS
from wearline.sources.locations import Locations
from wearline.streaming.health import stream_ingest_health

# The two sample health records from FIXTURES.md.
NORMAL_RECORD = {
    "unit_number": 42,
    "cycle": 150,
    "predicted_rul": 87.5,
    "anomaly_score": 0.12,
    "is_anomaly": False,
}
ANOMALOUS_RECORD = {
    "unit_number": 7,
    "cycle": 280,
    "predicted_rul": 4.2,
    "anomaly_score": 0.91,
    "is_anomaly": True,
}


@pytest.fixture
def post(spark, tmp_path, out):
    """Return a function that ingests records as health posts and returns the location of the resulting log."""

    def ingest(*records):
        rows = [
            {"seq": seq, "ts": datetime.now(UTC), "body": json.dumps(record)}
            for seq, record in enumerate(records)
        ]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / "health_posts.parquet")
        stream_ingest_health(spark, tmp_path, out)
        return Locations(out, tables={"health_log": f"{out}/health_log"})

    return ingest


def test_rejected_posts_are_excluded_from_fleet_state(spark, post, out):
    locations = post(NORMAL_RECORD | {"anomaly_score": -0.5}, {"unit_number": 1})
    assert fleet.fleet_snapshot(spark, locations).isEmpty()
    assert fleet.snapshot_messages(spark, locations).isEmpty()
    assert list(fleet.fleet_kpis(spark, locations).first()) == [0, 0, 0]
    rejected = pq.read_table(f"{out}/rejected_posts").sort_by("seq")
    assert rejected["reason"].to_pylist() == ["negative_score", "missing_field"]


def test_status_board_shows_latest_record_per_unit(spark, post):
    locations = post(
        NORMAL_RECORD | {"is_anomaly": True},
        ANOMALOUS_RECORD,
        NORMAL_RECORD | {"cycle": 151, "predicted_rul": 29.998},
    )
    board_rows = sorted(map(tuple, fleet.status_board(spark, locations).collect()))
    assert board_rows == [
        (7, 280, 4.2, True, "Critical"),
        (42, 151, 30.0, True, "Healthy"),
    ]
    assert list(fleet.fleet_kpis(spark, locations).first()) == [2, 1, 2]


def test_out_of_order_record_overwrites_snapshot_but_not_merged_state(spark, post):
    locations = post(NORMAL_RECORD | {"cycle": 151}, NORMAL_RECORD)
    assert fleet.fleet_snapshot(spark, locations).first().cycle == 150
    assert fleet.merge_fleet_state(spark, locations).first().cycle == 151
    assert [
        tuple(row) for row in fleet.stale_overwrites(spark, locations).collect()
    ] == [(1, 42, 150, 0, 151, False, True)]


def test_merge_fleet_state_is_idempotent(spark, small_data, out):
    fleet.merge_fleet_state(spark, small_data, out)
    assert_same_rows(
        fleet.merge_fleet_state(spark, small_data, out),
        run_sql(small_data, HIGHEST_CYCLE_RECORDS),
    )


@pytest.mark.parametrize("dataset", ["odd_data", "medium_data"])
def test_approx_unit_counts_are_within_tolerance(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    pdf = run_sql(
        data_dir,
        f"SELECT utc_time::DATE AS day, unit_number, is_anomaly FROM {VALID_RECORDS}",
    ).to_pandas()
    estimates = fleet.approx_active_units(spark, data_dir).collect()
    assert {row.report_date for row in estimates} == set(pdf.day)
    for day, *approx_counts in estimates:
        masks = (pdf.day == day, (pdf.day == day) & pdf.is_anomaly, pdf.day <= day)
        assert approx_counts == pytest.approx(
            [pdf.unit_number[mask].nunique() for mask in masks], rel=0.05
        )
