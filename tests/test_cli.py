"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_sql
from wearline import cli
from wearline.plans.fleet_sql import MOST_URGENT_UNITS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_writes_and_prints_result(small_data, out, capsys):
    cli.main(
        [
            "maintenance_watchlist",
            "--data",
            small_data,
            "--output",
            out,
            "--set",
            "size=2",
        ]
    )
    expected = run_sql(
        small_data, f"SELECT * FROM ({MOST_URGENT_UNITS}) WHERE priority <= 2"
    )
    assert_same_rows(pq.read_table(f"{out}/result"), expected)
    assert "predicted_rul" in capsys.readouterr().out


def test_rejects_unknown_option(small_data, capsys):
    with pytest.raises(SystemExit):
        cli.main(["fleet_snapshot", "--data", small_data, "--set", "size=2"])
    assert "fleet_snapshot has no option size" in capsys.readouterr().err
