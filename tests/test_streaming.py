"""Tests that streaming jobs match their batch results regardless of micro-batch boundaries, restarts and replays."""

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.plain import reference_sequence_errors
from wearline.plans import fleet_sql
from wearline.plans.ingestion import publish_telemetry
from wearline.plans.ingestion_sql import DECODED_MESSAGES
from wearline.recipes import EXPANDING
from wearline.session import BATCH_BYTES, BATCH_ROWS, REWRITE_BYTES
from wearline.sources.locations import Locations
from wearline.streaming import (
    health,
    health_sql,
    live,
    live_sql,
    telemetry,
    telemetry_sql,
)
from wearline.streaming.runner import run_ordered_consumer


def delete_last_commit(output_dir: str) -> None:
    """Delete the checkpoint's last commit to simulate a stream that stopped between writing and committing a batch."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def run_in_pieces(spark, odd_data, tmp_path, out, configure):
    """Feed a table to a job in three chunks, one per run. The last run starts by replaying an uncommitted batch."""
    configure({REWRITE_BYTES: 0, BATCH_BYTES: 2**30})

    def run(job, table, in_order=False, **options):
        rows = pq.read_table(f"{odd_data}/{table}.parquet")
        rows = rows.sort_by("seq") if in_order else rows
        topic_dir = tmp_path / "topic.parquet"
        topic_dir.mkdir()
        split_points = [len(rows) * 6 // 10, len(rows) * 9 // 10]
        for chunk_index, row_indices in enumerate(
            np.array_split(np.arange(len(rows)), split_points)
        ):
            pq.write_table(
                rows.take(row_indices), topic_dir / f"piece-{chunk_index}.parquet"
            )
            if chunk_index == 2:
                delete_last_commit(out)
            result = job(
                spark,
                Locations(odd_data, tables={table: str(topic_dir)}),
                out,
                **options,
            )
        return result

    return run


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            telemetry.stream_readings_upsert,
            "telemetry_messages",
            telemetry_sql.ARCHIVED_READINGS,
        ),
        (health.stream_ingest_health, "health_posts", health_sql.LATEST_ACCEPTED_POSTS),
        (health.stream_fleet_timeline, "health_log", health_sql.RECORDS_BY_HOUR),
        (
            live.stream_logs_to_fleet_state,
            "telemetry_lines",
            live_sql.FLEET_STATE_FROM_LOGS,
        ),
    ],
    ids=["archive", "ingest", "timeline", "live_path"],
)
def test_out_of_order_batches_and_restarts_do_not_affect_results(
    run_in_pieces, odd_data, job, table, statement
):
    assert_same_rows(run_in_pieces(job, table), run_sql(odd_data, statement))


def test_scoring_processes_each_message_exactly_once(run_in_pieces, odd_data, out):
    records_df = run_in_pieces(telemetry.stream_score_telemetry, "telemetry_messages")
    assert_same_rows(records_df, run_sql(odd_data, telemetry_sql.STATELESS_HEALTH))
    rejected_sql = f"""SELECT seq, status AS reason, payload
                   FROM ({DECODED_MESSAGES}) JOIN telemetry_messages USING (seq) WHERE status != 'ok'"""
    rejected = pq.read_table(
        f"{out}/rejected_messages", columns=["seq", "reason", "payload"]
    )
    assert_same_rows(rejected, run_sql(odd_data, rejected_sql))


def read_sequence_numbers(*paths: str) -> list[int]:
    return sorted(
        seq
        for path in filter(os.path.exists, paths)
        for seq in pq.read_table(path)["seq"].to_pylist()
    )


def test_scoring_jobs_process_all_messages_across_two_publish_runs(
    spark, small_data, tmp_path, out
):
    data = Locations(small_data, tables={"telemetry_messages": f"{tmp_path}/messages"})
    for run_count in (1, 2):
        published_count = publish_telemetry(spark, small_data, str(tmp_path)).count()
        assert (
            telemetry.stream_score_telemetry(spark, data, f"{out}-plain").count()
            == run_count * published_count
        )
        telemetry.stream_score_with_history(spark, data, out)
    seqs = pq.read_table(f"{tmp_path}/messages")["seq"].to_pylist()
    assert (
        seqs
        == sorted(set(seqs))
        == read_sequence_numbers(f"{out}/health", f"{out}/late_messages")
    )


def publish_to_topic(topic_dir: Path, rows: pa.Table) -> None:
    topic_dir.mkdir(exist_ok=True)
    file_index = len(os.listdir(topic_dir))
    pq.write_table(rows, topic_dir / f"piece-{file_index}.parquet")
    os.utime(
        topic_dir / f"piece-{file_index}.parquet",
        (time.time(), time.time() - 100 + file_index),
    )


def test_single_message_batch_updates_one_unit_and_low_seqs_are_not_dropped(
    spark, small_data, tmp_path, out
):
    messages = pq.read_table(f"{small_data}/telemetry_messages.parquet").sort_by("seq")
    data = Locations(small_data, tables={"telemetry_messages": f"{tmp_path}/topic"})
    single_message = [
        {
            "seq": 10**9,
            "ts": messages["ts"][0].as_py(),
            "payload": '{"unit_number": 1, "cycle": 100000}',
        }
    ]
    for chunk in (
        messages[30:],
        pa.Table.from_pylist(single_message, messages.schema),
        messages[:30],
    ):
        publish_to_topic(tmp_path / "topic", chunk)
        telemetry.stream_score_with_history(spark, data, out)
    first_changes_dir = min(Path(out, "checkpoint", "history").glob("changes=*"))
    assert pq.read_table(first_changes_dir)["unit_number"].to_pylist() == [1] * 19
    output_paths = (
        f"{out}/{table}" for table in ("health", "late_messages", "rejected_messages")
    )
    assert read_sequence_numbers(*output_paths) == read_sequence_numbers(
        f"{tmp_path}/topic"
    )


def test_large_backlog_is_processed_in_order_and_resumes_from_failed_batch(
    spark, odd_data, out, configure
):
    configure({BATCH_ROWS: 150})
    batches = []

    def process_batch(batch_df, batch_id):
        batches.append((batch_id, sorted(batch_df.toArrow()["seq"].to_pylist())))
        assert len(batches) != 3, "failing on purpose"

    with pytest.raises(Exception, match="failing on purpose"):
        run_ordered_consumer(spark, odd_data, "telemetry_messages", out, process_batch)
    configure({BATCH_ROWS: 10})
    run_ordered_consumer(spark, odd_data, "telemetry_messages", out, process_batch)
    assert batches.pop(2) == batches[2] and max(len(seqs) for _, seqs in batches) <= 160
    assert [seq for _, seqs in batches for seq in seqs] == read_sequence_numbers(
        f"{odd_data}/telemetry_messages.parquet"
    )


def test_records_older_than_last_unit_alert_are_written_to_late_records(
    spark, small_data, tmp_path, out
):
    records = run_sql(
        small_data,
        f"SELECT * FROM health_log SEMI JOIN {fleet_sql.VALID_RECORDS} USING (seq)",
    )
    records = records.cast(pq.read_schema(f"{small_data}/health_log.parquet"))
    first_two = records.sort_by([("unit_number", "ascending"), ("seq", "ascending")])[
        :2
    ]
    for chunk in (first_two[1:], first_two[:1]):
        publish_to_topic(tmp_path / "log", chunk)
        health.stream_status_changes(
            spark, Locations(small_data, tables={"health_log": f"{tmp_path}/log"}), out
        )
    assert (
        read_sequence_numbers(f"{out}/late_records")
        + read_sequence_numbers(f"{out}/alerts")
        == first_two["seq"].to_pylist()
    )


def test_live_pipeline_keeps_running_with_trigger_interval(
    spark, small_data, tmp_path, out
):
    lines = pq.read_table(f"{small_data}/telemetry_lines.parquet")
    logs_dir = tmp_path / "logs.parquet"
    logs_dir.mkdir()
    data = Locations(small_data, tables={"telemetry_lines": str(logs_dir)})
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            live.stream_logs_to_fleet_state,
            spark,
            data,
            out,
            interval="200 milliseconds",
        )
        try:
            for batch_id, chunk in enumerate((lines[:100], lines[100:])):
                pq.write_table(chunk, tmp_path / "piece")
                (tmp_path / "piece").rename(logs_dir / f"piece-{batch_id}.parquet")
                deadline = time.monotonic() + 120
                while not Path(out, "checkpoint", "commits", str(batch_id)).exists():
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        future.result(), run_sql(small_data, live_sql.FLEET_STATE_FROM_LOGS)
    )


def test_empty_batch_writes_no_output(spark, odd_data, tmp_path, out):
    pq.write_table(
        pq.read_table(f"{odd_data}/telemetry_messages.parquet").slice(0, 0),
        tmp_path / "none.parquet",
    )
    data = Locations(
        odd_data, tables={"telemetry_messages": f"{tmp_path}/none.parquet"}
    )
    assert telemetry.stream_score_telemetry(spark, data, out).isEmpty()
    assert [path.name for path in Path(out).iterdir()] == ["checkpoint"]


def test_dashboard_tables_match_batch_views(spark, run_in_pieces, odd_data, out):
    assert_same_rows(
        run_in_pieces(health.stream_dashboard, "health_log"),
        run_sql(odd_data, fleet_sql.FLEET_COUNTS),
    )
    dashboard = health.Dashboard(spark, out)
    assert_same_rows(
        dashboard.status_board.read(), run_sql(odd_data, fleet_sql.UNIT_STATUSES)
    )
    assert_same_rows(
        dashboard.recent_history.read(),
        run_sql(odd_data, fleet_sql.LATEST_HISTORY_POINTS),
    )


def test_change_feed_delivers_replayed_records_once(spark, run_in_pieces, odd_data):
    join_at = health.get_midpoint_seq(
        spark.read.parquet(f"{odd_data}/health_log.parquet")
    )
    feed_df = run_in_pieces(
        health.stream_change_feed, "health_log", in_order=True, join_at=join_at
    )
    assert_same_rows(feed_df, run_sql(odd_data, health_sql.SUBSCRIBER_FEED))


def test_alert_state_survives_restarts(run_in_pieces, odd_data):
    alerts_df = run_in_pieces(health.stream_status_changes, "health_log", in_order=True)
    assert_same_rows(alerts_df, run_sql(odd_data, health_sql.STATUS_CHANGES))


def test_sequence_state_survives_restarts_and_stays_bounded(
    run_in_pieces, odd_data, out
):
    actual_df = run_in_pieces(
        telemetry.stream_sequence_errors, "telemetry_messages", in_order=True
    )
    std_aliases = ", ".join(
        f"{sensor}_std AS {sensor}_roll_std" for sensor in EXPANDING.sensors
    )
    on_time_sql = f"""SELECT *, seq AS line_no, {std_aliases}
                 FROM ({telemetry_sql.LIVE_FEATURES}) NATURAL JOIN ({DECODED_MESSAGES}) WHERE NOT is_late"""
    expected = [
        {
            "seq": row["line_no"],
            "unit_number": row["unit_number"],
            "cycle": row["cycle"],
            "mean_error": row["errors"].mean(),
            "max_error": row["errors"].max(),
            "is_anomaly": row["errors"].max() > 0.008059226,
        }
        for row in reference_sequence_errors(odd_data, run_sql(odd_data, on_time_sql))
    ]
    assert_same_rows(actual_df, pa.Table.from_pylist(expected))
    for snapshot_dir in Path(out, "checkpoint", "history").glob("snapshot=*"):
        assert (
            max(
                Counter(pq.read_table(snapshot_dir)["unit_number"].to_pylist()).values()
            )
            == 28
        )


def assert_late_messages_counted_separately(spark, rates_df, data_dir, output_dir):
    sent_counts = Counter()
    on_time_counts = Counter()
    max_event_time = None
    for ts in (
        pq.read_table(f"{data_dir}/telemetry_messages.parquet")
        .sort_by("seq")["ts"]
        .to_pylist()
    ):
        minute = ts.replace(second=0, microsecond=0)
        max_event_time = max(ts, max_event_time or ts)
        sent_counts[minute] += 1
        on_time_counts[minute] += max_event_time - ts <= timedelta(hours=1)
    rate_rows, stored_rows = (
        df.toArrow().to_pylist()
        for df in (
            rates_df,
            telemetry.open_message_rate_table(spark, output_dir).read(),
        )
    )
    assert sorted(
        (row["window_start"], row["message_count"]) for row in rate_rows
    ) == sorted(sent_counts.items())
    assert all(
        row["messages_per_second"] == row["message_count"] / 60 for row in rate_rows
    )
    stored_counts = Counter(
        {row["window_start"]: row["message_count"] for row in stored_rows}
    )
    assert len(stored_counts) == len(stored_rows)
    # Some late messages must be missing from the stored counts, which shows that old windows were evicted from state.
    assert on_time_counts <= stored_counts < sent_counts


def test_message_rate_across_multiple_batches(
    spark, odd_data, configure, tmp_path, out
):
    configure({BATCH_BYTES: 1})
    messages = pq.read_table(f"{odd_data}/telemetry_messages.parquet").sort_by("seq")
    for row_indices in np.array_split(np.arange(len(messages)), 4):
        publish_to_topic(tmp_path / "topic", messages.take(row_indices))
    data = Locations(odd_data, tables={"telemetry_messages": f"{tmp_path}/topic"})
    assert_late_messages_counted_separately(
        spark, telemetry.stream_ingestion_rate(spark, data, out), odd_data, out
    )


def test_message_rate_survives_restarts(spark, run_in_pieces, odd_data, out):
    rates_df = run_in_pieces(
        telemetry.stream_ingestion_rate, "telemetry_messages", in_order=True
    )
    assert_late_messages_counted_separately(spark, rates_df, odd_data, out)
