"""Tests for file sources, message serialization, Kafka topics and persistent tables."""

import json
import os
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from wearline.plans import exports, fleet, ingestion
from wearline.plans.fleet_sql import HEALTH_COLUMNS, LATEST_RECORDS, VALID_RECORDS
from wearline.plans.ingestion_sql import VALID_LINES, PARSED_LINES, VALIDATED_POSTS
from wearline.schema import HEALTH_FIELDS, READING_FIELDS
from wearline.session import REWRITE_BYTES
from wearline.sources import stored
from wearline.sources.folders import (
    SharedPath,
    resolve_job_folder,
    materialize,
    get_shared_folder,
    temporary_tables,
)
from wearline.sources.lines import read_lines
from wearline.sources.locations import Locations
from wearline.sources.stored import BatchTable, BucketedTable, KeyedTable, SeenSeqBitmap
from wearline.sources.tables import read_table
from wearline.sources.topics import (
    from_kafka_records,
    build_kafka_options,
    to_kafka_records,
)


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, configure):
    files = {"a": [f"line {i}" * (i % 4) for i in range(900)], "b": ["only\r"]}
    for name, lines in files.items():
        (tmp_path / f"{name}.txt").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    configure({"spark.sql.files.maxPartitionBytes": 1_000})
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    actual = sorted(map(tuple, read_lines(spark, str(tmp_path)).collect()))
    assert actual == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]


def test_reads_readings_and_ground_truth_from_text_files(spark, small_data, tmp_path):
    readings_pdf = (
        pq.read_table(f"{small_data}/test_readings.parquet")
        .drop_null()
        .to_pandas()
        .dropna()
    )
    readings_pdf = readings_pdf.assign(line_no=range(1, len(readings_pdf) + 1))
    readings_pdf.drop(columns="line_no").to_csv(
        tmp_path / "test.txt", sep=" ", header=False, index=False
    )
    (tmp_path / "truth.txt").write_text("112 \n\nunknown\n140\n")
    data = Locations(
        "unused",
        tables={
            "test_readings": f"{tmp_path}/test.txt",
            "rul_lines": f"{tmp_path}/truth.txt",
        },
    )
    assert_same_rows(
        read_table(spark, data, "test_readings"),
        pa.Table.from_pandas(readings_pdf, preserve_index=False),
    )
    assert dict(ingestion.load_truth(spark, data, str(tmp_path)).collect()) == {
        1: 112,
        4: 125,
    }
    assert pq.read_table(tmp_path / "unreadable_lines").to_pylist() == [
        {"line_no": 3, "line": "unknown"}
    ]


def test_loaded_readings_are_read_as_parquet_regardless_of_folder_name(
    spark, small_data, out
):
    loaded_df = ingestion.load_telemetry_text(spark, small_data, out)
    readings_df = read_table(
        spark,
        Locations("unused", tables={"train_readings": f"{out}/readings"}),
        "train_readings",
    )
    assert_same_rows(
        readings_df, loaded_df.selectExpr("line_id AS line_no", *READING_FIELDS)
    )


def test_quarantines_invalid_text_readings_and_raises_if_none_are_valid(
    spark, tmp_path, out
):
    data = Locations(
        "unused", tables={"test_readings": f"{tmp_path}/test.txt"}, rejects=out
    )
    (tmp_path / "test.txt").write_text(f"1 2 3\n\n{'7 ' * 26}\n")
    assert [
        row.line_no for row in read_table(spark, data, "test_readings").collect()
    ] == [3]
    rejected = pq.read_table(
        f"{out}/test_readings", columns=["line_no", "reason", "line"]
    )
    assert rejected.to_pylist() == [
        {"line_no": 1, "reason": "wrong_length", "line": "1 2 3"}
    ]
    (tmp_path / "test.txt").write_text("1,2,3\n")
    with pytest.raises(ValueError, match="None of the 1 lines"):
        read_table(spark, data, "test_readings")


def test_exports_with_same_file_name_use_their_own_headers(
    spark, small_data, tmp_path, out
):
    files = {
        "a/export.csv": "sensor_2,sensor_3\n2,3",
        "b c/export.csv": "sensor_3,sensor_2\n3,2",
    }
    for name, text in (files | {"a/export.txt": files["b c/export.csv"]}).items():
        (path := tmp_path / "sites" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    data = Locations(small_data, tables={"feature_csv_lines": f"{tmp_path}/sites"})
    imported_df = exports.import_feature_csv(spark, data, out).select(
        "file_name", "sensor_2", "sensor_3"
    )
    assert sorted(imported_df.collect()) == [
        (name, 2, 3) for name in ("a/export.csv", "a/export.txt", "b c/export")
    ]


def test_load_quarantines_invalid_lines_and_overwrites_previous_load(
    spark, small_data, odd_data, out
):
    ingestion.load_telemetry_text(spark, small_data, out)
    assert_same_rows(
        ingestion.load_telemetry_text(spark, odd_data, out),
        run_sql(odd_data, VALID_LINES),
    )
    invalid_lines_sql = f"""
        SELECT line_id, file_name, line_no, if(len(fields) = 26, 'bad_value', 'wrong_length') AS reason, line
        FROM ({PARSED_LINES}) NATURAL JOIN telemetry_lines WHERE len(fields) > 0 AND NOT is_good"""
    assert_same_rows(
        pq.read_table(f"{out}/rejected_lines"), run_sql(odd_data, invalid_lines_sql)
    )


def test_published_messages_match_source_lines(spark, odd_data, out):
    published = ingestion.publish_telemetry(
        spark, odd_data, out, destination=f"{out}/elsewhere"
    ).toArrow()
    lines = run_sql(odd_data, VALID_LINES).drop_columns(["file_name", "line_no"])
    assert_same_rows(published.drop_columns(["message_key", "payload"]), lines)
    assert pq.read_table(f"{out}/elsewhere").num_rows == lines.num_rows
    for row in published.to_pylist():
        assert list(json.loads(row["payload"]).items()) == [
            (name, row[name]) for name in READING_FIELDS
        ]
        assert row["message_key"] == str(row["unit_number"])


def test_rejected_posts_keep_their_body(spark, odd_data, out):
    ingestion.validate_health_posts(spark, odd_data, out)
    bad_type_sql = f"SELECT seq, body FROM ({VALIDATED_POSTS}) JOIN health_posts USING (seq) WHERE outcome = 'bad_type'"
    written = pq.read_table(f"{out}/posts/outcome=bad_type", columns=["seq", "body"])
    assert_same_rows(written, run_sql(odd_data, bad_type_sql))


def test_health_message_serialization_is_lossless(spark, odd_data):
    messages = fleet.health_messages(spark, odd_data).toArrow()
    records = run_sql(
        odd_data, f"SELECT seq, {HEALTH_COLUMNS} FROM {VALID_RECORDS} ORDER BY seq"
    )
    assert (
        messages.drop_columns("message").sort_by("seq").to_pylist()
        == records.to_pylist()
    )
    for row in messages.to_pylist():
        assert list(json.loads(row["message"]).items()) == [
            (name, row[name]) for name in HEALTH_FIELDS
        ]


def test_snapshot_messages_group_latest_records_by_unit_block(spark, odd_data):
    blocks = {}
    for record in run_sql(
        odd_data,
        f"SELECT {HEALTH_COLUMNS} FROM ({LATEST_RECORDS}) ORDER BY unit_number",
    ).to_pylist():
        blocks.setdefault(record["unit_number"] // 1000, []).append(record)
    snapshots = fleet.snapshot_messages(spark, odd_data).collect()
    assert sorted(snapshot.unit_block for snapshot in snapshots) == list(blocks)
    for block, message, *summary in snapshots:
        records = blocks[block]
        assert json.loads(message) == {"type": "snapshot", "data": records}
        anomaly_count = sum(record["is_anomaly"] for record in records)
        assert summary == [
            len(records),
            records[0]["unit_number"],
            records[-1]["unit_number"],
            anomaly_count,
        ]


def test_exports_report_rejected_records_and_count_mismatches(spark, odd_data, out):
    exports.import_feature_csv(spark, odd_data, out)
    assert (
        Counter(pq.read_table(f"{out}/rejected_records")["file_name"].to_pylist())[
            "quoted"
        ]
        == 2
    )
    exports.attach_keys_by_position(spark, odd_data, out)
    mismatches = {
        name: tuple(counts)
        for name, *counts in spark.read.parquet(f"{out}/count_mismatches").collect()
    }
    assert (mismatches["quoted"], mismatches["keys_only"]) == ((105, 92), (1, 0))
    assert "header_only" not in mismatches


def test_parses_kafka_url_into_connector_options():
    options = build_kafka_options(
        "kafka://one:9092,two:9092/readings?maxOffsetsPerTrigger=500", "subscribe"
    )
    assert options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "readings",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError, match="TOPIC"):
        build_kafka_options("kafka://one:9092", "topic")


def test_kafka_seq_is_unique_and_increasing_within_partition(spark):
    records_df = (
        spark.range(6)
        .selectExpr(
            "id div 2 AS `offset`",
            "int(id % 2) AS `partition`",
            "now() AS timestamp",
            "binary(string(id)) AS value",
        )
        .withColumn(
            "headers", F.lit(None).cast("array<struct<key: string, value: binary>>")
        )
    )
    messages = from_kafka_records(records_df).orderBy("seq").collect()
    assert [message.payload for message in messages] == list("012345")
    assert len({message.seq for message in messages}) == 6


def test_kafka_round_trip_preserves_per_key_order_and_seq(spark):
    messages_df = spark.range(500).selectExpr(
        "id AS seq", "string(id % 7) AS message_key", "string(id) AS payload"
    )
    records_df = to_kafka_records(messages_df.repartition(5)).selectExpr(
        "*", "spark_partition_id() AS `partition`"
    )
    for _, group in records_df.toPandas().groupby("key"):
        assert (
            group["partition"].nunique() == 1
            and group["value"].astype(int).is_monotonic_increasing
        )
    received_df = from_kafka_records(
        records_df.selectExpr("*", "0L AS `offset`", "now() AS timestamp")
    )
    assert received_df.where("seq != bigint(payload)").isEmpty()


def test_jobs_write_under_the_shared_folder_by_default(spark):
    assert resolve_job_folder(spark, None, "job").startswith(get_shared_folder(spark))
    assert resolve_job_folder(spark, None, "job") != resolve_job_folder(
        spark, None, "job"
    )


def test_temporary_tables_are_deleted_on_context_exit(spark):
    outer_df = materialize(spark.range(3))
    with temporary_tables():
        temp_files = materialize(spark.range(3)).inputFiles()
        assert all(SharedPath(spark, file).exists() for file in temp_files)
    assert not any(SharedPath(spark, file).exists() for file in temp_files)
    assert outer_df.count() == 3


def test_batch_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, out):
    table = BatchTable(spark, out, "seq bigint")
    table.append(0, spark.range(3).toDF("seq"))
    table.append(0, spark.range(9).toDF("seq"))
    shutil.copytree(f"{out}/batch=0", f"{out}/batch=1")
    assert table.read().count() == 3
    table.append(1, spark.range(3, 6).toDF("seq"))
    assert sorted(row.seq for row in table.read().collect()) == list(range(6))


def test_downstream_readers_do_not_see_uncommitted_batches(spark, out, monkeypatch):
    BatchTable(spark, out, "seq bigint").append(0, spark.range(3).toDF("seq"))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(SharedPath, "rename", None)
        BatchTable(spark, out, "seq bigint").append(1, spark.range(5).toDF("seq"))
    assert spark.read.parquet(out, recursiveFileLookup=True).count() == 3
    BatchTable(spark, out, "seq bigint").append(1, spark.range(5).toDF("seq"))
    assert spark.read.parquet(out, recursiveFileLookup=True).count() == 8


def test_lookup_pushes_down_bucket_filter(spark, out, capsys):
    table = BucketedTable(spark, out, "id bigint, value int", key="id")
    table.put(0, spark.range(5_000).selectExpr("id", "explode(array(1, 2)) AS value"))
    table.put(1, spark.range(1).selectExpr("id", "3 AS value"))
    matched_df = table.lookup(spark.range(2))
    assert sorted(matched_df.collect()) == [(0, 3), (1, 1), (1, 2)]
    assert (table.lookup(spark.range(1), before=1).count(), table.read().count()) == (
        2,
        9_999,
    )
    matched_df.explain("formatted")
    assert "PushedFilters: [In(bucket, " in capsys.readouterr().out


def test_deduplicates_replays_with_bounded_number_of_state_files(
    spark, out, monkeypatch
):
    monkeypatch.setattr(stored, "_MAX_PENDING_CHANGES", 2)
    bitmap = SeenSeqBitmap(spark, out)
    seen_seqs = set()
    batches = [
        range(-(10**6), 10**6, 500),
        *([0, 63 * i, 63, 63, -i, 2**62 + i] for i in range(5)),
    ]
    for batch_id, batch in enumerate(batches):
        with bitmap.admit(
            batch_id, spark.createDataFrame(pa.table({"seq": batch}))
        ) as new_df:
            assert sorted(new_df.toArrow()["seq"].to_pylist()) == sorted(
                set(batch) - seen_seqs
            )
        seen_seqs.update(batch)
    assert {name for name in os.listdir(out) if "=" in name} == {
        "snapshot=0",
        "merged=4",
        "changes=5",
        "merged=5",
    }


def make_counts_table(spark, path):
    def sum_totals(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    return KeyedTable(spark, path, "id bigint, total bigint", sum_totals)


@pytest.mark.parametrize("rewrite_bytes", [0, 2**30])
def test_upserts_are_idempotent_with_or_without_table_rewrite(
    spark, out, configure, rewrite_bytes
):
    configure({REWRITE_BYTES: rewrite_bytes})
    make_counts_table(spark, out).upsert(
        0, spark.range(1).selectExpr("id", "1L AS total")
    )
    table = make_counts_table(spark, out)
    for version in (1, 1, 2, 3, 0, 4, 5):
        table.upsert(version, spark.range(version + 1).selectExpr("id", "1L AS total"))
    assert dict(table.read().collect()) == {key: 6 - key for key in range(6)}
    assert dict(table.read(before=5).collect()) == {key: 5 - key for key in range(5)}
    folders = {name for name in os.listdir(out) if "=" in name}
    assert "snapshot=0" in folders
    assert not folders & {"snapshot=1", "changes=1"}


def test_failed_merge_leaves_table_readable(spark, out):
    table = make_counts_table(spark, out)
    table.upsert(0, spark.range(2).selectExpr("id", "1L AS total"))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            1, spark.range(2).selectExpr("id", "bigint(raise_error('lost')) AS total")
        )
    assert dict(table.read().collect()) == {0: 1, 1: 1}
    table.upsert(1, spark.range(1).selectExpr("id", "1L AS total"))
    assert dict(table.read().collect()) == {0: 2, 1: 1}
