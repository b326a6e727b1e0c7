"""Health record consumers for fleet state, the dashboard, subscriber feeds and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.clock import SECONDS_PER_HOUR, truncate_to_utc_hour
from wearline.functions.health import health_status
from wearline.functions.life import is_low_rul
from wearline.operators.columns import aliased_columns
from wearline.operators.fleet import (
    FLEET_STATE_SCHEMA,
    build_dashboard_rows,
    compute_fleet_counts,
    build_history_points,
    make_latest_merge_fn,
    get_latest_by_key,
    newest_records,
    filter_valid_records,
)
from wearline.operators.series import Series
from wearline.operators.skew import repartition_small_scan
from wearline.schema import ARRIVAL_SCHEMA, HEALTH_RECORD_SCHEMA, TABLE_SCHEMAS
from wearline.sources.folders import cached, resolve_job_folder
from wearline.sources.locations import DataLocation
from wearline.sources.messages import ACCEPTED, validate_posts
from wearline.sources.stored import (
    BatchTable,
    BucketedTable,
    KeyedTable,
    SeenSeqBitmap,
    VersionedTable,
)
from wearline.sources.tables import read_table
from wearline.streaming.runner import (
    run_consumer,
    run_ordered_consumer,
    read_table_stream,
)

# A subscriber's initial snapshot uses the batch ID preceding the stream's first batch.
_SNAPSHOT_BATCH_ID = -1


def _read_valid_record_stream(spark: SparkSession, data: DataLocation) -> DataFrame:
    return filter_valid_records(read_table_stream(spark, data, "health_log"))


def stream_ingest_health(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate posted records and upsert each unit's latest accepted record into `fleet`.

    Accepted records are also appended to `health_log` for subscribers; rejected ones go to `rejected_posts`.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_ingest_health")
    log_table = BatchTable(spark, f"{folder}/health_log", TABLE_SCHEMAS["health_log"])
    rejected_table = BatchTable(
        spark,
        f"{folder}/rejected_posts",
        f"{ARRIVAL_SCHEMA}, reason string, body string",
    )
    merge_fn = make_latest_merge_fn("unit_number", counted="accepted_posts")
    fleet_table = KeyedTable(
        spark,
        f"{folder}/fleet",
        f"{FLEET_STATE_SCHEMA}, accepted_posts bigint",
        merge_fn,
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = F.col("outcome") == ACCEPTED
        with cached(
            validate_posts(repartition_small_scan(batch_df)).withColumn(
                "body", F.when(~is_accepted, F.col("body"))
            )
        ) as posts_df:
            rejected_table.append(
                batch_id,
                posts_df.filter(~is_accepted).withColumnRenamed("outcome", "reason"),
            )
            log_table.append(batch_id, posts_df.filter(is_accepted))
            fleet_table.upsert(
                batch_id,
                posts_df.filter(is_accepted).selectExpr("*", "1L AS accepted_posts"),
            )

    run_consumer(
        read_table_stream(spark, data, "health_posts"), folder, ingest_batch, interval
    )
    return fleet_table.read()


class Dashboard:
    """The operator dashboard's three output tables and the state used to refresh them."""

    def __init__(self, spark: SparkSession, folder: str):
        self._fleet = BucketedTable(spark, f"{folder}/fleet", FLEET_STATE_SCHEMA)
        self._newest = KeyedTable(
            spark, f"{folder}/newest", FLEET_STATE_SCHEMA, newest_records
        )
        self.counts = VersionedTable(
            spark,
            f"{folder}/counts",
            "active_units bigint, anomalous_units bigint, low_life_units bigint",
        )
        self.status_board = BucketedTable(
            spark,
            f"{folder}/status_board",
            "unit_number bigint, cycle int, display_rul double, is_low_life boolean, status string",
        )
        self.recent_history = VersionedTable(
            spark,
            f"{folder}/recent_history",
            f"point_no int, seq bigint, time_label string, {HEALTH_RECORD_SCHEMA}",
        )

    def refresh(self, records_df: DataFrame, batch_id: int) -> None:
        """Refresh incrementally, reading and writing only the batch's units and applying their deltas to the counts."""
        with (
            cached(get_latest_by_key(records_df, "unit_number")) as incoming_df,
            cached(self._fleet.lookup(incoming_df, before=batch_id)) as previous_df,
        ):
            updated_df = get_latest_by_key(
                incoming_df.unionByName(previous_df), "unit_number"
            )
            count_columns = self.counts.schema.names
            retractions_df = compute_fleet_counts(previous_df).selectExpr(
                *(f"-{name}" for name in count_columns)
            )
            partial_counts_df = (
                self.counts.read(before=batch_id)
                .union(compute_fleet_counts(updated_df))
                .union(retractions_df)
            )
            self.counts.replace(
                batch_id,
                partial_counts_df.agg(
                    *aliased_columns({name: f"sum({name})" for name in count_columns})
                ),
            )
            self.status_board.put(batch_id, build_dashboard_rows(updated_df))
            self._fleet.put(batch_id, updated_df)
        self._newest.upsert(batch_id, records_df)
        self.recent_history.replace(batch_id, build_history_points(self._newest.read()))

    def current_counts(self) -> DataFrame:
        """Return the stored counts, or zeros if no batch has been processed."""
        return (
            self.counts.read()
            if self.counts.next_number()
            else compute_fleet_counts(self._fleet.read())
        )


def stream_dashboard(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Refresh the dashboard's `counts`, `status_board` and `recent_history` after each batch; return the counts."""
    folder = resolve_job_folder(spark, output_dir, "stream_dashboard")
    dashboard = Dashboard(spark, folder)
    run_consumer(
        _read_valid_record_stream(spark, data), folder, dashboard.refresh, interval
    )
    return dashboard.current_counts()


def get_midpoint_seq(log_df: DataFrame) -> int:
    """Return the midpoint of the log's minimum and maximum `seq`, or 0 if the log is empty."""
    min_seq, max_seq = log_df.agg(F.min("seq"), F.max("seq")).first()
    return 0 if min_seq is None else (min_seq + max_seq) // 2


def stream_change_feed(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    interval: str | None = None,
    join_at: int | None = None,
) -> DataFrame:
    """Write a subscriber's `feed`: the fleet snapshot as of seq `join_at`, then every later record exactly once.

    `join_at` defaults to the midpoint of the stored log.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_change_feed")
    feed_table = BatchTable(
        spark, f"{folder}/feed", f"seq bigint, kind string, {HEALTH_RECORD_SCHEMA}"
    )
    subscription_table = BatchTable(
        spark, f"{folder}/checkpoint/subscription", "join_at bigint"
    )
    log_df = read_table(spark, data, "health_log")
    if subscription_table.next_number():
        join_at = subscription_table.read().first().join_at
    else:
        join_at = get_midpoint_seq(log_df) if join_at is None else join_at
        subscription_table.append(
            0, spark.sql("SELECT bigint(:seq) AS join_at", {"seq": join_at})
        )
    snapshot_df = get_latest_by_key(
        filter_valid_records(log_df).filter(F.col("seq") <= join_at), "unit_number"
    )
    feed_table.append(
        _SNAPSHOT_BATCH_ID, snapshot_df.withColumn("kind", F.lit("snapshot"))
    )
    delivered_seqs = SeenSeqBitmap(spark, f"{folder}/checkpoint/delivered")

    def append_updates(records_df: DataFrame, batch_id: int) -> None:
        with delivered_seqs.admit(batch_id, records_df) as deduplicated_df:
            feed_table.append(
                batch_id, deduplicated_df.withColumn("kind", F.lit("update"))
            )

    run_consumer(
        _read_valid_record_stream(spark, data).filter(F.col("seq") > join_at),
        folder,
        append_updates,
        interval,
    )
    return feed_table.read()


def _aggregate_hourly_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start").agg(
        F.sum("record_count").alias("record_count"),
        F.sum("anomaly_count").alias("anomaly_count"),
        F.max("max_score").alias("max_score"),
    )


def stream_fleet_timeline(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly record and anomaly counts in `timeline`.

    There is no watermark, because records count toward their event-time hour however late they arrive.
    Replays are deduplicated against a persisted set of `seq` values rather than in-memory state.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_fleet_timeline")
    counted_seqs = SeenSeqBitmap(spark, f"{folder}/checkpoint/counted")
    schema = "window_start timestamp, record_count bigint, anomaly_count bigint, max_score double"
    timeline_table = KeyedTable(
        spark, f"{folder}/timeline", schema, _aggregate_hourly_totals
    )

    def upsert_hourly_totals(batch_df: DataFrame, batch_id: int) -> None:
        with counted_seqs.admit(batch_id, batch_df) as deduplicated_df:
            timeline_table.upsert(batch_id, deduplicated_df)

    records_df = _read_valid_record_stream(spark, data).select(
        "seq",
        truncate_to_utc_hour(F.col("ts")).alias("window_start"),
        *aliased_columns(
            {
                "record_count": "1L",
                "anomaly_count": "bigint(is_anomaly)",
                "max_score": "anomaly_score",
            }
        ),
    )
    run_consumer(records_df, folder, upsert_hourly_totals, interval)
    return timeline_table.read().selectExpr(
        "window_start",
        "record_count",
        f"record_count / {SECONDS_PER_HOUR} AS records_per_second",
        "anomaly_count",
        "max_score",
    )


def stream_status_changes(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append a row to `alerts` for a unit's first record and whenever its status or low-RUL flag changes.

    State is one row per unit, stored in the checkpoint directory and versioned by batch ID. Replayed or
    delayed records that arrive after a higher `seq` for the same unit are written to `late_records`.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_status_changes")
    transition_schema = "status string, previous_status string, is_low_life boolean, was_low_life boolean"
    alerts_table = BatchTable(
        spark,
        f"{folder}/alerts",
        f"{ARRIVAL_SCHEMA}, unit_number bigint, cycle int, {transition_schema}",
    )
    state_schema = f"{ARRIVAL_SCHEMA}, unit_number bigint, cycle int, is_anomaly boolean, is_low_life boolean"
    state_table = BucketedTable(
        spark, f"{folder}/checkpoint/last_records", state_schema
    )
    late_records_table = BatchTable(
        spark, f"{folder}/late_records", f"{state_schema}, reason string"
    )

    def emit_alerts(batch_df: DataFrame, batch_id: int) -> None:
        records_df = filter_valid_records(batch_df).withColumn(
            "is_low_life", is_low_rul(F.col("predicted_rul"))
        )
        state_df = state_table.lookup(records_df, before=batch_id)
        records_df = records_df.select(state_df.columns)
        combined_df = records_df.selectExpr("*", "true AS is_new").unionByName(
            state_df.selectExpr("*", "false AS is_new")
        )
        combined_df = combined_df.withColumn(
            "marks", F.struct("seq", "is_anomaly", "is_low_life")
        )
        # Comparing against the highest preceding seq both finds the previous record and detects replays.
        combined_df = Series.of(
            combined_df, "unit_number", "is_new", "seq", has_copies=True
        ).with_earlier_max("marks", "before")
        has_changed = (
            "is_anomaly != before.is_anomaly OR is_low_life != before.is_low_life"
        )
        changes_df = combined_df.filter(
            f"is_new AND (before IS NULL OR (seq > before.seq AND ({has_changed})))"
        ).withColumns(
            {
                "status": health_status(F.col("is_anomaly")),
                "previous_status": health_status(F.col("before.is_anomaly")),
                "was_low_life": F.col("before.is_low_life"),
            }
        )
        alerts_table.append(batch_id, changes_df)
        if state_table.next_number():
            late_df = combined_df.filter("is_new AND seq < before.seq")
            late_records_table.append(
                batch_id, late_df.withColumn("reason", F.lit("out_of_order"))
            )
        state_table.put(
            batch_id, get_latest_by_key(records_df.unionByName(state_df), "unit_number")
        )

    run_ordered_consumer(spark, data, "health_log", folder, emit_alerts, interval)
    return alerts_table.read()
