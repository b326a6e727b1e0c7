"""Current and historical views of fleet health, built from the health log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.functions.clock import SECONDS_PER_HOUR, utc_date
from wearline.functions.life import is_low_rul
from wearline.operators.fleet import (
    FLEET_STATE_SCHEMA,
    build_dashboard_rows,
    get_top_n_rows,
    compute_fleet_counts,
    get_max_cycle_records,
    build_history_points,
    get_latest_by_key,
    newest_records,
    filter_valid_records,
    with_latest_flag,
)
from wearline.operators.series import Series
from wearline.schema import HEALTH_FIELDS
from wearline.sources.folders import resolve_job_folder, materialize, write_and_reload
from wearline.sources.locations import DataLocation
from wearline.sources.messages import (
    decode_health,
    decode_snapshot,
    encode_health,
    encode_snapshot,
)
from wearline.sources.stored import KeyedTable
from wearline.sources.tables import read_table

# Log2 of the number of HyperLogLog registers used for distinct counts; gives about 1% relative error.
_SKETCH_BITS = 14


def _read_valid_records(spark: SparkSession, data: DataLocation) -> DataFrame:
    return filter_valid_records(read_table(spark, data, "health_log"))


def _read_dated_records(spark: SparkSession, data: DataLocation) -> DataFrame:
    return _read_valid_records(spark, data).withColumn(
        "report_date", utc_date(F.col("ts"))
    )


def _build_arrival_series(records: DataFrame) -> Series:
    return Series.of(records, "unit_number", "seq", has_copies=True)


def fleet_snapshot(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each unit's latest valid record by arrival order, even if an earlier record had a higher cycle."""
    return get_latest_by_key(_read_valid_records(spark, data), "unit_number")


def status_board(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each unit's current cycle, rounded RUL, low-RUL flag and status."""
    return build_dashboard_rows(fleet_snapshot(spark, data))


def fleet_kpis(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the current dashboard counts: all units seen, and those whose latest record is anomalous or has low RUL."""
    return compute_fleet_counts(fleet_snapshot(spark, data))


def recent_history(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the fleet's latest 20 records as points for the dashboard chart."""
    return build_history_points(newest_records(_read_valid_records(spark, data)))


def maintenance_watchlist(
    spark: SparkSession, data: DataLocation, size: int = 100
) -> DataFrame:
    """Return the top `size` low-RUL or anomalous units, ranked by ascending predicted RUL."""
    has_low_rul = is_low_rul(F.col("predicted_rul"))
    is_anomalous = F.col("is_anomaly")
    reason = (
        F.when(has_low_rul & is_anomalous, "both")
        .when(has_low_rul, "low_life")
        .otherwise("anomaly")
    )
    flagged_df = (
        fleet_snapshot(spark, data)
        .filter(has_low_rul | is_anomalous)
        .select(*HEALTH_FIELDS, reason.alias("reason"))
    )
    return get_top_n_rows(
        flagged_df,
        size,
        "priority",
        "predicted_rul",
        F.desc("anomaly_score"),
        "unit_number",
    )


def silent_units(
    spark: SparkSession, data: DataLocation, hours: float = 24
) -> DataFrame:
    """Return units with no valid record in the log's last `hours` hours. Snapshot rows never expire, so they mask inactivity."""
    last_seen_df = (
        _read_valid_records(spark, data)
        .groupBy("unit_number")
        .agg(F.max("ts").alias("last_ts"))
    )
    max_ts_micros = last_seen_df.agg(F.max(F.unix_micros("last_ts"))).scalar()
    inactive_hours = (max_ts_micros - F.unix_micros("last_ts")) / (
        SECONDS_PER_HOUR * 1e6
    )
    return last_seen_df.withColumn("silent_hours", inactive_hours).filter(
        F.col("silent_hours") > hours
    )


def health_messages(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Write each distinct valid record to `messages` as a JSON payload for subscribers, and return the decoded messages."""
    messages = encode_health(_read_valid_records(spark, data).drop("ts").distinct())
    return decode_health(
        write_and_reload(
            messages,
            f"{resolve_job_folder(spark, output_dir, 'health_messages')}/messages",
        )
    )


def snapshot_messages(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Write the fleet snapshot to `envelopes` as JSON for new subscribers, and return a summary of each envelope."""
    path = f"{resolve_job_folder(spark, output_dir, 'snapshot_messages')}/envelopes"
    return decode_snapshot(
        write_and_reload(encode_snapshot(fleet_snapshot(spark, data)), path)
    ).selectExpr(
        "unit_block",
        "message",
        "size(data) AS units",
        "data[0].unit_number AS first_unit",
        "element_at(data, -1).unit_number AS last_unit",
        "size(filter(data, record -> record.is_anomaly)) AS anomalous_units",
    )


def fleet_kpis_daily(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the end-of-day fleet counts, carrying forward the last state of units that did not report.

    The counts are running sums of each unit's state deltas on the days it reports, which avoids
    cross joining units with the days on which they were inactive.
    """
    has_low_rul = is_low_rul(F.col("predicted_rul"))
    records = _read_dated_records(spark, data).select(
        "unit_number", "report_date", "seq", "is_anomaly", has_low_rul.alias("is_low")
    )
    unit_window = Window.partitionBy("unit_number").orderBy("report_date")
    states = get_latest_by_key(records, "unit_number", "report_date")
    states = states.withColumn(
        "state", F.max(F.struct("seq", "is_anomaly", "is_low")).over(unit_window)
    )
    delta_exprs = {
        "active_units": "count_if(before IS NULL)",
        "anomalous_units": "count_if(state.is_anomaly) - count_if(before.is_anomaly)",
        "low_life_units": "count_if(state.is_low) - count_if(before.is_low)",
    }
    daily_deltas = (
        states.withColumn("before", F.lag("state").over(unit_window))
        .groupBy("report_date")
        .agg(
            *(
                F.expr(f"{delta_expr} AS {name}")
                for name, delta_expr in delta_exprs.items()
            ),
            F.count("*").alias("reporting_units"),
        )
    )
    return daily_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("report_date")) for name in delta_exprs}
    )


def approx_active_units(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return approximate daily distinct counts of reporting units, anomalous units and all units seen to date."""
    sketches = (
        _read_dated_records(spark, data)
        .groupBy("report_date")
        .agg(
            F.hll_sketch_agg("unit_number", _SKETCH_BITS).alias("reporting"),
            F.hll_sketch_agg(
                F.when(F.col("is_anomaly"), F.col("unit_number")), _SKETCH_BITS
            ).alias("alarmed"),
        )
    )
    return sketches.select(
        "report_date",
        F.hll_sketch_estimate("reporting").alias("reporting_units"),
        F.hll_sketch_estimate("alarmed").alias("alarmed_units"),
        F.hll_sketch_estimate(
            F.hll_union_agg("reporting").over(Window.orderBy("report_date"))
        ).alias("units_to_date"),
    )


def merge_fleet_state(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Upsert the log into the `fleet` table in daily batches, never replacing a higher cycle with a lower one.

    The merge keeps each unit's maximum cycle, so it is idempotent and independent of batch order.
    """
    path = f"{resolve_job_folder(spark, output_dir, 'merge_fleet_state')}/fleet"
    fleet_table = KeyedTable(
        spark,
        path,
        FLEET_STATE_SCHEMA,
        lambda records: get_max_cycle_records(records, "unit_number"),
    )
    daily_batches = materialize(
        get_max_cycle_records(
            _read_dated_records(spark, data), "report_date", "unit_number"
        ),
        "report_date",
    )
    for (report_date,) in sorted(
        daily_batches.select("report_date").distinct().collect()
    ):
        fleet_table.upsert(
            fleet_table.next_number(),
            daily_batches.filter(F.col("report_date") == report_date),
        )
    return fleet_table.read()


def stale_overwrites(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return out-of-order records that overwrote a higher cycle of the same unit in the fleet snapshot."""
    records = _read_valid_records(spark, data).select(
        "seq", "unit_number", "cycle", "is_anomaly"
    )
    # A replayed duplicate sorts right after its original and has the same cycle, so no deduplication is needed.
    lagged_df = _build_arrival_series(records).with_previous(
        "seq", "cycle", "is_anomaly"
    )
    stale_df = lagged_df.filter("cycle < previous.cycle").selectExpr(
        "seq",
        "unit_number",
        "cycle",
        "previous.seq AS replaced_seq",
        "previous.cycle AS replaced_cycle",
        "previous.is_anomaly AND NOT is_anomaly AS hid_anomaly",
    )
    return with_latest_flag(stale_df, records, "seq", "is_current")


def anomaly_episodes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarize each run of consecutive anomalous records per unit: start, end, peak score, lowest RUL and open status."""
    records = _read_valid_records(spark, data)
    # Gaps and islands: the `seq` of the last normal record before an anomalous one is its episode ID.
    marked_df = records.drop("cycle").withColumn(
        "normal_seq", F.when(~F.col("is_anomaly"), F.col("seq"))
    )
    anomalous_df = (
        _build_arrival_series(marked_df)
        .with_earlier_max("normal_seq", "episode")
        .filter("is_anomaly")
    )
    episodes = anomalous_df.groupBy("unit_number", "episode").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("ts", "seq").alias("start_ts"),
        F.max_by("ts", "seq").alias("end_ts"),
        F.count_distinct("seq").alias("record_count"),
        F.max("anomaly_score").alias("peak_score"),
        F.min("predicted_rul").alias("lowest_rul"),
    )
    return with_latest_flag(episodes.drop("episode"), records, "last_seq", "is_open")
