"""Derive the current fleet state and dashboard views from the health record log."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.clock import utc_time_label
from wearline.functions.health import is_valid_record, health_status
from wearline.functions.life import is_low_rul
from wearline.operators.columns import aliased_columns
from wearline.schema import ARRIVAL_SCHEMA, HEALTH_FIELDS, HEALTH_RECORD_SCHEMA

FLEET_STATE_SCHEMA = f"{HEALTH_RECORD_SCHEMA}, {ARRIVAL_SCHEMA}"
RECENT_RECORD_LIMIT = 20


def filter_valid_records(log_df: DataFrame) -> DataFrame:
    """Return the valid records, with the health fields first. Replayed records are not deduplicated."""
    return log_df.filter(is_valid_record()).selectExpr(*HEALTH_FIELDS, "seq", "ts")


def get_latest_by_key(
    df: DataFrame, *keys: str, order: str = "seq", counted: str | None = None
) -> DataFrame:
    """Return the row with the highest `order` per key, with the `counted` column, if given, summed over the key.

    Uses an aggregation instead of a window so that hot keys are reduced map-side. Rows that tie on
    `order` must be exact duplicates.
    """
    agg_exprs = {
        name: f"max_by({name}, {order})" for name in df.columns if name not in keys
    }
    agg_exprs |= {order: f"max({order})"} | (
        {counted: f"sum({counted})"} if counted else {}
    )
    return df.groupBy(*keys).agg(*aliased_columns(agg_exprs)).selectExpr(*df.columns)


def make_latest_merge_fn(
    *keys: str, order: str = "seq", counted: str | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function for a keyed table that applies get_latest_by_key."""
    return lambda df: get_latest_by_key(df, *keys, order=order, counted=counted)


def get_max_cycle_records(records: DataFrame, *keys: str) -> DataFrame:
    """Return the record with the highest cycle per key, breaking ties by latest arrival."""
    value_cols = [
        name for name in records.columns if name not in (*keys, "cycle", "seq")
    ]
    max_cycle_df = records.groupBy(*keys).agg(
        F.max(F.struct("cycle", "seq", *value_cols)).alias("record")
    )
    return max_cycle_df.select(*keys, "record.*").selectExpr(*records.columns)


def get_top_n_rows(
    df: DataFrame, count: int, rank_col: str, *order: Column | str
) -> DataFrame:
    """Return the top `count` rows by `order`, numbered from 1. Only those rows are sorted in a single partition."""
    return (
        df.orderBy(*order)
        .limit(count)
        .select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*")
    )


def build_dashboard_rows(fleet_df: DataFrame) -> DataFrame:
    """Build the dashboard row for each unit. The low-RUL flag uses the unrounded prediction."""
    return fleet_df.select(
        "unit_number",
        "cycle",
        F.round("predicted_rul", 2).alias("display_rul"),
        is_low_rul(F.col("predicted_rul")).alias("is_low_life"),
        health_status(F.col("is_anomaly")).alias("status"),
    )


def compute_fleet_counts(fleet_df: DataFrame) -> DataFrame:
    """Return one row with the counts of active, anomalous and low-RUL units."""
    return fleet_df.agg(
        F.count("*").alias("active_units"),
        F.count_if("is_anomaly").alias("anomalous_units"),
        F.count_if(is_low_rul(F.col("predicted_rul"))).alias("low_life_units"),
    )


def newest_records(records: DataFrame, count: int = RECENT_RECORD_LIMIT) -> DataFrame:
    """Return the `count` distinct records with the highest `seq`, without sorting or deduplicating the whole log.

    Records are hash-bucketed by seq. The maxima of `count` buckets belong to `count` distinct records,
    so the smallest of them is a safe lower bound on seq, and that filter is pushed down to the scan.
    """
    bucket_max_df = records.groupBy(F.expr(f"pmod(xxhash64(seq), {16 * count})")).agg(
        F.max("seq").alias("seq")
    )
    top_buckets = bucket_max_df.orderBy(F.desc("seq")).take(count)
    candidates_df = (
        records.filter(F.col("seq") >= top_buckets[-1].seq)
        if len(top_buckets) == count
        else records
    )
    return candidates_df.distinct().orderBy(F.desc("seq")).limit(count)


def build_history_points(recent_df: DataFrame) -> DataFrame:
    """Convert a small set of recent records to chart points, numbered oldest first and labelled by record timestamp."""
    point_no = F.row_number().over(Window.orderBy("seq")).alias("point_no")
    return recent_df.select(
        point_no, "seq", utc_time_label(F.col("ts")).alias("time_label"), *HEALTH_FIELDS
    )


def with_latest_flag(
    df: DataFrame, records: DataFrame, seq_col: str, flag_col: str
) -> DataFrame:
    """Flag rows whose `seq_col` is a unit's latest `seq`. Using seq as the join key avoids skew from hot units."""
    latest_df = records.groupBy("unit_number").agg(F.max("seq").alias(seq_col))
    flags_df = latest_df.selectExpr(seq_col, f"true AS {flag_col}")
    return df.join(flags_df, seq_col, "left").selectExpr(
        *df.columns, f"nvl({flag_col}, false) AS {flag_col}"
    )
