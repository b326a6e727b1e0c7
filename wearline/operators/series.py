"""Skew-tolerant ordered computations per key that split hot keys across tasks.

A window partitioned by unit would put an endurance rig's entire history in one task. Instead, the
rows of such hot keys are range-partitioned, sorted, numbered and split into equal-sized segments.
Window functions then run per segment, and each segment gets its history from a few overlap rows or
from one summary row per preceding segment. Every other key is a single segment and needs one
shuffle, as with a regular window.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wearline.operators.skew import find_hot_keys
from wearline.session import HOT_KEY_ROWS, TASK_ROWS, limit
from wearline.sources.folders import materialize, pin_physical_plan

_MIN_SEGMENT_ROWS = 32


@dataclass(frozen=True)
class Series:
    """Rows grouped by a key and ordered within each key.

    `short` holds the keys that fit in one task. `long` holds the hot keys, if there are any, with
    each row's 0-based `position` within its key.
    """

    key: str
    order: tuple[str, ...]
    short: DataFrame
    long: DataFrame | None = None
    segment_rows: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, key: str, *order: str, has_copies: bool = False
    ) -> "Series":
        """Build a Series by detecting hot keys and numbering their rows. Keys must be non-null.

        Rows may tie on `order` only if they are exact duplicates and `has_copies` is set. A sort cannot
        spread duplicates across tasks, so hot keys are then deduplicated; other keys keep their duplicates.
        """
        if (hot_keys := find_hot_keys(df, key)) is None:
            return cls(key, order, df)
        long_df, short_df = hot_keys.split(df)
        segment_rows = _choose_segment_size(
            hot_keys.largest, limit(df.sparkSession, HOT_KEY_ROWS)
        )
        return cls(
            key,
            order,
            short_df,
            _with_position(long_df.distinct() if has_copies else long_df, key, order),
            segment_rows,
        )

    def of_subset(self, df: DataFrame, *order: str) -> "Series":
        """Build a Series from a subset of these rows, skipping hot key detection if this series has no hot keys."""
        return (
            Series(self.key, order, df)
            if self.long is None
            else Series.of(df, self.key, *order)
        )

    def long_segments(self, lead_in: int = 0) -> DataFrame:
        """Assign hot-key rows to a `segment`. Each segment also gets the preceding `lead_in` rows, flagged `borrowed`."""
        own_segment = f"position div {self.segment_rows}"
        target_segments = F.expr(
            f"sequence({own_segment}, (position + {lead_in}) div {self.segment_rows})"
        )
        return self.long.withColumn("segment", F.explode(target_segments)).withColumn(
            "borrowed", F.expr(f"segment > {own_segment}")
        )

    def segments(self, lead_in: int = 0) -> DataFrame:
        """Like long_segments, but for all rows. Each non-hot key is a single segment, numbered 0."""
        short_df = self.short.selectExpr("*", "0L AS segment", "false AS borrowed")
        return (
            short_df
            if self.long is None
            else short_df.unionByName(self.long_segments(lead_in).drop("position"))
        )

    def window(self) -> WindowSpec:
        """Return the per-segment window spec for the output of `segments`."""
        return Window.partitionBy(self.key, "segment").orderBy(*self.order)

    def numbered(self, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        row_number = F.row_number().over(
            Window.partitionBy(self.key).orderBy(*self.order)
        )
        short_df = self.short.withColumn(output_col, row_number.cast("bigint"))
        if self.long is None:
            return short_df
        return short_df.unionByName(
            self.long.withColumn(output_col, F.col("position") + 1).drop("position")
        )

    def numbered_segments(self, output_col: str, lead_in: int) -> DataFrame:
        """Like `segments`, but add a 1-based row number that runs across all segments of a key."""
        short_df = Series(self.key, self.order, self.short).segments()
        short_df = short_df.withColumn(
            output_col, F.row_number().over(self.window()).cast("bigint")
        )
        if self.long is None:
            return short_df
        return short_df.unionByName(
            self.long_segments(lead_in)
            .withColumn(output_col, F.col("position") + 1)
            .drop("position")
        )

    def with_previous(self, *columns: str) -> DataFrame:
        """Add a `previous` struct with the given columns from the preceding row; null for a key's first row."""
        previous = F.lag(F.struct(*columns)).over(self.window())
        return drop_overlap_rows(
            self.segments(lead_in=1).withColumn("previous", previous)
        )

    def with_earlier_max(self, input_col: str, output_col: str) -> DataFrame:
        """Add the maximum of `input_col` over the key's preceding rows; null for a key's first row."""

        def preceding_max(value: Column | str, window: WindowSpec) -> Column:
            return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

        short_df = self.short.withColumn(
            output_col,
            preceding_max(input_col, Window.partitionBy(self.key).orderBy(*self.order)),
        )
        if self.long is None:
            return short_df
        long_df = self.long_segments()
        segment_max_df = long_df.groupBy(self.key, "segment").agg(
            F.max(input_col).alias("peak")
        )
        prior_max_df = segment_max_df.withColumn(
            "peak",
            preceding_max("peak", Window.partitionBy(self.key).orderBy("segment")),
        )
        long_df = long_df.withColumn(
            output_col, preceding_max(input_col, self.window())
        ).join(prior_max_df, [self.key, "segment"])
        return short_df.unionByName(
            drop_overlap_rows(
                long_df.withColumn(output_col, F.greatest(output_col, "peak"))
            ).drop("position", "peak")
        )


def in_segment_order(segments: DataFrame, key: str, *order: str) -> DataFrame:
    """Repartition and sort for mapInArrow, so that each segment is contiguous and ordered within a single partition."""
    return segments.repartition(key, "segment").sortWithinPartitions(
        key, "segment", *order
    )


def in_bounded_tasks(
    segments: DataFrame, key: str, *order: str, bucket: Column | None = None
) -> DataFrame:
    """Like in_segment_order, but count the rows first and use enough partitions to sort them in memory.

    If `bucket` is given, it must be derived from the key. Keys in the same bucket are then grouped together.
    """
    spark = segments.sparkSession
    num_partitions = math.ceil(segments.count() / limit(spark, TASK_ROWS))
    # AQE coalesces small partitions only if the shuffle has no explicit partition count.
    partition_args = (
        [num_partitions]
        if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else []
    )
    group_cols = [key] if bucket is None else [bucket, key]
    return segments.repartition(
        *partition_args, group_cols[0], "segment"
    ).sortWithinPartitions(*group_cols, "segment", *order)


def shuffled_once(segments: DataFrame, key: str, *order: str) -> DataFrame:
    """Like in_bounded_tasks, but run the shuffle eagerly so that multiple actions can reuse its output."""
    return pin_physical_plan(
        segments.sparkSession, in_bounded_tasks(segments, key, *order)
    )


def drop_overlap_rows(segments: DataFrame) -> DataFrame:
    """Drop the overlap rows and the `segment` and `borrowed` helper columns."""
    return segments.filter("NOT borrowed").drop("segment", "borrowed")


def _choose_segment_size(largest_key_rows: int, max_rows: int) -> int:
    """Aim for hundreds of segments to balance tasks, but avoid segments so small that they are mostly overlap rows."""
    return max(
        _MIN_SEGMENT_ROWS, max_rows // 16, min(max_rows, largest_key_rows // 256)
    )


def _with_position(df: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """Add each row's 0-based `position` within its key using a distributed sort.

    The sorted rows are materialized before they are counted: range partition boundaries are sampled,
    so evaluating the sort twice could produce inconsistent numbering.
    """
    sorted_df = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    id_cols = {"part": F.spark_partition_id(), "slot": F.monotonically_increasing_id()}
    sorted_df = materialize(sorted_df.withColumns(id_cols))
    partition_stats_df = sorted_df.groupBy(key, "part").agg(
        F.min("slot").alias("first_slot"), F.count("*").alias("size")
    )
    rows_before = F.sum("size").over(Window.partitionBy(key).orderBy("part")) - F.col(
        "size"
    )
    # Materialize the offsets so that Spark knows their size and broadcasts them only if they are small.
    offsets_df = materialize(
        partition_stats_df.select(
            key, "part", (rows_before - F.col("first_slot")).alias("shift")
        )
    )
    return sorted_df.join(offsets_df, [key, "part"]).selectExpr(
        *df.columns, "slot + shift AS position"
    )
