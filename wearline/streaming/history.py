"""Stateful window features that span micro-batches.

Spark's keyed state would send all of a unit's messages in a batch to one task. Instead, each unit's
latest readings are stored in a table and prepended to the batch before applying the batch operators.
This spreads skewed units across tasks and keeps streaming and batch features consistent.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.operators.features import get_last_n_rows, compute_segment_features
from wearline.operators.series import Series, drop_overlap_rows
from wearline.recipes import Recipe
from wearline.schema import build_double_schema
from wearline.sources.folders import cached
from wearline.sources.stored import BucketedTable


class FeatureStateStore:
    """Per-unit state: one window frame of readings and the preceding running totals. It is bounded and has no TTL.

    State is stored in the stream's checkpoint directory and versioned by batch ID, so a restarted or
    retried batch reads the same state as its first attempt.
    """

    def __init__(
        self, spark: SparkSession, folder: str, recipe: Recipe, lead_in: int = 0
    ):
        self._recipe = recipe.without_lookahead()
        self._lead_in = lead_in
        schema = f"seq bigint, unit_number bigint, cycle int, {build_double_schema(recipe.channels)}, totals array<double>"
        self._state = BucketedTable(spark, f"{folder}/checkpoint/history", schema)

    @contextmanager
    def advance(
        self, batch_id: int, readings_df: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield a batch's features in segment order and its late readings, then save the new state.

        A reading is late if its unit has already sent the same or a higher cycle; late readings are excluded
        from all windows. Readings from earlier batches appear in the features flagged as `borrowed`.
        """
        incoming_df = readings_df.selectExpr(
            "seq", "unit_number", "cycle", *self._recipe.channels, "true AS is_new"
        )
        state_df = self._state.lookup(readings_df, before=batch_id).withColumn(
            "is_new", F.lit(False)
        )
        arrival_series = Series.of(
            incoming_df.unionByName(state_df, allowMissingColumns=True),
            "unit_number",
            "is_new",
            "seq",
        )
        is_late = F.expr("nvl(is_new AND cycle <= reached, false)")
        flagged_df = (
            arrival_series.with_earlier_max("cycle", "reached")
            .withColumn("is_late", is_late)
            .drop("reached")
        )
        with cached(flagged_df):
            on_time_series = arrival_series.of_subset(
                flagged_df.filter("NOT is_late"), "cycle"
            )
            with cached(
                compute_segment_features(
                    on_time_series, self._recipe, lead_in=self._lead_in
                )
            ) as features_df:
                yield features_df.withColumn(
                    "borrowed", F.expr("borrowed OR NOT is_new")
                ), flagged_df.filter("is_late")
                lookback_rows = self._recipe.window_rows - 1 + self._lead_in
                self._state.put(
                    batch_id,
                    get_last_n_rows(
                        drop_overlap_rows(features_df), lookback_rows, "cycle"
                    ),
                )
