"""Run streaming queries with foreachBatch handlers, preserving arrival order where required."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wearline.schema import TABLE_SCHEMAS
from wearline.session import BATCH_ROWS, limit, setting
from wearline.sources.folders import (
    SharedPath,
    materialize,
    create_small_table,
    temporary_tables,
)
from wearline.sources.locations import DataLocation, Locations
from wearline.sources.stored import VersionedTable
from wearline.sources.topics import read_topic

BatchHandler = Callable[[DataFrame, int], None]

# A batch's step IDs start at batch_id * _STEPS_PER_BATCH.
_STEPS_PER_BATCH = 10**6
_POLL_SECONDS = 5
_SPLIT_BYTES = 128 * 2**20


def read_table_stream(spark: SparkSession, data: DataLocation, table: str) -> DataFrame:
    """Stream an input table directly from its source, for consumers that do not depend on batch order."""
    return read_topic(spark, Locations.of(data).path(table), TABLE_SCHEMAS[table])


def read_repartitioned_table_stream(
    spark: SparkSession, data: DataLocation, table: str
) -> DataFrame:
    """Like `read_table_stream`, but repartition if the table is too small to provide one input split per core."""
    stream_df = read_table_stream(spark, data, table)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        SharedPath(spark, Locations.of(data).path(table)).size()
        < parallelism * _SPLIT_BYTES
    )
    return stream_df.repartition(parallelism) if is_small else stream_df


def build_checkpointed_writer(
    stream_df: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_consumer(
    stream_df: DataFrame,
    folder: str,
    handler: BatchHandler,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each batch to `handler`. After a failure, the last batch is retried with the same ID."""

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        # Let AQE coalesce the partitions of small batches even when cached. This only affects the stream's session.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True
        )
        with temporary_tables():
            handler(batch_df, batch_id)

    return (
        build_checkpointed_writer(stream_df, folder, interval)
        .outputMode(mode)
        .foreachBatch(handle_with_cleanup)
        .start()
    )


def start_update_consumer(
    aggregated_df: DataFrame,
    folder: str,
    handler: BatchHandler,
    state_partitions: int,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes the updated rows of a streaming aggregation to `handler`.

    Spark only commits state when the rows are evaluated, so the handler must evaluate them even on a retry.
    Each state partition writes a file per batch, so `state_partitions` overrides the session's shuffle
    partitions and should reflect the state size. The checkpoint pins the value used by the first run.
    """
    with setting(
        aggregated_df.sparkSession, "spark.sql.shuffle.partitions", state_partitions
    ):
        return start_consumer(aggregated_df, folder, handler, interval, mode="update")


def await_any_termination(*queries: StreamingQuery) -> None:
    """Block until any query terminates or fails, then stop all of them."""
    try:
        while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()


def run_consumer(
    stream_df: DataFrame,
    folder: str,
    handler: BatchHandler,
    interval: str | None = None,
) -> None:
    """Start a consumer and block until it terminates."""
    await_any_termination(start_consumer(stream_df, folder, handler, interval))


def run_ordered_consumer(
    spark: SparkSession,
    data: DataLocation,
    table: str,
    folder: str,
    handler: BatchHandler,
    interval: str | None = None,
) -> None:
    """Run a consumer whose handler receives ascending, size-limited `seq` ranges with increasing batch IDs.

    Pending files have no ordering guarantee, so each batch reads the whole backlog. An oversized batch is
    range-partitioned once and processed in steps, and a restart resumes after the last completed step.
    Spark tracks progress by file, so every row reaches the handler, even if it arrives after a higher `seq`.
    """
    boundaries_table = VersionedTable(
        spark, f"{folder}/checkpoint/step_bounds", "cuts array<bigint>"
    )

    def handle_in_steps(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < boundaries_table.next_number():
            boundaries = boundaries_table.read().first().cuts
        else:
            boundaries = _compute_seq_boundaries(batch_df)
            boundaries_table.replace(
                batch_id,
                create_small_table(
                    spark, [{"cuts": boundaries}], boundaries_table.schema.toDDL()
                ),
            )
        first_step_id = batch_id * _STEPS_PER_BATCH
        if not boundaries:
            handler(batch_df, first_step_id)
            return
        partitioned_df = materialize(
            batch_df.withColumn("step", F.expr(_build_step_expr(boundaries))).hint(
                "rebalance", "step"
            ),
            "step",
        )
        for step in range(len(boundaries) + 1):
            if not (
                done_marker := SharedPath(
                    spark, f"{folder}/checkpoint/steps_done/{first_step_id + step}"
                )
            ).exists():
                with temporary_tables():
                    handler(
                        partitioned_df.filter(F.col("step") == step).drop("step"),
                        first_step_id + step,
                    )
                done_marker.touch()

    stream_df = read_topic(
        spark, Locations.of(data).path(table), TABLE_SCHEMAS[table], whole_backlog=True
    )
    run_consumer(stream_df, folder, handle_in_steps, interval)


def _compute_seq_boundaries(batch_df: DataFrame) -> list[int]:
    """Return the inclusive upper `seq` bound of every step except the last."""
    num_steps = math.ceil(batch_df.count() / limit(batch_df.sparkSession, BATCH_ROWS))
    if num_steps <= 1:
        return []
    quantiles = [step / num_steps for step in range(1, num_steps)]
    return sorted(
        set(
            batch_df.agg(F.percentile_approx("seq", quantiles, 50 * num_steps)).first()[
                0
            ]
            or ()
        )
    )


def _build_step_expr(boundaries: Sequence[int], first_step: int = 0) -> str:
    """Build a SQL expression that finds a row's step by binary search over the boundaries."""
    if not boundaries:
        return str(first_step)
    mid = len(boundaries) // 2
    upper_expr = _build_step_expr(boundaries[mid + 1 :], first_step + mid + 1)
    lower_expr = _build_step_expr(boundaries[:mid], first_step)
    return f"if(seq > {boundaries[mid]}, {upper_expr}, {lower_expr})"
