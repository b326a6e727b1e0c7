"""Helpers for running many small Spark jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from wearline.session import (
    BATCH_ROWS,
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    MAX_KEY_ROWS,
    REWRITE_BYTES,
    SORT_ROWS,
)
from wearline.sources.locations import DataLocation

# Thresholds low enough that small tables exercise the code paths meant for very large ones.
TINY_LIMITS = {
    HOT_KEY_ROWS: 40,
    MAX_KEY_ROWS: 40,
    BROADCAST_ROWS: 2,
    SORT_ROWS: 8,
    REWRITE_BYTES: 0,
    BATCH_ROWS: 250,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
}


def run_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, data: DataLocation
) -> dict[Callable, Future]:
    """Run the `job` of every selected test that uses the requesting fixture and return a future per job.

    On small tables a job spends most of its time waiting, so the jobs run concurrently. Each future holds an
    Arrow table or the job's exception, so a failure is raised only in the corresponding test.
    """
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job: job(spark, data).toArrow(), job)
            for job in jobs
        }
