"""SparkSession setup and the size limits that operators read from the session config."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.wearline.hotKeyRows"
MAX_KEY_ROWS = "spark.wearline.maxKeyRows"
TASK_ROWS = "spark.wearline.taskRows"
BROADCAST_ROWS = "spark.wearline.broadcastRows"
SORT_ROWS = "spark.wearline.sortRows"
REWRITE_BYTES = "spark.wearline.rewriteBytes"
BATCH_BYTES = "spark.wearline.batchBytes"
BATCH_ROWS = "spark.wearline.batchRows"

_DEFAULT_LIMITS = {
    # Keys with more rows than this are split across tasks if they would otherwise cause a straggler.
    HOT_KEY_ROWS: 32_768,
    # Keys with more rows than this are always split, which bounds memory use per task.
    MAX_KEY_ROWS: 131_072,
    # Approximate maximum number of readings a task sorts when building a feature table, to avoid spilling.
    TASK_ROWS: 400_000,
    # Join inputs with more rows than this are shuffled instead of broadcast.
    BROADCAST_ROWS: 250_000,
    # Exact quantile search narrows its range until at most this many values remain to be sorted.
    SORT_ROWS: 16_384,
    # Keyed tables larger than this store changes separately instead of being rewritten in full.
    REWRITE_BYTES: 256 * 2**20,
    # Approximate maximum number of backlog bytes a file stream reads per micro-batch.
    BATCH_BYTES: 64 * 2**30,
    # Maximum number of Kafka messages per micro-batch, and of rows per step when processing an ordered backlog.
    BATCH_ROWS: 100_000_000,
}


def limit(spark: SparkSession, name: str) -> int:
    """Return the configured value of a size limit, or its default if unset."""
    return int(spark.conf.get(name, str(_DEFAULT_LIMITS[name])))


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def build_session(
    app_name: str = "wearline", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and directory settings come from the cluster configuration."""
    defaults = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )
