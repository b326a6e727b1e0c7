"""Utilities for folders and plain Parquet tables on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_CONF = "spark.checkpoint.dir"

# Computed features have high cardinality. A small dictionary page makes Parquet fall back to plain encoding early.
_PARQUET_OPTIONS = {"parquet.dictionary.page.size": 32 * 1024}
# Snappy does not compress computed doubles. Zstandard does, and its ratio improves with larger pages.
_COMPRESSED_PARQUET_OPTIONS = _PARQUET_OPTIONS | {
    "compression": "zstd",
    "parquet.page.row.count.limit": 2**17,
}
# A very large split size and file open cost force a scan to use one partition per file.
_NO_FILE_SPLIT_CONF = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), "1t"
)


class SharedPath:
    """A file or folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def size(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def first_bytes(self, num_bytes: int) -> bytes | None:
        """Read the leading bytes of the first non-empty data file at or under this path or glob, or None if absent."""
        pending = list(self._files.globStatus(self._path) or ())
        while pending:
            path = (entry := pending.pop()).getPath()
            if entry.isDirectory():
                pending += [
                    e
                    for e in self._files.listStatus(path)
                    if not e.getPath().getName().startswith(("_", "."))
                ]
            elif entry.getLen():
                with closing(self._files.open(path)) as stream:
                    return bytes(stream.readNBytes(num_bytes))
        return None

    def rename(self, target: "SharedPath") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self._path} to {target._path}.")

    def touch(self) -> None:
        self._files.create(self._path).close()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)


_temporary_tables: ContextVar[list[SharedPath] | None] = ContextVar(
    "temporary_tables", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. If none is configured, only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wearline-"))
    return sc.getCheckpointDir()


def resolve_job_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if given, otherwise a unique path for the job under the shared folder."""
    return (
        output_dir
        or f"{get_shared_folder(spark)}/wearline/{job_name}-{uuid.uuid4().hex}"
    )


def write(
    rows: DataFrame, path: str, partition_by: str | None = None, dense: bool = False
) -> None:
    """Overwrite the Parquet table at `path`. `dense` enables stronger lossless compression for large tables of doubles."""
    options = _COMPRESSED_PARQUET_OPTIONS if dense else _PARQUET_OPTIONS
    rows.write.options(**options).parquet(
        path, mode="overwrite", partitionBy=partition_by
    )


def write_and_reload(
    rows: DataFrame, path: str, partition_by: str | None = None, dense: bool = False
) -> DataFrame:
    """Write the rows to Parquet and return a DataFrame that reads them back."""
    write(rows, path, partition_by, dense)
    reloaded = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return reloaded.selectExpr(*rows.columns) if partition_by else reloaded


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the rows to a staging table in the shared folder, which truncates lineage and survives executor loss.

    The table is deleted when the enclosing `temporary_tables` block exits, or otherwise when the application ends.
    """
    path = resolve_job_folder(rows.sparkSession, None, "stage")
    staged = write_and_reload(rows, path, partition_by)
    if (temp_paths := _temporary_tables.get()) is not None:
        temp_paths.append(SharedPath(rows.sparkSession, path))
    else:
        SharedPath(rows.sparkSession, path).remove_on_exit()
    return staged


def pin_physical_plan(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Pin the physical plan so that all actions see the same partitions and reuse the same shuffle files.

    Nothing is cached and lineage is preserved, so lost partitions are recomputed. The data never leaves the JVM.
    """
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.javaRDD(), rows._jdf.schema()),
        spark,
    )


def write_and_reload_ordered(rows: DataFrame, path: str) -> DataFrame:
    """Like `write_and_reload` with `dense=True`, but preserve each partition and its row order to avoid a reshuffle."""
    rows.write.options(**_COMPRESSED_PARQUET_OPTIONS, maxRecordsPerFile=0).parquet(
        path, mode="overwrite"
    )
    # Split sizes are session-level settings, so use a separate session to avoid affecting concurrent jobs.
    spark = rows.sparkSession
    read_session = rows.sparkSession.newSession()
    for name, value in (
        dict(spark.conf.getAll.items() - read_session.conf.getAll.items())
        | _NO_FILE_SPLIT_CONF
    ).items():
        read_session.conf.set(name, value)
    return pin_physical_plan(spark, read_session.read.schema(rows.schema).parquet(path))


def checkpoint(spark: SparkSession, cached_rdd: RDD) -> SharedPath:
    """Eagerly checkpoint an RDD to the shared folder to truncate its lineage. Return the path for later cleanup."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    cached_rdd.checkpoint()
    cached_rdd.count()
    return SharedPath(spark, cached_rdd.getCheckpointFile())


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables `materialize` created in the block, so long-running streams do not accumulate them."""
    temp_paths: list[SharedPath] = []
    token = _temporary_tables.set(temp_paths)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for path in temp_paths:
            path.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows for reuse within the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as a model or run parameters."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)
