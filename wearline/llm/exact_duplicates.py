"""Exact deduplication as a resumable streaming query over an append-only folder of Parquet files.

The query keeps one RocksDB state entry per digest and never expires it. The entry holds the id to keep, the number of
copies, and the locator (file and row) of the first text seen with that digest. Texts are never stored in the state.
When a digest recurs, the texts are fetched by locator and compared in full to detect hash collisions.
"""

import re
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.groups import join_groups, filter_kept_documents
from wearline.operators.skew import broadcast_if_small
from wearline.session import BATCH_BYTES, limit, setting
from wearline.sources.folders import (
    SharedPath,
    resolve_job_folder,
    materialize,
    write_and_reload,
    temporary_tables,
    write,
)

_DOCUMENT_SCHEMA = "doc_id long, text string"
# Each micro-batch logs its input documents (with null `copies`) and the state entries that they updated.
_LOG_SCHEMA = "digest string, doc_id long, file string, row long, copies long"
_NUM_FILE_BUCKETS = 2**14

_ROCKSDB_STATE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.maxMemoryUsageMB": "128",
    "rocksdb.trackTotalNumberOfRows": "false",
    # Micro-batches are large and infrequent, so unload the state store between them to free memory.
    "unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _file_bucket(path_col: str) -> Column:
    return F.pmod(F.xxhash64(path_col), F.lit(_NUM_FILE_BUCKETS))


def _with_file_position(source_df: DataFrame) -> DataFrame:
    return source_df.selectExpr(
        "doc_id",
        "coalesce(text, '') AS text",
        "_metadata.file_path AS file",
        "_metadata.row_index AS row",
    )


@dataclass(frozen=True)
class DuplicateIndex:
    """Incremental index of identical texts in the (doc_id, text) Parquet files at `source`, persisted in `folder`.

    The source is append-only: files may be added, but not modified or removed. Different texts are never grouped
    together, even if their `digest` values collide.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256

    def update(self) -> "DuplicateIndex":
        """Ingest new files in bounded micro-batches. An interrupted batch is reprocessed by the next call."""
        reader = self.spark.readStream.schema(_DOCUMENT_SCHEMA).option(
            "maxBytesPerTrigger", limit(self.spark, BATCH_BYTES)
        )
        # A new file may have any modification time, so never skip files because of their age.
        source_df = reader.option("maxFileAge", "36500d").parquet(self._stream_path())
        input_rows = _with_file_position(source_df).select(
            self.digest(F.col("text")).alias("digest"), "doc_id", "file", "row"
        )
        # Partial aggregation runs before the shuffle, so a hot digest reaches the state store as only a few rows.
        state_updates = (
            input_rows.withColumn("seen", F.current_timestamp())
            .groupBy("digest")
            .agg(
                F.max("doc_id").alias("doc_id"),
                F.min(F.struct("seen", "file", "row")).alias("first"),
                F.count("*").alias("copies"),
            )
        )
        state_updates = state_updates.select(
            "digest", "doc_id", "first.file", "first.row", "copies"
        )
        writer = state_updates.unionByName(
            input_rows, allowMissingColumns=True
        ).writeStream.outputMode("update")
        writer = writer.foreachBatch(self._log_batch).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with ExitStack() as stack:
            for name, value in _ROCKSDB_STATE_CONFIG.items():
                stack.enter_context(
                    setting(self.spark, f"spark.sql.streaming.stateStore.{name}", value)
                )
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return self

    def groups(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept and text_sha256 (the digest) for each ingested row.

        The largest id in each group is kept, regardless of arrival order. A null text is treated as empty, and a null
        id is kept only if its group has no other id. Duplicate rows are each counted and each produce an output row.
        Empty input gives an empty result.
        """
        log = self._committed("log", _LOG_SCHEMA)
        input_rows = log.filter("copies IS NULL").drop("copies")
        # An entry's doc_id and copies never decrease, so their maxima give its latest version.
        latest_state = log.filter("copies IS NOT NULL").groupBy("digest")
        latest_state = materialize(
            latest_state.agg(
                F.max("doc_id").alias("keep_id"), F.max("copies").alias("group_size")
            )
        )
        result = join_groups(input_rows, latest_state, "digest", "group_size").select(
            "doc_id", "keep_id", "group_size", "digest"
        )
        collisions = self._committed("collisions", "digest string")
        if collision_count := collisions.count():
            collisions = broadcast_if_small(collisions, collision_count)
            regrouped = self._group_by_text(
                input_rows.join(collisions, "digest", "left_semi")
            )
            result = result.join(collisions, "digest", "left_anti").unionByName(
                regrouped.select(*result.columns)
            )
        return result.selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "digest AS text_sha256",
        )

    def _stream_path(self) -> str:
        """Return the source path. File streams need a folder or glob, so a single file is turned into an exact glob."""
        is_file = SharedPath(self.spark, self.source).is_file()
        return re.sub(r"([^/]+)$", r"{\1}", self.source) if is_file else self.source

    def _log_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the log, record its digest collisions, and mark it as committed."""
        log = write_and_reload(batch_df, f"{self.folder}/log/{batch_id}")
        duplicate_entries = log.filter("copies > 1")
        duplicate_rows = join_groups(
            log.filter("copies IS NULL").drop("copies"),
            duplicate_entries["digest", "copies"],
            "digest",
            "copies",
        )
        with temporary_tables():
            texts = self._fetch(
                duplicate_rows["digest", "file", "row"]
                .union(duplicate_entries["digest", "file", "row"])
                .distinct()
            )
            distinct_text_counts = (
                texts.select("digest", "text").distinct().groupBy("digest").count()
            )
            write(
                distinct_text_counts.filter("count > 1").select("digest"),
                f"{self.folder}/collisions/{batch_id}",
            )
        SharedPath(self.spark, f"{self.folder}/done/{batch_id}").touch()

    def _committed(self, table: str, schema: str) -> DataFrame:
        batch_ids = [
            name
            for name in SharedPath(self.spark, f"{self.folder}/done").names()
            if name.isdigit()
        ]
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{table}/{batch_id}" for batch_id in batch_ids)
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Look up doc_id and text for each (digest, file, row) locator.

        Files are pruned by the hash bucket of their path, so only buckets that a locator refers to are read. Bucketing
        bounds the list collected to the driver, regardless of the number of files.
        """
        locators = materialize(locators)
        bucket_counts = dict(locators.groupBy(_file_bucket("file")).count().collect())
        source_df = locators.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(
            self.source
        )
        texts = _with_file_position(
            source_df.filter(
                _file_bucket("_metadata.file_path").isin(list(bucket_counts))
            )
        )
        return texts.join(
            broadcast_if_small(locators, sum(bucket_counts.values())), ["file", "row"]
        )

    def _group_by_text(self, input_rows: DataFrame) -> DataFrame:
        texts = self._fetch(input_rows["digest", "file", "row"])
        groups = texts.groupBy("text").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        return texts.join(materialize(groups), "text")


def exact_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Compute `DuplicateIndex.groups` for any DataFrame with doc_id and text, staging it as files for the stream."""
    spark = documents.sparkSession
    folder = resolve_job_folder(spark, None, "exact-duplicates")
    write(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        f"{folder}/texts",
    )
    SharedPath(spark, folder).remove_on_exit()
    groups = materialize(
        DuplicateIndex(spark, f"{folder}/texts", folder).update().groups()
    )
    SharedPath(spark, folder).remove()
    return groups


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest doc_id and preserving all columns."""
    return filter_kept_documents(documents, exact_duplicate_groups(documents))
