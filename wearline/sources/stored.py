"""Parquet tables with idempotent batch writes that tolerate interrupted or retried batches.

Each write goes to a new numbered directory and is committed by a marker file, so readers never see a
partial batch and committed batches are not rewritten. A table supports one writer at a time. Each
instance caches its directory listing; create a new instance to see later commits by other writers.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearline.operators.skew import join_with_skew_handling
from wearline.session import REWRITE_BYTES, limit
from wearline.sources.folders import SharedPath, cached, write

# Parts with the same number are written in this order, which matches their alphabetical sort order.
_BATCH = "batch"
_CHANGES = "changes"
_MERGED = "merged"
_SNAPSHOT = "snapshot"

# A keyed table's pending change sets are compacted into one when their count reaches this threshold.
_MAX_PENDING_CHANGES = 16
_NUM_BUCKETS = 4_096


class _TablePart(NamedTuple):
    number: int
    kind: str


class _NumberedFolders:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.schema = StructType.fromDDL(schema)
        self._spark, self._path = spark, path

    def _folder(self, part: _TablePart) -> str:
        return f"{self._path}/{part.kind}={part.number}"

    def _marker(self, part: _TablePart) -> SharedPath:
        return SharedPath(self._spark, f"{self._path}/_{part.kind}_{part.number}.done")

    @cached_property
    def _parts(self) -> set[_TablePart]:
        names = set(SharedPath(self._spark, self._path).names())
        matches = (re.fullmatch(r"_([a-z]+)_(-?[0-9]+)\.done", name) for name in names)
        return {
            _TablePart(int(match[2]), match[1])
            for match in matches
            if match and f"{match[1]}={match[2]}" in names
        }

    def _committed(self, before: int | None = None) -> list[_TablePart]:
        return sorted(
            part for part in self._parts if before is None or part.number < before
        )

    def _write(self, part: _TablePart, df: DataFrame) -> None:
        write(df.selectExpr(*self.schema.names), self._folder(part))
        self._marker(part).touch()
        self._parts.add(part)

    def _read(self, parts: Sequence[_TablePart]) -> DataFrame:
        if not parts:
            null_exprs = (
                f"cast(null AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            )
            return self._spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        return self._spark.read.schema(self.schema).parquet(*map(self._folder, parts))

    def next_number(self) -> int:
        return max((part.number for part in self._parts), default=-1) + 1


class BatchTable(_NumberedFolders):
    """An append-only table with one directory per batch.

    Each batch is written to a hidden staging directory and renamed as the last step, so a stream
    reading the table's directory only sees complete, immutable batches.
    """

    def append(self, batch_id: int, df: DataFrame) -> None:
        if (part := _TablePart(batch_id, _BATCH)) in self._parts:
            return
        staging_path = f"{self._path}/_{_BATCH}_{batch_id}"
        final_path = SharedPath(self._spark, self._folder(part))
        if final_path.exists():
            self._write(part, df)
            return
        write(df.selectExpr(*self.schema.names), staging_path)
        self._marker(part).touch()
        SharedPath(self._spark, staging_path).rename(final_path)
        self._parts.add(part)

    def read(self) -> DataFrame:
        return self._read(self._committed())

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read([_TablePart(batch_id, _BATCH)])


class VersionedTable(_NumberedFolders):
    """A table fully overwritten by each version. Versions must increase; already applied ones are skipped."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self._written_here: set[_TablePart] = set()

    def _current(self, before: int | None = None) -> list[_TablePart]:
        """Return the latest snapshot and subsequent change sets. A merged part supersedes earlier change sets."""
        current_parts = []
        for part in self._committed(before):
            current_parts = [
                *current_parts[: {_SNAPSHOT: 0, _MERGED: 1}.get(part.kind)],
                part,
            ]
        return current_parts

    def _write(self, part: _TablePart, df: DataFrame) -> None:
        previous_parts = self._current()
        super()._write(part, df)
        # Retain the previous version for readers and batch retries. Delete older parts only if this
        # instance wrote them; directories from other runs are never touched.
        for stale_part in self._written_here.difference(previous_parts):
            self._marker(stale_part).remove()
            SharedPath(self._spark, self._folder(stale_part)).remove()
            self._parts.remove(stale_part)
        self._written_here = self._written_here.intersection(previous_parts) | {part}

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given version."""
        return self._read(self._current(before))

    def replace(self, version: int, df: DataFrame) -> None:
        if version >= self.next_number():
            self._write(_TablePart(version, _SNAPSHOT), df)


class KeyedTable(VersionedTable):
    """A versioned table that uses `merge` to keep one entry per key. `merge` must be idempotent.

    Small tables are copy-on-write: every upsert rewrites them. Large tables are merge-on-read: each
    batch's changes are stored separately and compacted into a new snapshot once they outgrow the
    current one, so the amortized cost of an upsert is proportional to its batch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._merge = merge

    def _size(self, part: _TablePart) -> int:
        return SharedPath(self._spark, self._folder(part)).size()

    def _compacted(self, parts: Sequence[_TablePart]) -> DataFrame:
        return self._merge(self._read(parts))

    def read(self, before: int | None = None) -> DataFrame:
        stored_df = super().read(before)
        return self._merge(stored_df) if len(self._current(before)) > 1 else stored_df

    def upsert(self, version: int, changes_df: DataFrame) -> None:
        """Merge the changes into the table as the given version."""
        changes_df = changes_df.selectExpr(*self.schema.names)
        parts = self._current()
        if parts and self._size(parts[0]) <= limit(self._spark, REWRITE_BYTES):
            self.replace(
                version, self._merge(changes_df.unionByName(self._read(parts)))
            )
        else:
            self.upsert_merged(version, self._merge(changes_df))

    def upsert_merged(self, version: int, changes_df: DataFrame) -> None:
        """Upsert changes that already have one entry per key. They are evaluated once and stored as a separate part."""
        if not self._current():
            self.replace(version, changes_df)
        elif version >= self.next_number():
            self._write(_TablePart(version, _CHANGES), changes_df)
            self._compact(version)

    def _compact(self, version: int) -> None:
        snapshot, *pending_parts = self._current()
        if len(pending_parts) > 1 and sum(map(self._size, pending_parts)) > self._size(
            snapshot
        ):
            self._write(
                _TablePart(version, _SNAPSHOT),
                self._compacted([snapshot, *pending_parts]),
            )
        elif len(pending_parts) >= _MAX_PENDING_CHANGES:
            self._write(_TablePart(version, _MERGED), self._compacted(pending_parts))


class BucketedTable(KeyedTable):
    """A table for point lookups and upserts, whose cost scales with the number of keys accessed.

    Each version stores only the keys it replaces. Rows are clustered by a hash bucket of the key, or of
    `bucket_by` if given, so lookups can use Parquet statistics to skip irrelevant buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str = "unit_number",
        bucket_by: str = "",
    ):
        super().__init__(
            spark, path, f"{schema}, version bigint, bucket int", self._latest
        )
        self._key = key
        self.bucket = F.expr(f"int(pmod(xxhash64({bucket_by or key}), {_NUM_BUCKETS}))")

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_versions_df = df.groupBy(self._key).agg(F.max("version").alias("latest"))
        return (
            join_with_skew_handling(df, latest_versions_df, self._key)
            .filter("version = latest")
            .selectExpr(*df.columns)
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", "bucket").sortWithinPartitions("bucket", self._key)

    def _compacted(self, parts: Sequence[_TablePart]) -> DataFrame:
        return self._clustered(super()._compacted(parts))

    def read(self, before: int | None = None) -> DataFrame:
        return super().read(before).drop("version", "bucket")

    def lookup(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the stored rows whose keys appear in `df`."""
        stored_df = self._read(parts := self._current(before))
        if parts:
            keys_df = df.select(self._key).distinct()
            buckets = [
                bucket for (bucket,) in keys_df.select(self.bucket).distinct().collect()
            ]
            stored_df = join_with_skew_handling(
                stored_df.filter(F.col("bucket").isin(buckets)), keys_df, self._key
            ).selectExpr(*stored_df.columns)
        return (self._latest(stored_df) if len(parts) > 1 else stored_df).drop(
            "version", "bucket"
        )

    def put(self, version: int, df: DataFrame, is_clustered: bool = False) -> None:
        """Replace all rows for the keys in `df`. Set `is_clustered` to skip the shuffle if already clustered by `bucket`."""
        df = df.withColumns(
            {"version": F.lit(version).cast("bigint"), "bucket": self.bucket}
        )
        self.upsert_merged(version, df if is_clustered else self._clustered(df))


class SeenSeqBitmap:
    """A bitmap of the `seq` values a stream has processed, bucketed by range and used for deduplication."""

    def __init__(self, spark: SparkSession, path: str):
        self._words = BucketedTable(
            spark,
            path,
            "word bigint, bits bigint",
            "word",
            bucket_by="shiftright(word, 14)",
        )

    @contextmanager
    def admit(self, batch_id: int, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the distinct rows whose `seq` appeared in no earlier batch, then mark them as seen."""
        bit_position_exprs = (
            "shiftright(seq, 6) AS word",
            "shiftleft(1L, int(seq & 63)) AS own_bit",
        )
        with cached(df.distinct().selectExpr("*", *bit_position_exprs)) as indexed_df:
            seen_df = self._words.lookup(indexed_df, before=batch_id)
            yield indexed_df.join(seen_df, "word", "left").filter(
                "nvl(bits & own_bit, 0) = 0"
            ).selectExpr(*df.columns)
            grouped_by_word = seen_df.union(indexed_df["word", "own_bit"]).groupBy(
                "word"
            )
            self._words.put(
                batch_id, grouped_by_word.agg(F.bit_or("bits").alias("bits"))
            )
