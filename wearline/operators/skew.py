"""Hot key detection and helpers that keep joins and scans balanced under data skew."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.session import BROADCAST_ROWS, HOT_KEY_ROWS, MAX_KEY_ROWS, limit
from wearline.sources.folders import materialize

# Below this count, hot keys go in an IN filter that is pushed down to the scan. Otherwise they are materialized.
MAX_LISTED_KEYS = 1_000
_ITEMS_PER_ROW = 8


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, as a list or materialized DataFrame, and the largest key's row count."""

    key: str
    keys: list | DataFrame
    largest: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a DataFrame into hot-key rows and the remaining rows."""
        if isinstance(self.keys, list):
            is_hot = F.col(self.key).isin(self.keys)
            return df.filter(is_hot), df.filter(~is_hot)
        return tuple(
            df.join(self.keys, self.key, how).select(df.columns)
            for how in ("left_semi", "left_anti")
        )


def find_hot_keys(
    df: DataFrame, key: str, max_keys: int | None = None
) -> HotKeys | None:
    """Return the hot keys, or None if there are none. A materialized result keeps only the `max_keys` largest.

    Splitting adds a few stages, so no key is treated as hot if the largest one is within the memory
    limit and has at most half the average number of rows per core.
    """
    spark = df.sparkSession
    counts_df = df.filter(F.isnotnull(key)).groupBy(key).count()
    large_keys_df = counts_df.filter(F.col("count") > limit(spark, HOT_KEY_ROWS))
    top_counts = dict(
        large_keys_df.orderBy(F.desc("count"), key).limit(MAX_LISTED_KEYS).collect()
    )
    if not (max_count := max(top_counts.values(), default=0)):
        return None
    if (
        max_count <= limit(spark, MAX_KEY_ROWS)
        and 2 * max_count <= df.count() / spark.sparkContext.defaultParallelism
    ):
        return None
    if len(top_counts) < MAX_LISTED_KEYS:
        return HotKeys(key, list(top_counts), max_count)
    keys_df = materialize(
        (
            large_keys_df
            if max_keys is None
            else large_keys_df.orderBy(F.desc("count"), key).limit(max_keys)
        ).select(key)
    )
    return HotKeys(key, broadcast_if_small(keys_df, keys_df.count()), max_count)


def broadcast_if_small(side: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the session's broadcast limit. Assumes narrow rows."""
    return (
        F.broadcast(side)
        if row_count <= limit(side.sparkSession, BROADCAST_ROWS)
        else side
    )


def join_with_skew_handling(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join `df` with a lookup table that has one narrow row per key.

    A small lookup table is broadcast in full. Otherwise only its hot-key rows are broadcast, up to the limit,
    so that hot keys are not shuffled. The remaining, evenly distributed keys use a shuffle join.
    """
    broadcast_limit = limit(df.sparkSession, BROADCAST_ROWS)
    # For the size estimate, every _ITEMS_PER_ROW array elements count as one extra narrow row.
    array_items = sum(
        (F.size(name) for name, dtype in lookup_df.dtypes if dtype.startswith("array")),
        F.lit(0),
    )
    if (
        lookup_df.agg(
            F.sum(1 + F.greatest(array_items, F.lit(0)) / _ITEMS_PER_ROW)
        ).first()[0]
        or 0
    ) <= broadcast_limit:
        return df.join(F.broadcast(lookup_df), key)
    if (hot_keys := find_hot_keys(df, key, broadcast_limit)) is None:
        return df.join(lookup_df, key)
    (hot_df, non_hot_df), (hot_lookup_df, _) = hot_keys.split(df), hot_keys.split(
        lookup_df
    )
    return non_hot_df.join(lookup_df, key).unionByName(
        hot_df.join(F.broadcast(hot_lookup_df), key)
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, to parallelize expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
