"""Skew-safe helpers for joining per-group and per-document results back to the original rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.operators.skew import broadcast_if_small
from wearline.session import BROADCAST_ROWS, limit
from wearline.sources.folders import materialize

# Groups with up to this many rows are too small to cause skew.
_SMALL_GROUP_ROWS = 128


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, with underscores appended until it differs from every column of `df` (ignoring case)."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def join_groups(
    df: DataFrame, groups: DataFrame, key_col: str, size_col: str
) -> DataFrame:
    """Inner-join `df` with a materialized table of one narrow row per key, where `size_col` is the key's row count.

    The join is null-safe. Given a broadcast limit of n groups, `groups` is broadcast in full if it has at most n rows.
    Otherwise only the hot keys are broadcast: those with more than 1/n of the rows, of which there are fewer than n.
    Their rows are joined without a shuffle, and the remaining rows are shuffled evenly.
    """
    max_broadcast_groups = max(limit(df.sparkSession, BROADCAST_ROWS) // 8, 1)
    group_count, row_count = groups.agg(F.count("*"), F.sum(size_col)).first()
    group_key_col = unique_column_name(df, "group_key")
    groups = groups.withColumnRenamed(key_col, group_key_col)
    join_condition = F.col(key_col).eqNullSafe(F.col(group_key_col))
    if group_count <= max_broadcast_groups:
        return df.join(F.broadcast(groups), join_condition).drop(group_key_col)
    hot_groups = F.broadcast(
        groups.filter(
            F.col(size_col) > max(row_count // max_broadcast_groups, _SMALL_GROUP_ROWS)
        )
    )
    non_skewed = df.join(hot_groups, join_condition, "left_anti").join(
        groups, join_condition
    )
    return non_skewed.union(df.join(hot_groups, join_condition)).drop(group_key_col)


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents that `decisions` marks as kept, with all their columns.

    `decisions` has doc_id, text_sha256 and kept for every row. Kept rows with the same id and text are deduplicated.
    Texts are shuffled only if the set of rows to remove is too large to broadcast.
    """
    key_col = unique_column_name(documents, "row_key")
    key_stats = decisions.groupBy(
        F.concat_ws(":", "doc_id", "text_sha256").alias(key_col)
    )
    key_stats = key_stats.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("repeats")
    )
    excluded_keys = materialize(key_stats.filter("NOT kept OR repeats > 1"))
    excluded_count, duplicate_count = excluded_keys.agg(
        F.count("*"), F.count_if("kept")
    ).first()
    keyed_df = documents.withColumn(
        key_col, F.concat_ws(":", "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256))
    )
    kept_df = keyed_df.join(
        broadcast_if_small(excluded_keys.select(key_col), excluded_count),
        key_col,
        "left_anti",
    )
    if duplicate_count:
        duplicates_df = keyed_df.join(
            broadcast_if_small(
                excluded_keys.filter("kept").select(key_col), duplicate_count
            ),
            key_col,
            "left_semi",
        )
        kept_df = kept_df.union(duplicates_df.dropDuplicates([key_col]))
    return kept_df.drop(key_col)
