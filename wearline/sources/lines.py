"""Read text files with line numbers, for formats where line position matters."""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.operators.skew import broadcast_if_small
from wearline.sources.folders import materialize


def _with_file_name(splits: DataFrame) -> DataFrame:
    """Add `file_name`, the path relative to the files' common parent folder.

    The extension is stripped so that a log and its export have matching names, unless that would cause a collision.
    """
    min_path, max_path = splits.agg(F.min("file"), F.max("file")).first()
    prefix_length = (
        os.path.commonprefix([min_path or "", max_path or ""]).rfind("/") + 1
    )
    relative_path = F.url_decode(
        F.replace(F.substr("file", F.lit(prefix_length + 1)), F.lit("+"), F.lit("%2B"))
    )
    stem = F.regexp_replace(relative_path, r"(?<=[^/])\.[^./]*$", "")
    # Partition by the name up to its first dot, which groups all files whose stems could collide.
    base_name_window = Window.partitionBy(
        F.regexp_replace(relative_path, r"\.[^/]*$", "")
    )
    is_unique = F.size(F.collect_set(stem).over(base_name_window)) == F.size(
        F.collect_set("file").over(base_name_window)
    )
    return splits.withColumn(
        "file_name", F.when(is_unique, stem).otherwise(relative_path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (line_id, file_name, line_no, line), with a 1-based global `line_id` and per-file `line_no`.

    Large files are read in parallel splits. Offsets are computed from per-split line counts, so only
    one row per split needs to be sorted.
    """
    raw_lines = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS slot",
        "value AS line",
    )
    raw_lines = materialize(raw_lines)
    splits = raw_lines.groupBy("file", "split").agg(
        F.min("slot").alias("first_slot"), F.count("*").alias("size")
    )
    windows = {
        "id_shift": Window.orderBy("file", "split"),
        "no_shift": Window.partitionBy("file").orderBy("split"),
    }
    offsets = _with_file_name(splits).withColumns(
        {
            name: F.sum("size").over(window) - F.expr("size + first_slot - 1")
            for name, window in windows.items()
        }
    )
    return raw_lines.join(
        broadcast_if_small(offsets, splits.count()), ["file", "split"]
    ).select(
        F.expr("slot + id_shift AS line_id"),
        "file_name",
        F.expr("slot + no_shift AS line_no"),
        "line",
    )
