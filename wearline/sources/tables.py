"""Read input tables using their declared schemas."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearline.schema import READINGS_TABLE_SCHEMA, TABLE_SCHEMAS
from wearline.sources.folders import SharedPath, resolve_job_folder, materialize
from wearline.sources.lines import read_lines
from wearline.sources.locations import DataLocation, Locations
from wearline.sources.logs import (
    VALID,
    REJECTED_OUTCOMES,
    parse_log_lines,
    quarantine_rejected_lines,
)

_PARQUET_MAGIC = b"PAR1"


def _parse_valid_readings(lines_df: DataFrame, quarantine_path: str) -> DataFrame:
    is_valid = F.col("outcome") == VALID
    parsed_df = materialize(
        parse_log_lines(lines_df).withColumn("line", F.when(~is_valid, F.col("line")))
    )
    valid_count, rejected_count = parsed_df.agg(
        F.count_if(is_valid), F.count_if(F.col("outcome").isin(*REJECTED_OUTCOMES))
    ).first()
    if rejected_count:
        quarantine_rejected_lines(parsed_df, quarantine_path)
        if not valid_count:
            raise ValueError(
                f"None of the {rejected_count} lines is a reading; see {quarantine_path}."
            )
        logging.getLogger(__name__).warning(
            "%d of %d lines are no readings; see %s.",
            rejected_count,
            valid_count + rejected_count,
            quarantine_path,
        )
    return parsed_df.filter(is_valid)


def read_table(spark: SparkSession, data: DataLocation, table: str) -> DataFrame:
    """Read an input table from Parquet or, for readings and lines, raw text. The format is detected from file content.

    Lines that fail to parse as readings are quarantined with a reason; if all fail, ValueError is raised.
    Readings from multiple files are ordered by their global line position across those files.
    """
    locations = Locations.of(data)
    schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    path = locations.path(table)
    if table not in locations.tables or "line_no" not in schema.names:
        return spark.read.schema(schema).parquet(path)
    if SharedPath(spark, path).first_bytes(len(_PARQUET_MAGIC)) == _PARQUET_MAGIC:
        df = spark.read.parquet(path)
    else:
        df = read_lines(spark, path)
        if TABLE_SCHEMAS[table] == READINGS_TABLE_SCHEMA:
            df = _parse_valid_readings(
                df,
                f"{resolve_job_folder(spark, locations.rejects, 'rejected_lines')}/{table}",
            )
    if TABLE_SCHEMAS[table] == READINGS_TABLE_SCHEMA and "line_id" in df.columns:
        df = df.withColumn("line_no", F.col("line_id"))
    return df.select(*schema.names).to(schema)
