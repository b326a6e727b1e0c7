"""Jobs that validate and import CSV feature files exported by other sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.numbers import finite_or_null_sql, is_finite
from wearline.functions.text import is_blank
from wearline.models.bundle import ModelLoader
from wearline.operators.columns import aliased_columns
from wearline.operators.scoring import HealthScorer
from wearline.operators.series import Series
from wearline.operators.skew import join_with_skew_handling, repartition_small_scan
from wearline.recipes import ROLLING
from wearline.schema import HEALTH_FIELDS, NON_FEATURE_COLUMNS
from wearline.sources.exports import aligned_records, file_headers, file_records
from wearline.sources.folders import cached, resolve_job_folder, write_and_reload, write
from wearline.sources.locations import DataLocation
from wearline.sources.logs import WRONG_LENGTH, parse_log_lines
from wearline.sources.tables import read_table


def import_feature_csv(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    recipe: str = ROLLING.name,
) -> DataFrame:
    """Align all exports to a saved scaler's feature schema and write them to a single `features` table.

    Each file is parsed using its own header, and missing features are filled with 0; run feature_schema_check
    first to find the affected files. Records whose field count differs from their header's go to `rejected_records`.
    """
    folder = resolve_job_folder(spark, output_dir, "import_feature_csv")
    features = ModelLoader(spark, data).scaler(recipe).features
    records = aligned_records(read_table(spark, data, "feature_csv_lines"), features)
    with cached(
        records.withColumn("line", F.expr("if(is_whole, null, line)"))
    ) as records:
        rejected_df = records.filter("NOT is_whole").withColumn(
            "reason", F.lit(WRONG_LENGTH)
        )
        write(
            rejected_df.select("line_id", "file_name", "line_no", "reason", "line"),
            f"{folder}/rejected_records",
        )
        return write_and_reload(
            records.filter("is_whole").selectExpr("line_id", "file_name", *features),
            f"{folder}/features",
        )


def feature_schema_check(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report the missing and extra features for each combination of export file and saved recipe."""
    recipe_schemas = [
        F.struct(
            F.lit(scaler.recipe).alias("recipe"),
            F.split(F.lit(",".join(scaler.features)), ",").alias("wanted"),
        )
        for scaler in ModelLoader(spark, data).scalers()
    ]
    headers = file_headers(read_table(spark, data, "feature_csv_lines"))
    actual_features = F.array_except("names", F.lit(list(NON_FEATURE_COLUMNS)))
    file_recipe_pairs = headers.select(
        "file_name", actual_features.alias("found"), F.inline(F.array(*recipe_schemas))
    )
    return file_recipe_pairs.withColumn(
        "missing", F.array_except("wanted", "found")
    ).selectExpr(
        "file_name",
        "recipe",
        "size(missing) AS missing_count",
        "array_join(missing, ',') AS missing_features",
        "size(array_except(found, wanted)) AS extra_count",
        "size(missing) = 0 AS is_compatible",
        "found = wanted AS is_identical",
    )


def score_feature_exports(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Score other sites' records with the deployed models. The values are already scaled, so they are used as is.

    Only files that contain every required feature are scored, because zero-filling a missing feature would
    give confident but wrong predictions. Malformed records and records from incompatible files get nulls.
    """
    scorer = HealthScorer.load(spark, data)
    records = aligned_records(
        read_table(spark, data, "feature_csv_lines"), scorer.regressor.scaler.features
    )
    scored_df = HealthScorer(
        scorer.regressor.for_scaled_rows(), scorer.forest.for_scaled_rows()
    ).score(records)
    outcome_expr = f"if(is_whole, if(is_compatible, 'scored', 'missing_features'), '{WRONG_LENGTH}')"
    prediction_exprs = (
        f"if(is_whole AND is_compatible, {name}, null) AS {name}"
        for name in HEALTH_FIELDS[2:]
    )
    return scored_df.selectExpr(
        "line_id", "file_name", f"{outcome_expr} AS outcome", *prediction_exprs
    )


def feature_export_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Profile each export's shape, null feature cells and value range. Scaled values are expected to be in [0, 1]."""
    lines = read_table(spark, data, "feature_csv_lines")
    headers = file_headers(lines).withColumn(
        "is_feature",
        F.transform("names", lambda name: ~name.isin(*NON_FEATURE_COLUMNS)),
    )
    headers = headers.withColumn(
        "feature_count", F.size(F.array_remove("is_feature", False))
    )
    finite_values = F.filter(
        "cells",
        lambda cell, index: F.col("is_whole")
        & F.get("is_feature", index)
        & is_finite(cell),
    )
    records = file_records(lines, headers).withColumn("numbers", finite_values)
    count_exprs = {
        "row_count": "count_if(is_whole)",
        "rejected_rows": "count_if(NOT is_whole)",
        "null_cells": "sum(feature_count - size(numbers)) FILTER (WHERE is_whole)",
        "outside_cells": "sum(size(filter(numbers, cell -> cell < 0 OR cell > 1)))",
    }
    min_max_exprs = {
        "min_value": "min(array_min(numbers))",
        "max_value": "max(array_max(numbers))",
    }
    file_stats = records.groupBy("file_name").agg(
        *aliased_columns(count_exprs | min_max_exprs)
    )
    column_counts = headers.selectExpr(
        "file_name", "size(names) AS column_count", "feature_count"
    )
    return column_counts.join(file_stats, "file_name", "left").fillna(
        0, subset=list(count_exprs)
    )


def attach_keys_by_position(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Assign the nth record of each export the unit and cycle from the nth non-blank line of its source log.

    This positional join is only reliable if both files have the same row count; `count_mismatches` lists the
    exports where they don't.
    """
    folder = resolve_job_folder(spark, output_dir, "attach_keys_by_position")
    export_lines = read_table(spark, data, "feature_csv_lines")
    headers = file_headers(export_lines).withColumn(
        "label_place", F.array_position("names", "RUL").cast("int") - 1
    )
    file_names = headers.select("file_name")
    label = F.when(
        F.col("is_whole"), F.expr(finite_or_null_sql("get(cells, label_place)"))
    )
    records = file_records(export_lines, headers)
    all_log_lines = repartition_small_scan(read_table(spark, data, "telemetry_lines"))
    log_lines = join_with_skew_handling(all_log_lines, file_names, "file_name").filter(
        ~is_blank(F.col("line"))
    )

    def with_row_number(df: DataFrame) -> DataFrame:
        return (
            Series.of(df, "file_name", "line_no", "line_id")
            .numbered("row_no")
            .drop("line_no")
        )

    def count_rows_by_file(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("file_name").agg(F.count("*").alias(count_col))

    with (
        cached(
            records.select("line_id", "file_name", "line_no", label.alias("rul"))
        ) as labels,
        cached(
            parse_log_lines(log_lines).select(
                "line_id", "file_name", "line_no", "unit_number", "cycle"
            )
        ) as keys,
    ):
        row_counts = file_names.join(
            count_rows_by_file(labels, "export_rows"), "file_name", "left"
        )
        row_counts = row_counts.join(
            count_rows_by_file(keys, "log_rows"), "file_name", "left"
        ).fillna(0)
        write(
            row_counts.filter("export_rows != log_rows"), f"{folder}/count_mismatches"
        )
        joined_df = with_row_number(labels).join(
            with_row_number(keys).drop("line_id"), ["file_name", "row_no"], "left"
        )
        return write_and_reload(
            joined_df.select(
                "line_id", "file_name", "row_no", "unit_number", "cycle", "rul"
            ),
            f"{folder}/keys",
        )
