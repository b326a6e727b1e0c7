"""Parsers for telemetry logs and ground-truth files, both headerless, whitespace-delimited text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.life import clip_rul
from wearline.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, parse_decimal
from wearline.functions.text import is_blank, words
from wearline.operators.columns import with_pushdown_barrier, with_sql_columns
from wearline.schema import CHANNELS, READING_FIELDS
from wearline.sources.folders import write

VALID = "good"
BLANK = "blank"
WRONG_LENGTH = "wrong_length"
BAD_VALUE = "bad_value"
REJECTED_OUTCOMES = (WRONG_LENGTH, BAD_VALUE)
OUTCOMES = (BLANK, *REJECTED_OUTCOMES, VALID)

_READING_LINE_PATTERN = rf"\A\s*+{INTEGER_PATTERN}\s++{INTEGER_PATTERN}(?:\s++(?:{DECIMAL_PATTERN}|(?i:nan))){{{len(CHANNELS)}}}\s*+\z"


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a validation `outcome` and 26 typed fields, which are null unless the line is valid.

    A valid line has an integer unit and cycle followed by 24 finite numbers, with `nan` marking a missing
    value. Malformed lines are rejected entirely, because no field of a misaligned or corrupt line can be trusted.
    """
    tokenized = lines.withColumn("fields", words(F.col("line")))
    typed = tokenized.selectExpr(
        "*",
        "try_cast(get(fields, 0) AS bigint) AS unit_number",
        "try_cast(get(fields, 1) AS int) AS cycle",
        f"try_cast(slice(fields, 3, {len(CHANNELS)}) AS array<double>) AS channels",
    )
    has_valid_types = F.expr(
        "unit_number IS NOT NULL AND cycle IS NOT NULL"
        " AND NOT arrays_overlap(channels, array(double('inf'), double('-inf')))"
    )
    outcome = (
        F.when(F.size("fields") == 0, BLANK)
        .when(F.size("fields") != len(READING_FIELDS), WRONG_LENGTH)
        .when(F.col("line").rlike(_READING_LINE_PATTERN) & has_valid_types, VALID)
        .otherwise(BAD_VALUE)
    )
    validated = with_pushdown_barrier(typed, "outcome", outcome)
    value_exprs = [
        "unit_number",
        "cycle",
        *(f"nanvl(get(channels, {index}), null)" for index in range(len(CHANNELS))),
    ]
    field_exprs = {
        name: f"if(outcome = '{VALID}', {expr}, null)"
        for name, expr in zip(READING_FIELDS, value_exprs)
    }
    return with_sql_columns(validated, field_exprs).selectExpr(
        *lines.columns, "outcome", *READING_FIELDS
    )


def quarantine_rejected_lines(parsed: DataFrame, path: str) -> None:
    """Write rejected lines to `path` with their source location and rejection reason."""
    rejected = parsed.filter(F.col("outcome").isin(*REJECTED_OUTCOMES))
    write(
        rejected.selectExpr(
            "line_id", "file_name", "line_no", "outcome AS reason", "line"
        ),
        path,
    )


def parse_rul_lines(lines: DataFrame) -> DataFrame:
    """Parse the first field as `true_rul`, clipped to the label range. `is_unreadable` flags non-blank parse failures."""
    first_field = F.regexp_extract("line", r"\S++", 0)
    parsed = lines.withColumn("true_rul", parse_decimal(first_field))
    is_unreadable = F.isnull("true_rul") & ~is_blank(F.col("line"))
    return parsed.withColumns(
        {"true_rul": clip_rul(F.col("true_rul")), "is_unreadable": is_unreadable}
    )


def get_true_rul_by_unit(lines: DataFrame) -> DataFrame:
    """Return the true RUL per test unit. Line n maps to unit n, so an invalid line does not affect other units."""
    return (
        parse_rul_lines(lines)
        .filter("true_rul IS NOT NULL")
        .selectExpr("line_no AS unit_number", "true_rul")
    )
