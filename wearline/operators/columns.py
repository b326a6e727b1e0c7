"""Helpers for aliasing, selecting and aligning the columns of a feature table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    columns = {name: f"`{name}`" for name in df.columns} | dict(expressions)
    return df.selectExpr(
        *(f"{expression} AS `{name}`" for name, expression in columns.items())
    )


def with_pushdown_barrier(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add an expensive column, such as a parse result, so that filtering on it does not recompute it.

    With an ordinary column, Spark would push the predicate down and re-evaluate the expression for each
    reference. Predicates on a generator's output are not pushed down, even if it yields a single row.
    """
    return df.withColumn(name, F.explode(F.array(column)))


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of names to SQL expressions."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def align_features(
    df: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = (),
    strict: bool = True,
) -> DataFrame:
    """Select the `keep` columns, followed by the features in the given order.

    A missing feature raises ValueError, because zero-filling it would silently produce wrong predictions. With
    strict=False it is filled with 0 instead. Nulls in existing feature columns are preserved.
    """
    missing = [feature for feature in features if feature not in df.columns]
    if missing and strict:
        raise ValueError(f"The rows lack these features: {', '.join(missing)}.")
    return df.selectExpr(
        *keep,
        *(f"double({0 if name in missing else name}) AS {name}" for name in features),
    )


def fill_missing(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace null feature values with 0."""
    return with_sql_columns(df, {name: f"nvl({name}, 0D)" for name in features})
