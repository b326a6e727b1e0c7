"""Strict number parsing and null-safe arithmetic.

Helpers that are applied to dozens of columns return SQL strings, because building a plan from SQL is much
faster than composing the same expressions through the Column API.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept literals such as "1d", "0x1p3" and "Infinity", so strings are validated by regex first.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def finite_or_null_sql(value: str) -> str:
    """Return a SQL expression that replaces NaN and infinite doubles with null."""
    return f"if(abs({value}) < double('inf'), {value}, null)"


def double_sql(value: float) -> str:
    """Return a SQL expression for a double without loss of precision. NaN maps to null."""
    return f"double('{float(value)!r}')" if value == value else "double(null)"


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison is enough."""
    return F.abs(value) < float("inf")


def is_decimal(text: Column) -> Column:
    return text.rlike(rf"\A\s*+{DECIMAL_PATTERN}\s*+\z")


def mask_non_decimal_literals(text: Column) -> Column:
    """Replace type suffixes and hex markers with '?' to invalidate those literals, so fields can be cast in bulk."""
    return F.regexp_replace(text, "[dDfFxX]", "?")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    value = text.try_cast("double")
    return F.when(is_decimal(text) & is_finite(value), value)


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse a whole number ("7", "7.0" or "7e0") as `integer_type`, returning null if it is invalid or out of range."""
    digits = F.regexp_extract(text, rf"\A\s*+({INTEGER_PATTERN})(\.0*+)?\s*+\z", 1)
    value = text.try_cast("double")
    from_double = F.when(
        is_decimal(text) & (value % 1 == 0), value.try_cast(integer_type)
    )
    return F.when(digits != "", digits.try_cast(integer_type)).otherwise(from_double)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high]. Unlike with `least` and `greatest`, null and NaN yield null rather than a bound."""
    return (
        F.when(value <= low, float(low))
        .when(value <= high, value)
        .when(value <= float("inf"), float(high))
    )
