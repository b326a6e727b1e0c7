"""Column expressions for splitting lines into fields and extracting JSON values as strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Matches channel name aliases such as op_settings1, op_setting1 and sensor2. Sensor names may have any suffix.
CHANNEL_ALIAS_PATTERN = r"^(?:(op_setting)s?(?=[0-9]+$)|(sensor)(?=[0-9]))"

_QUOTED_CSV_PATTERN = r'"((?:[^"]++|"")*+)"?'
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def words(line: Column) -> Column:
    """Split a line into fields on runs of ASCII whitespace."""
    return F.regexp_extract_all(line, F.lit(r"\S++"), 0)


def csv_fields(line: Column) -> Column:
    """Split a CSV record with any number of fields into an array of unquoted values."""
    record = F.rtrim(line, F.lit("\r"))
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",((?:{_QUOTED_CSV_PATTERN})?[^,]*+)"), 1
    )

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(field, f"^{_QUOTED_CSV_PATTERN}", "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )


def canonical_name(name: Column) -> Column:
    """Normalize the channel alias in a column name to op_setting_N or sensor_N."""
    return F.regexp_replace(name, CHANNEL_ALIAS_PATTERN, "$1$2_")


def parse_json_fields(document: Column, field_names: Iterable[str]) -> Column:
    """Parse the given top-level fields into a struct of strings, or null unless the document is exactly one object.

    `from_json` stops after the first value and ignores trailing content. Wrapping the document as the first
    element of an array forces the parser to read all the way to the null sentinel at the end.
    """
    fields_ddl = ", ".join(f"`{name}`: string" for name in field_names)
    parsed = F.from_json(
        F.concat(F.lit("["), document, F.lit(",null]")),
        f"array<struct<{fields_ddl}>>",
        STRICT_JSON_OPTIONS,
    )
    single_object = F.transform(
        F.array(parsed),
        lambda elements: F.when(F.size(elements) == 2, F.get(elements, 0)),
    )[0]
    return F.when(F.rtrim(document, F.lit(" \t\r\n")).endswith("}"), single_object)


def parse_json_literals(document: Column, field_names: Iterable[str]) -> Column:
    """Parse like `parse_json_fields`, but prefix keys and string values with '~' to distinguish "1.5" from 1.5."""
    return parse_json_fields(
        F.regexp_replace(document, _JSON_STRING_PATTERN, '"~$1"'),
        [f"~{name}" for name in field_names],
    )


def to_json_object(*columns: str) -> Column:
    """Serialize the given columns, in order, as a single-line JSON object that includes null fields."""
    return F.to_json(
        F.expr(f"struct({', '.join(columns)})"), {"ignoreNullFields": "false"}
    )
