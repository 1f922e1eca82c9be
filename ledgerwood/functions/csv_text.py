"""CSV dialect and parsing helpers for landed files.

Fields are comma-delimited. Inside double quotes, commas are literal and a backslash escapes a quote
or a backslash. Multiline fields are not supported, and whitespace is preserved.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"\\]++|\\.)*+"'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def build_string_schema(columns: Sequence[str]) -> str:
    """Build a DDL schema that reads every column as a string."""
    return ", ".join(f"{column} string" for column in columns)


def parse_csv_line(line: Column, columns: Sequence[str]) -> Column:
    """Parse a CSV line into a struct by field position. Empty and missing fields are null."""
    # Prepend an empty field so the parser doesn't strip a leading byte order mark.
    return F.from_csv(
        F.concat(F.lit(","), line),
        build_string_schema(["_start", *columns]),
        CSV_OPTIONS,
    )


def field_count(line: Column | str) -> Column:
    """Count the fields in a CSV line, including trailing empty fields."""
    unquoted_text = F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "")
    return (
        F.octet_length(unquoted_text)
        - F.octet_length(F.replace(unquoted_text, F.lit(",")))
        + 1
    )


def parse_strict_int(field: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit int; null if invalid or out of range.

    A plain cast would also accept surrounding whitespace, and the CSV reader non-ASCII digits.
    """
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast("int"))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return F.trim(text) == ""


def is_data_line() -> Column:
    """Check whether a line table row is neither a file header nor blank."""
    return (F.col("line_no") != 1) & ~is_blank("line_text")
