"""Helpers for normalizing and quoting column names and deriving them from category labels."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRANSLATE_FROM = ascii_uppercase + " "
_TRANSLATE_TO = ascii_lowercase + "_"


def normalize_column_name(name: str) -> str:
    """Lowercase the ASCII letters in a column name and replace spaces with underscores."""
    return name.translate(str.maketrans(_TRANSLATE_FROM, _TRANSLATE_TO))


def one_hot_name(column: str, label: str) -> str:
    """Return the one-hot column name for a category label."""
    return normalize_column_name(f"{column}_{label}")


def one_hot_name_expr(column: Column | str, label: Column | str) -> Column:
    """Build the column expression equivalent of `one_hot_name`."""
    return F.translate(
        F.concat(column, F.lit("_"), label), _TRANSLATE_FROM, _TRANSLATE_TO
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"
