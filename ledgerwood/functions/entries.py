"""Helpers for the arrays of key-value structs that store run metadata and model tags."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRIES_TYPE = "array<struct<entry_key: string, entry_value: string>>"


def get_entry_value(entries: Column | str, key: str) -> Column:
    """Return the value of the first entry matching `key`, or null if there is none."""
    return F.get(F.filter(entries, lambda entry: entry["entry_key"] == key), 0)[
        "entry_value"
    ]


def build_entries(values: Mapping[str, Column]) -> Column:
    """Build an array of key-value structs from a mapping."""
    return F.array(
        *(
            F.struct(F.lit(key).alias("entry_key"), value.alias("entry_value"))
            for key, value in values.items()
        )
    )
