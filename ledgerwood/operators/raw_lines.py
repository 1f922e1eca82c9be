"""Parsing, row validation and header checks for customer files stored as a line table.

A line table has `line_id`, `file_name`, `line_no`, `landed_at` and `line_text`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwood.functions.csv_text import (
    field_count,
    is_data_line,
    parse_strict_int,
    parse_csv_line,
)
from ledgerwood.functions.names import ascii_lower
from ledgerwood.schema import NUMBER_COLUMNS, RAW_COLUMNS

TYPED_COLUMNS = ("line_id", "file_name", *RAW_COLUMNS)
QUARANTINE_COLUMNS = (
    "line_id",
    "file_name",
    "line_no",
    "field_count",
    "reason",
    "bad_columns",
    "line_text",
)


def with_typed_numbers(df: DataFrame) -> DataFrame:
    """Parse the numeric columns as integers. Unparseable values become null."""
    return df.withColumns(
        {column: parse_strict_int(F.col(column)) for column in NUMBER_COLUMNS}
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into raw columns by position. A malformed field doesn't affect others."""
    return with_typed_numbers(_with_fields(lines)).select(*TYPED_COLUMNS)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines and add a validation failure `reason`, which is null for valid lines."""
    invalid_cols = (
        F.when(
            F.col(column).isNotNull() & parse_strict_int(F.col(column)).isNull(), column
        )
        for column in NUMBER_COLUMNS
    )
    parsed_df = _with_fields(lines).withColumns(
        {
            "field_count": field_count("line_text"),
            "bad_columns": F.concat_ws(",", *invalid_cols),
        }
    )
    return with_typed_numbers(parsed_df).withColumn(
        "reason",
        F.when(F.col("field_count") < len(RAW_COLUMNS), "too_few_fields")
        .when(F.col("field_count") > len(RAW_COLUMNS), "too_many_fields")
        .when(F.col("bad_columns") != "", "bad_number"),
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Validate each file's header against `RAW_COLUMNS` and report the first mismatch position."""
    files = lines.groupBy("file_name").agg(
        F.count_if(is_data_line()).alias("data_lines")
    )
    headers = (
        lines.filter(F.col("line_no") == 1)
        .groupBy("file_name")
        .agg(ascii_lower(F.min_by("line_text", "line_id")).alias("header"))
        .select(
            "file_name",
            parse_csv_line(F.col("header"), RAW_COLUMNS).alias("fields"),
            (field_count("header") == len(RAW_COLUMNS)).alias("right_length"),
        )
    )
    actual = F.array(*(f"fields.{column}" for column in RAW_COLUMNS))
    expected = F.lit(list(RAW_COLUMNS))
    mismatches = F.zip_with(
        actual, expected, lambda field, name: ~field.eqNullSafe(name)
    )
    in_order = F.col("first_mismatch").isNull()
    status = (
        F.when(in_order & F.col("right_length"), "ok")
        .when(in_order, "extra_columns")
        .when(
            F.col("right_length") & (F.size(F.array_except(expected, actual)) == 0),
            "reordered",
        )
        .otherwise("unrecognised")
    )
    return (
        files.join(headers, "file_name", "left")
        .withColumn(
            "first_mismatch",
            F.nullifzero(F.array_position(mismatches, True)).cast("int"),
        )
        .select("file_name", status.alias("status"), "first_mismatch", "data_lines")
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(is_data_line())
        .withColumn("fields", parse_csv_line(F.col("line_text"), RAW_COLUMNS))
        .select(*lines.columns, *(f"fields.{column}" for column in RAW_COLUMNS))
    )
