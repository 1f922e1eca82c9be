"""Imputation of missing raw values: 0 for numeric columns and 'N/A' for string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwood.functions.names import quoted
from ledgerwood.schema import MISSING_TEXT, RAW_COLUMNS


def impute(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Fill nulls in the given columns.

    The default columns include id and target, so all rows without an id map to the single customer
    'N/A'. Exclude those two from `columns` to preserve their nulls.
    """
    return df.fillna(0, list(columns)).fillna(MISSING_TEXT, list(columns))


def impute_and_count(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Apply `impute` and add `filled_count`, the number of values imputed in each row."""
    null_count_expr = " + ".join(f"int({quoted(column)} IS NULL)" for column in columns)
    return impute(df.withColumn("filled_count", F.expr(null_count_expr)), columns)
