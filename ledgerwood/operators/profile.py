"""Exact profiling statistics for raw data and training sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwood.functions.names import quoted
from ledgerwood.operators.impute import impute
from ledgerwood.schema import FEATURES, NUMBER_COLUMNS, RAW_COLUMNS


def null_counts(df: DataFrame, columns: Sequence[str]) -> tuple[int, dict[str, int]]:
    """Return the row count and per-column null counts in a single pass."""
    total, *non_null = df.selectExpr(
        "count(*)", *(f"count({quoted(column)})" for column in columns)
    ).first()
    return total, {
        column: total - count for column, count in zip(columns, non_null, strict=True)
    }


def column_profile(df: DataFrame, group_col: str) -> DataFrame:
    """Compute null counts, distinct counts and numeric statistics per raw column and group.

    Pre-aggregating by value covers all columns in one scan and avoids shuffling every occurrence
    of a frequent value.
    """
    args = ", ".join(
        (
            f"'{column}', {column}, NULL"
            if column in NUMBER_COLUMNS
            else f"'{column}', NULL, {column}"
        )
        for column in RAW_COLUMNS
    )
    is_null = F.col("number").isNull() & F.col("text").isNull()
    return (
        df.selectExpr(
            group_col,
            f"stack({len(RAW_COLUMNS)}, {args}) AS (column_name, number, text)",
        )
        .groupBy(group_col, "column_name", "number", "text")
        .count()
        .groupBy(group_col, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.sum(F.col("number").cast("double") * F.col("count")).alias("total"),
        )
        .withColumn("mean_value", F.expr("try_divide(total, row_count - null_count)"))
        .drop("total")
    )


def class_balance(df: DataFrame, group_col: str) -> DataFrame:
    """Compute row count, customer count and row share per class and group. Targets stay strings."""
    class_counts = (
        impute(df, ["target"])
        .groupBy(group_col, "target")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )
    group_sizes = df.groupBy(group_col).agg(F.count("*").alias("group_rows"))
    return class_counts.join(group_sizes, group_col).selectExpr(
        *class_counts.columns, "row_count / group_rows AS row_share"
    )


def feature_profile(
    records: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute null count, zero count, mean and standard deviation per feature and class."""
    return (
        impute(records, ["target"])
        .unpivot("target", list(features), "feature", "value")
        .groupBy("target", "feature")
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if(F.col("value").isNull()).alias("null_count"),
            F.count_if(F.col("value") == 0).alias("zero_count"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("std_value"),
        )
    )
