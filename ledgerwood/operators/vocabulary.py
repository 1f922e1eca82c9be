"""Count and rank the labels of all categorical columns in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwood.functions.names import one_hot_name_expr
from ledgerwood.operators.impute import impute
from ledgerwood.operators.running import with_row_number
from ledgerwood.schema import CATEGORICAL_COLUMNS, DECLARED_LABELS, ONE_HOT_COLUMNS


def unpivot_labels(
    df: DataFrame,
    keep: Sequence[str] = (),
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Unpivot categorical columns into `column_name` and `label`, imputing nulls as 'N/A'."""
    return impute(df, columns).unpivot(
        list(keep), list(columns), "column_name", "label"
    )


def is_declared_label() -> Column:
    """Check whether a row from `unpivot_labels` has a label declared by the feature group."""
    is_declared = F.lit(False)
    for column, labels in DECLARED_LABELS.items():
        is_declared |= (F.col("column_name") == column) & F.col("label").isin(*labels)
    return is_declared


def fit_vocabulary(
    df: DataFrame,
    group_by: Sequence[str] = (),
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Index each column's labels from 0 by descending frequency and assign their one-hot names.

    One vocabulary is fitted per `group_by` group. A column's last label gets no name and is
    encoded as all zeros, which keeps the one-hot columns linearly independent.
    """
    keys = [*group_by, "column_name"]
    counts_df = (
        unpivot_labels(df, group_by, columns)
        .groupBy(*keys, "label")
        .agg(F.count("*").alias("row_count"))
    )
    ranked_df = with_row_number(
        counts_df, [F.desc("row_count"), "label"], "place", per=keys
    )
    cardinality_df = ranked_df.groupBy(*keys).agg(F.count("*").alias("label_count"))
    is_kept = F.col("place") < F.col("label_count")
    return ranked_df.join(cardinality_df, keys).select(
        *counts_df.columns,
        (F.col("place") - 1).cast("int").alias("label_index"),
        is_kept.alias("is_kept"),
        F.when(is_kept, one_hot_name_expr("column_name", "label")).alias(
            "one_hot_name"
        ),
    )


def find_name_collisions(df: DataFrame) -> DataFrame:
    """Find labels that share a one-hot name with another label in the same column."""
    name_window = Window.partitionBy("column_name", "one_hot_name")
    return (
        unpivot_labels(df)
        .groupBy("column_name", "label")
        .agg(
            one_hot_name_expr("column_name", "label").alias("one_hot_name"),
            F.count("*").alias("row_count"),
        )
        .withColumn("labels_sharing", F.count("*").over(name_window).cast("int"))
        .filter(F.col("labels_sharing") > 1)
    )


def encoder_drift(df: DataFrame, group_by: str) -> DataFrame:
    """Find, per group, the undeclared columns a refit would add and the declared ones it'd omit."""
    vocabulary_df = fit_vocabulary(df, [group_by])
    # Attach all declared names to each group's first label, so names without rows are detected too.
    is_first_label = (F.col("column_name") == CATEGORICAL_COLUMNS[0]) & (
        F.col("label_index") == 0
    )
    observed = F.array(one_hot_name_expr("column_name", "label"))
    names = F.when(
        is_first_label, F.concat(observed, F.lit(list(ONE_HOT_COLUMNS)))
    ).otherwise(observed)
    is_observed = F.col("place") == 0
    return (
        vocabulary_df.select(
            group_by,
            "row_count",
            "is_kept",
            F.posexplode(names).alias("place", "one_hot_name"),
        )
        .groupBy(group_by, "one_hot_name")
        .agg(
            F.bool_or(is_observed & F.col("is_kept")).alias("is_produced"),
            F.bool_or(~is_observed).alias("is_declared"),
            F.sum(F.when(is_observed, F.col("row_count")).otherwise(0)).alias(
                "row_count"
            ),
        )
        .filter(F.col("is_produced") != F.col("is_declared"))
        .select(
            group_by,
            "one_hot_name",
            F.when(F.col("is_declared"), "missing")
            .otherwise("undeclared")
            .alias("status"),
            "row_count",
        )
    )
