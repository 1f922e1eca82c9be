"""Classification metrics, each derived from a single aggregation of counts by class or score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwood.functions.outcomes import is_labelled, is_right, prediction_to_label
from ledgerwood.operators.running import SUM, with_running_aggregate
from ledgerwood.storage.scratch import materialize
from ledgerwood.storage.tables import create_small_dataframe

# Maps each score column of the report to its logged metric name.
_METRIC_NAMES = {
    "precision_score": "precision",
    "recall_score": "recall",
    "f1_score": "f1-score",
}
# Number of buckets over [0, 1] used to rank distinct scores.
_SCORE_BUCKETS = 1 << 14


def compute_accuracy(
    predictions: DataFrame, prediction_col: str = "prediction"
) -> float | None:
    """Return the fraction of rows whose prediction matches the target, or None for empty input."""
    return predictions.agg(F.avg(is_right(prediction_col).cast("int"))).first()[0]


def compute_confusion_matrix(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows by true and predicted class, excluding rows where either is null."""
    return (
        predictions.select(
            *group_cols, "target", prediction_to_label().alias("predicted")
        )
        .filter("target IS NOT NULL AND predicted IS NOT NULL")
        .groupBy(*group_cols, "target", "predicted")
        .agg(F.count("*").alias("row_count"))
    )


def compute_normalized_confusion_matrix(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Extend `compute_confusion_matrix` with each count as a fraction of its true class."""
    true_class_window = Window.partitionBy(*group_cols, "target")
    return compute_confusion_matrix(predictions, group_cols).withColumn(
        "target_share", F.col("row_count") / F.sum("row_count").over(true_class_window)
    )


def build_classification_report(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, with macro and weighted averages."""
    return _build_report(predictions, group_cols).drop("hits")


def build_metric_rows(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Accuracy and the class report as named values, like '1_recall' or 'macro avg_f1-score'."""
    prefix = F.when(F.col("row_kind") == "class", F.col("label")).otherwise(
        F.col("row_kind")
    )
    map_args = [
        F.lit("accuracy"),
        F.expr("if(row_kind = 'macro avg', hits / support, NULL)"),
    ]
    for score_col, metric_name in _METRIC_NAMES.items():
        map_args += [F.concat(prefix, F.lit(f"_{metric_name}")), F.col(score_col)]
    return (
        _build_report(predictions, group_cols)
        .select(
            *group_cols,
            F.explode(F.create_map(*map_args)).alias("metric", "metric_value"),
        )
        .filter(F.col("metric_value").isNotNull())
    )


def compute_threshold_curve(scored_df: DataFrame) -> DataFrame:
    """Compute precision and recall above each whole-percent `score` threshold, and exact ROC AUC.

    A tied positive-negative pair counts as 0.5. The result is empty if no rows are labelled.
    """
    is_positive = F.col("target") == "1"
    counts_by_score = materialize(
        scored_df.filter(is_labelled())
        .groupBy("score")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )
    cumulative_counts = with_running_aggregate(
        counts_by_score,
        SUM,
        {"not_higher": F.col("negatives")},
        keys=[],
        order=["score"],
        block=F.floor(F.col("score") * _SCORE_BUCKETS),
    )
    nearest_percent = F.round(F.col("score") * 100).cast("int")
    max_exceeded_threshold = nearest_percent - (
        F.col("score") <= nearest_percent / 100
    ).cast("int")
    counts_by_threshold = cumulative_counts.groupBy(
        max_exceeded_threshold.alias("threshold_percent")
    ).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.expr("sum(positives * (not_higher - negatives / 2)) AS pairs_won"),
    )
    threshold_rows = [{"threshold_percent": percent} for percent in range(101)]
    thresholds = create_small_dataframe(
        scored_df.sparkSession, "threshold_percent int", threshold_rows
    )
    # Unpartitioned windows are safe here because there is only one row per threshold.
    cumulative_window = "OVER (ORDER BY threshold_percent DESC)"
    return (
        thresholds.join(counts_by_threshold, "threshold_percent", "full")
        .selectExpr(
            "threshold_percent",
            f"zeroifnull(sum(positives) {cumulative_window}) AS true_positives",
            f"zeroifnull(sum(negatives) {cumulative_window}) AS false_positives",
            *(
                f"sum({name}) OVER () AS all_{name}"
                for name in counts_by_threshold.columns[1:]
            ),
        )
        .filter("threshold_percent BETWEEN 0 AND 100 AND all_positives IS NOT NULL")
        .selectExpr(
            "threshold_percent",
            "true_positives",
            "false_positives",
            "true_positives / greatest(true_positives + false_positives, 1) AS precision_score",
            "zeroifnull(try_divide(true_positives, all_positives)) AS recall_score",
            "try_divide(all_pairs_won, double(all_positives) * all_negatives) AS roc_auc",
        )
    )


def _build_report(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # Each confusion matrix cell counts once for its true class and once for its predicted class.
    unpivot_expr = """stack(2,
        target, row_count, 0L, if(target = predicted, row_count, 0L),
        predicted, 0L, row_count, 0L) AS (label, support, chosen, hits)"""
    class_metrics = (
        compute_confusion_matrix(predictions, group_cols)
        .selectExpr(*group_cols, unpivot_expr)
        .groupBy(*group_cols, "label")
        .agg(*(F.sum(column).alias(column) for column in ("support", "chosen", "hits")))
        .selectExpr(
            *group_cols,
            "'class' AS row_kind",
            "label",
            "coalesce(try_divide(hits, chosen), 0D) AS precision_score",
            "coalesce(try_divide(hits, support), 0D) AS recall_score",
            "2 * hits / (support + chosen) AS f1_score",
            "support",
            "hits",
        )
    )
    averages = (
        class_metrics.drop("row_kind")
        .selectExpr(
            "*",
            "stack(2, 'macro avg', 1L, 'weighted avg', support) AS (row_kind, weight)",
        )
        .groupBy(*group_cols, "row_kind")
        .agg(
            F.lit("").alias("label"),
            *(
                F.expr(f"sum({score_col} * weight) / sum(weight) AS {score_col}")
                for score_col in _METRIC_NAMES
            ),
            F.sum("support").alias("support"),
            F.sum("hits").alias("hits"),
        )
    )
    return class_metrics.unionByName(averages)
