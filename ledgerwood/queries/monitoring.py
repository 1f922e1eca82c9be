"""Queries that monitor production model performance and feature drift."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwood.operators.drift import compute_feature_drift, get_serving_records
from ledgerwood.operators.evaluation import (
    build_classification_report,
    compute_normalized_confusion_matrix,
    build_metric_rows,
)
from ledgerwood.operators.monitoring import prediction_flips, segment_accuracy
from ledgerwood.operators.snapshot import snapshot
from ledgerwood.queries.defaults import TRAINING_CUTOFF
from ledgerwood.queries.inputs import log_rows
from ledgerwood.sources.append_table import AppendTable
from ledgerwood.sources.run_log import new_run_id
from ledgerwood.storage.scratch import create_scratch_folder
from ledgerwood.storage.tables import read_table


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each scoring run."""
    return compute_normalized_confusion_matrix(
        read_table(spark, data_dir, "prediction_log"), ["run_id"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus averages, for each scoring run."""
    return build_classification_report(
        read_table(spark, data_dir, "prediction_log"), ["run_id"]
    )


def evaluation_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each model's overall accuracy and classification metrics to a table and return it."""
    metrics_table = AppendTable(spark, create_scratch_folder(spark) / "metrics")
    metrics_df = build_metric_rows(
        read_table(spark, data_dir, "prediction_log"), ["model_id"]
    )
    metrics_table.append(metrics_df, new_run_id())
    return metrics_table.read(metrics_df.schema)


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy by customer segment to show where it fails the quality gate."""
    predictions_df = read_table(spark, data_dir, "prediction_log")
    return segment_accuracy(predictions_df, log_rows(spark, data_dir))


def prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers whose prediction changed since the previous run that scored them."""
    return prediction_flips(read_table(spark, data_dir, "prediction_log"))


def training_serving_drift(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Measure per-feature drift between the training set at `cutoff` and current serving data."""
    log_df = log_rows(spark, data_dir)
    requests_df = read_table(spark, data_dir, "inference_requests")
    return compute_feature_drift(
        snapshot(log_df, cutoff), get_serving_records(requests_df, log_df)
    )
