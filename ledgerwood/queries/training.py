"""Data splitting, training and evaluation queries for the classifier."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwood.errors import EmptyTrainingSetError
from ledgerwood.operators.forest import (
    ForestSettings,
    fit_forest,
    fit_raw_model,
    score_raw_rows,
)
from ledgerwood.operators.snapshot import snapshot
from ledgerwood.plans.flows import TRAINING_OUTCOME_SCHEMA, run_training_flow
from ledgerwood.plans.snapshots import unload_snapshot, write_split
from ledgerwood.plans.training import train_model, tune_model
from ledgerwood.plans.validation import (
    cross_validate,
    fit_final_model,
    labelled_records,
    validate_out_of_time,
)
from ledgerwood.queries.defaults import (
    FIRST_UNSEEN_DELIVERY,
    FOREST_CANDIDATES,
    TRAINING_CUTOFF,
)
from ledgerwood.queries.empty import return_empty_on
from ledgerwood.queries.inputs import (
    customer_archive,
    feature_log,
    log_rows,
    writable_stores,
)
from ledgerwood.schema import FEATURES, UNLOAD_COLUMNS
from ledgerwood.sources.csv_files import read_customer_files
from ledgerwood.sources.run_log import Run, new_run_id
from ledgerwood.sources.saved_model import SavedModel
from ledgerwood.storage.scratch import materialize, create_scratch_folder
from ledgerwood.storage.tables import read_table, create_small_dataframe

_TUNING_REPORT = (
    "max_depth int, max_bins int, labelled_rows bigint, validation_rows bigint, test_rows bigint, "
    "validation_accuracy double, is_best boolean, test_accuracy double"
)


@return_empty_on(
    EmptyTrainingSetError,
    "customer_id string, target string, split string, prediction double, test_accuracy double",
)
def train_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the current snapshot and return the saved model's predictions."""
    scratch_dir = create_scratch_folder(spark)
    run = Run(spark, scratch_dir / "runs", new_run_id())
    unload_metadata = unload_snapshot(
        feature_log(spark, data_dir), scratch_dir / "snapshots", run
    )
    training_metadata = train_model(
        spark, unload_metadata["output_path"], scratch_dir / "model", run
    )
    predictions_df = SavedModel(spark, scratch_dir / "model").read_predictions()
    return predictions_df.withColumn(
        "test_accuracy", F.lit(training_metadata["accuracy"]).cast("double")
    )


@return_empty_on(EmptyTrainingSetError, _TUNING_REPORT)
def forest_tuning_job(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[ForestSettings] = FOREST_CANDIDATES,
) -> DataFrame:
    """Tune `max_depth` and `max_bins` on the validation set, then test and save the best forest."""
    scratch_dir = create_scratch_folder(spark)
    run = Run(spark, scratch_dir / "runs", new_run_id())
    unload_metadata = unload_snapshot(
        feature_log(spark, data_dir), scratch_dir / "snapshots", run
    )
    tuning_metadata = tune_model(
        spark, unload_metadata["output_path"], scratch_dir / "model", run, candidates
    )
    rows = []
    for trial in tuning_metadata["candidates"]:
        is_best = all(
            trial[param] == tuning_metadata[param]
            for param in ("max_depth", "max_bins")
        )
        selection_result = {
            "is_best": is_best,
            "test_accuracy": tuning_metadata["accuracy"] if is_best else None,
        }
        rows.append(tuning_metadata | trial | selection_result)
    return create_small_dataframe(spark, _TUNING_REPORT, rows)


def continuous_training_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end training flow on a branch of the log and return a one-row summary."""
    input_path = customer_archive(spark, data_dir)
    stores = writable_stores(spark, data_dir)
    outcome = run_training_flow(
        read_customer_files(spark, input_path), input_path, stores, new_run_id()
    )
    return create_small_dataframe(spark, TRAINING_OUTCOME_SCHEMA, [asdict(outcome)])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stratified 80/20 split of the current snapshot and return the split assignments."""
    snapshot_df = snapshot(log_rows(spark, data_dir)).select(*UNLOAD_COLUMNS)
    split_df = write_split(snapshot_df, create_scratch_folder(spark) / "split")
    class_counts_df = materialize(
        split_df.groupBy("target").agg(F.count("*").alias("class_rows"))
    )
    return split_df.join(class_counts_df, "target").select(
        "customer_id", "target", "class_rows", "split"
    )


@return_empty_on(
    EmptyTrainingSetError,
    "customer_id string, target string, split string, prediction_all double, "
    "prediction_train double, accuracy_all double, accuracy_train double",
)
def fit_on_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a final model on all labelled rows, showing how leakage inflates accuracy."""
    return fit_final_model(
        snapshot(log_rows(spark, data_dir)), create_scratch_folder(spark) / "model"
    )


@return_empty_on(
    EmptyTrainingSetError,
    "customer_id string, target string, fold int, prediction double, fold_accuracy double",
)
def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stratified 5-fold cross-validation so promotion does not depend on a single split."""
    return cross_validate(snapshot(log_rows(spark, data_dir)))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the current snapshot and rank its features by importance."""
    try:
        forest = fit_forest(
            materialize(labelled_records(snapshot(log_rows(spark, data_dir))))
        )
        importances, training_rows = forest.importances(), forest.training_rows
    except EmptyTrainingSetError:
        importances, training_rows = dict.fromkeys(sorted(FEATURES), 0.0), 0
    ranking = [
        {
            "feature": feature,
            "importance": importance,
            "place": rank,
            "training_rows": training_rows,
        }
        for rank, (feature, importance) in enumerate(importances.items(), start=1)
    ]
    schema = "feature string, importance double, place int, training_rows bigint"
    return create_small_dataframe(spark, schema, ranking)


@return_empty_on(
    EmptyTrainingSetError,
    "customer_id string, record_id bigint, target string, was_trained_on boolean, "
    "prediction double, accuracy double",
)
def out_of_time_evaluation(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Train a model on the snapshot as of `cutoff` and evaluate it on later records."""
    return validate_out_of_time(log_rows(spark, data_dir), cutoff)


@return_empty_on(
    EmptyTrainingSetError,
    "row_id bigint, target string, score double, predicted string",
)
def train_and_score_raw_rows(
    spark: SparkSession, data_dir: str, fit_before: date = FIRST_UNSEEN_DELIVERY
) -> DataFrame:
    """Fit a pipeline on rows delivered before `fit_before` and score subsequent deliveries.

    The imputation, encoding and forest stages are saved as one model and reloaded for scoring.
    """
    raw_df = read_table(spark, data_dir, "customer_rows")
    is_training_row = F.col("delivery_date") < fit_before
    model_path = str(create_scratch_folder(spark) / "model")
    fit_raw_model(raw_df.filter(is_training_row)).save(model_path)
    scored_df = score_raw_rows(
        PipelineModel.load(model_path), raw_df.filter(~is_training_row)
    )
    return scored_df.select("row_id", "target", "score", "predicted")
