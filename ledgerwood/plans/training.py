"""The training job: split, fit, evaluate and save."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwood.errors import EmptyTrainingSetError
from ledgerwood.functions.outcomes import is_labelled
from ledgerwood.lifecycle import EXPERIMENT, Step
from ledgerwood.operators.evaluation import compute_accuracy, build_metric_rows
from ledgerwood.operators.forest import (
    DEFAULT_SETTINGS,
    AnyForest,
    ForestSettings,
    fit_forest,
    fit_forests,
)
from ledgerwood.operators.split import TEST, TRAIN, VALIDATION, with_fold, with_split
from ledgerwood.schema import feature_types
from ledgerwood.session import run_concurrently
from ledgerwood.sources.run_log import Metadata, Run, get_input_metadata
from ledgerwood.sources.saved_model import SavedModel
from ledgerwood.storage.location import Path
from ledgerwood.storage.scratch import materialize
from ledgerwood.storage.tables import read_dataset

_SUMMARY_FILE = "summary.json"


@dataclass(frozen=True)
class TrainingResult:
    """A fitted forest, its settings, the labelled rows with their `split`, and extra metadata."""

    forest: AnyForest
    settings: ForestSettings
    rows: DataFrame
    findings: Metadata = field(default_factory=dict)


def train_model(
    spark: SparkSession,
    snapshot_folder: Path,
    model_folder: Path,
    run: Run,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> Metadata:
    """Fit and evaluate a forest on a stratified 80/20 train/test split of a snapshot.

    All columns except ids, the target and metadata are used as features. The model folder becomes
    visible only once complete, and a retried run reuses the model it has already saved.
    """

    def fit(labelled_df: DataFrame) -> TrainingResult:
        rows = with_split(labelled_df, seed=settings.seed)
        return TrainingResult(
            fit_forest(*_training_set(rows), settings), settings, rows
        )

    return _run_training(spark, snapshot_folder, model_folder, run, fit)


def tune_model(
    spark: SparkSession,
    snapshot_folder: Path,
    model_folder: Path,
    run: Run,
    candidates: Sequence[ForestSettings],
) -> Metadata:
    """Train like `train_model`, selecting the best of several hyperparameter settings.

    All candidates share a stratified 60/20/20 train/validation/test split and are listed in the
    metadata under `candidates`. Ties in validation accuracy are broken by lower depth, then fewer
    bins. Only the best model is evaluated on the test set.
    """

    def fit(labelled_df: DataFrame) -> TrainingResult:
        split_expr = F.lit([TEST, VALIDATION, TRAIN, TRAIN, TRAIN])[F.col("fold") - 1]
        rows = materialize(
            with_fold(labelled_df, 5).withColumn("split", split_expr).drop("fold")
        )
        split_sizes = dict(rows.groupBy("split").count().collect())
        if len(split_sizes) < 3:
            raise EmptyTrainingSetError(
                "there are too few labelled rows to train, validate and test"
            )
        trials = zip(
            fit_forests(*_training_set(rows), candidates), candidates, strict=True
        )
        results = run_concurrently(
            spark, (partial(_validate, rows, *trial) for trial in trials)
        )
        trial_summaries = [
            asdict(result.settings) | result.findings for result in results
        ]
        tuning_metadata = {
            "validation_rows": split_sizes[VALIDATION],
            "candidates": trial_summaries,
        }
        return replace(min(results, key=_trial_sort_key), findings=tuning_metadata)

    return _run_training(spark, snapshot_folder, model_folder, run, fit)


def _training_set(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    return rows.filter(F.col("split") == TRAIN), list(feature_types(rows.schema))


def _validate(
    rows: DataFrame, forest: AnyForest, settings: ForestSettings
) -> TrainingResult:
    accuracy = compute_accuracy(
        forest.predict(rows.filter(F.col("split") == VALIDATION))
    )
    return TrainingResult(forest, settings, rows, {"validation_accuracy": accuracy})


def _trial_sort_key(trial: TrainingResult) -> tuple[float, int, int]:
    return (
        -trial.findings["validation_accuracy"],
        trial.settings.max_depth,
        trial.settings.max_bins,
    )


def _run_training(
    spark: SparkSession,
    snapshot_folder: Path,
    model_folder: Path,
    run: Run,
    fit: Callable[[DataFrame], TrainingResult],
) -> Metadata:
    model = SavedModel(spark, model_folder)
    with run.step(
        Step.TRAINING, run.last_to_serve(Step.SNAPSHOT, snapshot_folder)
    ) as metadata:
        records = read_dataset(spark, snapshot_folder)
        if not model.folder.exists() or model.folder.is_unfinished():
            _save(fit(records.filter(is_labelled())), model, run)
        summary_file = model.folder / _SUMMARY_FILE
        summary = summary_file.read_json() if summary_file.exists() else {}
        if summary.get("run_name") != run.id:
            raise FileExistsError(
                f"{model.folder} is taken, and not by a model of run {run.id}"
            )
        # The promotion job relies on receipt files, so write one only after the model is published.
        if not model.receipt.exists():
            model.receipt.write_json(summary)
        metadata.update(
            get_input_metadata(records) | summary["findings"],
            input_path=str(snapshot_folder),
            training_run_id=summary["run_id"],
            output_path=summary["artifact_uri"],
            row_count=records.count(),
            accuracy=model.metrics().get("accuracy"),
        )
    return metadata


def _save(result: TrainingResult, model: SavedModel, run: Run) -> None:
    spark = model.spark
    training_run_id = uuid.uuid4().hex
    with model.folder.drafted() as staging:
        staged_model = SavedModel(spark, staging)
        staged_model.save(result.forest)
        # Compute metrics from the saved trees, using the same code path as the scoring jobs.
        result.rows.select(
            "customer_id",
            "target",
            "split",
            staged_model.forest().prediction().alias("prediction"),
        ).write.parquet(staged_model.predictions.uri)
        predictions = staged_model.read_predictions()
        is_test = F.col("split") == TEST
        labelled_count, test_count = predictions.agg(
            F.count("*"), F.count_if(is_test)
        ).first()
        staged_model.log_metrics(
            training_run_id,
            dict(build_metric_rows(predictions.filter(is_test)).collect()),
        )
        counts = {"labelled_rows": labelled_count, "test_rows": test_count}
        (staging / _SUMMARY_FILE).write_json(
            {
                "run_name": run.id,
                "run_id": training_run_id,
                "experiment_name": EXPERIMENT,
                "artifact_uri": model.folder.absolute().uri,
                "sm_job_name": spark.sparkContext.applicationId,
                "signature": staged_model.signature(),
                "findings": asdict(result.settings) | counts | result.findings,
            }
        )
