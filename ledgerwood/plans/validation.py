"""Classifier evaluation strategies beyond a single holdout split."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwood.functions.outcomes import is_labelled, is_right
from ledgerwood.operators.evaluation import compute_accuracy
from ledgerwood.operators.forest import (
    DEFAULT_SETTINGS,
    ForestSettings,
    fit_forest,
    max_concurrent_fits,
)
from ledgerwood.operators.snapshot import snapshot
from ledgerwood.operators.split import TEST, TRAIN, with_fold, with_split
from ledgerwood.operators.trees import Forest
from ledgerwood.schema import STATE_COLUMNS
from ledgerwood.session import run_concurrently
from ledgerwood.sources.saved_model import SavedModel
from ledgerwood.storage.location import Location, Path
from ledgerwood.storage.scratch import materialize, materialized, create_scratch_folder


def labelled_records(records: DataFrame) -> DataFrame:
    """Select the ids, features and target of records labelled with one of the two classes."""
    return records.filter(is_labelled()).select(
        "customer_id", "record_id", *STATE_COLUMNS
    )


def cross_validate(
    records: DataFrame, num_folds: int = 5, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each labelled customer's out-of-fold prediction, using stratified folds."""
    scratch = create_scratch_folder(records.sparkSession)
    # Fold assignment reads the records twice, and they may be a snapshot of a large log.
    with materialized(labelled_records(records)) as labelled_df:
        rows = materialize(with_fold(labelled_df, num_folds, settings.seed))
    fold_ids = range(1, num_folds + 1)
    forests = _fit_concurrently(
        [
            (rows.filter(F.col("fold") != fold), scratch / f"fold-{fold}")
            for fold in fold_ids
        ],
        settings,
    )
    fold_predictions = (
        forest.prediction(only=F.col("fold") == fold)
        for fold, forest in zip(fold_ids, forests, strict=True)
    )
    predictions = materialize(
        rows.select(
            "customer_id",
            "target",
            "fold",
            F.coalesce(*fold_predictions).alias("prediction"),
        )
    )
    accuracy_df = predictions.groupBy("fold").agg(
        F.avg(is_right().cast("int")).alias("fold_accuracy")
    )
    # The broadcast side has one row per fold.
    return predictions.join(F.broadcast(accuracy_df), "fold").select(
        *predictions.columns, "fold_accuracy"
    )


def fit_final_model(
    records: DataFrame, model_folder: Path, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save a forest fitted on all labelled rows and compare it with one fitted on the train split.

    Returns both models' predictions and their accuracy on the same test rows. The final model is
    trained on those rows, so its accuracy is optimistically biased.
    """
    rows = with_split(materialize(labelled_records(records)), seed=settings.seed)
    train_df = rows.filter(F.col("split") == TRAIN)
    final_model, holdout_model = _fit_concurrently(
        [
            (rows, model_folder),
            (train_df, create_scratch_folder(records.sparkSession) / "model"),
        ],
        settings,
    )
    predictions = materialize(
        rows.select(
            "customer_id",
            "target",
            "split",
            final_model.prediction().alias("prediction_all"),
            holdout_model.prediction().alias("prediction_train"),
        )
    )
    test_df = predictions.filter(F.col("split") == TEST)
    return predictions.withColumns(
        {
            f"accuracy_{suffix}": F.lit(
                compute_accuracy(test_df, f"prediction_{suffix}")
            ).cast("double")
            for suffix in ("all", "train")
        }
    )


def validate_out_of_time(
    log: DataFrame, cutoff: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit on the snapshot as of a cutoff, and score the current records created after it."""
    train_df = materialize(labelled_records(snapshot(log, cutoff)))
    forest = _fit_and_save(
        train_df, create_scratch_folder(log.sparkSession) / "model", settings
    )
    predictions = materialize(
        labelled_records(snapshot(log).filter(F.col("created_time") > cutoff))
        .join(train_df.selectExpr("customer_id", "true AS seen"), "customer_id", "left")
        .select(
            "customer_id",
            "record_id",
            "target",
            F.col("seen").isNotNull().alias("was_trained_on"),
            forest.prediction().alias("prediction"),
        )
    )
    return predictions.withColumn(
        "accuracy", F.lit(compute_accuracy(predictions)).cast("double")
    )


def _fit_and_save(rows: DataFrame, folder: Path, settings: ForestSettings) -> Forest:
    spark = rows.sparkSession
    with Location(spark, folder).drafted() as staging:
        SavedModel(spark, staging).save(fit_forest(rows, settings=settings))
    return SavedModel(spark, folder).forest()


def _fit_concurrently(
    jobs: Sequence[tuple[DataFrame, Path]], settings: ForestSettings
) -> list[Forest]:
    """Fit forests on similarly sized datasets, with parallelism limited by available memory."""
    first_df, _ = jobs[0]
    parallelism = max(1, max_concurrent_fits(first_df.sparkSession, first_df.count()))
    actions = (partial(_fit_and_save, rows, folder, settings) for rows, folder in jobs)
    return run_concurrently(first_df.sparkSession, actions, parallelism)
