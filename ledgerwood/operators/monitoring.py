"""Production monitoring metrics for registered models, computed from the prediction log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwood.functions.event_time import epoch_millis, floor_div
from ledgerwood.functions.outcomes import (
    is_judged,
    is_right,
    passes_gate,
    prediction_to_label,
)
from ledgerwood.lifecycle import CHAMPION
from ledgerwood.operators.enrich import prefilter_log
from ledgerwood.operators.experiments import get_final_metrics, get_finished_runs
from ledgerwood.operators.running import MAX, with_row_number, with_running_aggregate
from ledgerwood.operators.snapshot import snapshot
from ledgerwood.schema import ONE_HOT_COLUMNS
from ledgerwood.session import HOT_KEY_ROWS


def outcome_counts() -> list[Column]:
    """Return aggregates counting evaluable and correct predictions."""
    return [
        F.count_if(is_judged()).alias("judged_rows"),
        F.count_if(is_right()).alias("right_rows"),
    ]


def segment_accuracy(predictions: DataFrame, log: DataFrame) -> DataFrame:
    """Compute accuracy per model and segment, using customers' current one-hot column values."""
    evaluable_df = predictions.filter(is_judged())
    per_customer = evaluable_df.groupBy("customer_id", "model_id").agg(
        *outcome_counts(), F.count_if(F.col("prediction") == 1).alias("positive_rows")
    )
    row_count = F.sum("judged_rows")
    return (
        per_customer.join(snapshot(prefilter_log(log, evaluable_df)), "customer_id")
        .unpivot(
            per_customer.columns[1:], list(ONE_HOT_COLUMNS), "segment", "is_member"
        )
        .filter("is_member = 1")
        .groupBy("model_id", "segment")
        .agg(
            row_count.alias("row_count"),
            (F.sum("right_rows") / row_count).alias("accuracy"),
            (F.sum("positive_rows") / row_count).alias("positive_share"),
        )
        .withColumn("passes_gate", passes_gate(F.col("accuracy")))
    )


def evaluate_versions(predictions: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute live accuracy per version and flag each model's rollback target.

    The rollback target is the latest version before the champion that passes the accuracy gate.
    """
    outcomes = predictions.groupBy("model_id").agg(*outcome_counts())
    model_window = Window.partitionBy("model_name")
    version = F.col("model_version")
    is_fallback = F.col("passes_gate") & (version < F.col("champion_version"))
    return (
        versions.join(outcomes, "model_id", "left")
        .select(
            "model_name",
            "model_version",
            F.zeroifnull("judged_rows").alias("judged_rows"),
            F.try_divide("right_rows", "judged_rows").alias("live_accuracy"),
            passes_gate(F.try_divide("right_rows", "judged_rows")).alias("passes_gate"),
            F.array_contains("aliases", CHAMPION).eqNullSafe(True).alias("is_champion"),
        )
        .withColumn(
            "champion_version",
            F.max(F.when(F.col("is_champion"), version)).over(model_window),
        )
        .withColumn(
            "is_rollback_target",
            version.eqNullSafe(F.max(F.when(is_fallback, version)).over(model_window)),
        )
        .drop("champion_version")
    )


def prediction_flips(predictions: DataFrame) -> DataFrame:
    """Count first-time, unchanged and flipped customer predictions for each scoring run."""
    valid_df = predictions.filter(prediction_to_label().isNotNull())
    run_starts = valid_df.groupBy("run_id").agg(F.min("scored_at").alias("started_at"))
    runs = with_row_number(run_starts, ["started_at", "run_id"], "run_no")
    per_run = valid_df.groupBy("run_id", "customer_id").agg(
        F.max("prediction").alias("prediction")
    )
    delta = F.col("prediction") - F.col("previous")
    return (
        _with_previous_prediction(per_run.join(runs, "run_id"), runs.count())
        .groupBy("run_id")
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if(delta.isNull()).alias("first_time"),
            F.count_if(delta == 0).alias("unchanged"),
            F.count_if(delta > 0).alias("to_positive"),
            F.count_if(delta < 0).alias("to_negative"),
        )
    )


def provenance(
    predictions: DataFrame, versions: DataFrame, metrics: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return each prediction batch's lineage: version, training run, accuracy and artifact."""
    registered = versions.select(
        "model_id", "model_name", "model_version", "training_run_id"
    )
    accuracy = get_final_metrics(
        metrics.join(registered, "training_run_id", "left_semi"),
        {"logged_accuracy": "accuracy"},
    )
    lineage = (
        registered.join(accuracy, "training_run_id", "left")
        .join(get_finished_runs(receipts), "training_run_id", "left")
        .select(*registered.columns, "logged_accuracy", "artifact_uri")
    )
    batches = predictions.groupBy("run_id", "model_id").agg(
        F.count("*").alias("row_count")
    )
    return batches.join(lineage, "model_id", "left").select(
        *batches.columns, *lineage.columns[1:]
    )


def get_latest_predictions(predictions: DataFrame, model_id: int) -> DataFrame:
    """Return a model's latest valid prediction per customer, with its time in epoch millis."""
    return (
        predictions.filter(
            (F.col("model_id") == model_id) & prediction_to_label().isNotNull()
        )
        .groupBy("customer_id", "model_id")
        .agg(F.max(F.struct("scored_at", "prediction")).alias("last"))
        .select(
            "customer_id",
            "model_id",
            "last.prediction",
            epoch_millis(F.col("last.scored_at")).alias("scored_millis"),
        )
    )


def _with_previous_prediction(per_run: DataFrame, run_count: int) -> DataFrame:
    """Add each customer's `previous` prediction.

    A customer has one row per run, so long histories are split into blocks to bound window size.
    """
    runs_per_block = HOT_KEY_ROWS.of(per_run.sparkSession)
    if run_count <= runs_per_block:
        customer_window = Window.partitionBy("customer_id").orderBy("run_no")
        return per_run.withColumn("previous", F.lag("prediction").over(customer_window))
    return with_running_aggregate(
        per_run,
        MAX,
        {"last": F.struct("run_no", "prediction")},
        keys=["customer_id"],
        order=["run_no"],
        block=floor_div(F.col("run_no"), runs_per_block),
        inclusive=False,
    ).withColumn("previous", F.col("last.prediction"))
