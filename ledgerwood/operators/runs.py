"""Run log queries for the latest successes and the final state of each step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwood.functions.entries import get_entry_value
from ledgerwood.functions.event_time import floor_div, micros_between
from ledgerwood.lifecycle import Status, Step
from ledgerwood.operators.snapshot import greatest_per_key

UNKNOWN_REASON = "Unknown error"


def filter_success_events(events: DataFrame, step: str | None = None) -> DataFrame:
    """Return success events, optionally filtered to one step."""
    succeeded = events.filter(F.col("status") == Status.SUCCEEDED)
    return succeeded if step is None else succeeded.filter(F.col("asset") == step)


def get_latest_successes(events: DataFrame, step: str | None = None) -> DataFrame:
    """Return the latest success event for each step, ignoring any later failures."""
    return greatest_per_key(
        filter_success_events(events, step), ["asset"], ["event_time", "event_id"]
    )


def latest_results(events: DataFrame) -> DataFrame:
    """Return each step's latest success with its main metadata and successful run count."""
    metadata_keys = ("output_path", "raw_data", "created_time")
    latest_df = get_latest_successes(events).select(
        "asset",
        "event_id",
        "run_id",
        "event_time",
        *(get_entry_value("metadata", key).alias(key) for key in metadata_keys),
    )
    run_counts = (
        filter_success_events(events)
        .groupBy("asset")
        .agg(F.count_distinct("run_id").alias("run_count"))
    )
    return latest_df.join(run_counts, "asset")


def step_states(events: DataFrame) -> DataFrame:
    """Return the final status, attempt count, duration and failure reason per run and step."""
    status = F.col("status")
    is_terminal = status.isin(Status.SUCCEEDED, Status.FAILED, Status.CANCELLED)
    event = F.struct(
        "event_time", is_terminal.alias("has_ended"), "event_id", "status", "reason"
    )
    elapsed_micros = micros_between(F.min("event_time"), F.max("event_time"))
    is_failure = F.col("last.status").isin(Status.FAILED, Status.CANCELLED)
    return (
        events.groupBy("run_id", "asset")
        .agg(
            F.max(event).alias("last"),
            F.count_if(status == Status.RUNNING).alias("attempts"),
            F.count_if(status == Status.FAILED).alias("failures"),
            floor_div(elapsed_micros, 1_000_000).alias("elapsed_seconds"),
        )
        .select(
            "run_id",
            "asset",
            "last.status",
            "attempts",
            "failures",
            "elapsed_seconds",
            F.when(is_failure, F.coalesce("last.reason", F.lit(UNKNOWN_REASON))).alias(
                "reason"
            ),
        )
    )


def get_scoring_model_uris(events: DataFrame) -> DataFrame:
    """Return the model URI reported by each successful scoring step."""
    return filter_success_events(events, Step.SCORING).select(
        "event_id",
        "run_id",
        get_entry_value("metadata", "model_uri").alias("model_uri"),
    )
