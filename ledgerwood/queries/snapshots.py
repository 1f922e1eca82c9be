"""Training set, snapshot and history queries over the feature log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerwood.functions.event_time import datetime_to_epoch_millis
from ledgerwood.operators.history import latest_values, state_intervals
from ledgerwood.operators.profile import feature_profile
from ledgerwood.operators.snapshot import changes_between, snapshot
from ledgerwood.plans.snapshots import (
    backfill_snapshots,
    merge_new_appends,
    unload_training_set,
)
from ledgerwood.plans.upkeep import repartition_log_by_event_time
from ledgerwood.queries.defaults import (
    LATER_CUTOFF,
    MONTHLY_CUTOFFS,
    TRAINING_CUTOFF,
    TRAINING_SET_TAKEN_AT,
)
from ledgerwood.queries.inputs import feature_log, log_rows
from ledgerwood.schema import FOLDER_COLUMNS, RECORD_COLUMNS, UNLOAD_COLUMNS
from ledgerwood.storage.scratch import create_scratch_folder
from ledgerwood.storage.tables import read_table, create_small_dataframe

_MERGE_REPORT = "event_month string, inserted bigint, updated bigint, deleted bigint, live_customers bigint"


def training_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unload the training set as of the last successful feature engineering run.

    Return an empty DataFrame if there is no such run.
    """
    scratch_dir = create_scratch_folder(spark)
    log = feature_log(spark, data_dir)
    events_df = read_table(spark, data_dir, "run_events")
    unload_metadata = unload_training_set(
        events_df, log.root, scratch_dir / "snapshots", scratch_dir / "runs"
    )
    if unload_metadata is None:
        return (
            log.read()
            .limit(0)
            .selectExpr(*UNLOAD_COLUMNS, "'' AS cutoff", "'' AS run_id")
        )
    return spark.read.parquet(unload_metadata["output_path"])


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each non-deleted customer across the log's hourly partitions.

    If the log is a flat export, it is rewritten into partitions first.
    """
    log = feature_log(spark, data_dir)
    if log.is_export():
        log = log.rewrite(log.read(), create_scratch_folder(spark) / "log")
    return snapshot(log.read()).select(*UNLOAD_COLUMNS, *FOLDER_COLUMNS)


def snapshot_from_trusted_folders(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Repartition the log by event time and take a snapshot, pruning partitions after `cutoff`."""
    log = repartition_log_by_event_time(
        feature_log(spark, data_dir), create_scratch_folder(spark) / "log"
    )
    return snapshot(log.read_through(cutoff), cutoff).select(
        "customer_id", *RECORD_COLUMNS
    )


def snapshot_as_known_then(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = TRAINING_CUTOFF,
    taken_at: datetime = TRAINING_SET_TAKEN_AT,
) -> DataFrame:
    """Reproduce a point-in-time training set, ignoring records written after `taken_at`."""
    snapshot_df = snapshot(
        log_rows(spark, data_dir), cutoff, datetime_to_epoch_millis(taken_at)
    )
    return snapshot_df.select("customer_id", *RECORD_COLUMNS)


def monthly_snapshot_backfill(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = MONTHLY_CUTOFFS
) -> DataFrame:
    """Backfill a training set for each cutoff in a single scan of the log."""
    return backfill_snapshots(
        log_rows(spark, data_dir), cutoffs, create_scratch_folder(spark)
    )


def snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    old_cutoff: str = TRAINING_CUTOFF,
    new_cutoff: str = LATER_CUTOFF,
) -> DataFrame:
    """Diff two snapshots, listing added, removed and changed customers and the changed columns."""
    return changes_between(log_rows(spark, data_dir), old_cutoff, new_cutoff)


def incremental_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into a snapshot table month by month and return each month's change counts."""
    report = merge_new_appends(
        feature_log(spark, data_dir), create_scratch_folder(spark) / "snapshot"
    )
    return create_small_dataframe(spark, _MERGE_REPORT, report)


def latest_value_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of each feature per customer.

    Columns missing from an append are forward-filled from earlier records.
    """
    return latest_values(log_rows(spark, data_dir))


def feature_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 validity intervals per customer, merging consecutive identical states."""
    return state_intervals(log_rows(spark, data_dir))


def training_set_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature by class in the current training set.

    The statistics show class separation, imputed zeros and missing values.
    """
    return feature_profile(snapshot(log_rows(spark, data_dir)))
