"""Feature log maintenance: compaction, repartitioning and purging of deleted customers.

Rewrites go to a new folder that becomes visible only once complete, while the old log stays
readable. Pause the writers, rewrite, point writers and readers to the new folder, and then retire
the old one.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwood.functions.event_time import format_epoch_millis
from ledgerwood.operators.key_filter import KeyFilter
from ledgerwood.operators.log_audit import summarise_customer_footprint
from ledgerwood.operators.log_upkeep import (
    compact_records,
    find_deleted_customers,
    refiled,
    tombstones,
    exclude_customers,
)
from ledgerwood.sources.append_table import Manifest
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.storage.location import Path
from ledgerwood.storage.scratch import materialize


def compact_log(log: FeatureLog, horizon: int, target_path: Path) -> FeatureLog:
    """Rewrite the log, dropping duplicates and records superseded before the horizon."""
    with log.everything() as log_df:
        before_horizon_df = log_df.filter(F.col("write_time") < horizon)
        return log.rewrite(
            compact_records(log_df, horizon),
            target_path,
            before_horizon_df,
            shuffled=True,
        )


def repartition_log_by_event_time(log: FeatureLog, target_path: Path) -> FeatureLog:
    """Rewrite the log with every row in the partition for its UTC event time."""
    with log.everything() as log_df:
        return log.rewrite(refiled(log_df), target_path)


def purge_log(log: FeatureLog, target_path: Path) -> DataFrame:
    """Rewrite the log without any rows for deleted customers, and summarise what was removed."""
    with log.everything() as log_df:
        deleted_df = materialize(find_deleted_customers(log_df))
        log.rewrite(
            exclude_customers(log_df, deleted_df),
            target_path,
            KeyFilter(deleted_df).maybe_in(log_df),
        )
    return summarise_customer_footprint(log.read(), deleted_df).withColumnsRenamed(
        {"row_count": "rows_removed", "folder_count": "folders_touched"}
    )


def publish_log(source: FeatureLog, target_path: Path) -> list[Manifest]:
    """Copy appends missing from the target log, identified by write time, preserving partitions.

    Each append is atomic for readers, even if the target is on an object store.
    """
    with source.everything() as log_df:
        batches_df = log_df.withColumn("batch_id", F.expr("'written-' || write_time"))
        return FeatureLog(source.spark, target_path).append_batches(batches_df)


def delete_customers(log: FeatureLog, customer_ids: DataFrame) -> Manifest:
    """Append a tombstone, newer than all existing records, for each listed customer who is live.

    Idempotent: no listed customer is live afterwards, so a second call appends no rows.
    """
    log.resume_all()
    write_time = (log.last_write_time() or 0) + 1
    return log.append_to_hour(
        tombstones(log.read(), customer_ids, write_time),
        format_epoch_millis(write_time),
        f"tombstones-{uuid.uuid4().hex}",
        {"write_time": write_time},
    )
