"""Ingest pre-encoded records into the offline and online stores."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwood.functions.event_time import datetime_to_epoch_millis
from ledgerwood.operators.records import (
    accepted_log_rows,
    as_unchecked_log_rows,
    deduplicate_staged_records,
    with_declared_types,
    with_failure_reason,
)
from ledgerwood.session import run_concurrently
from ledgerwood.sources.append_table import AppendTable, Manifest
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.sources.online_table import FROM_STAGING, OnlineTable
from ledgerwood.storage.location import Path
from ledgerwood.storage.scratch import cached


def bulk_load(
    df: DataFrame, log_path: Path, batch_id: str, run_time: datetime | None = None
) -> Manifest:
    """Append encoded rows to the log without validation, partitioned by event time.

    Columns are still cast to the log's types, since one mismatched file would break every read.
    """
    log_df = as_unchecked_log_rows(
        with_declared_types(df), F.lit(datetime_to_epoch_millis(run_time))
    )
    return FeatureLog(df.sparkSession, log_path).append(log_df, batch_id)


def ingest_records(
    records: DataFrame,
    batch_id: str,
    quarantine_path: Path,
    *,
    log_path: Path | None = None,
    online_path: Path | None = None,
) -> dict[str, int]:
    """Validate staged records against the feature group and write them to the specified stores.

    Records are deduplicated first. Invalid records are written in full, with their `reason`, to the
    table at `quarantine_path`. Resubmitting a batch is idempotent for all three destinations.
    """
    if log_path is None and online_path is None:
        raise ValueError("name the offline store, the online store or both")
    spark = records.sparkSession
    with cached(
        with_failure_reason(deduplicate_staged_records(records))
    ) as validated_df:
        counts = validated_df.selectExpr(
            "count_if(reason IS NULL) AS stored_rows", "count(reason) AS failed_rows"
        ).first()
        valid_df = accepted_log_rows(validated_df)
        invalid_df = validated_df.dropna(subset="reason")
        writes = [
            partial(AppendTable(spark, quarantine_path).append, invalid_df, batch_id)
        ]
        if log_path is not None:
            writes.append(
                partial(FeatureLog(spark, log_path).append, valid_df, batch_id)
            )
        if online_path is not None:
            writes.append(
                partial(OnlineTable(spark, online_path).upsert, valid_df, FROM_STAGING)
            )
        run_concurrently(spark, writes)
    return counts.asDict()
