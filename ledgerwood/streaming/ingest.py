"""Streaming ingestion into the offline and online feature stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwood.functions.event_time import (
    datetime_to_epoch_millis,
    format_epoch_millis,
)
from ledgerwood.lifecycle import Step
from ledgerwood.operators.encoding import encode_declared
from ledgerwood.operators.records import (
    accepted_log_rows,
    as_new_records,
    deduplicate_staged_records,
    with_failure_reason,
)
from ledgerwood.schema import RECORD_COLUMNS
from ledgerwood.sources.append_table import AppendTable
from ledgerwood.sources.csv_files import stream_customer_files
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.sources.online_table import OnlineTable
from ledgerwood.sources.run_log import Run
from ledgerwood.storage.location import Path
from ledgerwood.storage.scratch import cached
from ledgerwood.streaming.batches import start_foreach_batch


def ingest_files(
    spark: SparkSession,
    raw_dir: Path,
    log_path: Path,
    run_log_path: Path,
    checkpoint: Path,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Encode and append incoming raw customer files, using landing time as the event time.

    Each micro-batch is recorded in the run log as a separate feature run, so the snapshot job can
    pick it up.
    """
    log = FeatureLog(spark, log_path)
    encoded_df = encode_declared(stream_customer_files(spark, raw_dir))

    def append_batch(batch_df: DataFrame, batch_id: str) -> None:
        run = Run(spark, run_log_path, batch_id)
        with run.step(Step.FEATURES, upstream=[Step.RAW_CUSTOMERS]) as metadata:
            records_df = as_new_records(batch_df, F.col("landed_millis")).drop(
                "landed_millis"
            )
            details = {"landed_by": format_epoch_millis(datetime_to_epoch_millis())}
            manifest = log.append(records_df, batch_id, details, regroup=False)
            run.record_input(
                Step.RAW_CUSTOMERS, raw_dir, batch_df, manifest["row_count"]
            )
            metadata.update(
                output_path=str(log_path),
                run_id=batch_id,
                created_time=manifest["landed_by"],
                row_count=manifest["row_count"],
            )

    return start_foreach_batch(encoded_df, append_batch, checkpoint, trigger_interval)


def ingest_record_stream(
    records_df: DataFrame,
    log_path: Path,
    failed_path: Path,
    checkpoint: Path,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append valid staged records to the log and invalid ones to a dead-letter table, exactly once.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state.
    Instead, the stream is stateless and deduplicates against the log. A duplicate has the same
    event time as its original, so only that hour's partition and the purge receipts are checked.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        log = FeatureLog(batch_df.sparkSession, log_path)
        failed_table = AppendTable(batch_df.sparkSession, failed_path)
        with cached(deduplicate_staged_records(batch_df)) as deduplicated_df:
            log.resume_all()
            log.append(log.unseen(accepted_log_rows(deduplicated_df)), batch_id)
            failed_table.resume_all()
            failed_df = deduplicated_df.dropna(subset="reason")
            # Parquet predicate pushdown skips earlier failures outside this batch's ID range.
            min_id, max_id = failed_df.agg(
                F.min("record_id"), F.max("record_id")
            ).first()
            in_range = F.col("record_id").between(min_id, max_id)
            existing_ids_df = failed_table.read("record_id bigint").filter(in_range)
            failed_table.append(
                failed_df.join(existing_ids_df, "record_id", "left_anti"), batch_id
            )

    return start_foreach_batch(
        with_failure_reason(records_df), write_batch, checkpoint, trigger_interval
    )


def maintain_online_table(
    log_df: DataFrame,
    online_path: Path,
    checkpoint: Path,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of possibly out-of-order log records into the latest-value table."""
    table = OnlineTable(log_df.sparkSession, online_path)
    records_df = log_df.select("customer_id", "is_deleted", *RECORD_COLUMNS)
    return start_foreach_batch(
        records_df, lambda df, _: table.upsert(df), checkpoint, trigger_interval
    )
