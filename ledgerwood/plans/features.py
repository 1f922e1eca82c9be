"""Transform raw customer data into features and append them to the feature log."""

from contextlib import AbstractContextManager
from datetime import date, datetime, time
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwood.functions.event_time import (
    MILLIS_PER_DAY,
    datetime_to_epoch_millis,
    format_epoch_millis,
)
from ledgerwood.lifecycle import Step
from ledgerwood.operators.encoding import OneHotEncoding, encode_declared
from ledgerwood.operators.impute import impute
from ledgerwood.operators.records import as_new_records
from ledgerwood.schema import LANDING_ORDER, RAW_COLUMNS
from ledgerwood.session import overridden, run_concurrently, small_splits
from ledgerwood.sources.append_table import Manifest
from ledgerwood.sources.csv_files import read_customer_files
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.sources.run_log import Metadata, Run, get_input_metadata
from ledgerwood.storage.location import Path

_DELIVERY_BATCH_SIZE = 64


def engineer_features(
    spark: SparkSession,
    raw_folder: Path,
    log_path: Path,
    run: Run,
    run_time: datetime | None = None,
    encoding: OneHotEncoding | None = None,
) -> Metadata:
    """Run the feature job: read raw customer files, impute, encode and append to the log."""
    raw_df = read_customer_files(spark, raw_folder)
    return append_features(
        raw_df, raw_folder, log_path, run, datetime_to_epoch_millis(run_time), encoding
    )


def append_features(
    raw_df: DataFrame,
    raw_location: Path,
    log_path: Path,
    run: Run,
    epoch_millis: int,
    encoding: OneHotEncoding | None = None,
) -> Metadata:
    """Encode raw rows and append them as records created at `epoch_millis`, once per run id.

    If no encoding is given, one is fitted on the rows. A retried run reports the append and
    timestamp of its first attempt.
    """
    spark = raw_df.sparkSession
    log = FeatureLog(spark, log_path)
    with run.step(
        Step.FEATURES, upstream=[Step.RAW_CUSTOMERS]
    ) as metadata, small_splits(spark):
        manifest = log.resume(run.id)
        if manifest is None:
            encoding = encoding or OneHotEncoding.fit(raw_df)
            details = {"write_time": epoch_millis, "encoding": encoding.columns}
            records = as_new_records(
                impute(_select_content_columns(raw_df)), F.lit(epoch_millis)
            ).drop(*LANDING_ORDER)
            with case_sensitive_scope(spark, encoding):
                encoded_df = encoding.apply(records)
                manifest = log.append_to_hour(
                    encoded_df, format_epoch_millis(epoch_millis), run.id, details
                )
        run.record_input(
            Step.RAW_CUSTOMERS, raw_location, raw_df, manifest["row_count"]
        )
        metadata.update(
            get_input_metadata(raw_df),
            input_path=str(raw_location),
            output_path=str(log_path),
            run_id=run.id,
            created_time=format_epoch_millis(manifest["write_time"]),
            write_time=manifest["write_time"],
            row_count=manifest["row_count"],
        )
    return metadata


def get_run_encoding(log: FeatureLog, run_id: str) -> OneHotEncoding:
    """Return the encoding used by a feature run, so later runs can produce the same columns."""
    manifest = log.resume(run_id)
    if manifest is None:
        raise FileNotFoundError(f"{log.root} has no append of run {run_id}")
    return OneHotEncoding(manifest["encoding"])


def backfill_deliveries(deliveries: DataFrame, log_path: Path) -> list[Manifest]:
    """Append each `delivery_date` missing from the log in one pass, using the declared columns.

    Each delivery is timestamped at midnight UTC of its date, and `row_id` becomes `record_id`.
    The manifests, which are stored with the log, record each delivery's row count.
    """
    encoded_df = encode_declared(deliveries).withColumnRenamed("row_id", "line_id")
    records = as_new_records(
        encoded_df, F.unix_date("delivery_date").cast("bigint") * MILLIS_PER_DAY
    )
    batches = records.withColumn(
        "batch_id", F.expr("'delivery-' || string(delivery_date)")
    )
    return FeatureLog(deliveries.sparkSession, log_path).append_batches(batches)


def backfill_with_refit(deliveries: DataFrame, log_path: Path) -> list[Manifest]:
    """Backfill like `backfill_deliveries`, refitting the encoding per delivery as separate runs do.

    All vocabularies are fitted in one pass. Each append then reads only its own date.
    """
    spark = deliveries.sparkSession
    log = FeatureLog(spark, log_path)
    imputed_df = impute(deliveries).withColumnRenamed("row_id", "line_id")

    def append_delivery(day: date, encoding: OneHotEncoding) -> Manifest:
        midnight_millis = datetime_to_epoch_millis(datetime.combine(day, time()))
        records = as_new_records(
            imputed_df.filter(F.col("delivery_date") == day), F.lit(midnight_millis)
        )
        encoded_df = encoding.apply(records)
        return log.append_to_hour(
            encoded_df, format_epoch_millis(midnight_millis), f"delivery-{day}"
        )

    manifests = []
    for batch in batched(
        OneHotEncoding.fit_each(deliveries, "delivery_date"), _DELIVERY_BATCH_SIZE
    ):
        with case_sensitive_scope(spark, *dict(batch).values()):
            manifests += run_concurrently(
                spark, (partial(append_delivery, *delivery) for delivery in batch)
            )
    return manifests


def case_sensitive_scope(
    spark: SparkSession, *encodings: OneHotEncoding
) -> AbstractContextManager:
    """Temporarily make Spark case-sensitive if needed to tell apart labels like 'Süd' and 'SÜD'."""
    needs_exact_case = any(encoding.needs_exact_case for encoding in encodings)
    return overridden(
        spark, {"spark.sql.caseSensitive": "true"} if needs_exact_case else {}
    )


def _select_content_columns(raw_df: DataFrame) -> DataFrame:
    content_columns = ("line_id", *LANDING_ORDER, *RAW_COLUMNS)
    return raw_df.select(
        *(column for column in raw_df.columns if column in content_columns)
    )
