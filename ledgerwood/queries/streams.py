"""Queries that run a streaming job over all available input and return its output."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerwood.errors import ModelNotFoundError
from ledgerwood.functions.event_time import (
    epoch_millis,
    floor_div,
    partition_path_from_columns,
)
from ledgerwood.lifecycle import CHAMPION, MODEL_NAME
from ledgerwood.operators.registry import build_alias_intervals
from ledgerwood.queries.empty import return_empty_on
from ledgerwood.queries.inputs import (
    customer_files,
    feature_log,
    id_files,
    log_rows,
    serving_stores,
    table_stream,
    writable_stores,
)
from ledgerwood.schema import LOG_SCHEMA, RAW_COLUMNS, RECORD_COLUMNS, STATE_COLUMNS
from ledgerwood.sources.append_table import AppendTable
from ledgerwood.sources.csv_files import restore_files
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.sources.online_table import OnlineTable
from ledgerwood.sources.registry import ModelRegistry
from ledgerwood.storage.location import Location
from ledgerwood.storage.scratch import create_scratch_folder
from ledgerwood.storage.tables import publish, read_table
from ledgerwood.streaming.inference import score_new_files, score_request_stream
from ledgerwood.streaming.ingest import (
    ingest_files,
    ingest_record_stream,
    maintain_online_table,
)
from ledgerwood.streaming.monitors import (
    HourlyIngestMonitor,
    LabelMonitor,
    AccuracyMonitor,
    Monitor,
)
from ledgerwood.streaming.retraining import (
    retrain_on_new_files,
    read_retraining_history,
)

_PREDICTIONS = "customer_id string, prediction double"
_ANSWERS = (
    "request_id bigint, customer_id string, requested_at timestamp_ntz, model_version bigint, "
    "status string, record_id bigint, prediction double"
)


def stream_csv_feature_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode customer files as they arrive, append them to a feature log and return its records."""
    scratch_dir = create_scratch_folder(spark)
    log = FeatureLog(spark, scratch_dir / "log")
    input_dir = customer_files(spark, data_dir)
    ingest_files(
        spark, input_dir, log.root, scratch_dir / "runs", scratch_dir / "checkpoint"
    ).awaitTermination()
    return log.read(
        StructType([*LOG_SCHEMA, StructField("file_name", StringType())])
    ).select(
        "file_name",
        "customer_id",
        *STATE_COLUMNS,
        "created_time",
        partition_path_from_columns().alias("folder"),
    )


def stream_record_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged records into a feature log and return the valid, deduplicated records."""
    scratch_dir = create_scratch_folder(spark)
    log = FeatureLog(spark, scratch_dir / "log")
    record_stream = table_stream(spark, data_dir, "staged_features")
    ingest_record_stream(
        record_stream, log.root, scratch_dir / "failed", scratch_dir / "checkpoint"
    ).awaitTermination()
    return log.read().select(
        "customer_id", *RECORD_COLUMNS, partition_path_from_columns().alias("folder")
    )


def stream_online_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the online table and return the latest records, including tombstones."""
    scratch_dir = create_scratch_folder(spark)
    record_stream = feature_log(spark, data_dir).stream()
    maintain_online_table(
        record_stream, scratch_dir / "online", scratch_dir / "checkpoint"
    ).awaitTermination()
    return OnlineTable(spark, scratch_dir / "online").read().drop("origin")


@return_empty_on(
    ModelNotFoundError,
    "request_id bigint, customer_id string, status string, record_id bigint, prediction double",
)
def stream_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming request with the champion, using features from the online table."""
    scratch_dir = create_scratch_folder(spark)
    OnlineTable(spark, scratch_dir / "online").upsert(log_rows(spark, data_dir))
    request_stream = table_stream(spark, data_dir, "inference_requests").select(
        "request_id", "customer_id"
    )
    score_request_stream(
        request_stream,
        scratch_dir / "online",
        data_dir,
        scratch_dir / "predictions",
        scratch_dir / "checkpoint",
    ).awaitTermination()
    return AppendTable(spark, scratch_dir / "predictions").read().drop("model_version")


@return_empty_on(ModelNotFoundError, _ANSWERS)
def stream_inference_champion_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay requests and champion alias changes through one streaming query without restarts.

    Each request is scored by the version that was champion at request time. Requests that predate
    the first champion are scored by it. While the alias does not point to a registered version,
    the previous champion continues to serve.
    """
    scratch_dir = create_scratch_folder(spark)
    registry = ModelRegistry(spark, data_dir).copy_to(scratch_dir / "registry")
    alias_intervals_df = build_alias_intervals(
        read_table(spark, data_dir, "alias_moves"), registry.versions()
    )
    is_champion = (F.col("model_name") == MODEL_NAME) & (F.col("alias") == CHAMPION)
    champion_intervals = sorted(
        alias_intervals_df.filter(is_champion & F.col("is_registered"))
        .select(F.col("held_from").cast("string"), "model_version")
        .collect()
    )
    if not champion_intervals:
        raise ModelNotFoundError(f"{MODEL_NAME} never had a {CHAMPION}")
    registry.set_alias(MODEL_NAME, CHAMPION, champion_intervals[0].model_version)
    OnlineTable(spark, scratch_dir / "online").upsert(log_rows(spark, data_dir))
    requests_df = read_table(spark, data_dir, "inference_requests")
    input_dir = (scratch_dir / "inbox").create()
    start_conditions = (
        F.col("requested_at") >= interval.held_from
        for interval in champion_intervals[1:]
    )

    query = score_request_stream(
        spark.readStream.schema(requests_df.schema).parquet(f"{input_dir}/term-*"),
        *(
            scratch_dir / name
            for name in ("online", "registry", "predictions", "checkpoint")
        ),
        every="50 milliseconds",
    )
    try:
        for batch_id, (has_started, has_ended) in enumerate(
            pairwise([F.lit(True), *start_conditions, F.lit(False)])
        ):
            if batch_id:
                registry.set_alias(
                    MODEL_NAME, CHAMPION, champion_intervals[batch_id].model_version
                )
            publish(
                requests_df.filter(has_started & ~has_ended),
                input_dir / f"term-{batch_id}",
            )
            while not (scratch_dir / "checkpoint" / "commits" / str(batch_id)).exists():
                query.processAllAvailable()
    finally:
        query.stop()
    return AppendTable(spark, scratch_dir / "predictions").read(_ANSWERS)


@return_empty_on(ModelNotFoundError, _PREDICTIONS)
def stream_inference_on_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger inference as ID files arrive and return the predictions from all runs."""
    stores = serving_stores(spark, data_dir)
    score_new_files(
        spark, id_files(spark, data_dir), stores, create_scratch_folder(spark)
    ).awaitTermination()
    predictions_dir = Location(spark, stores.output("predictions")).create()
    return spark.read.schema(_PREDICTIONS).parquet(
        predictions_dir.uri, recursiveFileLookup=True
    )


def stream_label_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels in the raw row stream to detect any not declared in the feature group."""
    return _run_monitor(spark, data_dir, "customer_rows", LabelMonitor)


def stream_hourly_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, customers and late arrivals in the staged stream by event hour."""
    return _run_monitor(spark, data_dir, "staged_features", HourlyIngestMonitor)


def stream_live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily accuracy per model as outcomes arrive and flag days failing the accuracy gate."""
    return _run_monitor(spark, data_dir, "prediction_log", AccuracyMonitor)


def stream_retrain_on_new_data(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Replay the customer files in batches and return one row per triggered training run.

    The original arrival time range is split into `waves` equal windows. The stream stops after
    each window and resumes from its checkpoint, as it would when run periodically by a scheduler.
    """
    landing_dir = create_scratch_folder(spark)
    checkpoint_dir = create_scratch_folder(spark)
    stores = writable_stores(spark, data_dir)
    lines_df = read_table(spark, data_dir, "customer_csv_lines")
    arrival_ms = epoch_millis(F.col("landed_at"))
    min_ms, max_ms = lines_df.agg(
        F.zeroifnull(F.min(arrival_ms)), F.zeroifnull(F.max(arrival_ms))
    ).first()
    for window_index in range(waves):
        is_in_window = (
            floor_div((arrival_ms - min_ms) * waves, max_ms - min_ms + 1)
            == window_index
        )
        restore_files(lines_df.filter(is_in_window), landing_dir, RAW_COLUMNS)
        retrain_on_new_files(
            spark, landing_dir, stores, checkpoint_dir
        ).awaitTermination()
    return read_retraining_history(spark, stores)


def _run_monitor(
    spark: SparkSession, data_dir: str, table: str, kind: type[Monitor]
) -> DataFrame:
    scratch_dir = create_scratch_folder(spark)
    monitor = kind(spark, scratch_dir / "counts")
    monitor.start(
        table_stream(spark, data_dir, table), scratch_dir / "checkpoint"
    ).awaitTermination()
    return monitor.read()
