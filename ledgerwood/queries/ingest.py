"""Feature store ingestion queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from ledgerwood.functions.event_time import partition_path_from_columns
from ledgerwood.operators.records import (
    accepted_log_rows,
    definition_report,
    with_normalised_event_times,
    with_failure_reason,
)
from ledgerwood.plans.features import (
    backfill_deliveries,
    backfill_with_refit,
    get_run_encoding,
    engineer_features,
    case_sensitive_scope,
)
from ledgerwood.plans.ingest import bulk_load, ingest_records
from ledgerwood.queries.defaults import RUN_TIME
from ledgerwood.queries.inputs import customer_files, log_rows
from ledgerwood.schema import (
    AUDIT_COLUMNS,
    CATEGORICAL_COLUMNS,
    LOG_SCHEMA,
    NUMBER_COLUMNS,
    ONE_HOT_COLUMNS,
    RECORD_COLUMNS,
    STATE_COLUMNS,
)
from ledgerwood.sources.append_table import AppendTable
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.sources.online_table import FROM_STAGING, OnlineTable
from ledgerwood.sources.run_log import Run, new_run_id
from ledgerwood.storage.scratch import materialize, create_scratch_folder
from ledgerwood.storage.tables import read_table


def feature_engineering_job(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the feature job on the customer files, and return the appended rows.

    The one-hot columns depend on the data, so each row lists the names of those set to 1.
    """
    scratch = create_scratch_folder(spark)
    log = FeatureLog(spark, scratch / "log")
    run = Run(spark, scratch / "runs", new_run_id())
    engineer_features(spark, customer_files(spark, data_dir), log.root, run, run_time)

    encoding = get_run_encoding(log, run.id)
    undeclared_fields = [
        StructField(name, IntegerType())
        for name in encoding.names
        if name not in ONE_HOT_COLUMNS
    ]
    with case_sensitive_scope(spark, encoding):
        appended_df = log.read(
            StructType(LOG_SCHEMA.fields + undeclared_fields)
        ).select(
            "customer_id",
            *NUMBER_COLUMNS,
            *(
                encoding.set_column(name).alias(f"{name}_column")
                for name in CATEGORICAL_COLUMNS
            ),
            "target",
            "created_time",
            *AUDIT_COLUMNS,
            partition_path_from_columns().alias("folder"),
        )
        return materialize(appended_df) if encoding.needs_exact_case else appended_df


def drifted_log_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivery with its own one-hot columns, then read using the declared schema."""
    log = FeatureLog(spark, create_scratch_folder(spark) / "log")
    backfill_with_refit(read_table(spark, data_dir, "customer_rows"), log.root)
    schema = StructType([*LOG_SCHEMA, StructField("delivery_date", DateType())])
    return log.read(schema).selectExpr(
        "record_id AS row_id", "delivery_date", *ONE_HOT_COLUMNS
    )


def backfill_deliveries_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all deliveries twice and return the log. The idempotent retry adds no rows."""
    log = FeatureLog(spark, create_scratch_folder(spark) / "log")
    deliveries_df = read_table(spark, data_dir, "customer_rows")
    backfill_deliveries(deliveries_df, log.root)
    backfill_deliveries(deliveries_df, log.root)
    log_df = (
        log.read()
        .withColumnRenamed("record_id", "row_id")
        .withColumn("folder", partition_path_from_columns())
    )
    return log_df.select(
        "row_id", "customer_id", *STATE_COLUMNS, "created_time", "write_time", "folder"
    )


def load_feature_store_job(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Bulk load the staged rows into a new log without validation, and read it back."""
    log = FeatureLog(spark, create_scratch_folder(spark) / "log")
    staged_df = read_table(spark, data_dir, "staged_features").drop("received_at")
    bulk_load(staged_df, log.root, new_run_id(), run_time)
    return log.read(
        StructType([*staged_df.schema, *(LOG_SCHEMA[name] for name in AUDIT_COLUMNS)])
    )


def feature_group_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the staged records into empty stores, and return each record's outcome."""
    scratch = create_scratch_folder(spark)
    ingest_records(
        read_table(spark, data_dir, "staged_features"),
        new_run_id(),
        scratch / "failed",
        log_path=scratch / "log",
        online_path=scratch / "online",
    )
    key_columns = ["record_id", "customer_id", "created_time"]
    online_df = (
        OnlineTable(spark, scratch / "online").live().select("record_id", "origin")
    )
    stored_df = (
        FeatureLog(spark, scratch / "log")
        .read()
        .join(online_df, "record_id", "left")
        .selectExpr(
            *key_columns,
            "'stored' AS outcome",
            "write_time",
            "origin IS NOT NULL AS is_online",
        )
    )
    failed_df = AppendTable(spark, scratch / "failed").read()
    return stored_df.union(
        failed_df.selectExpr(*key_columns, "reason", "NULL", "false")
    )


def online_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the online table from the log, upsert valid staged records and return the live rows."""
    online_table = OnlineTable(spark, create_scratch_folder(spark) / "online")
    online_table.upsert(log_rows(spark, data_dir))
    staged_df = with_failure_reason(read_table(spark, data_dir, "staged_features"))
    online_table.upsert(accepted_log_rows(staged_df), FROM_STAGING)
    return online_table.live().select("customer_id", "origin", *RECORD_COLUMNS)


def feature_definition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the staged columns with the feature group's definitions as a pre-ingestion check."""
    return definition_report(read_table(spark, data_dir, "staged_features"))


def normalise_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise staged event times to a single UTC string format that sorts chronologically."""
    return with_normalised_event_times(read_table(spark, data_dir, "staged_features"))
