"""Audit and maintenance queries for the feature log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwood.functions.event_time import datetime_to_epoch_millis
from ledgerwood.operators.log_audit import (
    summarise_customer_status,
    summarise_partition_moves,
    summarise_freshness,
    find_late_overrides,
    summarise_appends,
    find_write_time_ties,
)
from ledgerwood.operators.sketches import find_heavy_hitters, approx_monthly_customers
from ledgerwood.plans.upkeep import (
    compact_log,
    delete_customers,
    publish_log,
    purge_log,
    repartition_log_by_event_time,
)
from ledgerwood.queries.defaults import COMPACTION_HORIZON
from ledgerwood.queries.inputs import feature_log, log_rows
from ledgerwood.schema import FOLDER_COLUMNS, UNLOAD_COLUMNS
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.storage.scratch import create_scratch_folder
from ledgerwood.storage.tables import read_table


def log_compaction(
    spark: SparkSession, data_dir: str, horizon: datetime = COMPACTION_HORIZON
) -> DataFrame:
    """Compact the log, dropping retry duplicates and records superseded before `horizon`."""
    output_path = create_scratch_folder(spark) / "log"
    log = compact_log(
        feature_log(spark, data_dir), datetime_to_epoch_millis(horizon), output_path
    )
    return log.read().select(*UNLOAD_COLUMNS, "is_deleted", *FOLDER_COLUMNS)


def tombstone_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete the requested customers in a log branch and return each customer's status."""
    log = feature_log(spark, data_dir).branch(create_scratch_folder(spark) / "log")
    delete_result = delete_customers(
        log, read_table(spark, data_dir, "inference_requests")
    )
    is_newly_deleted = F.col("last_write_time") == delete_result["write_time"]
    return summarise_customer_status(log.read()).select(
        "customer_id",
        "row_count",
        "last_write_time",
        is_newly_deleted.alias("deleted_now"),
        "is_live",
    )


def purge_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the log without deleted customers' history and report what was purged."""
    return purge_log(feature_log(spark, data_dir), create_scratch_folder(spark) / "log")


def misfiled_folder_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the log by UTC event time and count rows by old and new partition."""
    log = feature_log(spark, data_dir)
    repartition_log_by_event_time(log, create_scratch_folder(spark) / "log")
    return summarise_partition_moves(log.read())


def publish_feature_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the log to a new location one append at a time and summarise the published data."""
    published_log = FeatureLog(spark, create_scratch_folder(spark) / "log")
    publish_log(feature_log(spark, data_dir), published_log.root)
    appends = published_log.read().groupBy("write_time")
    return appends.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.struct(*FOLDER_COLUMNS)).alias("folder_count"),
        F.min("created_time").alias("first_created_time"),
        F.max("created_time").alias("last_created_time"),
    )


def write_time_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with multiple records in one append, which therefore tie on write time."""
    return find_write_time_ties(log_rows(spark, data_dir))


def late_write_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose snapshot row is a late write that overrides a newer event."""
    return find_late_overrides(log_rows(spark, data_dir))


def append_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each append to the log.

    Reports size, duplicates, new customers, deletions, missing columns and current records.
    """
    return summarise_appends(log_rows(spark, data_dir))


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of the features that would currently be served for scoring."""
    return summarise_freshness(
        log_rows(spark, data_dir), read_table(spark, data_dir, "inference_requests")
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative distinct customer counts in the log."""
    return approx_monthly_customers(log_rows(spark, data_dir))


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IDs in the log, such as shared accounts and the missing-ID placeholder."""
    return find_heavy_hitters(log_rows(spark, data_dir))
