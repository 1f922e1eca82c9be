"""Reports on the health of the feature log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwood.functions.event_time import (
    MILLIS_PER_DAY,
    floor_div,
    partition_path_from_event_time,
    partition_path_from_columns,
)
from ledgerwood.operators.key_filter import KeyFilter
from ledgerwood.operators.snapshot import snapshot, write_order_key
from ledgerwood.schema import (
    FEATURES,
    FOLDER_COLUMNS,
    RECORD_KEY,
    STATE_COLUMNS,
    WRITE_ORDER,
)
from ledgerwood.storage.scratch import materialize


def find_write_time_ties(log: DataFrame) -> DataFrame:
    """Find appends with multiple records for one customer, and report whether those records differ.

    Ties are detected using only the three key columns, so few full records are shuffled.
    """
    tie_key = ["customer_id", "write_time"]
    last_writes = log.groupBy("customer_id").agg(
        F.max("write_time").alias("last_write_time")
    )
    ties = materialize(
        log.groupBy(*tie_key)
        .agg(
            F.count_distinct("record_id").alias("record_count"),
            F.max("record_id").alias("winner_record_id"),
        )
        .filter("record_count > 1")
    )
    variants = (
        KeyFilter(ties, tie_key)
        .maybe_in(log)
        .select(*tie_key, "is_deleted", *STATE_COLUMNS)
        .distinct()
        .groupBy(*tie_key)
        .agg(F.count("*").alias("variant_count"))
        .join(ties, tie_key)
    )
    return variants.join(last_writes, "customer_id").selectExpr(
        *tie_key,
        "record_count",
        "variant_count",
        "winner_record_id",
        "write_time = last_write_time AS is_newest",
    )


def find_late_overrides(log: DataFrame) -> DataFrame:
    """Find customers whose last written record overrides one with a later event time."""
    return (
        log.groupBy("customer_id")
        .agg(
            F.max(write_order_key("created_time", "is_deleted", "target")).alias(
                "written"
            ),
            F.max(F.struct("created_time", *WRITE_ORDER, "is_deleted", "target")).alias(
                "event"
            ),
        )
        .filter("written.created_time < event.created_time")
        .selectExpr(
            "customer_id",
            "written.record_id AS written_record_id",
            "written.created_time AS written_created_time",
            "event.record_id AS event_record_id",
            "event.created_time AS event_created_time",
            "written.is_deleted != event.is_deleted AS changes_presence",
            "NOT written.target <=> event.target AS changes_target",
        )
    )


def summarise_appends(log: DataFrame) -> DataFrame:
    """Report each append's rows, distinct records, new and current customers and all-null features."""
    missing_features_sql = ", ".join(
        f"if(bool_or(NOT is_deleted AND {feature} IS NOT NULL), NULL, '{feature}')"
        for feature in sorted(FEATURES)
    )
    row_stats = log.groupBy("write_time").agg(
        F.count("*").alias("row_count"),
        F.expr(
            f"if(bool_and(is_deleted), '', concat_ws(',', {missing_features_sql})) AS missing_features"
        ),
    )
    record_stats = (
        log.select(*RECORD_KEY, "is_deleted")
        .distinct()
        .groupBy("write_time")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if("is_deleted").alias("tombstones"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )
    # Count a customer as new at their first write and, unless deleted, as current at their last.
    unpivot_sql = """stack(2, first_write, 1, 0, newest.write_time, 0, int(NOT newest.is_deleted))
        AS (write_time, is_new, is_current)"""
    customer_stats = (
        log.groupBy("customer_id")
        .agg(
            F.min("write_time").alias("first_write"),
            F.max(write_order_key("is_deleted")).alias("newest"),
        )
        .selectExpr(unpivot_sql)
        .groupBy("write_time")
        .agg(
            F.sum("is_new").alias("new_customers"),
            F.sum("is_current").alias("still_current"),
        )
    )
    counts = record_stats.join(customer_stats, "write_time", "left").fillna(0)
    return row_stats.join(counts, "write_time").select(
        "write_time", "row_count", *counts.columns[1:], "missing_features"
    )


def summarise_freshness(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Count current records and their requests by age in whole days as of the log's last write."""
    last_write = F.lit(log.agg(F.max("write_time")).first()[0]).cast("bigint")
    age_days = floor_div(last_write - F.col("write_time"), MILLIS_PER_DAY)
    # Unpartitioned windows are safe here: the input has one row per day of log history.
    cumulative_window = Window.orderBy("age_days")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    customer_total = F.sum("customer_count")
    return (
        snapshot(log)
        .join(requests.groupBy("customer_id").count(), "customer_id", "left")
        .groupBy(age_days.alias("age_days"))
        .agg(
            F.count("*").alias("customer_count"),
            F.sum(F.zeroifnull("count")).alias("request_count"),
        )
        .withColumn(
            "cumulative_share",
            customer_total.over(cumulative_window)
            / customer_total.over(unbounded_window),
        )
    )


def summarise_partition_moves(log: DataFrame) -> DataFrame:
    """Count rows and customers by current partition and the partition derived from event time."""
    partition_paths = partition_path_from_columns().alias(
        "old_folder"
    ), partition_path_from_event_time("created_time").alias("new_folder")
    return (
        log.groupBy(*partition_paths)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
        .withColumn("is_moved", F.col("old_folder") != F.col("new_folder"))
    )


def summarise_customer_footprint(log: DataFrame, customers: DataFrame) -> DataFrame:
    """Join `customers` with each customer's row count and partition count in the log."""
    footprints = (
        KeyFilter(customers)
        .maybe_in(log)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*FOLDER_COLUMNS)).alias("folder_count"),
        )
    )
    return customers.join(footprints, "customer_id")


def summarise_customer_status(log: DataFrame) -> DataFrame:
    """Return each customer's row count, last write time and whether they are live (not deleted)."""
    return (
        log.groupBy("customer_id")
        .agg(
            F.count("*").alias("row_count"),
            F.max(write_order_key("is_deleted")).alias("newest"),
        )
        .selectExpr(
            "customer_id",
            "row_count",
            "newest.write_time AS last_write_time",
            "NOT newest.is_deleted AS is_live",
        )
    )
