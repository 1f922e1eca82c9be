"""Snapshots of the append log: each customer's latest record, unless it is a tombstone.

The log has two timestamps. Cutoffs apply to `created_time`, the event time, compared as a string.
The latest record is determined by `write_time`, then `record_id`, so the last write wins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwood.schema import RECORD_COLUMNS, STATE_COLUMNS, WRITE_ORDER


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark keeps only the first row per key in each task before the shuffle, so even a heavily
    skewed key shuffles at most one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def greatest_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key."""
    return first_per_key(df, keys, [F.desc(column) for column in order_by])


def write_order_key(*payload_columns: str | Column) -> Column:
    """Build a struct that sorts by write order, so `max` selects the latest record's payload."""
    return F.struct(*WRITE_ORDER, *payload_columns)


def get_latest_records(log: DataFrame) -> DataFrame:
    """Return the latest record for each customer, including tombstones."""
    return greatest_per_key(log, ["customer_id"], WRITE_ORDER)


def snapshot(
    log: DataFrame, cutoff: str | None = None, written_by: int | None = None
) -> DataFrame:
    """Return the latest record for each customer, excluding deleted customers.

    `cutoff` excludes later events. `written_by`, in epoch milliseconds, also excludes later
    writes, which makes a historical snapshot reproducible regardless of subsequent backfills.
    """
    if cutoff is not None:
        log = log.filter(F.col("created_time") <= cutoff)
    if written_by is not None:
        log = log.filter(F.col("write_time") <= written_by)
    # Sorting is fast when the first 8 bytes differ. Most ids share a prefix, but their hashes don't.
    latest_df = greatest_per_key(
        log, [F.xxhash64("customer_id"), "customer_id"], WRITE_ORDER
    )
    # Filter out tombstones after deduplication, or an older record would be selected instead.
    return latest_df.filter("NOT is_deleted").drop("is_deleted")


def snapshots_at(log: DataFrame, cutoffs: Sequence[str]) -> DataFrame:
    """Compute snapshots at several cutoffs in one scan of the log, identified by `cutoff`.

    The cutoffs divide event time into periods. A customer's latest record in a period is valid from
    that period's cutoff until a later period supersedes it. It is ignored if an earlier period
    already has a more recently written record.
    """
    cutoffs = sorted(set(cutoffs))
    if not cutoffs:
        raise ValueError("at least one cutoff is needed")
    period = F.coalesce(
        *(
            F.when(F.col("created_time") <= cutoff, i)
            for i, cutoff in enumerate(cutoffs, start=1)
        )
    )
    latest_per_period = greatest_per_key(
        log.filter(F.col("created_time") <= cutoffs[-1]).withColumn("period", period),
        ["customer_id", "period"],
        WRITE_ORDER,
    )
    window = Window.partitionBy("customer_id").orderBy("period")
    next_period = F.lead("period", default=len(cutoffs) + 1).over(window)
    return (
        latest_per_period.withColumn(
            "takes_over", write_order_key() == F.max(write_order_key()).over(window)
        )
        .filter("takes_over")
        .withColumn("periods_held", next_period - F.col("period"))
        .filter("NOT is_deleted")
        .select(
            F.explode(F.slice(F.lit(cutoffs), "period", "periods_held")).alias(
                "cutoff"
            ),
            "customer_id",
            *RECORD_COLUMNS,
        )
    )


def changes_between(log: DataFrame, old_cutoff: str, new_cutoff: str) -> DataFrame:
    """Find the customers added, removed or changed between two snapshots, in a single pass."""

    def latest_as_of(cutoff: str) -> Column:
        return F.max(F.when(F.col("created_time") <= cutoff, F.col("record")))

    changed_columns_sql = ", ".join(
        f"if(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in sorted(STATE_COLUMNS)
    )
    in_old = F.col("old_record_id").isNotNull()
    in_new = F.col("new_record_id").isNotNull()
    in_both = in_old & in_new
    return (
        log.filter(F.col("created_time") <= max(old_cutoff, new_cutoff))
        .withColumn("record", write_order_key("is_deleted", *STATE_COLUMNS))
        .groupBy("customer_id")
        .agg(
            latest_as_of(old_cutoff).alias("old"), latest_as_of(new_cutoff).alias("new")
        )
        .selectExpr(
            "customer_id",
            "if(old.is_deleted, NULL, old.record_id) AS old_record_id",
            "if(new.is_deleted, NULL, new.record_id) AS new_record_id",
            f"concat_ws(',', {changed_columns_sql}) AS differing",
        )
        .filter((in_old != in_new) | (in_both & (F.col("differing") != "")))
        .select(
            "customer_id",
            F.when(~in_old, "added")
            .when(~in_new, "removed")
            .otherwise("changed")
            .alias("change_kind"),
            "old_record_id",
            "new_record_id",
            F.when(in_both, F.col("differing")).alias("changed_columns"),
        )
    )


def merge_changes(batch_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the batch records that would insert or update a row in a table of latest records.

    `was_live` indicates whether the customer already had a non-deleted record in the table.
    """
    existing_df = target_df.select(
        "customer_id",
        write_order_key().alias("stamp_before"),
        F.expr("NOT is_deleted AS was_live"),
    )
    return (
        get_latest_records(batch_df)
        .join(existing_df, "customer_id", "left")
        .filter(
            F.col("stamp_before").isNull() | (write_order_key() > F.col("stamp_before"))
        )
        .drop("stamp_before")
        .fillna({"was_live": False})
    )
