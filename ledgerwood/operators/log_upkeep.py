"""Log maintenance transformations: compaction, partition repair and deletion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwood.functions.event_time import derive_partition_columns
from ledgerwood.operators.enrich import get_requested_records
from ledgerwood.operators.key_filter import KeyFilter
from ledgerwood.operators.records import as_new_records, in_log_schema
from ledgerwood.operators.skew import salted_join
from ledgerwood.operators.snapshot import greatest_per_key, get_latest_records
from ledgerwood.schema import WRITE_ORDER


def compact_records(log: DataFrame, horizon: int) -> DataFrame:
    """Deduplicate the log and reduce history before `horizon` to each customer's live state.

    Snapshots as of any write time at or after the horizon are unchanged.
    """
    is_recent = F.col("write_time") >= horizon
    # Each recent record forms its own group, while a customer's older records share a single group.
    group_keys = [
        "customer_id",
        *(F.when(is_recent, F.col(column)) for column in WRITE_ORDER),
    ]
    return greatest_per_key(log, group_keys, WRITE_ORDER).filter(
        is_recent | ~F.col("is_deleted")
    )


def refiled(log: DataFrame) -> DataFrame:
    """Recompute each row's partition columns from its event time."""
    return log.withColumns(derive_partition_columns("created_time"))


def find_deleted_customers(log: DataFrame) -> DataFrame:
    """Return customers whose latest record is a tombstone, with the tombstone's write time."""
    deleted = get_latest_records(log).filter("is_deleted")
    return deleted.selectExpr("customer_id", "write_time AS deleted_at")


def exclude_customers(log: DataFrame, customers: DataFrame) -> DataFrame:
    """Remove the given customers from the log. Rows the Bloom filter rules out are never shuffled."""
    key_filter = KeyFilter(customers)
    excluded_ids = customers.select("customer_id", F.lit(True).alias("_listed"))
    false_positives = salted_join(
        key_filter.maybe_in(log), excluded_ids, "left"
    ).filter("_listed IS NULL")
    return key_filter.surely_not_in(log).unionByName(false_positives.drop("_listed"))


def tombstones(log: DataFrame, customer_ids: DataFrame, write_time: int) -> DataFrame:
    """Build a tombstone, without feature values, for each given customer who is still live."""
    live_customers = get_requested_records(log, customer_ids).select("customer_id")
    return in_log_schema(
        as_new_records(live_customers, F.lit(write_time), deleted=True)
    )
