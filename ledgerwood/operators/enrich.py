"""Enrich lists of customer ids with features from the log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwood.functions.event_time import truncate_to_hour
from ledgerwood.operators.key_filter import KeyFilter
from ledgerwood.operators.running import MAX, with_running_aggregate
from ledgerwood.operators.skew import HotKeys, salted_join, salted_join_on
from ledgerwood.operators.snapshot import get_latest_records, snapshot, write_order_key
from ledgerwood.schema import FEATURES, RECORD_COLUMNS, STATE_COLUMNS
from ledgerwood.storage.scratch import materialize

MATCHED = "matched"


def prefilter_log(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter out nearly all unrequested customers without shuffling the log."""
    return KeyFilter(requests).maybe_in(log)


def filter_to_requested(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter `records` to exactly the requested customers. Expects one row per customer."""
    # Avoid a semi join: Spark would push it down to the log, where a hot key overloads one task.
    return records.join(requests.select("customer_id").distinct(), "customer_id")


def get_requested_records(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the current records of the requested customers only."""
    return filter_to_requested(snapshot(prefilter_log(log, requests)), requests)


def enrich(requests: DataFrame, log: DataFrame, how: str = "inner") -> DataFrame:
    """Join each request to its customer's current record. An id listed n times yields n rows.

    Requests without a current record are dropped, or kept with nulls if `how` is 'left'.
    """
    return salted_join(requests, snapshot(prefilter_log(log, requests)), how)


def enrich_with_status(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Enrich every request, adding a `status` of 'matched' or the reason it has no features."""
    records = get_latest_records(prefilter_log(log, requests)).selectExpr(
        "customer_id",
        "is_deleted",
        *(f"if(is_deleted, NULL, {column}) AS {column}" for column in RECORD_COLUMNS),
    )
    return salted_join(requests, records, "left").select(
        *requests.columns, _match_status().alias("status"), *RECORD_COLUMNS
    )


def enrich_distinct_customers(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return each requested customer's current record with its request and distinct list counts."""
    request_counts = requests.groupBy("customer_id").agg(
        F.count("*").alias("request_count"),
        F.count_distinct("list_name").alias("list_count"),
    )
    records = snapshot(prefilter_log(log, requests)).select(
        "customer_id", *RECORD_COLUMNS
    )
    return request_counts.join(records, "customer_id")


def coverage_by_list(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Count each id list's requests by match status, and its matches with null features."""
    has_null_feature = " OR ".join(f"{feature} IS NULL" for feature in FEATURES)
    records = get_latest_records(
        prefilter_log(log, requests).withColumn("has_gap", F.expr(has_null_feature))
    ).select("customer_id", "is_deleted", "has_gap")

    def count_requests_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    status = F.col("status")
    return (
        salted_join(
            requests.groupBy("list_name", "customer_id").count(), records, "left"
        )
        .withColumn("status", _match_status())
        .groupBy("list_name")
        .agg(
            F.sum("count").alias("requests"),
            F.count("customer_id").alias("distinct_ids"),
            count_requests_if(status == "no_id").alias("no_id"),
            count_requests_if(status == "unknown").alias("unknown_ids"),
            count_requests_if(status == "deleted").alias("deleted_ids"),
            count_requests_if(status == MATCHED).alias("matched_ids"),
            count_requests_if((status == MATCHED) & F.col("has_gap")).alias(
                "incomplete"
            ),
        )
        .withColumn("match_share", F.col("matched_ids") / F.col("requests"))
    )


def enrich_as_of(requests: DataFrame, log: DataFrame, cutoff: Column) -> DataFrame:
    """Point-in-time join each request to its customer's record as of that request's cutoff.

    Requests and records are unioned into one timeline per customer and the latest record is
    forward-filled, which avoids joining each request to its customer's full history.
    """
    request_events = requests.select(
        "customer_id", cutoff.alias("time"), F.struct("*").alias("request")
    )
    record_events = prefilter_log(log, requests).select(
        "customer_id",
        F.col("created_time").alias("time"),
        write_order_key("is_deleted", "created_time", *STATE_COLUMNS).alias("record"),
    )
    has_id = F.col("customer_id").isNotNull()
    timeline = record_events.unionByName(
        request_events.filter(has_id), allowMissingColumns=True
    )
    hot_keys = HotKeys.of(
        log.select("customer_id").union(requests.select("customer_id"))
    )
    is_hot = hot_keys.holds_row()
    if hot_keys:
        timeline = materialize(timeline)

    running_window = (
        Window.partitionBy("customer_id")
        .orderBy("time", F.col("request").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    enriched = (
        timeline.filter(~is_hot)
        .select("request", F.max("record").over(running_window).alias("newest"))
        .filter(F.col("request").isNotNull())
        .unionByName(
            request_events.filter(~has_id).select("request"), allowMissingColumns=True
        )
    )
    if hot_keys:
        enriched = enriched.union(
            _as_of_lookup_by_hour(
                request_events.filter(is_hot), timeline.filter(is_hot)
            )
        )
    return enriched.selectExpr(
        "request.*",
        "coalesce(NOT newest.is_deleted, false) AS is_matched",
        *(
            f"if(newest.is_deleted, NULL, newest.{column}) AS {column}"
            for column in RECORD_COLUMNS
        ),
    )


def _as_of_lookup_by_hour(request_events: DataFrame, timeline: DataFrame) -> DataFrame:
    """As-of join hot keys: deduplicate by timestamp, then forward-fill in hourly buckets."""
    latest_per_timestamp = timeline.groupBy("customer_id", "time").agg(
        F.max("record").alias("record")
    )
    as_of_records = with_running_aggregate(
        materialize(latest_per_timestamp),
        MAX,
        {"newest": F.col("record")},
        keys=["customer_id"],
        order=["time"],
        block=truncate_to_hour("time"),
    )
    enriched = salted_join_on(
        request_events, as_of_records, "inner", ["customer_id", "time"]
    )
    return enriched.select("request", "newest")


def _match_status() -> Column:
    return (
        F.when(F.col("customer_id").isNull(), "no_id")
        .when(F.col("is_deleted").isNull(), "unknown")
        .when(F.col("is_deleted"), "deleted")
        .otherwise(MATCHED)
    )
