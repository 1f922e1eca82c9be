"""Views of the log that need a customer's full history rather than just the latest record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwood.functions.event_time import MILLIS_PER_HOUR, floor_div
from ledgerwood.operators.skew import HotKeys
from ledgerwood.operators.snapshot import greatest_per_key, write_order_key
from ledgerwood.schema import RECORD_KEY, STATE_COLUMNS, WRITE_ORDER
from ledgerwood.storage.scratch import materialize

_RUN_COLUMNS = (
    "customer_id",
    "valid_from",
    "valid_to",
    "record_id",
    "write_count",
    "state",
)


def latest_values(log: DataFrame) -> DataFrame:
    """Return each customer's last non-null value of every feature since their last deletion.

    Regular keys need one shuffle. Hot keys are pre-aggregated map-side.
    """
    hot_keys = HotKeys.of(log)
    regular_df = _latest_values_for_regular_keys(log.filter(~hot_keys.holds_row()))
    return (
        regular_df.unionByName(
            _latest_values_for_hot_keys(log.filter(hot_keys.holds_row()))
        )
        if hot_keys
        else regular_df
    )


def state_intervals(log: DataFrame) -> DataFrame:
    """Return each customer's states with their write-time validity intervals (SCD Type 2).

    A write that leaves the state unchanged extends the interval, and a tombstone closes it. Regular
    keys need one shuffle. Hot keys are partitioned by hour, and the hourly results are then merged.
    """
    records = log.select(
        *RECORD_KEY,
        F.when(~F.col("is_deleted"), F.struct(*STATE_COLUMNS)).alias("state"),
    )
    hot_keys = HotKeys.of(log)
    runs = _collapse_state_runs(
        records.filter(~hot_keys.holds_row()), ["customer_id"]
    ).select(*_RUN_COLUMNS)
    if hot_keys:
        hot_writes = greatest_per_key(
            records.filter(hot_keys.holds_row()),
            ["customer_id", "write_time"],
            ["record_id"],
        ).withColumn("hour", floor_div(F.col("write_time"), MILLIS_PER_HOUR))
        runs = runs.unionByName(
            _merge_hourly_runs(
                materialize(_collapse_state_runs(hot_writes, ["customer_id", "hour"]))
            )
        )
    return runs.filter(F.col("state").isNotNull()).select(*_RUN_COLUMNS[:-1], "state.*")


def _latest_values_for_regular_keys(log: DataFrame) -> DataFrame:
    latest_first_window = Window.partitionBy("customer_id").orderBy(
        *map(F.desc, WRITE_ORDER)
    )
    window_columns = {
        "place": F.dense_rank().over(latest_first_window),
        "is_erased": F.bool_or("is_deleted").over(latest_first_window),
    }
    return (
        log.withColumns(window_columns)
        .filter("NOT is_erased")
        .groupBy("customer_id")
        .agg(
            *_last_non_null_aggs("-place"),
            F.max("place").cast("bigint").alias("record_count"),
            F.max("write_time").alias("write_time"),
        )
    )


def _latest_values_for_hot_keys(log: DataFrame) -> DataFrame:
    # Safe to broadcast: at most one row per hot key, and `HotKeys` caps the number of keys.
    last_deletions = (
        log.filter("is_deleted")
        .groupBy("customer_id")
        .agg(F.max(write_order_key()).alias("at"))
    )
    live_by_customer = (
        log.withColumn("stamp", write_order_key())
        .join(F.broadcast(last_deletions), "customer_id", "left")
        .filter(F.col("at").isNull() | (F.col("stamp") > F.col("at")))
        .groupBy("customer_id")
    )
    counts = live_by_customer.agg(
        F.count_distinct(*WRITE_ORDER).alias("record_count"),
        F.max("write_time").alias("write_time"),
    )
    return live_by_customer.agg(*_last_non_null_aggs("stamp")).join(
        counts, "customer_id"
    )


def _last_non_null_aggs(order_expr: str) -> list[Column]:
    return [
        F.expr(
            f"max_by({column}, if({column} IS NULL, NULL, {order_expr})) AS {column}"
        )
        for column in STATE_COLUMNS
    ]


def _collapse_state_runs(
    records: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive records of equal state into runs. A null state means deleted."""
    window = Window.partitionBy(*partition_keys).orderBy(*WRITE_ORDER)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        records.withColumn("next_write_time", F.lead("write_time").over(window))
        .filter("NOT next_write_time <=> write_time")
        .withColumns(
            {
                "place": F.row_number().over(window),
                "end_place": F.count("*").over(unbounded_window) + 1,
                "repeats": F.col("state").eqNullSafe(F.lag("state").over(window)),
            }
        )
        .filter("place = 1 OR NOT repeats")
        .withColumns(
            {
                "valid_from": F.col("write_time"),
                "valid_to": F.lead("write_time").over(window),
                "write_count": F.coalesce(F.lead("place").over(window), "end_place")
                - F.col("place"),
            }
        )
    )


def _merge_hourly_runs(hourly_runs: DataFrame) -> DataFrame:
    """Merge runs across hour boundaries. Only an hour's first and last runs can be affected."""
    is_boundary = F.expr("place = 1 OR valid_to IS NULL")
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    is_continuation = (F.col("place") == 1) & F.col("state").eqNullSafe(
        F.lag("state").over(window)
    )
    merged_runs = (
        hourly_runs.filter(is_boundary)
        .withColumns(
            {
                "opens": ~is_continuation,
                "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
            }
        )
        .withColumn("interval", F.count_if("opens").over(window))
        .groupBy("customer_id", "interval", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.min_by("record_id", "valid_from").alias("record_id"),
            F.sum("write_count").alias("write_count"),
        )
    )
    return (
        hourly_runs.filter(~is_boundary)
        .select(*_RUN_COLUMNS)
        .union(merged_runs.select(*_RUN_COLUMNS))
    )
