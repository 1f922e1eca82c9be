"""Streaming count aggregations whose output tables are updated after every micro-batch.

No watermarks are used because rows must be counted no matter how late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwood.functions.event_time import (
    MILLIS_PER_HOUR,
    truncate_to_hour,
    micros_between,
    parse_event_time,
)
from ledgerwood.functions.outcomes import passes_gate
from ledgerwood.operators.monitoring import outcome_counts
from ledgerwood.operators.vocabulary import is_declared_label, unpivot_labels
from ledgerwood.session import overridden
from ledgerwood.sources.keyed_table import KeyedTable
from ledgerwood.storage.location import Path
from ledgerwood.storage.scratch import cached
from ledgerwood.storage.tables import create_small_dataframe
from ledgerwood.streaming.batches import start_foreach_batch

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_HOURLY_COUNTS = ("record_count", "customer_count", "late_records")


class LabelMonitor:
    """Track label counts in incoming raw rows, with one state row per label."""

    def __init__(self, spark: SparkSession, path: Path):
        self._table = KeyedTable(
            spark, path, key=["column_name", "label"], order=["row_count"]
        )

    def start(
        self, raw_df: DataFrame, checkpoint: Path, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Count labels in a stream of raw rows. Requires a `delivery_date` column."""
        counts_df = (
            unpivot_labels(raw_df, keep=["delivery_date"])
            .groupBy("column_name", "label")
            .agg(
                F.count("*").alias("row_count"),
                F.min("delivery_date").alias("first_delivery"),
                F.max("delivery_date").alias("last_delivery"),
            )
        )
        return _start_upsert_stream(
            counts_df, self._table, checkpoint, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return all observed labels, flagging those declared in the feature group."""
        return self._table.read().withColumn("is_declared", is_declared_label())


class AccuracyMonitor:
    """Track daily model accuracy, with one state row per model and day."""

    def __init__(self, spark: SparkSession, path: Path):
        self._table = KeyedTable(
            spark, path, key=["model_id", "scored_day"], order=["row_count"]
        )

    def start(
        self,
        predictions_df: DataFrame,
        checkpoint: Path,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Evaluate a stream of predictions against the ground truth in `target`, where known."""
        counts_df = predictions_df.groupBy(
            "model_id", F.col("scored_at").cast("date").alias("scored_day")
        ).agg(F.count("*").alias("row_count"), *outcome_counts())
        return _start_upsert_stream(
            counts_df, self._table, checkpoint, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return daily accuracy per model, flagging evaluated days that fail the promotion gate."""
        accuracy = F.try_divide("right_rows", "judged_rows")
        metrics = {
            "accuracy": accuracy,
            "misses_gate": accuracy.isNotNull() & ~passes_gate(accuracy),
        }
        return self._table.read().withColumns(metrics).drop("right_rows")


class HourlyIngestMonitor:
    """Track exact counts of distinct records, customers and late records by event hour.

    Exact counts need a state entry per record and per customer in each hour, so state is stored
    on executor disks in RocksDB. The cost of a micro-batch depends only on its own size.
    """

    def __init__(self, spark: SparkSession, path: Path):
        self._table = KeyedTable(spark, path, key=["hour"], order=_HOURLY_COUNTS)

    def start(
        self,
        records_df: DataFrame,
        checkpoint: Path,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Count a stream of staged records, excluding those without a valid event time."""
        with overridden(records_df.sparkSession, _ROCKSDB_STATE_CONFIG):
            return start_foreach_batch(
                _deduplicate_hourly_keys(records_df),
                self._add,
                checkpoint,
                trigger_interval,
                "update",
            )

    def read(self) -> DataFrame:
        """Return the current counts for each event hour."""
        event_hour = F.concat("hour", F.lit(":00:00")).cast("timestamp_ntz")
        return self._totals().select(event_hour.alias("event_hour"), *_HOURLY_COUNTS)

    def _totals(self) -> DataFrame:
        if self._table.exists():
            return self._table.read()
        schema = ", ".join(
            ["hour string", *(f"{column} bigint" for column in _HOURLY_COUNTS)]
        )
        return create_small_dataframe(self._table.spark, schema)

    def _add(self, batch_df: DataFrame, batch_id: str) -> None:
        increments_df = (
            batch_df.filter("is_first")
            .groupBy("hour")
            .agg(
                F.count("record_id").alias("record_count"),
                F.count("customer_id").alias("customer_count"),
                F.count_if("is_late").alias("late_records"),
            )
        )
        with cached(increments_df):
            # A replayed batch must be evaluated to commit its state, even if the write is skipped.
            if (
                increments_df.count()
                and self._table.last_notes().get("batch_id") != batch_id
            ):
                existing_df = self._totals().join(increments_df, "hour", "left_semi")
                sums = (F.sum(column).alias(column) for column in _HOURLY_COUNTS)
                totals_df = (
                    existing_df.unionByName(increments_df).groupBy("hour").agg(*sums)
                )
                self._table.apply_changes(
                    totals_df.coalesce(1), lambda _: {"batch_id": batch_id}
                )


Monitor = LabelMonitor | HourlyIngestMonitor | AccuracyMonitor
MONITORS = {
    "labels": LabelMonitor,
    "ingest": HourlyIngestMonitor,
    "accuracy": AccuracyMonitor,
}


def _start_upsert_stream(
    counts_df: DataFrame,
    table: KeyedTable,
    checkpoint: Path,
    trigger_interval: str | None,
) -> StreamingQuery:
    return start_foreach_batch(
        counts_df,
        lambda df, _: table.apply_changes(df),
        checkpoint,
        trigger_interval,
        "update",
    )


def _deduplicate_hourly_keys(records_df: DataFrame) -> DataFrame:
    """Return each batch's distinct record and customer IDs per hour, flagging first occurrences.

    Uses an aggregation instead of `dropDuplicates` because partial aggregation combines equal keys
    before the shuffle, which avoids skew from hot keys such as shared accounts.
    """
    delay_micros = micros_between(F.col("created_at"), F.col("received_at"))
    stack_expr = "stack(2, record_id, NULL, is_late, NULL, customer_id, false)"
    return (
        records_df.withColumn("created_at", parse_event_time("created_time"))
        .filter(F.col("created_at").isNotNull())
        .withColumn("is_late", delay_micros > MILLIS_PER_HOUR * 1000)
        .select(
            truncate_to_hour("created_time").alias("hour"),
            F.current_timestamp().alias("batch_time"),
            F.expr(f"{stack_expr} AS (record_id, customer_id, is_late)"),
        )
        .groupBy("hour", "record_id", "customer_id")
        .agg(
            F.bool_and("is_late").alias("is_late"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_first"),
        )
    )
